"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhaul.plans.customers import sketches
from tallyhaul.plans.partners.delivery_times import (
    PERCENTILES,
    approx_delivery_percentiles,
)
from tallyhaul.plans.reviews.reading_lists import review_audit_sample, stratified_sample
from tallyhaul.sources.tables import Sources
from tests.support import to_sorted_tuples, review, run_sql, store

CUSTOMER_ACTIVITY_SQL = """
    SELECT country_code, group_name, order_created_date AS day, user_id
    FROM orders_fact JOIN stores_dim USING (provider_id)
    WHERE order_state = 'delivered' AND user_id IS NOT NULL AND day IS NOT NULL AND country_code IS NOT NULL
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_active_users_within_tolerance(spark, folder):
    exact_users = defaultdict(set)
    for activity in run_sql(
        folder, f"{CUSTOMER_ACTIVITY_SQL} AND group_name IS NOT NULL"
    ).to_pylist():
        day = activity["day"]
        for period in (f"{day:%Y-%m}", f"{day.year}-Q{(day.month + 2) // 3}", "all"):
            exact_users[activity["country_code"], activity["group_name"], period].add(
                activity["user_id"]
            )
    estimates = {
        tuple(row[:3]): row.active_users
        for row in sketches.approx_active_users(spark, folder).collect()
    }
    assert estimates == {
        key: pytest.approx(len(users), rel=0.05, abs=2)
        for key, users in exact_users.items()
    }
    assert min(estimates.values()) >= 1


def test_approx_returning_users_within_tolerance(spark, folder):
    monthly_users = defaultdict(set)
    for activity in run_sql(folder, CUSTOMER_ACTIVITY_SQL).to_pylist():
        monthly_users[activity["country_code"], f"{activity['day']:%Y-%m}"].add(
            activity["user_id"]
        )
    expected = {
        (*a, b[1]): pytest.approx(
            len(monthly_users[a] & monthly_users[b]),
            abs=max(2, 0.03 * len(monthly_users[a] | monthly_users[b])),
        )
        for a, b in combinations(sorted(monthly_users), 2)
        if a[0] == b[0]
    }
    assert {
        tuple(row[:3]): row[3]
        for row in sketches.approx_returning_users(spark, folder).collect()
    } == expected


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark, tables):
    # January has user IDs 0 to 299,999 and February has 200,000 to 499,999.
    in_february = F.col("id") >= 300_000
    orders = spark.range(600_000).withColumns(
        {
            "provider_id": F.lit(1).cast("long"),
            "order_state": F.lit("delivered"),
            "user_id": F.col("id") - F.when(in_february, 100_000).otherwise(0),
            "order_created_date": F.when(in_february, date(2026, 2, 1)).otherwise(
                date(2026, 1, 1)
            ),
        }
    )
    stores = Sources.from_folder(spark, tables(stores_dim=[store()])).stores
    by_partner = sketches.partner_sketches(orders, stores)
    by_country = sketches.country_sketches(orders, stores)
    assert all(
        len(row.customers) < 140_000
        for row in by_partner.collect() + by_country.collect()
    )
    active_users = dict(
        to_sorted_tuples(sketches.estimate_active(by_partner), "period", "active_users")
    )
    assert active_users == pytest.approx(
        {"2026-01": 3e5, "2026-02": 3e5, "2026-Q1": 5e5, "all": 5e5}, rel=0.03
    )
    assert to_sorted_tuples(
        sketches.estimate_returning(by_country), "shared_users"
    ) == [(pytest.approx(1e5, abs=0.01 * 5e5),)]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = run_sql(
        folder,
        """
        SELECT provider_id, strftime(order_created_date, '%Y-%m') AS period,
            list(order_delivery_minutes ORDER BY order_delivery_minutes) AS times
        FROM orders_fact
        WHERE order_state = 'delivered' AND provider_id IS NOT NULL AND period IS NOT NULL
            AND order_delivery_minutes IS NOT NULL
        GROUP BY ALL
        """,
    ).to_pylist()
    estimates = {
        (row.provider_id, row.period): row
        for row in approx_delivery_percentiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row, times = estimates[group["provider_id"], group["period"]], group["times"]
        assert row.timed_orders == len(times)
        assert row.p50_minutes <= row.p90_minutes <= row.p99_minutes
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(times, row[name]) + 1
            max_rank = bisect_right(times, row[name])
            tolerance = 0.005 * len(times) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(times)
                <= max_rank + tolerance
            )


def test_sample_draws_up_to_twenty_distinct_reviews_per_stratum(spark, folder):
    eligible_reviews = run_sql(
        folder,
        """
        SELECT DISTINCT strftime(created_date, '%Y-%m'), rating_value, order_id, provider_id, created_date, comment
        FROM rating_history
        WHERE created_date IS NOT NULL AND rating_value BETWEEN 1 AND 5 AND ignore_rating IS NOT TRUE
            AND regexp_matches(comment, '[^ ]')
        """,
    ).to_pylist()
    population = {tuple(record.values()) for record in eligible_reviews}
    stratum_sizes = Counter(record[:2] for record in population)
    sample = to_sorted_tuples(review_audit_sample(spark, folder))
    assert len({row[:6] for row in sample} & population) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[6:]
        == (
            stratum_sizes[row[:2]],
            stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 20),
        )
        for row in sample
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    reviews = Sources.from_folder(spark, awkward_dir).reviews
    baseline = to_sorted_tuples(stratified_sample(reviews, count=3))
    assert (
        to_sorted_tuples(
            stratified_sample(reviews.union(reviews).repartition(5), count=3)
        )
        == baseline
    )
    assert to_sorted_tuples(stratified_sample(reviews, count=3, seed=1)) != baseline


def test_sampling_is_uniform_despite_duplicates(spark, tables):
    days = [
        f"{year}-{month:02d}-01" for year in range(1990, 2030) for month in range(1, 13)
    ]
    rows = [
        review(provider_id, created=day)
        for day in days
        for provider_id in (1, 2, 3, 4, 4, 4, 4)
    ]
    sample = stratified_sample(
        Sources.from_folder(spark, tables(rating_history=rows)).reviews, count=1
    )
    assert Counter(to_sorted_tuples(sample, "provider_id")) == {
        (n,): pytest.approx(len(days) / 4, rel=0.25) for n in (1, 2, 3, 4)
    }
