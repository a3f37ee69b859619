"""Test each query against hand-calculated results on small inputs, with cases on both sides of every threshold."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta

import pytest

from tallyhaul.queries import discover_queries
from tests.support import (
    to_sorted_tuples,
    make_change,
    metric,
    nulls_first,
    order,
    review,
    store,
    write_tables,
)


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


EXAMPLES: dict[str, Callable[[], Example]] = {}


def example(build: Callable[[], Example]) -> Callable[[], Example]:
    """Register the example for the query of the same name."""
    EXAMPLES[build.__name__] = build
    return build


def make_input_tables(orders=(), stores=None, **tables) -> dict[str, list[dict]]:
    return {
        "orders_fact": list(orders),
        "stores_dim": stores or [store(n) for n in range(1, 20)],
        **tables,
    }


def day(month_day: str) -> date:
    return date.fromisoformat(f"2026-{month_day}")


def make_customer_order(user_id, month_day: str, provider_id=1, **columns) -> dict:
    return order(provider_id, day(month_day), user_id=user_id, **columns)


def make_sale(provider_id, month_day: str, amount, **columns) -> dict:
    return order(
        provider_id,
        day(month_day),
        order_gmv=amount,
        provider_price_before_discount=amount,
        **columns,
    )


def make_availability_metric(
    provider_id, timestamp: str, availability, weight=1000, **columns
) -> dict:
    return metric(
        provider_id,
        f"2026-{timestamp}",
        active_value=availability,
        active_weight=weight,
        **columns,
    )


def resolutions(*rows: tuple) -> list[dict]:
    return [{"order_id": order_id, "reason": reason} for order_id, reason in rows]


@example
def missed_sales_monthly():
    weekly_counts = [
        (1, "08-03", 100),
        (1, "08-17", 10),
        (2, "06-01", 30),
        (2, "06-08", 5),
    ]
    orders = [
        make_sale(provider_id, month_day, 2)
        for provider_id, month_day, count in weekly_counts
        for _ in range(count)
    ]
    outage_metrics = [
        make_availability_metric(1, "08-03", 1.0),
        *[make_availability_metric(1, "08-10", 0.0)] * 2,
        make_availability_metric(1, "08-17", 0.1),
    ]
    other_metrics = [
        make_availability_metric(
            2, "06-01", 0.5, acceptance_value=0.75, acceptance_weight=40
        ),
        make_availability_metric(3, "06-01", 0.0),
    ]
    return Example(
        make_input_tables(orders, store_weekly_metrics=outage_metrics + other_metrics),
        "period store_weeks unestimated_weeks orders orders_missed_offline orders_missed_declined missed_gmv_local",
        [("2026-06", 3, 2, 35, 40, 10, 100), ("2026-08", 3, 0, 110, 190, 0, 380)],
    )


@example
def gmv_bridge_monthly():
    july_orders = [
        make_sale(1, "07-01", 10),
        make_sale(1, "07-31", 10),
        make_sale(2, "07-05", 7),
    ]
    august_orders = [
        *(make_sale(1, "08-01", 12) for _ in range(3)),
        make_sale(3, "08-31", 5),
        make_sale(3, "09-01", 99),
    ]
    return Example(
        make_input_tables(july_orders + august_orders),
        "period gmv_before from_gained_stores from_lost_stores from_order_count from_order_value gmv_after",
        [("2026-07", 0, 27, 0, 0, 0, 27), ("2026-08", 27, 5, -7, 10, 6, 41)],
    )


@example
def store_movers_weekly():
    growth_orders = [
        make_sale(n, "09-06", amount) for n, amount in enumerate([1, 2, 2, 3, 4, 5], 1)
    ]
    other_orders = [
        make_sale(7, "08-24", 9),
        make_sale(8, "08-23", 9),
        make_sale(9, "09-07", 9),
        make_sale(10, "08-30", 4),
        make_sale(10, "08-31", 4),
    ]
    expected_increases = [
        ("up", rank, n, amount)
        for rank, (n, amount) in enumerate([(6, 5), (5, 4), (4, 3), (2, 2), (3, 2)], 1)
    ]
    return Example(
        make_input_tables(growth_orders + other_orders),
        "direction mover_rank provider_id gmv_change",
        [("down", 1, 7, -9), *expected_increases],
    )


@example
def refund_reasons_monthly():
    orders = [
        order(order_id=n, total_refunded_amount=refund)
        for n, refund in enumerate([10, 4, 3, 0])
    ]
    reasons = resolutions(
        (0, "cold"), (0, "cold"), (0, "late"), (1, "late"), (3, "late")
    )
    expected = [(None, 1, 3), ("cold", 1, 5), ("late", 2, 9)]
    return Example(
        make_input_tables(orders, order_resolution=reasons),
        "reason refunded_orders refunded_local",
        expected,
    )


@example
def catalogue_double_counts():
    stores = [
        store(1),
        store(1),
        store(1),
        store(2),
        store(2, group_name="B"),
        store(3),
    ]
    return Example(
        make_input_tables(
            [
                make_sale(1, "08-01", 10),
                make_sale(2, "08-01", 1),
                make_sale(3, "08-01", 100),
                make_sale(3, "07-01", 100),
            ],
            stores,
        ),
        "group_name affected_stores reported_orders repeated_orders shared_orders repeated_gmv_local",
        [("B", 1, 1, 0, 1, 0), ("PARTNER_A", 2, 5, 2, 1, 20)],
    )


@example
def source_validation():
    orders = [
        order(order_id=1, order_gmv=0, total_refunded_amount=0),
        order(None),
        order(day=None),
        order(state=None),
    ]
    orders += [
        order(9),
        order(order_gmv=-0.01),
        order(order_gmv=5, total_refunded_amount=5.01),
    ]
    metrics = [
        metric(active_value=1.0, acceptance_value=0.0),
        metric(None),
        metric(stamp=None),
        metric(9),
    ]
    metrics += [metric(stamp="2026-08-10 00:00:00.000001"), metric(stamp="2026-08-11")]
    metrics += [metric(active_value=1.01), metric(acceptance_value=-0.01)]
    reviews = [
        review(order_id=1, stars=0),
        review(order_id=1, stars=6),
        review(None, stars=1),
        review(created=None),
    ]
    reviews += [review(9, stars=None), review(order_id=9)]
    tables = make_input_tables(
        orders,
        [store(1), store(2), store(2, group_name=None), store(3, country_code=None)],
        order_resolution=resolutions((1, None), (None, "x"), (9, "x"), (9, "x")),
        store_weekly_metrics=metrics,
        rating_history=reviews,
    )
    failure_counts = {
        "orders_fact": dict(
            missing_key=3, unknown_store=1, negative_gmv=1, refund_above_gmv=1
        ),
        "stores_dim": dict(missing_key=2, repeated_key=2),
        "order_resolution": dict(missing_key=1, unknown_order=2),
        "store_weekly_metrics": dict(
            missing_key=2, unknown_store=1, off_monday=2, rate_out_of_range=2
        ),
        "rating_history": dict(
            missing_key=2,
            unknown_store=1,
            unknown_order=1,
            repeated_key=2,
            rating_out_of_range=2,
        ),
    }
    expected = [
        (table, rule, len(tables[table]), n)
        for table, rules in failure_counts.items()
        for rule, n in rules.items()
    ]
    return Example(tables, "table_name rule_name rows_checked rows_failed", expected)


@example
def report_restatements():
    orders = [
        make_sale(1, f"0{month}-10", 10, order_id=month) for month in (4, 5, 6, 7)
    ]
    changes = [
        make_change(1, 4, day="2026-04-11", order_gmv=10),
        make_change(2, 5, day="2026-05-10", order_gmv=10.01),
    ]
    changes += [
        make_change(3, 6, deleted=True),
        make_change(4, 7, day="2026-08-31", order_gmv=10),
    ]
    changes += [make_change(5, 9, day="2026-09-01")]
    return Example(
        make_input_tables(orders, order_changes=changes),
        "period orders_before orders_after gmv_after",
        [
            ("2026-05", 1, 1, 10.01),
            ("2026-06", 1, 0, 0),
            ("2026-07", 1, 0, 0),
            ("2026-08", 0, 1, 10),
        ],
    )


@example
def order_version_history():
    changes = [
        make_change(1, 1, order_gmv=1),
        make_change(2, 1, order_gmv=2),
        make_change(4, 1, "2026-09-15", deleted=True),
    ]
    changes += [
        make_change(5, 1, "2026-09-15", deleted=True),
        make_change(3, 1, "2026-09-16", order_gmv=1),
    ]
    changes += [make_change(6, 3, deleted=True), make_change(7, 3)]
    return Example(
        make_input_tables(
            [order(order_id=1, order_gmv=1), order(day="2026-01-01", order_id=2)],
            order_changes=changes * 2,
        ),
        "order_id version_no change_id order_gmv",
        [
            (1, 1, None, 1),
            (1, 2, 2, 2),
            (1, 3, 4, None),
            (1, 4, 3, 1),
            (2, 1, None, None),
            (3, 1, 7, None),
        ],
    )


@example
def store_rating_adjusted():
    # Two customers each rate one store, 2 stars from the mean of 3. The effects converge to e = (2 - e) / 6 = 2/7.
    orders = [order(n, order_id=n, user_id=n) for n in (1, 2)]
    reviews = [
        review(1, 5, order_id=1),
        review(2, 1, order_id=2),
        review(2, 5, order_id=9),
        review(2, 0, order_id=2),
    ]
    expected = [(1, 1, 3 + 2 / 7), (2, 1, 3 - 2 / 7)]
    return Example(
        make_input_tables(orders, rating_history=reviews),
        "provider_id reviews_count adjusted_rating",
        expected,
    )


@example
def partner_scorecard_monthly():
    orders = [
        make_sale(
            1, "08-01", 30, user_id=1, total_refunded_amount=4, is_late_delivery=True
        ),
        order(state=None),
    ]
    orders += [
        make_sale(2, "08-02", 10, user_id=1),
        make_sale(1, "08-03", 99, user_id=2, state="failed"),
    ]
    metrics = [
        make_availability_metric(1, "08-03", 0.9),
        make_availability_metric(2, "08-03", None),
        make_availability_metric(1, "07-06", 1.0),
    ]
    return Example(
        make_input_tables(
            orders,
            store_weekly_metrics=metrics,
            rating_history=[review(), review(stars=1, ignore_rating=True)],
        ),
        "total_placed failed_rate_pct gmv_local active_users refund_rate_pct late_delivery_rate availability_rate "
        "avg_review_rating",
        [(4, 25, 40, 1, 10, 50, 45, 5)],
    )


@example
def partner_quality_ranking():
    metrics = [
        make_availability_metric(n, "08-03", availability)
        for n, availability in enumerate([0.9004, 0.9, 0.6, None])
    ]
    return Example(
        make_input_tables(
            stores=[store(n, group_name=name) for n, name in enumerate("ABCD")],
            store_weekly_metrics=metrics,
        ),
        "group_name availability_rate country_availability_rate availability_rank",
        [("A", 90, 60, 1), ("B", 90, 60, 1), ("C", 60, 60, 3), ("D", None, 60, None)],
    )


@example
def partner_growth_monthly():
    orders = [
        order(day="2025-12-31", order_gmv=10),
        make_sale(1, "11-01", 20),
        make_sale(1, "12-01", 30),
    ]
    first_months = [("2025-12", 10, None, None), ("2026-01", 10, -100, None)]
    inactive_months = [(f"2026-{month:02d}", 10, None, None) for month in range(2, 11)]
    last_months = [("2026-11", 30, None, None), ("2026-12", 60, 50, 200)]
    return Example(
        make_input_tables(orders),
        "period gmv_to_date gmv_mom_pct gmv_yoy_pct",
        first_months + inactive_months + last_months,
    )


@example
def kpi_rollup_quarterly():
    orders = [
        make_customer_order(1, "07-01", 1, order_gmv_eur=3.0),
        make_customer_order(1, "09-30", 2),
    ]
    rollup_totals = [
        ("2026-Q3", level, None, 2, 1.5, 1, 2)
        for level in ("partner", "country", "all")
    ]
    return Example(
        make_input_tables(orders, [store(1), store(2, city_name=None)]),
        "period rollup_level city_name orders aov_eur active_users active_stores",
        [
            *rollup_totals,
            ("2026-Q3", "city", "Town", 1, 3, 1, 1),
            ("2026-Q3", "city", None, 1, None, 1, 1),
        ],
    )


@example
def top_stores_all_partners():
    orders = [
        *(make_sale(n, "07-01", 5) for n in range(1, 18)),
        make_sale(17, "08-01", 1),
        make_sale(18, "08-01", None),
    ]
    july_rankings = [("2026-07", n, n, None) for n in range(1, 16)]
    expected = [*july_rankings, ("2026-08", 17, 1, 17), ("2026-08", 18, 2, None)]
    return Example(
        make_input_tables(orders),
        "period provider_id store_rank previous_rank",
        expected,
    )


@example
def network_coverage():
    stores = [
        store(1),
        store(1),
        store(2),
        store(3),
        store(4),
        store(5, provider_status="inactive"),
    ]
    metrics = [
        make_availability_metric(2, "09-06 23:00", 0.1),
        make_availability_metric(3, "08-10", 0.0),
        make_availability_metric(4, "09-07", 1.0),
    ]
    return Example(
        make_input_tables(
            [
                make_sale(1, "08-10", 1),
                make_sale(2, "08-09", 1),
                make_sale(5, "08-20", 1),
            ],
            stores,
            store_weekly_metrics=metrics,
        ),
        "listed_stores live_stores selling_stores idle_stores offline_stores",
        [(5, 4, 1, 1, 2)],
    )


@example
def campaign_spend_by_type():
    orders = [
        order(platform_spend_am=3, platform_spend_other=2, provider_spend_other=-2)
    ]
    orders += [order(provider_spend_am=1, platform_spend_marketing=0)]
    expected = [("am", 2, 3, 25), ("other", 1, 2, None)]
    return Example(
        make_input_tables(orders),
        "campaign_type orders platform_spend_eur merchant_share_pct",
        expected,
    )


@example
def failure_reason_losses():
    orders = [
        order(state="failed", order_id=1, order_gmv=10),
        order(state="", order_id=2),
        order(order_id=3),
    ]
    return Example(
        make_input_tables(
            orders,
            order_resolution=resolutions(
                (1, "a"), (1, "a"), (1, "b"), (1, None), (3, "a")
            ),
        ),
        "reason failed_orders lost_gmv_local failure_share_pct",
        [(None, 1, 0, 50), ("a", 1, 5, 25), ("b", 1, 5, 25)],
    )


@example
def implied_fx_daily():
    orders = [order(order_gmv=gmv, order_gmv_eur=1.0) for gmv in (37, 39, 41, 42, 0)]
    return Example(
        make_input_tables(orders),
        "orders local_per_eur median_rate stray_orders",
        [(4, 39.75, 40, 1)],
    )


@example
def delivery_time_percentiles():
    orders = [
        order(n, order_delivery_minutes=minutes)
        for n, minutes in [(1, 10.0), (2, 30.0), (2, 130.0), (2, None)]
    ]
    tables = make_input_tables(orders, [store(1), store(1), store(2)])
    return Example(
        tables, "timed_orders p50_minutes p90_minutes p99_minutes", [(4, 20, 100, 127)]
    )


@example
def store_idle_spells():
    weekly_availability = {
        "06-01": 1.0,
        "06-14 23:00": 0.1,
        "06-15": 1.0,
        "06-22": 1.0,
        "06-29": 0.0,
        "07-06": 1.0,
        "07-20": 1.0,
    }
    metrics = [
        make_availability_metric(1, timestamp, availability)
        for timestamp, availability in weekly_availability.items()
    ]
    return Example(
        make_input_tables(
            [make_sale(1, "06-21", 1), make_sale(1, "06-22", 1, state="failed")],
            store_weekly_metrics=metrics,
        ),
        "first_week idle_weeks",
        [(day("06-01"), 2), (day("06-22"), 1), (day("07-06"), 1), (day("07-20"), 1)],
    )


@example
def store_peer_benchmark():
    orders = [
        make_sale(1, "08-01", 10, is_late_delivery=True),
        make_sale(3, "08-01", None),
        make_sale(4, "08-01", 1),
    ]
    orders += [make_sale(2, "08-01", 20) for _ in range(3)]
    return Example(
        make_input_tables(
            orders,
            [store(1), store(1), store(2), store(3), store(4, city_name="Village")],
        ),
        "provider_id peer_stores peer_aov_local peer_late_delivery_rate",
        [(1, 2, 15, 0), (2, 2, 5, 50), (3, 2, 17.5, 25), (4, 0, None, None)],
    )


@example
def store_order_anomalies():
    variable_baseline = [8, 12] * 4
    constant_baseline = [4] * 8
    weekly_counts = [
        [*variable_baseline, 16],
        [*variable_baseline, 17],
        [*variable_baseline, 4],
        [*constant_baseline, 7],
        [*constant_baseline, 0],
        [0, *constant_baseline[1:], 50],
    ]
    orders = [
        order(provider_id, day("07-06") + timedelta(weeks=week))
        for provider_id, counts in enumerate(weekly_counts)
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = [(1, 17, 10, 2, "spike"), (4, 0, 4, 0, "drop")]
    return Example(
        make_input_tables(orders),
        "provider_id orders baseline_mean baseline_stddev direction",
        expected,
    )


@example
def store_revenue_concentration():
    orders = [
        make_sale(n, "08-01", amount) for n, amount in enumerate([25, 50, 25, 0, -5], 1)
    ]
    expected = [(1, 2, 25, 75), (2, 1, 50, 50), (3, 3, 25, 100)]
    return Example(
        make_input_tables(orders),
        "provider_id store_rank share_pct cumulative_share_pct",
        expected,
    )


@example
def store_name_history():
    names = [
        ("08-01", "A"),
        ("08-02", None),
        ("08-03", "A"),
        ("08-03", "a"),
        ("08-03", "A"),
        ("09-01", "A"),
    ]
    return Example(
        make_input_tables(
            [
                make_customer_order(1, month_day, provider_name=name)
                for month_day, name in names
            ]
        ),
        "version_no provider_name valid_from valid_to orders",
        [
            (1, "A", day("08-01"), day("08-03"), 2),
            (2, "a", *[day("08-03")] * 2, 1),
            (3, "A", day("08-03"), None, 2),
        ],
    )


@example
def store_closure_retention():
    stores = [
        *(store(n, provider_status="deleted") for n in (1, 2, 3, 4)),
        store(4),
        store(5, group_name="B"),
    ]
    pre_closure_orders = [
        make_customer_order(1, "06-30"),
        make_customer_order(2, "06-03"),
        make_customer_order(3, "06-10"),
        make_customer_order(4, "06-02"),
        make_customer_order(None, "08-16", 2),
    ]
    post_closure_orders = [
        make_customer_order(1, "07-01", 5),
        make_customer_order(1, "07-28", 4),
        make_customer_order(2, "07-01", 9),
        make_customer_order(2, "07-29", 4),
    ]
    post_closure_orders += [
        make_customer_order(3, "06-30", 4),
        make_customer_order(3, "08-17", 3),
    ]
    return Example(
        make_input_tables(pre_closure_orders + post_closure_orders, stores),
        "provider_id customers kept_users moved_users lost_users kept_pct",
        [(1, 3, 1, 1, 1, 100 / 3), (2, 0, 0, 0, 0, None)],
    )


@example
def store_trade_areas():
    customers_by_store = {
        1: range(3),
        2: range(30),
        3: range(27, 31),
        4: range(20, 24),
        5: range(2),
    }
    orders = [
        order(provider_id, user_id=user_id)
        for provider_id, user_ids in customers_by_store.items()
        for user_id in user_ids
    ]
    expected = [(1, 1, 3, 1), (2, 1, 3, 2), (3, 3, 1, 0), (4, 1, 3, 1), (5, 5, 1, 0)]
    return Example(
        make_input_tables(orders),
        "provider_id area_id area_stores linked_stores",
        expected,
    )


@example
def store_switch_rank():
    # Store 2 is a dangling node, so its score is redistributed evenly. Store 1 converges to s = 0.075 + 0.425 (1 - s).
    orders = [
        make_customer_order(1, "08-01"),
        make_customer_order(1, "08-02"),
        make_customer_order(1, "08-02", 2),
    ]
    expected = [(1, 0, 1, 0.5 / 1.425), (2, 1, 0, 0.925 / 1.425)]
    return Example(
        make_input_tables(orders),
        "provider_id switches_in switches_out score",
        expected,
    )


@example
def rating_by_delivery_time():
    orders = [
        order(order_id=n, order_delivery_minutes=minutes)
        for n, minutes in enumerate([9.9, 10.0, 19.9, 500.0, -1.0])
    ]
    reviews = [
        review(order_id=1),
        review(order_id=1, stars=2),
        review(order_id=1, stars=1, created=None),
    ]
    reviews += [review(order_id=2, stars=3), review(order_id=0, stars=0)]
    return Example(
        make_input_tables(orders, rating_history=reviews),
        "band_start orders reviewed_orders avg_review_rating low_rating_pct",
        [
            (None, 1, 0, None, None),
            (0, 1, 0, None, None),
            (10, 2, 2, 2.5, 50),
            (90, 1, 0, None, None),
        ],
    )


@example
def rating_reconciliation():
    metrics = [
        metric(n, rating_value=rating, rating_weight=2)
        for n, rating in [(1, 4.5), (2, 4.49), (3, 4.0)]
    ]
    tables = make_input_tables(
        store_weekly_metrics=metrics,
        rating_history=[review(1), review(2), review(4), review(5, None)],
    )
    expected = [(1, "agrees"), (2, "differs"), (3, "metric_only"), (4, "reviews_only")]
    return Example(tables, "provider_id status", expected)


@example
def review_complaint_terms():
    # "cold" appears in half of the low-rated reviews and a quarter of the high-rated ones (lift = 2). "soup" has 1.5.
    low_reviews = [
        review(stars=2, comment=text)
        for text in ("Cold cold soup", "cold soup late", "late soup", "late", "42")
    ]
    high_reviews = [
        review(stars=4, comment=text) for text in ("cold soup", "soup", "fine", "fine")
    ]
    expected = [("late", 1, 3, 0), ("cold", 2, 2, 1)]
    return Example(
        make_input_tables(rating_history=low_reviews + high_reviews),
        "term term_rank low_reviews high_reviews",
        expected,
    )


@example
def latest_reviews_per_store():
    reviews = [review(comment=str(n), created=f"2026-08-0{n}") for n in (1, 2, 3, 4, 4)]
    reviews += [
        review(comment="tied", order_id=7),
        review(comment="\t"),
        review(comment=" "),
    ]
    return Example(
        make_input_tables(
            [order(order_id=7, order_reference_id="R7")], rating_history=reviews
        ),
        "review_no comment order_reference_id",
        [
            (1, "\t", None),
            (2, "tied", "R7"),
            (3, "4", None),
            (4, "3", None),
            (5, "2", None),
        ],
    )


@example
def user_cohort_retention():
    return Example(
        make_input_tables(
            [
                make_customer_order(1, "05-31"),
                make_customer_order(2, "05-01"),
                make_customer_order(1, "07-01"),
                make_customer_order(1, "07-02", 2),
                make_customer_order(3, "07-09"),
            ]
        ),
        "cohort_month months_since cohort_users retention_pct",
        [("2026-05", 0, 2, 100), ("2026-05", 2, 2, 50), ("2026-07", 0, 1, 100)],
    )


@example
def user_lifecycle_monthly():
    return Example(
        make_input_tables(
            [
                make_customer_order(1, "05-01"),
                make_customer_order(2, "05-01"),
                make_customer_order(1, "06-01"),
                make_customer_order(2, "08-31"),
                make_customer_order(3, "09-01"),
            ]
        ),
        "period new_users retained_users returned_users lapsed_users",
        [
            ("2026-05", 2, 0, 0, 0),
            ("2026-06", 0, 1, 0, 1),
            ("2026-07", 0, 0, 0, 1),
            ("2026-08", 0, 0, 1, 0),
        ],
    )


@example
def rolling_active_users():
    daily_counts = [
        (1, 1, 1),
        *[(0, 1, 1)] * 6,
        *[(0, 0, 1)] * 21,
        (0, 0, 0),
        (1, 1, 1),
    ]
    return Example(
        make_input_tables(
            [
                make_customer_order(1, "08-01"),
                make_customer_order(1, "08-01"),
                make_customer_order(2, "08-30"),
            ]
        ),
        "as_of users_1d users_7d users_28d",
        [
            (date(2026, 8, day_of_month), *user_counts)
            for day_of_month, user_counts in enumerate(daily_counts, 1)
        ],
    )


@example
def first_order_flag_audit():
    flags_by_user = {1: [True, False], 2: [None], 3: [True, True], 4: [False, True]}
    orders = [
        make_customer_order(user_id, "08-01", is_first_delivery_order=flag)
        for user_id in flags_by_user
        for flag in flags_by_user[user_id]
    ]
    expected = [(2, 0, "unflagged"), (3, 2, "repeated"), (4, 1, "misplaced")]
    return Example(
        make_input_tables(orders), "user_id flagged_orders finding", expected
    )


@example
def failed_order_recovery():
    orders = [
        make_customer_order(4, "08-01"),
        *(
            make_customer_order(user_id, "08-01", state="failed")
            for user_id in (1, 2, 3, 3, 4)
        ),
    ]
    orders += [
        make_customer_order(1, "08-29", 2),
        make_customer_order(2, "08-30"),
        make_customer_order(3, "08-01"),
    ]
    expected = [
        (1, 28, False),
        (2, None, None),
        (3, 0, True),
        (3, 0, True),
        (4, None, None),
    ]
    return Example(
        make_input_tables(orders), "user_id days_to_next same_store", expected
    )


@example
def campaign_activation_payback():
    first_order_fields = {
        "is_first_delivery_order": True,
        "platform_spend_am": 1,
        "provider_spend_other": 2,
    }
    orders = [
        make_customer_order(
            1, "08-01", demand_incentives_local=5, **first_order_fields
        ),
        make_customer_order(2, "08-01", **first_order_fields),
        make_customer_order(3, "08-01"),
    ]
    orders += [
        make_customer_order(1, "08-01"),
        make_customer_order(1, "08-29", order_gmv_eur=7.0, **first_order_fields),
        make_customer_order(2, "08-30"),
    ]
    return Example(
        make_input_tables(orders),
        "discounted users_activated activation_spend_eur repeat_users repeat_orders repeat_gmv_eur",
        [(False, 1, 3, 0, 0, 0), (True, 1, 3, 1, 1, 7)],
    )


@example
def partner_customer_overlap():
    stores = [
        store(1, group_name="a"),
        store(2, group_name="B"),
        store(3, group_name="C"),
        store(4, country_code="pl"),
    ]
    orders = [
        order(n, user_id=user_id)
        for n, user_id in [(1, 1), (1, 1), (1, 2), (2, 2), (2, 3), (3, 9), (4, 2)]
    ]
    return Example(
        make_input_tables(orders, stores),
        "group_a group_b users_a shared_users jaccard",
        [("B", "a", 2, 1, 1 / 3)],
    )


@example
def stream_financial_weekly():
    orders = [
        make_sale(1, "08-10", 10, user_id=1),
        make_sale(2, "08-16", 4, user_id=1),
        make_sale(2, "08-17", None),
    ]
    return Example(
        make_input_tables(orders, [store(1), store(1), store(2)]),
        "period orders gmv_local aov_local active_users",
        [("2026-08-10", 3, 24, 8, 1), ("2026-08-17", 1, None, None, 0)],
    )


@example
def stream_review_feed():
    reviews = [review(stars=stars, order_id=7) for stars in (0, 1, 1, 2, 3)]
    reviews += [
        review(stars=1, comment=" "),
        review(stars=1, comment="\t"),
        review(stars=1, ignore_rating=True),
    ]
    return Example(
        make_input_tables(
            [order(order_id=7, order_reference_id="R7")], rating_history=reviews
        ),
        "rating_value comment order_reference_id",
        [(1, "\t", None), (1, "fine", "R7"), (2, "fine", "R7")],
    )


@example
def stream_store_rating_windows():
    reviews = [
        review(created="2026-08-09"),
        review(stars=2, comment=" ", created="2026-08-10"),
    ]
    shared_windows = [
        (day(window_start), 2, 3.5, 1) for window_start in ("07-20", "07-27", "08-03")
    ]
    return Example(
        make_input_tables(rating_history=reviews),
        "window_start reviews_count avg_review_rating comments_count",
        [(day("07-13"), 1, 5, 1), *shared_windows, (day("08-10"), 1, 2, 0)],
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since planning a query uses only one core."""
    queries = discover_queries()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str, case: Example) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return to_sorted_tuples(
            queries[name](session, write_tables(root / name, **case.tables)),
            *case.columns.split(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_example, name, EXAMPLES[name]())
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == list(
        map(pytest.approx, sorted(EXAMPLES[name]().rows, key=nulls_first))
    )
