"""Tests for null handling, duplicates, date windows and sort order in report sections, using small datasets."""

from __future__ import annotations

from datetime import date

from pytest import approx

from tallyhaul.plans.report import layout, sections, store_lists
from tallyhaul.plans.report.scope import ReportScope
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources
from tests.support import to_sorted_tuples, metric, order, review, store, values


def test_financial_ratios_use_totals_and_handle_zero_denominators(spark, tables):
    july_orders = [
        order(
            day="2026-07-01",
            user_id=1,
            order_gmv=100,
            order_gmv_eur=2.0,
            total_refunded_amount=50,
        ),
        order(
            day="2026-07-31",
            user_id=1,
            order_gmv=900,
            order_gmv_eur=18.0,
            is_first_delivery_order=True,
        ),
        order(day="2026-07-15", user_id=None, is_first_delivery_order=True),
        order(day="2026-07-15", user_id=2, order_gmv=7, state="Delivered"),
    ]
    august_orders = [order(order_gmv=0, order_gmv_eur=0.0, total_refunded_amount=5)]
    df = sections.financial_monthly(
        spark, tables(orders_fact=august_orders + july_orders, stores_dim=[store()])
    )
    assert values(df) == [
        ("2026-07", 3, None, None, 1000.0, approx(1000 / 3), 1, 1, 5.0, 50.0),
        ("2026-08", 1, None, None, 0.0, 0.0, 0, 0, None, None),
    ]


def test_order_is_counted_once_per_matching_store_row(any_size, tables):
    stores = [
        store(),
        store(name="Twin"),
        store(group_name="partner_a"),
        store(country_code="UA"),
    ]
    data_dir = tables(orders_fact=[order(user_id=1, order_gmv=10)], stores_dim=stores)
    assert values(
        sections.financial_weekly(any_size, data_dir),
        "orders",
        "gmv_local",
        "active_users",
    ) == [(2, 20.0, 1)]


def test_settings_filter_by_partner_and_date_window(spark, tables):
    data_dir = tables(
        orders_fact=[
            order(1, "2024-02-29"),
            order(2, "2024-02-29"),
            order(2, "2024-03-01"),
        ],
        stores_dim=[store(1), store(2, country_code="pl", group_name="O'Neil & Co")],
    )
    settings = ReportSettings(
        "pl", "O'Neil & Co", data_start=date(2024, 1, 1), as_of=date(2024, 3, 9)
    )
    assert values(
        sections.financial_monthly(spark, data_dir, settings), "period", "orders"
    ) == [("2024-02", 1)]


def test_null_flags_count_as_false_and_null_durations_are_ignored(spark, tables):
    orders = [
        order(is_bad_order=True, order_delivery_minutes=50.0),
        order(is_bad_order=False, order_delivery_minutes=-10.0),
        order(),
    ]
    df = sections.operational_weekly(
        spark, tables(orders_fact=orders, stores_dim=[store()])
    )
    columns = (
        "bad_order_rate",
        "honey_order_rate",
        "avg_delivery_minutes",
        "avg_courier_delivery_min",
    )
    assert values(df, *columns) == [(approx(100 / 3), 0.0, 20.0, None)]


def test_order_with_null_state_counts_only_as_placed(spark, tables):
    orders = [order(state=state) for state in ("delivered", "rejected", "", None)]
    df = sections.failed_orders_monthly(
        spark, tables(orders_fact=orders, stores_dim=[store()])
    )
    assert values(df) == [("2026-08", 4, 1, 2, 50.0)]


def test_weekly_window_covers_complete_monday_to_sunday_weeks(spark, tables):
    days = [
        "2026-08-09",
        "2026-08-10",
        "2026-08-16",
        "2026-08-17",
        "2026-09-06",
        "2026-09-07",
        None,
    ]
    df = sections.failed_orders_weekly(
        spark, tables(orders_fact=[order(day=d) for d in days], stores_dim=[store()])
    )
    assert values(df, "period", "total_placed") == [
        ("2026-08-10", 2),
        ("2026-08-17", 1),
        ("2026-08-31", 1),
    ]


def test_failure_reasons_count_resolution_rows_and_sort_by_count_descending(
    spark, tables
):
    states = {1: "failed", 2: "failed", 3: "delivered", 4: None}
    resolutions = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, None),
        (3, "c"),
        (4, "c"),
        (99, "c"),
    ]
    data_dir = tables(
        orders_fact=[
            order(order_id=order_id, state=state) for order_id, state in states.items()
        ],
        order_resolution=[
            {"order_id": order_id, "reason": reason} for order_id, reason in resolutions
        ],
        stores_dim=[store()],
    )
    assert values(
        sections.failed_reasons_monthly(spark, data_dir), "reason", "cnt"
    ) == [("b", 2), (None, 1), ("a", 1)]


def test_null_spend_defaults_to_zero_and_null_discount_stays_null(spark, tables):
    orders = [
        order(day="2026-07-01"),
        order(
            platform_spend_am=3,
            platform_spend_other=-1,
            provider_spend_liquidity=4,
            demand_incentives_local=5,
        ),
        order(demand_incentives_local=0),
    ]
    df = sections.campaigns_monthly(
        spark, tables(orders_fact=orders, stores_dim=[store()])
    )
    assert values(df) == [("2026-07", None, 0.0, 0.0, 0), ("2026-08", 5.0, 2.0, 4.0, 1)]


def test_quality_includes_weights_of_null_values_and_rounds_half_up(spark, tables):
    metrics = [
        metric(
            active_value=1.0,
            active_weight=2,
            acceptance_value=0.0625,
            acceptance_weight=1,
        ),
        metric(
            active_value=None, active_weight=2, rating_value=4.0625, rating_weight=1
        ),
        metric(stamp="2026-08-17", active_value=1.0, active_weight=0),
    ]
    df = sections.quality_weekly(
        spark, tables(store_weekly_metrics=metrics, stores_dim=[store()])
    )
    assert values(df) == [
        ("2026-08-10", 6.3, 50.0, 4.063),
        ("2026-08-17", None, None, None),
    ]


def test_metric_window_ends_at_midnight_and_period_is_timestamp_date(spark, tables):
    timestamps = [
        "2026-08-09 23:59",
        "2026-08-12 10:00",
        "2026-09-05 10:00",
        "2026-09-06 10:00",
    ]
    data_dir = tables(
        store_weekly_metrics=[metric(stamp=ts) for ts in timestamps],
        stores_dim=[store()],
    )
    assert values(sections.quality_weekly(spark, data_dir), "period") == [
        ("2026-08-12",),
        ("2026-09-05",),
    ]


def test_current_quality_has_no_end_date_and_always_returns_one_row(spark, tables):
    old_metric = metric(stamp="2026-09-05 23:59", rating_value=1.0, rating_weight=1)
    future_metric = metric(stamp="2030-01-01", rating_value=4.0, rating_weight=1)
    for metrics, expected_rating in (
        ([old_metric], None),
        ([old_metric, future_metric], 4.0),
    ):
        data_dir = tables(store_weekly_metrics=metrics, stores_dim=[store()])
        assert values(sections.quality_current(spark, data_dir)) == [
            (None, None, expected_rating)
        ]


def test_top_stores_cover_last_month_and_break_ties_by_name(spark, tables):
    def sale(name, price, day="2026-08-31", provider_id=1):
        return order(
            provider_id, day, provider_name=name, provider_price_before_discount=price
        )

    orders = [
        sale("unpriced", None),
        sale("b", 5),
        sale("a", 2, "2026-08-01"),
        sale("a", 3, provider_id=2),
    ]
    orders += [
        sale(None, 5),
        sale("early", 9, "2026-07-31"),
        sale("late", 9, "2026-09-01"),
    ]
    df = sections.top_stores(
        spark, tables(orders_fact=orders, stores_dim=[store(1), store(2)])
    )
    assert values(df, "provider_name", "orders") == [
        (None, 1),
        ("a", 2),
        ("b", 1),
        ("unpriced", 1),
    ]


def test_inactive_store_is_included_in_partner_totals_but_not_store_lists(
    spark, tables
):
    stores = [
        store(1, "b"),
        store(2, provider_status="inactive"),
        store(3, None),
        store(1, "b"),
    ]
    data_dir = tables(orders_fact=[order(2), order(3)], stores_dim=stores)
    assert values(sections.financial_weekly(spark, data_dir), "orders") == [(2,)]
    assert values(sections.store_weekly(spark, data_dir), "provider_id") == [(3,)]
    assert values(sections.network_stores(spark, data_dir), "provider_id") == [
        (3,),
        (1,),
        (1,),
    ]


def test_comment_trim_strips_only_spaces_and_only_true_ignore_flag_excludes_review(
    spark, tables
):
    reviews = [review(comment=comment) for comment in (None, "", "  ", "\t")]
    reviews += [
        review(stars=None, ignore_rating=False),
        review(stars=1, ignore_rating=True),
    ]
    df = sections.store_ratings_weekly(
        spark, tables(rating_history=reviews, stores_dim=[store()])
    )
    assert values(df) == [("2026-08-10", 1, 5.0, 5, 2)]


def test_reviews_are_sorted_newest_first_and_kept_without_matching_order(spark, tables):
    reviews = [
        review(created=None, created_date="2026-08-12", order_id=None),
        review(created="2026-08-12 10:00:00", order_id=99),
        review(created="2026-08-12 10:00:00.120", order_id=7),
    ]
    out_of_scope_order = order(
        5, "2020-01-01", "failed", order_id=7, order_reference_id="R7"
    )
    data_dir = tables(
        rating_history=reviews, orders_fact=[out_of_scope_order], stores_dim=[store()]
    )
    assert values(
        sections.customer_reviews(spark, data_dir), "created_at", "order_reference_id"
    ) == [
        ("2026-08-12 10:00:00.12", "R7"),
        ("2026-08-12 10:00:00", None),
        (None, None),
    ]


def test_review_limit_applies_after_store_join(any_size, tables):
    reviews = [review(stars=stars) for stars in (5, 4, 3)] + [
        review(stars=1, created="2026-08-11 12:00")
    ] * 9
    sources = Sources.from_folder(
        any_size,
        tables(rating_history=reviews, stores_dim=[store(1, "b"), store(1, "a")]),
    )
    expected = [("a", 3), ("a", 4), ("a", 5), ("b", 3)]

    single_df = store_lists.newest_reviews(
        ReportScope(sources, {1: STANDARD_REPORT}), count=4
    )
    assert (
        values(
            layout.CUSTOMER_REVIEWS.present(single_df), "provider_name", "rating_value"
        )
        == expected
    )
    batch_df = store_lists.newest_reviews(
        ReportScope(sources, {1: STANDARD_REPORT, 2: STANDARD_REPORT}), count=4
    )
    assert to_sorted_tuples(batch_df, "provider_name", "rating_value") == sorted(
        expected * 2
    )


def test_customer_reviews_are_limited_to_latest_2000(spark, tables):
    reviews = [
        review(created=f"2026-08-12 10:00:00.{number:06d}", order_id=number)
        for number in range(1, 2101)
    ]
    rows = values(
        sections.customer_reviews(
            spark, tables(rating_history=reviews, stores_dim=[store()])
        ),
        "created_at",
    )
    assert (len(rows), rows[0], rows[-1]) == (
        2000,
        ("2026-08-12 10:00:00.0021",),
        ("2026-08-12 10:00:00.000101",),
    )


def test_store_panel_rows_require_orders_or_quality_metrics(any_size, tables):
    availability = {"active_value": 0.5, "active_weight": 1}
    data_dir = tables(
        orders_fact=[
            order(1, provider_name="old"),
            order(1, provider_name="new"),
            order(2, provider_name="two"),
        ],
        store_weekly_metrics=[
            metric(1, **availability),
            metric(3, **availability),
            metric(2, "2026-08-12", **availability),
        ],
        rating_history=[review(3, stars=4), review(4)],
        stores_dim=[store(provider_id, "listed") for provider_id in (1, 2, 3, 4)],
    )
    columns = (
        "period",
        "provider_id",
        "provider_name",
        "orders",
        "merchant_price_local",
        "availability_rate",
    )
    assert values(
        sections.store_panel(any_size, data_dir),
        *columns,
        "avg_review_rating",
        "reviews_count",
    ) == [
        ("2026-08-10", 1, "new", 1, None, 50.0, None, 0),
        ("2026-08-10", 1, "old", 1, None, 50.0, None, 0),
        ("2026-08-10", 2, "two", 1, None, None, None, 0),
        ("2026-08-10", 3, "listed", 0, 0.0, 50.0, 4.0, 1),
        ("2026-08-12", 2, "listed", 0, 0.0, 50.0, None, 0),
    ]


def test_weeks_without_orders_appear_under_each_store_dimension_name(spark, tables):
    listings = [(None, "Z"), ("", "Z"), ("A", "Z"), ("N", "X"), ("N", "Y"), ("N", None)]
    data_dir = tables(
        store_weekly_metrics=[metric()],
        stores_dim=[store(1, name, city_name=c) for name, c in listings],
    )
    df = sections.store_panel(spark, data_dir)
    assert values(df, "provider_name", "city_name") == [
        ("N", "Y"),
        ("N", "Y"),
        ("A", "Y"),
        ("N", "Y"),
    ]
