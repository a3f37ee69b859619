"""Store-level report sections. All except the sales ranking cover only live stores (active and ready for work)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import has_comment, is_counted_review
from tallyhaul.functions.measures import (
    as_double,
    weighted_count,
    or_zero,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import day_label
from tallyhaul.functions.quality import quality_sums, rounded_quality_metrics
from tallyhaul.operators.joins import fetch
from tallyhaul.operators.windows import top_n_per_group, with_group_totals
from tallyhaul.plans.catalogue import delivered
from tallyhaul.plans.report.kpis import DATE_COLUMN, METRIC_WEEKLY
from tallyhaul.plans.report.layout import CUSTOMER_REVIEWS, TOP_STORES
from tallyhaul.plans.report.scope import (
    PARTNER_NO,
    PREVIOUS_MONTH,
    REQUEST_ID,
    WEEKLY,
    ReportScope,
)
from tallyhaul.sources.scratch import stash

TOP_STORE_COUNT = 15
LATEST_REVIEW_COUNT = 2000

_STORE_KEYS = [REQUEST_ID, "provider_id"]
_STORE_WEEK_KEYS = [*_STORE_KEYS, "period_start"]
_PARTNER_PERIOD_KEYS = [PARTNER_NO, "period_start"]
_NAME_COLUMNS = ("provider_name", "city_name")
_SALES_COLUMNS = ("orders", "exact_price")


def compute_recent_sales(scope: ReportScope) -> DataFrame:
    """Pre-aggregate sales to pass as ``sold`` to :func:`best_sellers` and :func:`panel`, so they share one scan."""
    return scope.condensed(
        _select_delivered_sales(scope),
        DATE_COLUMN,
        PREVIOUS_MONTH,
        WEEKLY,
        amounts=_SALES_COLUMNS,
    )


def best_sellers(
    scope: ReportScope, sold: DataFrame | None = None, count: int = TOP_STORE_COUNT
) -> DataFrame:
    """Return the top stores by sales in the last complete month, grouped by the name and city on their orders."""
    orders = scope.periods(
        sold or _select_delivered_sales(scope),
        DATE_COLUMN,
        PREVIOUS_MONTH,
        amounts=_SALES_COLUMNS,
    )
    return scope.first(
        scope.to_reports(_aggregate_sales(orders), PREVIOUS_MONTH),
        TOP_STORES.sort_order(),
        count,
    )


def network(scope: ReportScope) -> DataFrame:
    """Return the catalogue rows of the partner's live stores, including duplicates."""
    return scope.to_reports(scope.catalogue(live=True)).select(
        *_STORE_KEYS, *_NAME_COLUMNS
    )


def store_sales(scope: ReportScope, sold: DataFrame | None = None) -> DataFrame:
    """Compute orders, sales and average order value per store and week. A mid-week rename produces two rows."""
    orders = scope.periods(
        sold or _select_delivered_sales(scope),
        DATE_COLUMN,
        WEEKLY,
        live=True,
        amounts=_SALES_COLUMNS,
    )
    return _with_period_label(
        scope.to_reports(_aggregate_sales(orders, "provider_id"), WEEKLY)
    )


def store_quality(scope: ReportScope) -> DataFrame:
    """Compute weighted availability, acceptance and rating per store and metric date, repeated for each store name."""
    names = network(scope).select(*_STORE_KEYS, "provider_name").distinct()
    return _with_period_label(_compute_store_quality(scope).join(names, _STORE_KEYS))


def store_ratings(scope: ReportScope) -> DataFrame:
    """Compute the average rating, review count and comment count per store and week."""
    reviews = scope.periods(
        scope.sources.reviews.filter(is_counted_review()),
        "created_date",
        WEEKLY,
        live=True,
    )
    aggregations = named(
        avg_review_rating=F.avg("rating_value"),
        reviews_count=weighted_count(),
        comments_count=weighted_count(has_comment()),
    )
    return _with_period_label(
        scope.to_reports(
            reviews.groupBy(*_PARTNER_PERIOD_KEYS, "provider_id").agg(*aggregations),
            WEEKLY,
        )
    )


def panel(scope: ReportScope, sold: DataFrame | None = None) -> DataFrame:
    """Join sales, quality and ratings by store and week.

    A store can be online for a week without sales. That week gets a zero-order row, with the store name taken from
    the catalogue, so its availability is still reported. Weeks with only reviews produce no row.
    """
    store_weeks = (
        store_sales(scope, sold)
        .join(_compute_store_quality(scope), _STORE_WEEK_KEYS, "full")
        .join(store_ratings(scope).drop("period"), _STORE_WEEK_KEYS, "left")
        .withColumn("without_orders", F.col("orders").isNull())
        .join(
            _get_catalogue_names(scope).withColumn("without_orders", F.lit(True)),
            [*_STORE_KEYS, "without_orders"],
            "left",
        )
    )
    catalogue_name = F.coalesce(
        F.nullif("listed_name", F.lit("")), "fallback.provider_name"
    )
    return _with_period_label(store_weeks).withColumns(
        {
            "provider_name": F.coalesce("provider_name", catalogue_name),
            "city_name": F.coalesce("city_name", "fallback.city_name"),
            "orders": or_zero("orders"),
            "merchant_price_local": F.when(F.col("without_orders"), 0.0).otherwise(
                F.col("merchant_price_local")
            ),
            "reviews_count": or_zero("reviews_count"),
            "comments_count": or_zero("comments_count"),
        }
    )


def newest_reviews(scope: ReportScope, count: int = LATEST_REVIEW_COUNT) -> DataFrame:
    """Return the latest reviews with comments from the last four weeks, adding store name and order reference."""
    commented = scope.sources.reviews.filter(is_counted_review() & has_comment())
    reviews = _with_period_label(
        scope.periods(commented, "created_date", WEEKLY, live=True)
    )
    reviews = reviews.select(
        *_PARTNER_PERIOD_KEYS,
        *(name for name in CUSTOMER_REVIEWS.order if name not in _NAME_COLUMNS),
    )
    newest_first = CUSTOMER_REVIEWS.sort_order(without=_NAME_COLUMNS)
    # The join repeats each review once per catalogue row. Limit both sides first, since only the top reviews and
    # each store's top catalogue rows can appear in the result.
    if len(scope.reports) == 1:
        candidates = scope.first(scope.to_reports(reviews), newest_first, count)
    else:
        weekly_top = stash(
            top_n_per_group(
                stash(reviews),
                _PARTNER_PERIOD_KEYS,
                newest_first,
                count,
                "place_in_week",
            )
        )
        candidates = stash(
            scope.first(scope.to_reports(weekly_top, WEEKLY), newest_first, count)
        )
    catalogue_rows = top_n_per_group(
        network(scope), _STORE_KEYS, _NAME_COLUMNS, count, "listing_no"
    )
    latest = stash(
        scope.first(
            candidates.join(catalogue_rows, _STORE_KEYS),
            CUSTOMER_REVIEWS.sort_order(),
            count,
        )
    )
    order_refs = scope.sources.orders.select("order_id", "order_reference_id")
    return fetch(latest, order_refs, "order_id").withColumn(
        "created_at", F.col("created").cast("string")
    )


def _select_delivered_sales(scope: ReportScope) -> DataFrame:
    amounts = named(
        orders=F.lit(1), exact_price=F.col("provider_price_before_discount")
    )
    return delivered(scope.sources.orders).select(
        "provider_id", *_NAME_COLUMNS, DATE_COLUMN, *amounts
    )


def _aggregate_sales(orders: DataFrame, *keys: str) -> DataFrame:
    totals = [sum_copies(name).alias(name) for name in _SALES_COLUMNS]
    derived_cols = {
        "merchant_price_local": as_double("exact_price"),
        "aov_local": safe_divide("exact_price", "orders"),
    }
    return (
        orders.groupBy(*_PARTNER_PERIOD_KEYS, *keys, *_NAME_COLUMNS)
        .agg(*totals)
        .withColumns(derived_cols)
    )


def _compute_store_quality(scope: ReportScope) -> DataFrame:
    metrics = scope.stamped(
        scope.sources.metrics, "metric_timestamp_local", METRIC_WEEKLY, live=True
    )
    # Within a store, catalogue duplicates scale each ratio's numerator and denominator equally, so they cancel out.
    sums = metrics.groupBy(*_STORE_WEEK_KEYS).agg(*quality_sums())
    return sums.select(*_STORE_WEEK_KEYS, *named(**rounded_quality_metrics()))


def _get_catalogue_names(scope: ReportScope) -> DataFrame:
    """Return each live store's distinct names, with its maximum (name, city) pair as ``fallback``."""
    names = (
        network(scope)
        .groupBy(*_STORE_KEYS, "provider_name")
        .agg(F.max("city_name").alias("city_name"))
    )
    names = with_group_totals(
        names, _STORE_KEYS, fallback=F.max(F.struct(*_NAME_COLUMNS))
    )
    return names.select(
        *_STORE_KEYS, F.col("provider_name").alias("listed_name"), "fallback"
    )


def _with_period_label(df: DataFrame) -> DataFrame:
    return df.withColumn("period", day_label("period_start"))
