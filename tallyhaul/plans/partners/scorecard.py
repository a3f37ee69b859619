"""Headline KPIs for all partners: a monthly scorecard and a rollup for the quarterly business review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import (
    is_counted_review,
    is_delivered,
    is_failed,
    present,
)
from tallyhaul.functions.measures import (
    as_double,
    or_zero,
    percent,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import (
    month_label,
    month_of,
    quarter_label,
    quarter_start,
)
from tallyhaul.functions.quality import AVAILABILITY
from tallyhaul.operators.joins import join_null_safe, union_by_name
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    get_partner_stores,
    aggregate_by_partner,
    with_partner,
)
from tallyhaul.sources.tables import Sources

_CITY_KEYS = (*PARTNER_KEYS, "city_name")
# Indexed by the number of leading _CITY_KEYS columns that each level groups by.
ROLLUP_LEVELS = ("all", "country", "partner", "city")


def build_monthly_scorecard(sources: Sources) -> DataFrame:
    """Compute order, failure, GMV, customer, refund, lateness, availability and rating KPIs per partner and month."""
    keys = [*PARTNER_KEYS, "month"]

    def select_with_month(df: DataFrame, date_col: str, *columns: str) -> DataFrame:
        return df.filter(present(date_col)).select(
            "provider_id", month_of(date_col).alias("month"), *columns
        )

    order_columns = (
        "order_state",
        "order_gmv",
        "total_refunded_amount",
        "is_late_delivery",
    )
    events = union_by_name(
        select_with_month(
            sources.orders, "order_created_date", *order_columns
        ).withColumn("is_order", F.lit(True)),
        select_with_month(
            sources.metrics, "metric_timestamp_local", "active_value", "active_weight"
        ),
        select_with_month(
            sources.reviews.filter(is_counted_review()), "created_date", "rating_value"
        ),
    )
    totals = aggregate_by_partner(
        events,
        sources.stores,
        ["month"],
        total_placed=F.count("is_order"),
        failed=F.count_if(is_failed()),
        sold=F.count_if(is_delivered()),
        late=F.count_if(is_delivered() & F.col("is_late_delivery")),
        gmv=F.sum(F.when(is_delivered(), F.col("order_gmv"))),
        refunded=F.sum(F.when(is_delivered(), F.col("total_refunded_amount"))),
        stars=F.sum("rating_value"),
        starred=F.count("rating_value"),
        **AVAILABILITY.sums(),
    )
    # Count distinct customers separately so that the shuffle by customer carries only IDs.
    customer_orders = with_partner(
        select_with_month(delivered(sources.orders), "order_created_date", "user_id"),
        sources.stores,
    )
    customer_counts = customer_orders.groupBy(keys).agg(
        F.count_distinct("user_id").alias("users")
    )
    output_columns = named(
        period=month_label("month"),
        total_placed=F.col("total_placed"),
        failed_rate_pct=percent("failed", "total_placed"),
        gmv_local=as_double("gmv"),
        active_users=or_zero("users"),
        refund_rate_pct=percent("refunded", "gmv"),
        late_delivery_rate=percent("late", "sold"),
        availability_rate=AVAILABILITY.exact(),
        avg_review_rating=safe_divide("stars", "starred"),
    )
    return (
        totals.filter(F.col("total_placed") > 0)
        .join(customer_counts, keys, "left")
        .select(*PARTNER_KEYS, *output_columns)
    )


def build_quarterly_rollup(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up quarterly delivered orders, EUR GMV and exact distinct customer and store counts at four levels.

    Stores and customers are deduplicated and rolled up separately. A single rollup of raw orders with both
    distinct counts would shuffle every order twelve times.
    """
    delivered_orders = delivered(orders, "order_created_date").select(
        "provider_id",
        "user_id",
        "order_gmv_eur",
        quarter_start("order_created_date").alias("quarter"),
    )

    def aggregate_all_levels(df: DataFrame, **agg_exprs: Column) -> DataFrame:
        grouping_sets = [
            ["quarter", *_CITY_KEYS[:depth]] for depth in range(len(ROLLUP_LEVELS))
        ]
        depth = sum(1 - F.grouping(name) for name in _CITY_KEYS)
        level = F.get(F.lit(list(ROLLUP_LEVELS)), depth)
        return df.groupingSets(grouping_sets, "quarter", *_CITY_KEYS).agg(
            *named(rollup_level=level, **agg_exprs)
        )

    store_quarters = delivered_orders.groupBy("provider_id", "quarter").agg(
        *named(orders=F.count("*"), gmv=F.sum("order_gmv_eur"))
    )
    sales = aggregate_all_levels(
        store_quarters.join(get_partner_stores(stores, "city_name"), "provider_id"),
        orders=sum_copies("orders"),
        gmv_eur=sum_copies("gmv"),
        active_stores=F.count_distinct("provider_id"),
    )
    customer_orders = with_partner(
        delivered_orders.filter(present("user_id")), stores, "city_name"
    ).select("quarter", *_CITY_KEYS, "user_id")
    customer_counts = aggregate_all_levels(
        customer_orders.distinct(), users=F.count_distinct("user_id")
    )
    return join_null_safe(
        sales, customer_counts, ["quarter", "rollup_level", *_CITY_KEYS], "left"
    ).select(
        quarter_label("quarter").alias("period"),
        "rollup_level",
        *_CITY_KEYS,
        "orders",
        "gmv_eur",
        safe_divide("gmv_eur", "orders").alias("aov_eur"),
        or_zero("users").alias("active_users"),
        "active_stores",
    )


def partner_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, availability and review KPIs per partner and month in a single table."""
    return build_monthly_scorecard(Sources.at(spark, data_dir))


def kpi_rollup_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly totals by partner city, partner, country and overall, with exact distinct counts per level."""
    sources = Sources.at(spark, data_dir)
    return build_quarterly_rollup(sources.orders, sources.stores)
