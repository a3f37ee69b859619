"""Rankings of partners within a country, and of stores within a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import COPIES, as_double, or_zero, percent
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.functions.quality import AVAILABILITY
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.windows import with_row_number, running_totals
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    get_partner_stores,
    aggregate_by_partner,
)
from tallyhaul.plans.report.store_lists import TOP_STORE_COUNT
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources


def rank_partners_by_availability(metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each partner's monthly availability, its rank within the country, and the country-wide rate.

    Ranking uses the rounded rate that partners see, and ties share a rank.
    """
    market_keys = ["country_code", "month"]
    dated_metrics = metrics.filter(present("metric_timestamp_local")).withColumn(
        "month", month_of("metric_timestamp_local")
    )
    partner_totals = aggregate_by_partner(
        dated_metrics, stores, ["month"], **AVAILABILITY.sums()
    )
    # Wrap the rate in a struct to make it a null-safe join key.
    partner_rates = stash(
        partner_totals.withColumn(
            "level", F.struct(AVAILABILITY.rounded().alias("rate"))
        )
    )

    # Rank the distinct rounded rates: unlike the number of partners, their number per window partition is bounded.
    rate_totals = partner_rates.groupBy(*market_keys, "level").agg(
        *named(
            partners=F.count("*"),
            points=F.sum(AVAILABILITY.points),
            weight=F.sum(AVAILABILITY.weight),
        )
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(F.desc("level.rate"))
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = named(
        ahead=or_zero(F.sum("partners").over(preceding_window)),
        points=F.sum("points").over(market_window),
        weight=F.sum("weight").over(market_window),
    )
    return skew_safe_join(
        partner_rates,
        rate_totals.select(*market_keys, "level", *window_exprs),
        [*market_keys, "level"],
    ).select(
        *PARTNER_KEYS,
        month_label("month").alias("period"),
        F.col("level.rate").alias("availability_rate"),
        AVAILABILITY.rounded("points", "weight").alias("country_availability_rate"),
        F.when(present("level.rate"), F.col("ahead") + 1).alias("availability_rank"),
    )


def rank_monthly_top_stores(
    orders: DataFrame, stores: DataFrame, top_n: int = TOP_STORE_COUNT
) -> DataFrame:
    """Return each partner's top stores by monthly sales, with their previous month's rank even if outside the top N."""
    dated_orders = delivered(orders, "order_created_date").withColumn(
        "month", month_of("order_created_date")
    )
    ranked = with_row_number(
        _aggregate_store_sales(dated_orders, stores, "month"),
        [*PARTNER_KEYS, "month"],
        _sales_rank_order(),
        "store_rank",
    )
    previous_row = F.lag(F.struct("month", "store_rank")).over(
        Window.partitionBy(*PARTNER_KEYS, "provider_id").orderBy("month")
    )
    previous_rank = F.when(
        F.col("earlier.month") == F.add_months("month", -1), F.col("earlier.store_rank")
    )
    return (
        ranked.withColumn("earlier", previous_row)
        .filter(F.col("store_rank") <= top_n)
        .select(
            *PARTNER_KEYS,
            month_label("month").alias("period"),
            "provider_id",
            "store_rank",
            "orders",
            as_double("price").alias("merchant_price_local"),
            previous_rank.alias("previous_rank"),
        )
    )


def compute_revenue_concentration(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's share of its partner's sales and the cumulative share in rank order."""
    store_sales = _aggregate_store_sales(delivered(orders), stores).filter(
        F.col("price") > 0
    )
    ranked = running_totals(
        store_sales,
        PARTNER_KEYS,
        _sales_rank_order(),
        stores=F.lit(1),
        sales=F.col("price"),
    )
    return ranked.select(
        *PARTNER_KEYS,
        "provider_id",
        as_double("price").alias("merchant_price_local"),
        F.col("stores_so_far").alias("store_rank"),
        percent("price", "sales_total").alias("share_pct"),
        percent("sales_so_far", "sales_total").alias("cumulative_share_pct"),
    )


def partner_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by availability within each country and month."""
    sources = Sources.at(spark, data_dir)
    return rank_partners_by_availability(sources.metrics, sources.stores)


def top_stores_all_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 stores by sales per partner and month, with their previous month's rank."""
    sources = Sources.at(spark, data_dir)
    return rank_monthly_top_stores(sources.orders, sources.stores)


def store_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each partner's sales are in its largest stores."""
    sources = Sources.at(spark, data_dir)
    return compute_revenue_concentration(sources.orders, sources.stores)


def _aggregate_store_sales(
    orders: DataFrame, stores: DataFrame, *group_keys: str
) -> DataFrame:
    agg_exprs = named(
        orders=F.count("*"), price=F.sum("provider_price_before_discount")
    )
    store_sales = (
        orders.groupBy("provider_id", *group_keys)
        .agg(*agg_exprs)
        .join(get_partner_stores(stores), "provider_id")
    )
    return stash(
        store_sales.withColumns(
            {name: F.col(name) * F.col(COPIES) for name in ("orders", "price")}
        )
    )


def _sales_rank_order() -> list[Column]:
    return [F.desc("price"), F.asc("provider_id")]
