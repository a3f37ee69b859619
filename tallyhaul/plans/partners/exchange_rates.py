"""Derive implied exchange rates from orders to validate their EUR conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero, safe_divide
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.percentiles import exact_percentiles
from tallyhaul.plans.catalogue import delivered, with_country
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

OUTLIER_TOLERANCE = 0.05


def compute_daily_exchange_rates(
    orders: DataFrame, stores: DataFrame, tolerance: float = OUTLIER_TOLERANCE
) -> DataFrame:
    """Compute the volume-weighted rate, exact median order rate and outlier order count per country and day."""
    group_keys = ["country_code", "order_created_date"]
    positive_gmv_orders = delivered(orders, "order_created_date").filter(
        (F.col("order_gmv") > 0) & (F.col("order_gmv_eur") > 0)
    )
    rates = stash(
        with_country(positive_gmv_orders, stores)
        .groupBy(*group_keys, safe_divide("order_gmv", "order_gmv_eur").alias("rate"))
        .agg(
            *named(
                orders=F.count("*"),
                local=F.sum("order_gmv"),
                euros=F.sum("order_gmv_eur"),
            )
        )
    )
    medians = stash(
        exact_percentiles(rates, group_keys, "rate", "orders", median_rate=0.5).drop(
            "orders"
        )
    )
    is_outlier = F.abs(F.col("rate") - F.col("median_rate")) > tolerance * F.col(
        "median_rate"
    )
    agg_exprs = named(
        orders=F.sum("orders"),
        local_per_eur=safe_divide(F.sum("local"), F.sum("euros")),
        median_rate=F.max("median_rate"),
        stray_orders=or_zero(F.sum(F.when(is_outlier, F.col("orders")))),
    )
    return (
        skew_safe_join(rates, medians, group_keys).groupBy(*group_keys).agg(*agg_exprs)
    )


def implied_fx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily implied exchange rate and the count of orders over 5% off the median rate."""
    sources = Sources.at(spark, data_dir)
    return compute_daily_exchange_rates(sources.orders, sources.stores)
