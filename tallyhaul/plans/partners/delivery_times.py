"""Median and tail delivery times to complement the mean. Like the mean, they include negative values and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import weighted_count
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.percentiles import exact_percentiles
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, with_partner
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

MINUTES_COLUMN = "order_delivery_minutes"
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
# The relative rank error of an approximate percentile is at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def compute_partner_percentiles(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of delivery minutes per partner and month."""
    group_keys = [*PARTNER_KEYS, "month"]
    histogram = (
        with_partner(_select_delivery_times(orders), stores)
        .groupBy(*group_keys, MINUTES_COLUMN)
        .agg(weighted_count().alias("timed_orders"))
    )
    percentiles = exact_percentiles(
        stash(histogram), group_keys, MINUTES_COLUMN, "timed_orders", **PERCENTILES
    )
    return percentiles.select(
        *PARTNER_KEYS,
        month_label("month").alias("period"),
        "timed_orders",
        *PERCENTILES,
    )


def estimate_store_percentiles(
    orders: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate percentiles per store and month using bounded-size, mergeable sketches. Each is an observed value."""
    approx_percentiles = F.percentile_approx(
        MINUTES_COLUMN, list(PERCENTILES.values()), accuracy
    )
    monthly_percentiles = (
        _select_delivery_times(orders)
        .groupBy("provider_id", "month")
        .agg(*named(timed_orders=F.count("*"), times=approx_percentiles))
    )
    percentile_columns = [
        F.col("times")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return monthly_percentiles.select(
        "provider_id",
        month_label("month").alias("period"),
        "timed_orders",
        *percentile_columns,
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 delivery times for every partner and month."""
    sources = Sources.at(spark, data_dir)
    return compute_partner_percentiles(sources.orders, sources.stores)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times for every store and month."""
    return estimate_store_percentiles(Sources.at(spark, data_dir).orders)


def _select_delivery_times(orders: DataFrame) -> DataFrame:
    timed_orders = delivered(
        orders, "provider_id", "order_created_date", MINUTES_COLUMN
    )
    return timed_orders.select(
        "provider_id", month_of("order_created_date").alias("month"), MINUTES_COLUMN
    )
