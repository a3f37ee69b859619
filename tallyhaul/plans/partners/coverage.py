"""Network coverage: how many of each partner's listed stores are actively selling."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_live_store, present
from tallyhaul.operators.joins import union_by_name
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources


def compute_coverage_by_city(
    sources: Sources, start_date: date, end_date: date
) -> DataFrame:
    """Count listed and live stores per partner and city, breaking live stores down into selling, idle and offline.

    A store is idle if it was online during the inclusive date range but had no delivered orders.
    """
    metric_timestamp = F.col("metric_timestamp_local")
    delivered_orders = delivered(sources.orders).filter(
        F.col("order_created_date").between(start_date, end_date)
    )
    in_date_range = (metric_timestamp >= start_date) & (
        metric_timestamp < end_date + timedelta(days=1)
    )
    online_metrics = sources.metrics.filter(in_date_range & (F.col("active_value") > 0))
    activity_events = union_by_name(
        delivered_orders.withColumn("sold", F.lit(True)),
        online_metrics.withColumn("sold", F.lit(False)),
    )
    store_activity = activity_events.groupBy("provider_id").agg(
        F.bool_or("sold").alias("sold")
    )
    listed_stores = (
        sources.stores.filter(present(*PARTNER_KEYS))
        .groupBy(*PARTNER_KEYS, "city_name", "provider_id")
        .agg(F.bool_or(is_live_store()).alias("live"))
    )
    is_live, has_sales = F.col("live"), F.col("sold")
    agg_exprs = named(
        listed_stores=F.count("*"),
        live_stores=F.count_if(is_live),
        selling_stores=F.count_if(is_live & has_sales),
        idle_stores=F.count_if(is_live & ~has_sales),
        offline_stores=F.count_if(is_live & has_sales.isNull()),
    )
    return (
        listed_stores.join(store_activity, "provider_id", "left")
        .groupBy(*PARTNER_KEYS, "city_name")
        .agg(*agg_exprs)
    )


def network_coverage(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Count each partner's listed, live, selling, idle and offline stores by city over the last four weeks."""
    return compute_coverage_by_city(
        Sources.at(spark, data_dir), settings.weekly_start, settings.weekly_end
    )
