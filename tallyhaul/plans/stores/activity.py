"""Detect idle periods and weekly order anomalies for each store."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.periods import day_of, week_from_number, week_number
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.series import fill_gaps
from tallyhaul.plans.catalogue import delivered
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources

BASELINE_WEEKS = 8
MIN_DIFFERENCE = 3
MIN_STANDARD_DEVIATIONS = 3


def find_idle_periods(metrics: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each period of consecutive weeks in which a store was online but had no delivered orders."""

    def select_store_weeks(df: DataFrame, time_col: str, has_sales: bool) -> DataFrame:
        valid_rows = df.filter(present("provider_id", time_col))
        return valid_rows.select(
            "provider_id",
            week_number(day_of(time_col)).alias("week"),
            F.lit(has_sales).alias("sold"),
        )

    online_weeks = select_store_weeks(
        metrics.filter(F.col("active_value") > 0),
        "metric_timestamp_local",
        has_sales=False,
    )
    sales_weeks = select_store_weeks(
        delivered(orders), "order_created_date", has_sales=True
    )
    idle_weeks = (
        union_by_name(online_weeks, sales_weeks)
        .groupBy("provider_id", "week")
        .agg(F.bool_or("sold").alias("sold"))
        .filter("not sold")
    )
    # Gaps and islands: week minus row number is constant across consecutive weeks, so it identifies the period.
    period_id = F.col("week") - F.row_number().over(
        Window.partitionBy("provider_id").orderBy("week")
    )
    aggregations = named(
        first_week=week_from_number(F.min("week")),
        last_week=week_from_number(F.max("week")),
        idle_weeks=F.count("*"),
    )
    return (
        idle_weeks.withColumn("spell", period_id)
        .groupBy("provider_id", "spell")
        .agg(*aggregations)
        .drop("spell")
    )


def build_weekly_order_series(orders: DataFrame, end_date: date) -> DataFrame:
    """Count delivered orders per store and week number, filling gaps from its first sale through ``end_date``."""
    weekly_counts = (
        delivered(orders, "provider_id")
        .filter(F.col("order_created_date") <= end_date)
        .groupBy("provider_id", week_number("order_created_date").alias("week"))
        .agg(F.count("*").alias("orders"))
    )
    return fill_gaps(
        weekly_counts, ["provider_id"], "week", through=week_number(F.lit(end_date))
    )


def detect_order_anomalies(orders: DataFrame, end_date: date) -> DataFrame:
    """Return store weeks more than three orders and three standard deviations from the prior eight weeks' mean."""
    store_window = Window.partitionBy("provider_id").orderBy("week")
    lag_cols = {
        f"back_{offset}": F.lag("orders", offset).over(store_window)
        for offset in range(1, BASELINE_WEEKS + 1)
    }
    order_count, *baseline = (
        F.col(name).cast("decimal(14, 0)") for name in ("orders", *lag_cols)
    )
    # Both sums are null until a store has a full baseline.
    baseline_sums = {
        "total": reduce(operator.add, baseline),
        "squares": reduce(operator.add, (n * n for n in baseline)),
    }
    weekly_stats = (
        build_weekly_order_series(orders, end_date)
        .withColumns(lag_cols)
        .withColumns(baseline_sums)
    )

    # Scale by the baseline length to keep all values integral, so a week exactly on a threshold is never flagged.
    scaled_diff = BASELINE_WEEKS * order_count - F.col("total")
    scaled_variance = BASELINE_WEEKS * F.col("squares") - F.col("total") * F.col(
        "total"
    )
    exceeds_min_diff = F.abs(scaled_diff) > BASELINE_WEEKS * MIN_DIFFERENCE
    is_outlier = (
        scaled_diff * scaled_diff > MIN_STANDARD_DEVIATIONS**2 * scaled_variance
    )
    return weekly_stats.filter(exceeds_min_diff & is_outlier).select(
        "provider_id",
        week_from_number("week").alias("week_start"),
        "orders",
        (F.col("total").cast("double") / BASELINE_WEEKS).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / BASELINE_WEEKS).alias("baseline_stddev"),
        F.when(scaled_diff > 0, "spike").otherwise("drop").alias("direction"),
    )


def store_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive weeks in which each store was online without delivering an order."""
    sources = Sources.at(spark, data_dir)
    return find_idle_periods(sources.metrics, sources.orders)


def store_order_anomalies(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return complete weeks in which a store's orders spiked or dropped relative to its rolling baseline."""
    return detect_order_anomalies(
        Sources.at(spark, data_dir).orders, settings.weekly_end
    )
