"""Reporting windows for every possible run date, showing how much data each run would cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import or_zero
from tallyhaul.functions.periods import month_number, month_of, week_number, week_of
from tallyhaul.settings import (
    CURRENT_DAYS,
    REPORT_WEEKS,
    STANDARD_REPORT,
    ReportSettings,
)
from tallyhaul.sources.tables import Sources


def compute_windows_by_run_day(orders: DataFrame, data_start: date) -> DataFrame:
    """Compute window bounds and monthly and weekly order counts, treating each order date as a run date."""
    daily_counts = (
        orders.filter(present("order_created_date"))
        .groupBy(F.col("order_created_date").alias("as_of"))
        .count()
    )
    # Unpartitioned windows are safe here because there is at most one row per calendar day.
    prior_months = Window.orderBy(month_number("as_of")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prior_weeks = Window.orderBy(week_number("as_of")).rangeBetween(-REPORT_WEEKS, -1)
    columns = named(
        previous_month_start=F.add_months(month_of("as_of"), -1),
        data_end=F.date_sub(month_of("as_of"), 1),
        weekly_start=F.date_sub(week_of("as_of"), 7 * REPORT_WEEKS),
        weekly_end=F.date_sub(week_of("as_of"), 1),
        current_start=F.date_sub("as_of", CURRENT_DAYS),
        monthly_orders=or_zero(
            F.sum(F.when(F.col("as_of") >= data_start, F.col("count"))).over(
                prior_months
            )
        ),
        weekly_orders=or_zero(F.sum("count").over(prior_weeks)),
    )
    return daily_counts.select("as_of", *columns)


def reporting_windows(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return the monthly, weekly and current windows per run date, with monthly and weekly order counts."""
    return compute_windows_by_run_day(
        Sources.at(spark, data_dir).orders, settings.data_start
    )
