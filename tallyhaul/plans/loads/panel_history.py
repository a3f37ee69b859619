"""Materialise the weekly store panel for all stores and weeks as a table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_counted_review, present
from tallyhaul.functions.measures import as_double, or_zero
from tallyhaul.functions.periods import week_of
from tallyhaul.functions.quality import ACCEPTANCE, AVAILABILITY
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.writing import repartition_for_write
from tallyhaul.plans.catalogue import delivered
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources


def build_weekly_panel(
    sources: Sources, week_starts: Collection[date] | None = None
) -> DataFrame:
    """Aggregate sales, quality and reviews per store and week with orders or metrics. Defaults to all weeks."""

    def select_weekly_events(
        df: DataFrame, time_column: str, event_type: str, *columns: str
    ) -> DataFrame:
        df = df.filter(present("provider_id", time_column))
        if week_starts:
            in_date_range = (F.col(time_column) >= min(week_starts)) & (
                F.col(time_column) < max(week_starts) + timedelta(weeks=1)
            )
            df = df.filter(in_date_range & week_of(time_column).isin(list(week_starts)))
        return df.select(
            "provider_id",
            week_of(time_column).alias("week_start"),
            F.lit(True).alias(event_type),
            *columns,
        )

    rates = (ACCEPTANCE, AVAILABILITY)
    rate_columns = [
        f"{rate.source}_{suffix}" for rate in rates for suffix in ("value", "weight")
    ]
    events = union_by_name(
        select_weekly_events(
            delivered(sources.orders),
            "order_created_date",
            "order",
            "provider_price_before_discount",
        ),
        select_weekly_events(
            sources.metrics, "metric_timestamp_local", "metric", *rate_columns
        ),
        select_weekly_events(
            sources.reviews.filter(is_counted_review()),
            "created_date",
            "review",
            "rating_value",
        ),
    )
    agg_exprs = named(
        orders=F.count("order"),
        price=F.sum("provider_price_before_discount"),
        metric_rows=F.count("metric"),
        reviews_count=F.count("review"),
        avg_review_rating=F.avg("rating_value"),
        **ACCEPTANCE.sums(),
        **AVAILABILITY.sums(),
    )
    weekly_totals = events.groupBy("provider_id", "week_start").agg(*agg_exprs)
    return weekly_totals.filter(F.col("orders") + F.col("metric_rows") > 0).select(
        "provider_id",
        "week_start",
        "orders",
        as_double(or_zero("price")).alias("merchant_price_local"),
        *(rate.exact().alias(rate.name) for rate in rates),
        "reviews_count",
        "avg_review_rating",
    )


def write_panel_history(
    sources: Sources, output_dir: str, weeks: Collection[date] | None = None
) -> DataFrame:
    """Write and return the panel, partitioned by week. Given ``weeks`` (any date in each), overwrite only those."""
    week_starts = (
        {day - timedelta(days=day.weekday()) for day in weeks} if weeks else None
    )
    table = OutputTable(sources.spark, output_dir, split_by=["week_start"])
    table.replace(
        repartition_for_write(build_weekly_panel(sources, week_starts), table),
        week_starts,
    )
    return table.read()


def store_panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of sales, quality and review metrics for every store and week."""
    return write_panel_history(
        Sources.at(spark, data_dir), new_scratch_folder(spark, "panel-history")
    )
