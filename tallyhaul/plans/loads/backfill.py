"""Backfill a history table with the headline metrics that each past Monday's report would have shown."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import as_double, or_zero, sum_copies
from tallyhaul.functions.periods import week_from_number, week_number
from tallyhaul.operators.series import rolling_distinct
from tallyhaul.operators.writing import repartition_for_write
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    get_partner_stores,
    with_partner,
)
from tallyhaul.settings import REPORT_WEEKS, STANDARD_REPORT, ReportSettings
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

MONDAYS_PER_PASS = 30


def headline_figures(
    orders: DataFrame, stores: DataFrame, mondays: Collection[date]
) -> DataFrame:
    """Compute delivered orders, GMV, active users and stores per partner for the four weeks before each Monday."""
    order_date = F.col("order_created_date")
    orders_in_range = delivered(orders).filter(
        (order_date >= min(mondays) - timedelta(weeks=REPORT_WEEKS))
        & (order_date < max(mondays))
    )
    orders_with_week = orders_in_range.withColumn("week", week_number(order_date))

    weekly_store_totals = orders_with_week.groupBy("provider_id", "week").agg(
        *named(orders=F.count("*"), gmv=F.sum("order_gmv"))
    )
    # Explode each row into the rolling windows that contain it. "week" now identifies the window's last week.
    windowed_totals = weekly_store_totals.withColumn(
        "week", F.explode(F.sequence("week", F.col("week") + REPORT_WEEKS - 1))
    )
    agg_exprs = named(
        orders=sum_copies("orders"),
        gmv_local=as_double(sum_copies("gmv")),
        active_stores=F.count_distinct("provider_id"),
    )
    sales = (
        windowed_totals.join(get_partner_stores(stores), "provider_id")
        .groupBy(*PARTNER_KEYS, "week")
        .agg(*agg_exprs)
    )
    user_orders = with_partner(orders_with_week.filter(present("user_id")), stores)
    active_users = rolling_distinct(
        user_orders, PARTNER_KEYS, "user_id", "week", users=REPORT_WEEKS
    )
    metrics = sales.join(active_users, [*PARTNER_KEYS, "week"], "left").select(
        week_from_number(F.col("week") + 1).alias("as_of"),
        *PARTNER_KEYS,
        "orders",
        "gmv_local",
        or_zero("users").alias("active_users"),
        "active_stores",
    )
    return metrics.filter(F.col("as_of").isin(list(mondays)))


def backfill_history(
    sources: Sources,
    output_dir: str,
    first_as_of: date,
    last_as_of: date,
    redo: bool = False,
    mondays_per_pass: int = MONDAYS_PER_PASS,
) -> DataFrame:
    """Backfill the history table, partitioned by ``as_of``, for every Monday in the range, and return it.

    Each batch is committed separately and completed Mondays are skipped, so a restart resumes where the
    last run stopped. Set ``redo`` to recompute the range; partitions outside it are never modified.
    """
    first_monday = first_as_of + timedelta(days=-first_as_of.weekday() % 7)
    mondays = [
        first_monday + timedelta(days=offset)
        for offset in range(0, (last_as_of - first_monday).days + 1, 7)
    ]
    if not mondays:
        raise ValueError(f"There is no Monday from {first_as_of} to {last_as_of}")
    table = OutputTable(sources.spark, output_dir, split_by=["as_of"])
    # A Monday with no data has no partition directory, so completed dates are tracked in the table's commit marker.
    completed_dates = set(table.mark() or ())
    for batch in batched(
        [monday for monday in mondays if redo or str(monday) not in completed_dates],
        mondays_per_pass,
    ):
        completed_dates.update(map(str, batch))
        table.replace(
            repartition_for_write(
                headline_figures(sources.orders, sources.stores, batch), table
            ),
            batch,
            sorted(completed_dates),
        )
    return table.read()


def report_backfill(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Write and return every partner's four-week headline metrics for each Monday since the data start date."""
    sources = Sources.at(spark, data_dir)
    return backfill_history(
        sources,
        new_scratch_folder(spark, "history"),
        settings.data_start,
        settings.as_of,
    )
