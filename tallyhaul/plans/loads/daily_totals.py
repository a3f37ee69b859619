"""Maintain daily store totals incrementally, recomputing only the partitions affected by corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_delivered, present
from tallyhaul.functions.measures import as_double, or_zero
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.writing import repartition_for_write
from tallyhaul.plans.loads.corrections import (
    DATE_COLUMN,
    apply_changes,
    get_changed_order_ids,
)
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder, stashed
from tallyhaul.sources.tables import Sources


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate per store and day: placed orders, plus the count, users, GMV and refunds of delivered orders."""
    agg_exprs = named(
        total_placed=F.count("*"),
        delivered=F.count_if(is_delivered()),
        active_users=F.count_distinct(F.when(is_delivered(), F.col("user_id"))),
        gmv_local=as_double(or_zero(F.sum(F.when(is_delivered(), F.col("order_gmv"))))),
        refunded_local=as_double(
            or_zero(F.sum(F.when(is_delivered(), F.col("total_refunded_amount"))))
        ),
    )
    return (
        orders.filter(present("provider_id", DATE_COLUMN))
        .groupBy("provider_id", DATE_COLUMN)
        .agg(*agg_exprs)
    )


class DailyTotals:
    """Store totals partitioned by day, with an internal table that tracks the changes already applied."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = OutputTable(spark, output_dir, split_by=[DATE_COLUMN])
        self._settled = OutputTable(
            spark, f"{output_dir}/_settled", subfolder="changes"
        )

    def build(self, orders: DataFrame) -> None:
        """Reset the applied change IDs and rebuild all partitions."""
        self._settled.replace(orders.sparkSession.range(0).toDF("change_id"))
        self.table.replace(repartition_for_write(daily_totals(orders), self.table))

    def catch_up(self, orders: DataFrame, changes: DataFrame) -> list[date]:
        """Run :meth:`refresh` for the ``changes`` that no earlier call has applied."""
        change_keys = changes.select("change_id", "order_id").distinct()
        with stashed(
            change_keys.join(self._settled.read(), "change_id", "left_anti")
        ) as new_changes:
            refreshed_days = self.refresh(orders, changes, new_changes)
            self._settled.append(new_changes.select("change_id"))
        return refreshed_days

    def refresh(
        self, orders: DataFrame, changes: DataFrame, arrived: DataFrame | None = None
    ) -> list[date]:
        """Recompute the partitions that contain or may have contained a changed order, and return their dates.

        ``orders`` is the snapshot the table was built from and ``changes`` is the full change log. To skip
        partitions that are already up to date, pass the changes received since the last refresh as ``arrived``.
        Partitions are fully recomputed rather than adjusted by deltas, so the refresh is idempotent.
        """
        # At the last refresh, an order may have been in the date partition of any of its changes.
        order_dates = union_by_name(
            orders.select("order_id", DATE_COLUMN),
            changes.select("order_id", DATE_COLUMN).distinct(),
        )
        changed_order_dates = order_dates.join(
            get_changed_order_ids(changes if arrived is None else arrived),
            "order_id",
            "left_semi",
        )
        affected_days = sorted(
            self.table.parts_of(changed_order_dates.filter(present(DATE_COLUMN)))
        )
        if affected_days:
            merged_orders = apply_changes(orders, changes).filter(
                F.col(DATE_COLUMN).isin(affected_days)
            )
            self.table.replace(
                repartition_for_write(daily_totals(merged_orders), self.table),
                affected_days,
            )
        return affected_days


def store_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store totals table, refresh it with the corrections, and return it."""
    sources = Sources.at(spark, data_dir)
    totals = DailyTotals(spark, new_scratch_folder(spark, "daily-totals"))
    totals.build(sources.orders)
    totals.refresh(sources.orders, sources.changes)
    return totals.table.read()
