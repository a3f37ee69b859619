"""Streaming jobs for order financials, failures and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_failed, present
from tallyhaul.functions.measures import as_double, percent, safe_divide, sum_copies
from tallyhaul.functions.periods import day_label, day_of, week_of
from tallyhaul.operators.joins import (
    fetch,
    filter_by_keys,
    union_by_name,
    within_key_ranges,
)
from tallyhaul.operators.writing import upsert_sums, repartition_for_write, upsert
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, with_partner
from tallyhaul.plans.loads.corrections import latest_change
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder, stashed
from tallyhaul.sources.tables import Sources, read_stream
from tallyhaul.streaming.live_table import StreamingTable
from tallyhaul.streaming.repeats import deduplicate_stream

ALERT_MIN_ORDERS = 5
ALERT_FAILED_PCT = 25


class WeeklyFinancials(StreamingTable):
    """Delivered orders, GMV and exact active customer counts per partner and week.

    An auxiliary table tracks the customers already counted, so each micro-batch adds only new ones.
    """

    keys = (*PARTNER_KEYS, "period")
    split_by = "period"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, stores: DataFrame) -> None:
        super().__init__(spark, folder)
        self._stores = stores
        self.last_written = self._customers = OutputTable(
            spark, f"{folder}/customers", split_by=[self.split_by]
        )

    def updates(self, orders: DataFrame) -> DataFrame:
        """Filter the order stream to delivered orders."""
        return delivered(orders, "order_created_date").select(
            "provider_id", _week_label(), "user_id", "order_gmv"
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Pre-aggregate the batch by store, week and customer, then add it to the partner totals."""
        aggregations = named(orders=F.count("*"), gmv=F.sum("order_gmv"))
        with stashed(
            rows.groupBy("provider_id", "period", "user_id").agg(*aggregations)
        ) as customer_sales:
            partner_sales = with_partner(customer_sales, self._stores)
            customers = (
                partner_sales.filter(present("user_id"))
                .select(*self.keys, "user_id")
                .distinct()
            )
            if self._customers.exists():
                existing_customers = self._customers.read(
                    self._customers.parts_of(customer_sales)
                )
                customers = customers.join(
                    existing_customers, customers.columns, "left_anti"
                )
            with stashed(customers) as new_customers:
                if self.table.mark() != batch_id:
                    self._add(
                        union_by_name(partner_sales.drop("user_id"), new_customers),
                        batch_id,
                    )
                self._customers.append(
                    repartition_for_write(new_customers, self._customers), batch_id
                )

    def read(self) -> DataFrame:
        """Return the weekly metrics, excluding the exact GMV sum used for incremental updates."""
        return self.table.read().select(
            *self.keys, "orders", "gmv_local", "aov_local", "active_users"
        )

    def _add(self, rows: DataFrame, batch_id: int) -> None:
        aggregations = named(
            orders=sum_copies("orders"),
            gmv=sum_copies("gmv"),
            active_users=F.count("user_id"),
        )
        derived_metrics = {
            "gmv_local": as_double("gmv"),
            "aov_local": safe_divide("gmv", "orders"),
        }
        with stashed(rows.groupBy(*self.keys).agg(*aggregations)) as totals:
            upsert_sums(self.table, totals, self.keys, batch_id, **derived_metrics)


class FailureAlerts(StreamingTable):
    """Weekly alerts for stores with at least five orders and 25% or more failed. Later orders can clear an alert."""

    keys = ("provider_id", "week_start")
    split_by = "week_start"

    def updates(self, orders: DataFrame) -> DataFrame:
        """Aggregate the order stream into order counts and failure rates per store and week."""
        order_count = F.count("*")
        failed_count = F.count_if(is_failed())
        return (
            orders.filter(present("provider_id", "order_created_date"))
            .groupBy("provider_id", week_of("order_created_date").alias("week_start"))
            .agg(
                *named(
                    total_placed=order_count,
                    failed_total=failed_count,
                    failed_rate_pct=percent(failed_count, order_count),
                )
            )
        )

    def keep(self) -> Column:
        """Return the alert predicate, using integer arithmetic."""
        order_count = F.col("total_placed")
        return (order_count >= ALERT_MIN_ORDERS) & (
            100 * F.col("failed_total") >= ALERT_FAILED_PCT * order_count
        )


class FailureReasons(StreamingTable):
    """Resolution counts for failed orders per week, reason and actor, regardless of which record arrives first.

    One auxiliary table stores the orders seen so far, and another buffers unmatched resolutions. Unlike a
    stream-stream join, this spreads a skewed order's resolutions across tasks and evicts them once matched.
    """

    keys = ("period", "reason", "actor_type")
    split_by = "period"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._orders = OutputTable(spark, f"{folder}/orders")
        self.last_written = self.waiting = OutputTable(spark, f"{folder}/waiting")

    def updates(self, orders: DataFrame, resolutions: DataFrame) -> DataFrame:
        """Union the order and resolution streams. ``period`` is set only for failed orders."""
        order_events = orders.select(
            "order_id",
            *named(period=F.when(is_failed(), _week_label()), is_order=F.lit(True)),
        )
        return union_by_name(
            order_events,
            resolutions.filter(present("order_id")).withColumn(
                "cnt", F.lit(1).cast("long")
            ),
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch's orders, count the resolutions that now match an order, and buffer the rest."""
        if self._orders.mark() != batch_id:
            self._orders.append(
                rows.filter("is_order").select("order_id", "period", "is_order"),
                batch_id,
            )
        resolutions = rows.filter(present("cnt"))
        if self.waiting.exists():
            resolutions = union_by_name(resolutions, self.waiting.read())
        with stashed(
            resolutions.groupBy("order_id", "reason", "actor_type").agg(
                F.sum("cnt").alias("cnt")
            )
        ) as pending:
            with stashed(fetch(pending, self._orders.read(), "order_id")) as joined:
                if self.table.mark() != batch_id:
                    upsert_sums(
                        self.table,
                        joined.filter(present("period")).select(*self.keys, "cnt"),
                        self.keys,
                        batch_id,
                    )
                self.waiting.replace(
                    joined.filter(~present("is_order")).select(*pending.columns),
                    mark=batch_id,
                )


class LatestOrders(StreamingTable):
    """The latest state of each corrected order, including deletes. Handles duplicate and out-of-order changes.

    The table is partitioned by the date of each order's latest change. Corrections to an order are close in time,
    so a micro-batch rewrites only recent partitions.
    """

    keys = ("order_id",)
    split_by = "changed_on"

    def updates(self, changes: DataFrame) -> DataFrame:
        """Deduplicate the change stream."""
        return deduplicate_stream(changes)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine new changes with the existing records and upsert the latest version of each order."""
        candidates = rows.withColumn("change_count", F.lit(1))
        if self.table.exists():
            existing = filter_by_keys(self.table.read(), rows, "order_id")
            candidates = union_by_name(
                candidates, existing.withColumnRenamed("last_change_id", "change_id")
            )
        latest_changes = (
            candidates.groupBy("order_id")
            .agg(*named(winner=latest_change(), change_count=F.sum("change_count")))
            .select("order_id", "change_count", "winner.*")
            .withColumn("changed_on", day_of("changed_at"))
            .withColumnRenamed("change_id", "last_change_id")
        )
        with stashed(latest_changes) as updates:
            upsert(
                self.table,
                updates,
                self.keys,
                mark=batch_id,
                search=within_key_ranges(updates, "order_id"),
            )


def stream_financial_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into a table of weekly sales and customer counts per partner, and return it."""
    stores = Sources.at(spark, data_dir).stores
    job = WeeklyFinancials(
        spark, new_scratch_folder(spark, "weekly-financials"), stores
    )
    return job.catch_up(read_stream(spark, data_dir, "orders_fact"))


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into a table of active failure-rate alerts per store and week, and return it."""
    job = FailureAlerts(spark, new_scratch_folder(spark, "failure-alerts"))
    return job.catch_up(read_stream(spark, data_dir, "orders_fact"))


def stream_failed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and resolutions into a table of weekly counts per failure reason, and return it."""
    job = FailureReasons(spark, new_scratch_folder(spark, "failure-reasons"))
    return job.catch_up(
        read_stream(spark, data_dir, "orders_fact"),
        read_stream(spark, data_dir, "order_resolution"),
    )


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream corrections into a table of each changed order's latest state, and return its main columns."""
    job = LatestOrders(spark, new_scratch_folder(spark, "latest-orders"))
    return job.catch_up(read_stream(spark, data_dir, "order_changes")).select(
        "order_id",
        "last_change_id",
        "change_count",
        "is_deleted",
        "provider_id",
        "order_created_date",
        "order_state",
        "order_gmv",
        "total_refunded_amount",
    )


def _week_label() -> Column:
    return day_label(week_of("order_created_date")).alias("period")
