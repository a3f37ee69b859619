"""Apply late-arriving corrections to orders and report the resulting metric restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import as_double, or_zero
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.writing import repartition_by_key_range
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, aggregate_by_partner
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.schemas import ORDERS_SCHEMA, SCHEMAS
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

DATE_COLUMN = "order_created_date"


def latest_change() -> Column:
    """Return an aggregate selecting the latest change, by timestamp then change ID, as a struct without ``order_id``."""
    payload_columns = [
        name for name in SCHEMAS["order_changes"].names if name != "order_id"
    ]
    return F.max_by(F.struct(*payload_columns), F.struct("changed_at", "change_id"))


def build_replacement_orders(changes: DataFrame) -> DataFrame:
    """Return the latest version of each changed order with its ``last_change_id``, unless that version is a delete."""
    latest_changes = (
        changes.groupBy("order_id")
        .agg(latest_change().alias("winner"))
        .select("order_id", "winner.*")
    )
    return latest_changes.filter(~F.col("is_deleted")).select(
        *ORDERS_SCHEMA.names, F.col("change_id").alias("last_change_id")
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``orders`` idempotently. Any change takes precedence over the existing row."""
    return union_by_name(
        orders.join(get_changed_order_ids(changes), "order_id", "left_anti"),
        build_replacement_orders(changes),
    )


def get_changed_order_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct IDs of changed orders."""
    return changes.select("order_id").distinct()


def split_by_affected_days(
    orders: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into ``(unaffected, affected)`` by whether their date has a changed order or is null.

    Finding the dates scans only two columns. Corrections target recent orders, so most full rows skip the join.
    """
    changed_orders = orders.select("order_id", DATE_COLUMN).join(
        get_changed_order_ids(changes), "order_id", "left_semi"
    )
    affected_days = [
        day
        for (day,) in changed_orders.select(DATE_COLUMN)
        .filter(present(DATE_COLUMN))
        .distinct()
        .collect()
    ]
    is_affected = F.col(DATE_COLUMN).isNull() | F.col(DATE_COLUMN).isin(affected_days)
    return orders.filter(~is_affected), orders.filter(is_affected)


def corrected_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Run :func:`apply_changes` on a full table, skipping the join for orders on unaffected days."""
    unaffected_orders, affected_orders = split_by_affected_days(orders, changes)
    return union_by_name(unaffected_orders, apply_changes(affected_orders, changes))


def write_corrected_orders(
    orders: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Replace all of ``<output_dir>/orders`` with the corrected orders, partitioned by day, and return them."""
    table = OutputTable(
        orders.sparkSession, output_dir, split_by=[DATE_COLUMN], subfolder="orders"
    )
    table.replace(
        repartition_by_key_range(corrected_orders(orders, changes), table, "order_id")
    )
    return table.read()


def compute_restatements(
    orders: DataFrame,
    changes: DataFrame,
    stores: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return delivered orders, GMV and refunds before and after the changes, for partner months where any differ."""
    # Compute both snapshots in one scan: an existing order counts as "before", and also as "after" if unchanged.
    flagged_orders = orders.join(
        get_changed_order_ids(changes).withColumn("changed", F.lit(True)),
        "order_id",
        "left",
    )
    versions = union_by_name(
        flagged_orders.withColumns(
            {"before": F.lit(True), "after": F.col("changed").isNull()}
        ),
        build_replacement_orders(changes).withColumn("after", F.lit(True)),
    )
    measures = {
        "orders": F.lit(1),
        "gmv": F.col("order_gmv"),
        "refunded": F.col("total_refunded_amount"),
    }
    agg_exprs = {
        f"{name}_{snapshot}": or_zero(F.sum(F.when(F.col(snapshot), measure)))
        for name, measure in measures.items()
        for snapshot in ("before", "after")
    }
    reported_orders = delivered(versions).filter(
        F.col("order_created_date").between(start_date, end_date)
    )
    monthly_totals = aggregate_by_partner(
        reported_orders.withColumn("month", month_of("order_created_date")),
        stores,
        ["month"],
        **agg_exprs,
    )
    is_restated = F.greatest(
        *(F.col(f"{name}_before") != F.col(f"{name}_after") for name in measures)
    )
    output_columns = [
        F.col(name) if name.startswith("orders") else as_double(name).alias(name)
        for name in agg_exprs
    ]
    return monthly_totals.filter(is_restated).select(
        *PARTNER_KEYS, month_label("month").alias("period"), *output_columns
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table with all corrections merged in, and return each order's main columns."""
    sources = Sources.at(spark, data_dir)
    merged_orders = write_corrected_orders(
        sources.orders, sources.changes, new_scratch_folder(spark, "corrected-orders")
    )
    amount_columns = ("order_gmv", "total_refunded_amount")
    return merged_orders.select(
        "order_id",
        "provider_id",
        "order_created_date",
        "order_state",
        *amount_columns,
        "last_change_id",
    )


def report_restatements(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return the reported partner months whose orders, GMV or refunds change once corrections are applied."""
    sources = Sources.at(spark, data_dir)
    return compute_restatements(
        sources.orders,
        sources.changes,
        sources.stores,
        settings.data_start,
        settings.data_end,
    )
