"""Build an SCD Type 2 order history, for auditing metrics that corrections have since changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.windows import with_previous_non_null, with_row_number
from tallyhaul.plans.loads.corrections import split_by_affected_days
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.schemas import ORDERS_SCHEMA
from tallyhaul.sources.scratch import new_scratch_folder, stash
from tallyhaul.sources.tables import Sources

VERSION_COLUMNS = (
    "order_id",
    "version_no",
    "change_id",
    "valid_from",
    "valid_to",
    "is_deleted",
)

_CONTENT_COLUMNS = [name for name in ORDERS_SCHEMA.names if name != "order_id"]
# Both columns are null for the original order row, so it sorts before all of its changes.
_VERSION_ORDER = ("valid_from", "change_id")


def build_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per order version with ``VERSION_COLUMNS`` and the order's attributes, which are null for deletes.

    No-op changes, including deletes of nonexistent orders, do not create a version.
    """
    unaffected_orders, affected_orders = split_by_affected_days(orders, changes)
    events = union_by_name(
        affected_orders.withColumn("is_deleted", F.lit(False)),
        changes.dropDuplicates(["change_id"]),
    )
    state = F.struct(
        F.when(~F.col("is_deleted"), F.struct(*_CONTENT_COLUMNS)).alias("content")
    ).alias("state")
    events = stash(
        events.select(
            "order_id",
            "change_id",
            F.col("changed_at").alias("valid_from"),
            "is_deleted",
            state,
        )
    )

    transitions = with_previous_non_null(
        events, ["order_id"], _VERSION_ORDER, F.col("state"), "before"
    )
    versions = stash(
        transitions.filter(
            ~F.col("state.content").eqNullSafe(F.col("before.content"))
        ).drop("before")
    )
    versions = stash(
        with_row_number(versions, ["order_id"], _VERSION_ORDER, "version_no")
    )
    versions = with_previous_non_null(
        versions,
        ["order_id"],
        list(map(F.desc, _VERSION_ORDER)),
        F.col("valid_from"),
        "valid_to",
    )
    single_version_orders = unaffected_orders.withColumns(
        {"version_no": F.lit(1), "is_deleted": F.lit(False)}
    )
    return union_by_name(
        versions.select(*VERSION_COLUMNS, "state.content.*"), single_version_orders
    )


def write_order_history(
    orders: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the history table in ``output_dir`` and return it."""
    table = OutputTable(orders.sparkSession, output_dir)
    table.replace(build_order_versions(orders, changes))
    return table.read()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every order with its validity interval, and return the main columns."""
    sources = Sources.at(spark, data_dir)
    history = write_order_history(
        sources.orders, sources.changes, new_scratch_folder(spark, "order-history")
    )
    amount_columns = ("order_gmv", "total_refunded_amount")
    return history.select(
        *VERSION_COLUMNS,
        "provider_id",
        "order_created_date",
        "order_state",
        *amount_columns,
    )
