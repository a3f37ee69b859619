"""Store name history (SCD Type 2), derived from the names recorded on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.periods import week_of
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.windows import (
    with_previous_non_null,
    running_totals,
    with_group_totals,
)
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

_STORE_KEYS = ["provider_id"]


def build_name_history(orders: DataFrame) -> DataFrame:
    """Return one row per run of a store's consecutive orders with the same name, sequenced by date and order id."""
    latest_first = [F.desc("day"), F.desc("order_id")]
    segments = with_previous_non_null(
        _pieces(orders),
        _STORE_KEYS,
        latest_first,
        F.struct("provider_name", "day"),
        "following",
    )
    renamed_on = F.when(
        F.col("following.provider_name") != F.col("provider_name"),
        F.col("following.day"),
    )
    segments = stash(segments.withColumn("renamed_on", renamed_on).drop("following"))

    version_end_flag = F.col("renamed_on").isNotNull().cast("long")
    rename_counts = running_totals(
        segments, _STORE_KEYS, ["day", "order_id"], renames=version_end_flag
    )
    version_no = (F.col("renames_so_far") - version_end_flag + 1).alias("version_no")
    aggregations = named(
        valid_from=F.min("day"), valid_to=F.max("renamed_on"), orders=F.sum("orders")
    )
    return rename_counts.groupBy("provider_id", version_no, "provider_name").agg(
        *aggregations
    )


def store_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's names with their validity dates, to explain rows that are split by a rename."""
    return build_name_history(Sources.at(spark, data_dir).orders)


def _pieces(orders: DataFrame) -> DataFrame:
    """Pre-aggregate each store week with a single name into one row, leaving other weeks at order level.

    Renames are rare, so only a small fraction of the orders has to be sorted individually.
    """
    store_week_keys = ["provider_id", "week"]
    order_rows = orders.filter(
        present("provider_id", "order_created_date", "provider_name")
    ).select(
        "provider_id",
        week_of("order_created_date").alias("week"),
        "provider_name",
        F.col("order_created_date").alias("day"),
        "order_id",
        F.lit(1).cast("long").alias("orders"),
    )
    aggregations = named(
        day=F.min("day"), order_id=F.min("order_id"), orders=F.count("*")
    )
    weekly_names = stash(
        order_rows.groupBy(*store_week_keys, "provider_name").agg(*aggregations)
    )
    single_name_weeks = (
        with_group_totals(weekly_names, store_week_keys, names=F.count("*"))
        .filter("names = 1")
        .drop("names")
    )
    multi_name_weeks = (
        weekly_names.groupBy(*store_week_keys).count().filter("count > 1").drop("count")
    )
    return stash(
        single_name_weeks.unionByName(
            skew_safe_join(order_rows, multi_name_weeks, store_week_keys, "left_semi")
        )
    )
