"""Streaming job that maintains the latest quality metrics for each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.conditions import present
from tallyhaul.functions.periods import week_of
from tallyhaul.functions.quality import QUALITY_METRICS, quality_sums
from tallyhaul.operators.joins import filter_by_keys, union_by_name
from tallyhaul.operators.writing import upsert
from tallyhaul.sources.scratch import new_scratch_folder, stashed
from tallyhaul.sources.tables import read_stream
from tallyhaul.streaming.live_table import StreamingTable


class LatestQuality(StreamingTable):
    """Acceptance, availability and rating per store, aggregated over all rows with the store's latest timestamp.

    The table holds the underlying sums and is the job's only state: one row per store, regardless of history size.
    Rows with the stored timestamp add to the sums, newer rows replace them, and older rows are ignored.
    It is partitioned by the timestamp's week, so stores that have stopped reporting are never rewritten.
    """

    keys = ("provider_id",)
    split_by = "week_start"
    output_mode = "append"

    def updates(self, metrics: DataFrame) -> DataFrame:
        """Return the weekly metric rows that have a non-null store ID and timestamp."""
        return metrics.withColumnRenamed("metric_timestamp_local", "latest_at").filter(
            present(*self.keys, "latest_at")
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine the batch with the existing sums and upsert the sums for each store's latest timestamp."""
        sum_columns = [
            name
            for metric in QUALITY_METRICS
            for name in (metric.points, metric.weight)
        ]
        sums = rows.groupBy(*self.keys, "latest_at").agg(*quality_sums())
        if self.table.exists():
            grouped = union_by_name(
                sums, filter_by_keys(self.table.read(), rows, "provider_id")
            ).groupBy(*self.keys, "latest_at")
            sums = grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))
        latest_sums = sums.groupBy(*self.keys).agg(
            F.max("latest_at").alias("latest_at"),
            *(F.max_by(name, "latest_at").alias(name) for name in sum_columns),
        )
        with stashed(
            latest_sums.withColumn("week_start", week_of("latest_at"))
        ) as updates:
            upsert(self.table, updates, self.keys, mark=batch_id)

    def read(self) -> DataFrame:
        """Return one row per store with its latest timestamp and unrounded metrics."""
        metric_columns = [
            metric.exact().alias(metric.name) for metric in QUALITY_METRICS
        ]
        return self.table.read().select("provider_id", "latest_at", *metric_columns)


def stream_quality_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weekly metrics into a table of each store's latest quality metrics, and return it."""
    job = LatestQuality(spark, new_scratch_folder(spark, "latest-quality"))
    return job.catch_up(read_stream(spark, data_dir, "store_weekly_metrics"))
