"""Skew-tolerant deduplication for streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side. Each micro-batch has a single timestamp that is stable across replays, so a row is new if its
    minimum and maximum batch timestamps are equal.
    """
    grouped = df.withColumn("_batch", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
