"""Time series operators over integer calendar steps (days, weeks or months).

Each series is reduced to one entry per step before it is collected in a task, so its size is bounded by the
number of steps regardless of how many rows its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero


def fill_gaps(
    series: DataFrame, keys: Sequence[str], step_col: str, through: Column | None = None
) -> DataFrame:
    """Fill in the missing steps of each series, from its first step to its last, or to ``through`` if given.

    ``series`` must have one row per key and step. All other columns are measures and are set to 0 in added rows.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    intervals = series.withColumn(
        "_until",
        F.coalesce(next_step - 1, F.col(step_col) if through is None else through),
    )
    exploded = intervals.withColumn("_step", F.explode(F.sequence(step_col, "_until")))
    measure_cols = [name for name in series.columns if name not in (*keys, step_col)]
    is_original_step = F.col("_step") == F.col(step_col)
    filled_measures = [
        or_zero(F.when(is_original_step, F.col(name))).alias(name)
        for name in measure_cols
    ]
    return exploded.select(*keys, F.col("_step").alias(step_col), *filled_measures)


def active_steps(
    rows: DataFrame, keys: Sequence[str], member_col: str, step_col: str
) -> DataFrame:
    """Return one row per key, member and step in which the member is active.

    ``first_step``, ``previous_step`` and ``next_step`` refer to that member's active steps under the same key.
    """
    # collect_set deduplicates steps on the map side, so this needs only one small shuffle.
    member_steps = rows.groupBy(*keys, member_col).agg(
        F.sort_array(F.collect_set(step_col)).alias("_steps")
    )
    index = F.col("_at")
    related_steps = named(
        first_step=F.get("_steps", 0),
        previous_step=F.get("_steps", index - 1),
        next_step=F.get("_steps", index + 1),
    )
    return member_steps.select(
        "*", F.posexplode("_steps").alias("_at", step_col)
    ).select(*keys, member_col, step_col, *related_steps)


def rolling_distinct(
    rows: DataFrame, keys: Sequence[str], member_col: str, step_col: str, **widths: int
) -> DataFrame:
    """Compute exact distinct member counts over a trailing window of each named width.

    Returns a row for every key and step whose widest window is non-empty. Each occurrence counts from its own step
    until the member's next one, so no window counts a member twice. Occurrences with the same step and duration
    are aggregated first, so only those counts are exploded across windows, never individual members.
    """
    duration = F.least(
        F.col("next_step") - F.col(step_col), F.lit(max(widths.values()))
    )
    interval_counts = (
        active_steps(rows, keys, member_col, step_col)
        .groupBy(*keys, step_col, duration.alias("_reach"))
        .count()
    )
    exploded = interval_counts.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.col("_reach") - 1))
    )
    counts = [
        F.sum(F.when(F.col("_age") < width, F.col("count")).otherwise(0)).alias(name)
        for name, width in widths.items()
    ]
    return exploded.groupBy(
        *keys, (F.col(step_col) + F.col("_age")).alias(step_col)
    ).agg(*counts)
