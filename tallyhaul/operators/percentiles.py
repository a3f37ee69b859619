"""Exact percentiles that, unlike Spark's ``percentile``, avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.operators.windows import running_totals


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count: str,
    **fractions: float,
) -> DataFrame:
    """Return one row per group with its total ``count`` and each named percentile of ``value_col``.

    Each ``histogram`` row holds a value and its frequency in ``count``. For a group of n sorted values, percentile
    p is the value at zero-based position (n - 1) * p, with linear interpolation between adjacent values.
    """
    cumulative_counts = running_totals(histogram, keys, [value_col], _seen=F.col(count))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_seen_so_far") > position, F.col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        position = (F.col("_seen_total") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    percentiles = [
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(F.sum(count).alias(count), *percentiles)
