"""Joins between large, potentially skewed DataFrames and lookup tables with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.operators.sizing import (
    SALT_BUCKETS_COLUMN,
    find_hot_keys,
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)

_SALT_COLUMN = "_salt"
MAX_KEY_RANGES = 16
_BINS_PER_LOG_UNIT = 16


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    allowance: int = 0,
) -> DataFrame:
    """Run ``rows.join(table, keys, how)`` for inner, left, semi and anti joins, handling hot keys in ``rows``.

    If ``table`` fits within the session's broadcast threshold or ``allowance`` bytes, it is broadcast to avoid
    shuffling ``rows``. Otherwise hot keys are salted, and the table's rows for those keys are replicated once per
    salt bucket. The join keys must have the same types on both sides.
    """
    keys = list(keys)
    if _should_broadcast(table, rows, allowance):
        return rows.join(F.broadcast(table), keys, how)
    _check_key_types(rows, table, keys)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(table, keys, how)
    return (
        _add_salt(hot_keys.tag(rows))
        .join(_replicate_per_salt(hot_keys.tag(table)), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def fetch(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a small ``rows`` DataFrame to a much larger ``table``, without shuffling it if the keys can be broadcast.

    A left join can only broadcast its right side, so the table is first filtered to the keys in ``rows``.
    """
    lookup_keys = rows.select(key)
    matched = filter_by_keys(table, lookup_keys, key)
    return (
        rows.join(matched, key, "left")
        if fits_broadcast(lookup_keys)
        else skew_safe_join(rows, matched, [key], "left")
    )


def filter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large ``table`` whose numeric ``key`` occurs in the small, stashed ``rows`` DataFrame."""
    lookup_keys = rows if rows.columns == [key] else rows.select(key)
    keys = (
        F.broadcast(lookup_keys)
        if fits_broadcast(lookup_keys)
        else lookup_keys.distinct()
    )
    return table.filter(within_key_ranges(rows, key)).join(keys, key, "left_semi")


def within_key_ranges(rows: DataFrame, key: str) -> Column:
    """Build a predicate covering all numeric keys in ``rows`` with at most ``MAX_KEY_RANGES`` ranges.

    Ranges are split at the widest gaps, so predicate pushdown can skip most of a table stored roughly in key order,
    even if a few keys are outliers.
    """
    median = rows.agg(F.percentile_approx(key, 0.5)).first()[0]
    if median is None:
        return F.lit(False)
    # Bins widen with their distance from the median, so there are at most about 1400 over all 64-bit keys.
    bin_id = F.floor(
        F.asinh(F.col(key).cast("double") - float(median)) * _BINS_PER_LOG_UNIT
    )
    bins = sorted(
        rows.filter(F.col(key).isNotNull())
        .groupBy(bin_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [
        (prev_max, next_min) for (_, _, prev_max), (_, next_min, _) in pairwise(bins)
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    bounds = [bins[0][1], *chain.from_iterable(sorted(widest_gaps)), bins[-1][2]]
    return F.expr(
        " OR ".join(
            f"`{key}` >= {lower} AND `{key}` <= {upper}"
            for lower, upper in batched(bounds, 2)
        )
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins ``rows`` to a given table, shuffling ``rows`` only once across all calls.

    The repartitioned rows are cached for the ``with`` block. Pass stashed rows, so that a lost executor's
    partitions are cheap to recompute.
    """
    hot_keys = find_hot_keys(rows, [key])
    tag_hot_keys = hot_keys and hot_keys.tag
    keys = [key, _SALT_COLUMN] if tag_hot_keys else [key]
    partitioned = (_add_salt(tag_hot_keys(rows)) if tag_hot_keys else rows).repartition(
        get_shuffle_partitions(rows), *keys
    )
    partitioned = partitioned.sortWithinPartitions(*keys).persist()
    try:
        partitioned.count()
        yield lambda table: partitioned.join(
            _replicate_per_salt(tag_hot_keys(table)) if tag_hot_keys else table,
            keys,
            "left",
        ).drop(_SALT_COLUMN)
    finally:
        partitioned.unpersist()


def join_aggregates(
    rows: DataFrame,
    join_key: str,
    table: DataFrame,
    group_key: str,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate ``table`` by ``group_key`` and left-join the named aggregates to ``rows`` on ``join_key``.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come directly from a
    shuffle. Grouping by a struct-wrapped key forces Spark to shuffle the aggregates again.
    """
    aggregated = table.groupBy(F.struct(group_key).alias("_group")).agg(
        *named(**aggregates)
    )
    return rows.join(
        aggregated.select(F.col("_group")[group_key].alias(join_key), *aggregates),
        join_key,
        "left",
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return rows.join(table.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces a full outer join of per-source aggregates with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _should_broadcast(table: DataFrame, rows: DataFrame, allowance: int) -> bool:
    cheap_to_measure = estimate_input_bytes(table) <= max(
        estimate_input_bytes(rows), allowance
    )
    return cheap_to_measure and fits_broadcast(table, allowance)


def _check_key_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != table.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key} has different types on the two sides")


def _add_salt(tagged: DataFrame) -> DataFrame:
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is deterministic on retry.
    salt = F.spark_partition_id() % F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1))
    return tagged.withColumn(_SALT_COLUMN, salt).drop(SALT_BUCKETS_COLUMN)


def _replicate_per_salt(tagged: DataFrame) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1)) - 1)
    return tagged.withColumn(_SALT_COLUMN, F.explode(salts)).drop(SALT_BUCKETS_COLUMN)
