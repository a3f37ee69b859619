"""Skew-safe window functions for groups of any size.

A Spark window processes each group in a single task. These operators do the same for regular groups, but
range-partition a hot group into blocks, run the window per block, and propagate one summary row between blocks.
With no keys, the whole table is one hot group. The input is read more than once, so materialize expensive input
with ``stash`` first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName, named
from tallyhaul.functions.measures import or_zero
from tallyhaul.operators.joins import join_null_safe
from tallyhaul.operators.sizing import find_hot_keys, get_shuffle_partitions
from tallyhaul.sources.scratch import stash

_BLOCK = "_block"
_POSITION = "_position"
_CARRIED = "_carried"
_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

Transform = Callable[[DataFrame], DataFrame]


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named aggregates to each row, computed over its entire group."""

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        return _broadcast_join(df, df.groupBy(*keys).agg(*named(**aggregates)), keys)

    return _apply_with_skew_handling(rows, keys, apply_window, aggregate_and_join)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **amounts: Column,
) -> DataFrame:
    """Add a running sum ``<name>_so_far`` and a group total ``<name>_total`` for each named amount.

    Null amounts are treated as 0.
    """
    sums = {name: F.sum(or_zero(amount)) for name, amount in amounts.items()}

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        frames = {
            "so_far": window.rowsBetween(Window.unboundedPreceding, 0),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return df.withColumns(
            {
                f"{name}_{suffix}": total.over(frame)
                for name, total in sums.items()
                for suffix, frame in frames.items()
            }
        )

    def apply_blockwise(df: DataFrame) -> DataFrame:
        blocks = _range_partition_into_blocks(df, keys, order)
        block_summaries = blocks.groupBy(*keys, _BLOCK).agg(
            *(total.alias(_CARRIED + name) for name, total in sums.items())
        )
        block_summaries = block_summaries.select(
            *keys,
            _BLOCK,
            *(
                or_zero(
                    F.sum(_CARRIED + name).over(_preceding_blocks_window(keys))
                ).alias(_CARRIED + name)
                for name in sums
            ),
            *(
                F.sum(_CARRIED + name)
                .over(Window.partitionBy(*keys))
                .alias(f"{name}_total")
                for name in sums
            ),
        )
        block_window = _within_block_window(keys).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_sums = {
            f"{name}_so_far": F.col(_CARRIED + name) + total.over(block_window)
            for name, total in sums.items()
        }
        return _broadcast_join(blocks, block_summaries, [*keys, _BLOCK]).withColumns(
            running_sums
        )

    return _apply_with_skew_handling(rows, keys, apply_window, apply_blockwise)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, sorted by ``order``."""
    numbered = running_totals(rows, keys, order, _rows=F.lit(1))
    return numbered.withColumnRenamed("_rows_so_far", output_col).drop("_rows_total")


def with_previous_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` in the group's preceding rows, or null if there is none.

    Reverse the sort order to get the next non-null value instead.
    """
    last_non_null = F.last(value, ignorenulls=True)

    def apply_window(df: DataFrame) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn(output_col, last_non_null.over(preceding_window))

    def apply_blockwise(df: DataFrame) -> DataFrame:
        blocks = _range_partition_into_blocks(df, keys, order)
        last_in_block = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
        block_summaries = blocks.groupBy(*keys, _BLOCK).agg(
            last_in_block.alias(_CARRIED)
        )
        block_summaries = block_summaries.withColumn(
            _CARRIED,
            F.last(_CARRIED, ignorenulls=True).over(_preceding_blocks_window(keys)),
        )
        preceding_window = _within_block_window(keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_results = blocks.withColumn(
            output_col, last_non_null.over(preceding_window)
        )
        return _broadcast_join(
            block_results, block_summaries, [*keys, _BLOCK]
        ).withColumn(output_col, F.coalesce(output_col, _CARRIED))

    return _apply_with_skew_handling(rows, keys, apply_window, apply_blockwise)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with their 1-based row number in ``output_col``."""
    if n < int(rows.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD_KEY)):
        # Below this threshold, Spark applies the group limit to each input partition before the shuffle.
        ranked = rows.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(rows, keys, order, output_col)
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform_regular: Transform,
    transform_hot: Transform,
) -> DataFrame:
    if not keys:
        return transform_hot(rows).select(*transform_regular(rows).columns)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return transform_regular(rows)
    regular_rows, hot_rows = hot_keys.split(rows)
    result = transform_regular(regular_rows)
    return result.union(transform_hot(hot_rows).select(*result.columns))


def _range_partition_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Use the input partition ID as a tiebreaker so that even identical rows are spread across blocks.
    sort_cols = [*keys, *order, _BLOCK]
    partitioned = rows.withColumn(_BLOCK, F.spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(rows), *sort_cols
    )
    position_cols = {
        _BLOCK: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    # Range boundaries come from a random sample, so materialize the blocks to keep them consistent across reads.
    return stash(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    )


def _within_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _BLOCK).orderBy(_POSITION)


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _broadcast_join(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: there is one row per hot group or block, and both are bounded by the shuffle partition count.
    return join_null_safe(rows, F.broadcast(summaries), keys)
