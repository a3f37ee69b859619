"""Repartitioning and upsert helpers for writing to partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.operators.joins import join_null_safe, union_by_name
from tallyhaul.operators.sizing import estimate_write_tasks
from tallyhaul.sources.output import OutputTable


def repartition_for_write(rows: DataFrame, table: OutputTable) -> DataFrame:
    """Rebalance ``rows`` so that small table partitions get one file each and large ones are written in parallel."""
    return rows.hint("rebalance", *table.split_by)


def repartition_by_key_range(
    rows: DataFrame, table: OutputTable, *keys: str
) -> DataFrame:
    """Range-partition ``rows`` into fixed-size tasks, splitting large partitions of ``table`` by ``keys``.

    A task sorts all its rows before writing to a partitioned table. :func:`repartition_for_write` never splits one
    map task's output for a table partition, which in a fact table scan can be an entire input split. ``keys``
    should uniquely identify the rows.
    """
    return rows.repartitionByRange(estimate_write_tasks(rows), *table.split_by, *keys)


def upsert_sums(
    table: OutputTable,
    rows: DataFrame,
    keys: Sequence[str],
    mark: int,
    **derived_cols: Column,
) -> None:
    """Add the non-key columns of ``rows`` to the stored sums and recompute ``derived_cols``. Stash ``rows`` first."""
    partitions = table.parts_of(rows)
    measure_cols = [name for name in rows.columns if name not in keys]
    if table.exists():
        rows = union_by_name(rows, table.read(partitions))
    sums = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measure_cols))
    table.replace(
        repartition_for_write(sums.withColumns(derived_cols), table), partitions, mark
    )


def upsert(
    table: OutputTable,
    rows: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
    mark: int | None = None,
    search: Column | None = None,
) -> None:
    """Upsert ``rows`` into ``table`` on ``keys``, treating rows that do not satisfy ``keep`` as deletes.

    Only affected partitions are rewritten. If ``keys`` does not include the partition column, existing rows are
    located by scanning the keys in the partitions that match ``search``. ``rows`` is read several times, so
    materialize it with ``stash`` first.
    """
    rows_to_write = rows if keep is None else rows.filter(keep)
    if not table.exists():
        table.replace(repartition_for_write(rows_to_write, table), mark=mark)
        return
    incoming_keys = rows.select(*keys)
    partition_col = table.split_by[0]
    partition_values = rows.select(partition_col)
    if partition_col not in keys:
        existing_rows = table.read() if search is None else table.read().filter(search)
        partition_values = partition_values.union(
            join_null_safe(existing_rows, incoming_keys, keys, "left_semi").select(
                partition_col
            )
        )
    affected_partitions = table.parts_of(partition_values)
    unchanged_rows = join_null_safe(
        table.read(affected_partitions), incoming_keys, keys, "left_anti"
    )
    table.replace(
        repartition_for_write(rows_to_write.unionByName(unchanged_rows), table),
        affected_partitions,
        mark,
    )
