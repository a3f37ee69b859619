"""Size estimates that operators use to choose between a regular plan and one that splits hot keys.

They affect only how work is distributed across tasks, never the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhaul.functions.measures import sum_columns

ROWS_PER_TASK_CONF = ("spark.tallyhaul.hotKeyRows", "250000")
ROWS_PER_WRITE_TASK_CONF = ("spark.tallyhaul.writeTaskRows", "250000")
BROADCAST_THRESHOLD_CONF = ("spark.sql.autoBroadcastJoinThreshold", "10m")

SALT_BUCKETS_COLUMN = "_slices"
_KEY_HASH_COLUMN = "_key_hash"
_SAMPLED_ROWS_PER_TASK = 100


def _get_conf_bytes(rows: DataFrame, conf_entry: tuple[str, str]) -> int:
    raw_value = rows.sparkSession.conf.get(*conf_entry)
    size_match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value.strip().lower())
    if not size_match:
        raise ValueError(
            f"{conf_entry[0]} must be a size such as 64m, not {raw_value!r}"
        )
    return int(size_match[1]) * 1024 ** ["", "k", "m", "g", "t", "p"].index(
        size_match[2]
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_write_tasks(rows: DataFrame) -> int:
    """Count ``rows`` and return the number of tasks needed to write them."""
    rows_per_task = int(rows.sparkSession.conf.get(*ROWS_PER_WRITE_TASK_CONF))
    return max(1, math.ceil(rows.count() / rows_per_task))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest input table from file listings alone. Unknown sizes count as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def fits_broadcast(rows: DataFrame, min_limit_bytes: int = 0) -> bool:
    """Measure whether ``rows`` fits within the larger of the broadcast threshold and ``min_limit_bytes``.

    Always returns False if broadcast joins are disabled in the session.
    """
    limit = _get_conf_bytes(rows, BROADCAST_THRESHOLD_CONF)
    return limit > 0 and _fits_byte_limit(rows, max(limit, min_limit_bytes))


@lru_cache(maxsize=8)
def _fits_byte_limit(rows: DataFrame, limit: int) -> bool:
    fixed_row_bytes = 8 * (len(rows.columns) + 1)
    variable_lengths = []
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable_lengths.append(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            variable_lengths.append(F.octet_length(F.col(field.name).cast("string")))
    if not variable_lengths:
        # Checking for a row past the limit avoids a shuffle and stops early on a large table.
        return not rows.select().offset(limit // fixed_row_bytes).take(1)
    return (
        rows.agg(F.sum(sum_columns(variable_lengths) + fixed_row_bytes)).first()[0] or 0
    ) <= limit


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, and the number of salt buckets each needs."""

    keys: Sequence[str]
    slices: DataFrame

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_BUCKETS_COLUMN``, which is null for keys that are not hot."""
        # Safe to broadcast: find_hot_keys returns at most one key per shuffle partition, regardless of data size.
        hashed = rows.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*self.keys))
        return hashed.join(F.broadcast(self.slices), _KEY_HASH_COLUMN, "left").drop(
            _KEY_HASH_COLUMN
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        tagged = self.tag(rows)
        is_regular = F.col(SALT_BUCKETS_COLUMN).isNull()
        return tagged.filter(is_regular).drop(SALT_BUCKETS_COLUMN), tagged.filter(
            ~is_regular
        ).drop(SALT_BUCKETS_COLUMN)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys, including null, by sampling the key columns. Return None if there are none.

    With P shuffle partitions, at most P keys are returned. Any other key has less than 1/P of the rows, which is
    no more than an average task processes.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(rows)
    rows_per_task = int(spark.conf.get(*ROWS_PER_TASK_CONF))
    sampled_per_task = min(rows_per_task, _SAMPLED_ROWS_PER_TASK)
    sample = rows.select(F.xxhash64(*keys).alias(_KEY_HASH_COLUMN)).sample(
        sampled_per_task / rows_per_task, seed=0
    )
    counts = (
        sample.groupBy(_KEY_HASH_COLUMN)
        .count()
        .filter(F.col("count") > sampled_per_task)
    )
    hot_key_counts = dict(
        counts.orderBy(F.desc("count")).limit(num_partitions).collect()
    )
    if not hot_key_counts:
        return None
    sampled_per_bucket = max(
        sampled_per_task, sum(hot_key_counts.values()) / num_partitions
    )
    salt_buckets = [
        math.ceil(count / sampled_per_bucket) for count in hot_key_counts.values()
    ]
    return HotKeys(
        keys,
        spark.createDataFrame(
            pa.table(
                {
                    _KEY_HASH_COLUMN: list(hot_key_counts),
                    SALT_BUCKETS_COLUMN: salt_buckets,
                }
            )
        ),
    )
