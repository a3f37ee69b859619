"""Run vectorised Python in Spark tasks on slices of bounded byte size, regardless of the Arrow batch size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhaul
from tallyhaul.llm.ragged import lengths_to_offsets
from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.scratch import new_scratch_folder

SLICE_BYTES = 1 << 20
# Spark's default 64 MB batch is held in several copies, off-heap and in Python. An explicit session value is preserved.
BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

type Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of ``return_type`` that calls ``func`` on slices of at most ``SLICE_BYTES`` plus one value."""

    def apply_to_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, stop in slice_bounds(_value_sizes(column)):
                yield func(column[start:stop])
        _release_memory()

    _configure_arrow_batch_size(spark)
    return F.arrow_udf(apply_to_slices, return_type)


def map_slices(
    df: DataFrame, payload_col: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, limiting ``payload_col`` in each batch to ``SLICE_BYTES`` plus one value."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, stop in slice_bounds(_value_sizes(batch[payload_col])):
                yield batch[start:stop]

    def apply_to_slices(batches: Batches) -> Batches:
        yield from func(split_batches(batches))
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors via the shared scratch folder, so it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps:
            return
        package_dir = Path(tallyhaul.__file__).parent
        buffer = io.BytesIO()
        # If the package was imported from an archive, it was already distributed at job submission.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_scratch_folder(spark, 'library')}.zip"
            HadoopFileSystem(spark, path).publish(path, [buffer.getvalue()])
            sc.addPyFile(path)
        _shipped_apps.add(sc.applicationId)


def slice_bounds(sizes: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return ``(start, stop)`` row ranges whose ``sizes``, excluding the last row, sum to less than ``SLICE_BYTES``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    return pairwise([*np.unique(slice_ids, return_index=True)[1].tolist(), len(sizes)])


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*BATCH_BYTES_CONF)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive tasks, and what they retain is unavailable to JVM stages."""
    pa.default_memory_pool().release_unused()


def _value_sizes(column: pa.Array) -> np.ndarray:
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return sizes.fill_null(0).to_numpy()
