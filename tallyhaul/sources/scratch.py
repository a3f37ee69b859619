"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folder_lock = threading.Lock()
_application_folders: dict[tuple[str, str], tuple[HadoopFileSystem, str]] = {}
_stash_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhaul-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory. It is deleted on application exit."""
    return f"{_get_application_folder(spark)[1]}/{prefix}-{uuid.uuid4().hex}"


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    stash_dir = _get_application_folder(spark)[0].reserve(
        new_scratch_folder(spark, "stash")
    )
    rows.write.parquet(stash_dir)
    stashed_df = spark.read.schema(rows.schema).parquet(stash_dir)
    _stash_folders[stashed_df] = stash_dir
    return stashed_df


def release_stashes(*stashed_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stash`. They must not be read afterwards."""
    for df in stashed_dfs:
        _get_application_folder(df.sparkSession)[0].remove(_stash_folders.pop(df))


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Scope a :func:`stash` to a ``with`` block, so that long-running jobs do not accumulate scratch files."""
    stashed_df = stash(rows)
    try:
        yield stashed_df
    finally:
        release_stashes(stashed_df)


def _get_application_folder(spark: SparkSession) -> tuple[HadoopFileSystem, str]:
    """Return the file system and path of the application's scratch directory, creating it on first use."""
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _application_folder_lock:
        if cache_key not in _application_folders:
            fs = HadoopFileSystem(spark, checkpoint_dir)
            app_dir = fs.new_folder(checkpoint_dir, "tallyhaul-")
            fs.make(app_dir)
            fs.remove(app_dir, at_exit=True)
            _application_folders[cache_key] = fs, app_dir
    return _application_folders[cache_key]
