"""Base class for tables maintained by a streaming query with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhaul.operators.writing import upsert
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import stashed

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows without bound when there is no watermark, so store it on disk. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingTable(ABC):
    """A streaming job whose checkpoint and output table are stored under ``folder``.

    Each table's commit marker records the ID of the last micro-batch written to it. If the job stops after that
    write but before Spark's own commit, Spark replays the batch and the marker is used to skip it.
    """

    keys: tuple[str, ...]
    split_by: str | None = None
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.table = OutputTable(
            spark, f"{folder}/table", split_by=[self.split_by] if self.split_by else []
        )
        # The last table written by merge(). Jobs with auxiliary tables override this.
        self.last_written = self.table

    @abstractmethod
    def updates(self, *inputs: DataFrame) -> DataFrame:
        """Return the stream of rows to merge into the table."""

    def keep(self) -> Column | None:
        """Return an optional predicate that updated rows must satisfy to remain in the table."""
        return None

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, recording its ID as the commit marker."""
        upsert(self.table, rows, self.keys, self.keep(), batch_id)

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def start(self, *inputs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless ``every`` sets a processing-time trigger."""
        writer = (
            self.updates(*inputs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*inputs).awaitTermination()
        return self.read()

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        last_batch_id = self.last_written.mark()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint in {self.folder} is older than its table; start in a new folder"
            )
        # Spark only commits state for batches that are computed, so materialize replayed batches too.
        with stashed(rows) as batch:
            if batch_id != last_batch_id:
                self.merge(batch, batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
