"""Output tables stored as plain Parquet or JSON files, which any reader can open and a rerun can overwrite.

Spark's overwrite mode deletes the old files before the new ones are complete, and cannot overwrite a table it is
reading. Rows are therefore staged in a hidden directory. A small state file then records the commit, and renames
apply it. A job that fails before the commit leaves the old table intact; after it, the next access finishes the renames.

Output from earlier runs is never deleted. It is archived under ``_superseded``, which readers ignore. Concurrent
writes to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhaul.sources.files import HadoopFileSystem

STATE, SUPERSEDED = "_table", "_superseded"


class OutputTable:
    """A table stored in ``table_dir``. Partitions of the first ``split_by`` column can be overwritten individually.

    Partition values must be dates, numbers or strings that need no escaping. A table that is always fully overwritten
    can use a ``subfolder``, which is swapped as a unit so readers never mix old and new partitions, even after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        split_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        subfolder: str = "",
    ) -> None:
        self.spark = spark
        self.folder = str(table_dir)
        self.split_by = list(split_by)
        self._format = file_format
        self._options = dict(options or {})
        self._subfolder = subfolder
        self._files = HadoopFileSystem(spark, table_dir)
        # Directory entries written by this instance, as of the last version it committed.
        self._written: set[str] = set()
        self._edition: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(self._state())

    def mark(self):
        """Return the progress marker saved by the last writer, if any."""
        return self._state().get("mark")

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given partitions, using the stored schema."""
        if not (state := self._state()):
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        schema = StructType.fromJson(state["schema"])
        base_path = f"{self.folder}/{self._subfolder}"
        paths = (
            [base_path]
            if parts is None
            else [base_path + name for name in self._entries(parts)]
        )
        if not paths:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
        return self.spark.read.load(
            paths, self._format, schema, basePath=base_path
        ).select(*schema.names)

    def replace(
        self, rows: DataFrame, parts: Iterable | None = None, mark=None
    ) -> None:
        """Overwrite the table, or the given partitions, with ``rows``. A listed partition with no rows is emptied."""
        previous_state, (version, staged_entries) = self._state(), self._stage(rows)
        parts = None if parts is None else list(parts)
        if parts is not None and (
            unexpected_partitions := sorted(
                set(staged_entries) - self._part_names(parts)
            )
        ):
            raise ValueError(
                f"Rows for {self.folder} lie outside the parts being replaced: {unexpected_partitions}"
            )
        replaced_entries = self._entries(parts)
        archive_dir = self._files.reserve(f"{self.folder}/{SUPERSEDED}/{version}")
        self._switch(rows.schema, mark, version, replaced_entries, previous_state)
        if self._written.issuperset(replaced_entries):
            self._files.remove(archive_dir)
        self._written.update(staged_entries)

    def append(self, rows: DataFrame, mark=None) -> None:
        """Append ``rows`` as new files."""
        previous_state, (version, _) = self._state(), self._stage(rows)
        self._switch(rows.schema, mark, version, [], previous_state)

    def parts_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in ``rows``: one per directory, regardless of row count."""
        return [
            value for (value,) in rows.select(self.split_by[0]).distinct().collect()
        ]

    def _part_names(self, parts: Iterable) -> set[str]:
        return {f"{self.split_by[0]}={value}" for value in parts}

    def _entries(self, parts: Iterable | None) -> list[str]:
        names = self._files.names(self.folder)
        return (
            names
            if parts is None
            else sorted(self._part_names(parts).intersection(names))
        )

    def _stage(self, rows: DataFrame) -> tuple[str, list[str]]:
        if not self.exists() and self._files.names(self.folder):
            raise FileExistsError(
                f"{self.folder} holds files of another kind; choose an empty folder"
            )
        version = uuid.uuid4().hex
        staging_dir = self._files.reserve(self._staging(version))
        rows.write.save(
            f"{staging_dir}/{self._subfolder}",
            self._format,
            partitionBy=self.split_by,
            **self._options,
        )
        return version, self._files.names(staging_dir)

    def _switch(
        self,
        schema: StructType,
        mark,
        version: str,
        replaced_entries: list[str],
        previous_state: dict,
    ) -> None:
        if self._state() != previous_state:
            raise FileExistsError(
                f"{self.folder} was written by another job in the meantime"
            )
        if previous_state.get("edition") != self._edition:
            self._written.clear()
        self._edition = version
        self._save(
            {
                "schema": schema.jsonValue(),
                "mark": mark,
                "edition": version,
                "retiring": replaced_entries,
            }
        )
        self._state()
        self._files.remove(self._staging(version))

    def _state(self) -> dict:
        """Apply any pending commit, then return the table state, including its schema and progress marker."""
        path = f"{self.folder}/{STATE}"
        state = (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )
        if "retiring" in state:
            version = state["edition"]
            replaced_entries = state.pop("retiring")
            archive_dir = f"{self.folder}/{SUPERSEDED}/{version}"
            self._files.move(
                set(replaced_entries).difference(self._files.names(archive_dir)),
                self.folder,
                archive_dir,
            )
            self._files.move(
                self._files.names(self._staging(version)),
                self._staging(version),
                self.folder,
            )
            self._save(state)
        return state

    def _save(self, state: dict) -> None:
        self._files.publish(f"{self.folder}/{STATE}", [json.dumps(state)])

    def _staging(self, version: str) -> str:
        return f"{self.folder}/_staging-{version}"
