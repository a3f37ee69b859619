"""Raw binary file I/O using Spark's readers and writers, which support any file system and tolerate task failures."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.sources.files import HadoopFileSystem

# This encoding maps every byte to exactly one character.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def write_records(
    records: DataFrame,
    directory: str,
    delimiter: bytes,
    records_per_file: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write each row's binary ``content``, followed by ``delimiter``, to files in a new ``directory``.

    The text writer copies string bytes verbatim and appends a line separator, which can be any byte sequence. It
    also gives the files a ``.txt`` extension even though they are binary.
    """
    writer = records.select(
        *partition_by, F.col("content").cast("string")
    ).write.partitionBy(*partition_by)
    writer.options(
        encoding=_BYTE_PRESERVING_ENCODING, maxRecordsPerFile=records_per_file
    )
    writer.text(
        directory,
        compression="none",
        lineSep=delimiter.decode(_BYTE_PRESERVING_ENCODING),
    )


def read_records(spark: SparkSession, directory: str, delimiter: bytes) -> DataFrame:
    """Read the ``file`` name and ``content`` of each record in ``directory``. A missing directory yields no rows.

    Each task holds one record at a time, and large files are split across tasks. Records must not contain
    ``delimiter``, and files must not start with a UTF-8 byte order mark, which the text reader strips.
    """
    if not HadoopFileSystem(spark, directory).exists(directory):
        return spark.range(0).selectExpr("'' AS file", "X'' AS content")
    records = spark.read.options(encoding=_BYTE_PRESERVING_ENCODING).text(
        directory, lineSep=delimiter.decode(_BYTE_PRESERVING_ENCODING)
    )
    return records.select(
        *named(file=F.col("_metadata.file_name"), content=F.col("value").cast("binary"))
    )


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``file`` name and ``content`` of each file in ``directory``. A missing directory yields no rows."""
    return _files(spark, directory).select("file", "content")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file`` name, ``uri`` and ``length`` of each file. Files are not opened, so there is no size limit."""
    return _files(spark, directory).drop("content")


def read_range(uri: str, offset: int, size: int) -> bytes:
    """Read up to ``size`` bytes at ``offset``, for use in tasks. Arrow must support the file system of ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(size, offset)


@lru_cache(maxsize=1)
def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _files(spark: SparkSession, directory: str) -> DataFrame:
    if not HadoopFileSystem(spark, directory).exists(directory):
        return spark.range(0).selectExpr(
            "'' AS file", "'' AS uri", "id AS length", "X'' AS content"
        )
    metadata_cols = named(
        file=F.col("_metadata.file_name"), uri=F.col("_metadata.file_path")
    )
    return (
        spark.read.format("binaryFile")
        .load(directory)
        .select(*metadata_cols, "length", "content")
    )
