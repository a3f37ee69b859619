"""Load the source tables from Parquet files or a catalog as schema-validated DataFrames."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.schemas import SCHEMAS, validate_schema

# Marks a location as a database name rather than a data directory.
CATALOG_PREFIX = "catalog:"


class Sources:
    """Lazily loads each source table and validates it against its declared schema."""

    def __init__(
        self, spark: SparkSession, table_loader: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Sources:
        """Read tables from a directory, or from a database if ``location`` is ``catalog:<database>``."""
        if str(location).startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
        return cls.from_folder(spark, location)

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read tables from ``<source_dir>/<table>.parquet``, each a single file or a directory of files."""
        return cls(
            spark, lambda table: spark.read.parquet(f"{source_dir}/{table}.parquet")
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> Sources:
        """Read tables or views from ``database``; ``name_overrides`` maps a table to its catalog name, if different."""
        name_overrides = name_overrides or {}
        return cls(
            spark,
            lambda table: spark.table(f"{database}.{name_overrides.get(table, table)}"),
        )

    def table(self, name: str) -> DataFrame:
        """Return the declared columns of table ``name``, validating its schema on first access."""
        if name not in self._opened:
            df = self._open_table(name)
            validate_schema(name, df.schema)
            declared_cols = SCHEMAS[name].names
            self._opened[name] = (
                df if df.columns == declared_cols else df.select(*declared_cols)
            )
        return self._opened[name]

    @property
    def orders(self) -> DataFrame:
        """One row per placed order."""
        return self.table("orders_fact")

    @property
    def stores(self) -> DataFrame:
        """The store catalogue, in which a store can have several rows."""
        return self.table("stores_dim")

    @property
    def resolutions(self) -> DataFrame:
        """The reason and actor for order failures and refunds; zero or more rows per order."""
        return self.table("order_resolution")

    @property
    def metrics(self) -> DataFrame:
        """Weekly acceptance, availability and rating of each store, with their weights."""
        return self.table("store_weekly_metrics")

    @property
    def reviews(self) -> DataFrame:
        """One row per submitted review."""
        return self.table("rating_history")

    @property
    def changes(self) -> DataFrame:
        """Late-arriving order changes: full-row upserts and deletes."""
        return self.table("order_changes")

    @property
    def requests(self) -> DataFrame:
        """One row of settings per requested report."""
        return self.table("report_requests")

    @property
    def tags(self) -> DataFrame:
        """Topic tags that support staff assigned to a subset of the reviews."""
        return self.table("review_tags")

    @property
    def calendar(self) -> DataFrame:
        """The date range and spend of each campaign per treatment or holdout store."""
        return self.table("campaign_calendar")

    def has(self, name: str) -> bool:
        """Return whether table ``name`` exists, for jobs that treat it as optional."""
        try:
            self.table(name)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
        return name in self._opened


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<source_dir>/<table>.parquet`` with its declared schema, picking up new files as they arrive."""
    if str(source_dir).startswith(CATALOG_PREFIX):
        raise ValueError(
            "Streams follow arriving files, and need the folder of the tables"
        )
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source_dir}/{table}.parquet"
    if HadoopFileSystem(spark, path).is_folder(path):
        return reader.parquet(path)
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(source_dir))
    return reader.parquet(f"{escaped_dir}/{{{table}.parquet}}")
