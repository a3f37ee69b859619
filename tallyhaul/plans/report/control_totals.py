"""Control totals for each report section, used to reconcile warehouse-based reports with file-based ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallyhaul.functions import named
from tallyhaul.functions.measures import as_double
from tallyhaul.operators.joins import union_by_name
from tallyhaul.plans.report.records import REPORT_TABLES
from tallyhaul.plans.report.sections import SECTIONS, build_report_section
from tallyhaul.session import run_concurrently
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.scratch import new_scratch_folder, stash
from tallyhaul.sources.tables import CATALOG_PREFIX, Sources


def compute_control_totals(sources: Sources, settings: ReportSettings) -> DataFrame:
    """Compute the row count, non-null count and sum (total length for strings) of each column in each section."""

    def compute_section_totals(section_name: str) -> DataFrame:
        df = build_report_section(sources, section_name, settings)
        summary = df.agg(F.array(*map(_column_totals, df.schema)).alias("columns"))
        return stash(
            summary.select(F.lit(section_name).alias("section"), F.inline("columns"))
        )

    return union_by_name(
        *run_concurrently(sources.spark, compute_section_totals, SECTIONS)
    )


@contextmanager
def registered(spark: SparkSession, folder: str) -> Iterator[str]:
    """Register the report tables in ``folder`` as external tables in a temporary database and yield its name.

    The database is dropped on exit. The underlying data files are left intact.
    """
    database = f"tallyhaul_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{location}}",
        location=new_scratch_folder(spark, "database"),
    )
    try:
        for table in REPORT_TABLES:
            path = HadoopFileSystem(spark, folder).qualified(
                f"{folder}/{table}.parquet"
            )
            spark.catalog.createTable(f"{database}.{table}", path, "parquet")
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def catalog_report_sections(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Build all twenty sections from catalog tables and return control totals for each of their columns."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return compute_control_totals(Sources.at(spark, data_dir), settings)
    with registered(spark, data_dir) as database:
        return compute_control_totals(Sources.from_catalog(spark, database), settings)


def _column_totals(field: StructField) -> Column:
    numeric_value = (
        F.col(field.name)
        if isinstance(field.dataType, NumericType)
        else F.length(field.name)
    )
    counts = named(
        column_name=F.lit(field.name),
        row_count=F.count("*"),
        value_count=F.count(field.name),
    )
    return F.struct(*counts, F.sum(as_double(numeric_value)).alias("value_total"))
