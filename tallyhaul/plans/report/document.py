"""Write a report as a nested JSON document and, given a template, as an HTML page.

Executors render and sort the document's lines and write them as text part files, which are then concatenated on the
file system. No process ever holds a full document in memory.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.plans.report.layout import DOCUMENT_LISTS, HEADER
from tallyhaul.plans.report.records import parse_record_values, build_report_records
from tallyhaul.plans.report.scope import REQUEST_ID, ReportScope
from tallyhaul.session import run_concurrently
from tallyhaul.settings import STANDARD_REPORT, MissingSettingError, ReportSettings
from tallyhaul.sources.files import FileContent, HadoopFileSystem
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

# Page templates depend on these file names, the placeholder, and the JavaScript statement that replaces it.
DOCUMENT_NAME = "report_data.json"
PAGE_NAME = "index.html"
PLACEHOLDER = "/*__REPORT_DATA__*/"
JS_ASSIGNMENT_PREFIX = "const REPORT_DATA = "


def write_report(
    sources: Sources,
    settings: ReportSettings,
    output_dir: str,
    template_path: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write ``report_data.json`` to ``output_dir``, and ``index.html`` if there is a template.

    Each file takes the place of an earlier one only when it is complete. Returns the report's records.
    """
    if not output_dir:
        raise MissingSettingError("Missing required report setting: output_dir")
    template = _read_template(sources.spark, template_path) if template_path else None
    records = build_report_records(ReportScope(sources, {0: settings}), generated_at)
    write_documents(records, output_dir, {0: DOCUMENT_NAME})
    if template:
        first, *rest = template.split(PLACEHOLDER)
        js_assignment = (
            JS_ASSIGNMENT_PREFIX,
            FileContent(f"{output_dir}/{DOCUMENT_NAME}"),
            ";",
        )
        fragments = [
            first,
            *(fragment for text in rest for fragment in (*js_assignment, text)),
        ]
        HadoopFileSystem(sources.spark, output_dir).publish(
            f"{output_dir}/{PAGE_NAME}", fragments
        )
    return records


def write_documents(
    records: DataFrame, output_dir: str, file_names: Mapping[int, str]
) -> None:
    """Write one document per request in ``records``, named by ``file_names``. Partial writes are never visible."""
    fs = HadoopFileSystem(records.sparkSession, output_dir)
    lines = (
        _build_document_lines(records)
        .orderBy(REQUEST_ID, "list_no", "record_no")
        .select(REQUEST_ID, "line")
    )
    with fs.staging(output_dir) as staging_dir:

        def merge_part_files(request_id: int) -> None:
            partition_dir = f"{staging_dir}/{REQUEST_ID}={request_id}"
            part_files = [
                f"{partition_dir}/{name}"
                for name in sorted(fs.names(partition_dir), key=_part_file_sort_key)
            ]
            fs.join(part_files, f"{output_dir}/{file_names[request_id]}")

        lines.write.partitionBy(REQUEST_ID).text(staging_dir, compression="none")
        run_concurrently(records.sparkSession, merge_part_files, file_names)


def partner_report(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Write one partner's full report and return all of its values except the ``generated_at`` timestamp."""
    records = write_report(
        Sources.at(spark, data_dir), settings, new_scratch_folder(spark, "report")
    )
    return (
        parse_record_values(records)
        .filter(F.col("field_name") != "generated_at")
        .drop(REQUEST_ID)
    )


def _read_template(spark: SparkSession, path: str) -> str:
    template = HadoopFileSystem(spark, path).read_text(str(path))
    if PLACEHOLDER not in template:
        raise ValueError(
            f"The page template {path} lacks the placeholder {PLACEHOLDER}"
        )
    return template


def _build_document_lines(records: DataFrame) -> DataFrame:
    """Build the text lines that form each JSON document when sorted by ``list_no`` and ``record_no``."""
    is_header = F.col("section") == HEADER.name
    # Escape "<" so that review text cannot close the page's script element. The parsed JSON is unchanged.
    escaped_record = F.replace("record", F.lit("<"), F.lit("\\u003c"))
    line = (
        F.when(
            is_header,
            F.concat(F.left(escaped_record, F.length(escaped_record) - 1), F.lit(",")),
        )
        .when(F.col("record_no") == 1, F.concat(F.lit("  "), escaped_record))
        .otherwise(F.concat(F.lit(", "), escaped_record))
    )
    list_no = F.array_position(F.lit(list(DOCUMENT_LISTS)), F.col("section")) - 1
    record_lines = records.select(
        REQUEST_ID, list_no.alias("list_no"), "record_no", line.alias("line")
    )
    delimiters = F.posexplode(
        F.lit(_build_json_delimiters(list(DOCUMENT_LISTS)))
    ).alias("list_no", "line")
    return record_lines.unionByName(
        records.filter(is_header).select(
            REQUEST_ID, delimiters, F.lit(0).alias("record_no")
        )
    )


def _build_json_delimiters(paths: list[str]) -> list[str]:
    """Return the delimiter before each JSON array, which also closes the previous one, and the document terminator."""
    delimiters = []
    for previous_path, path in pairwise(["", *paths, ""]):
        previous_parent = previous_path.rpartition(".")[0]
        parent, _, name = path.rpartition(".")
        closing = "]}" if previous_parent and previous_parent != parent else "]"
        opening = (
            f'"{parent}": {{"{name}": ['
            if parent and parent != previous_parent
            else f'"{name}": ['
        )
        if not previous_path:
            delimiters.append(opening)
        else:
            delimiters.append(f"{closing},\n{opening}" if path else f"{closing}}}")
    return delimiters


def _part_file_sort_key(part_name: str) -> tuple[int, int]:
    task_id, file_index = re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", part_name).groups()
    return int(task_id), int(file_index)
