"""Test the report's JSON and HTML output. The markup in review comments is synthetic test data."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyhaul.plans.report import batch
from tallyhaul.plans.report.document import (
    JS_ASSIGNMENT_PREFIX,
    PLACEHOLDER,
    write_report,
)
from tallyhaul.plans.report.layout import DOCUMENT_LISTS
from tallyhaul.plans.report.records import parse_record_values
from tallyhaul.settings import STANDARD_REPORT, MissingSettingError
from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.tables import Sources
from tests.awkward import make_edge_case_tables
from tests.support import to_sorted_tuples, nulls_first, write_tables

GENERATED_AT = datetime(2026, 9, 13, 6, 5, tzinfo=UTC)


def read(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def extract_lists(document: dict) -> dict[str, list]:
    nested = {
        f"{grain}.{name}": rows
        for grain in ("monthly", "weekly")
        for name, rows in document[grain].items()
    }
    return nested | {
        name: rows for name, rows in document.items() if isinstance(rows, list)
    }


def extract_scalars(document: dict) -> list[tuple]:
    header = {
        name: value
        for name, value in document.items()
        if not isinstance(value, (list, dict))
    }
    scalars = [
        (
            section,
            row_number,
            field,
            *((None, value) if isinstance(value, str) else (value, None)),
        )
        for section, rows in {"header": [header], **extract_lists(document)}.items()
        for row_number, row in enumerate(rows, 1)
        for field, value in row.items()
    ]
    return sorted(scalars, key=nulls_first)


@pytest.fixture(scope="module")
def written(large, awkward_dir, tmp_path_factory):
    """Write a report using multiple tasks and return its output directory and records."""
    output_dir = tmp_path_factory.mktemp("report")
    (output_dir / "template.html").write_text(
        f"<h1>Звіт</h1><script>{PLACEHOLDER}</script>", encoding="utf-8"
    )
    sources = Sources.from_folder(large, awkward_dir)
    return output_dir, write_report(
        sources,
        STANDARD_REPORT,
        str(output_dir),
        str(output_dir / "template.html"),
        GENERATED_AT,
    )


def test_document_matches_numbered_records(written):
    output_dir, records_df = written
    document = read(output_dir / "report_data.json")
    assert list(extract_lists(document)) == list(DOCUMENT_LISTS)
    assert all(extract_lists(document).values())
    assert extract_scalars(document) == to_sorted_tuples(
        parse_record_values(records_df).drop("request_id")
    )
    assert document["generated_at"] == "2026-09-13 06:05 UTC"
    assert document["network_store_count"] == len(document["network_stores"])


def test_json_keeps_nulls_and_does_not_escape_unicode(written):
    text = (written[0] / "report_data.json").read_text(encoding="utf-8")
    assert all(
        fragment in text
        for fragment in ('"order_reference_id":null', "Їжак", "Żabia", "\U0001f44d")
    )


def test_html_embeds_document_and_escapes_script_tags_in_reviews(written):
    output_dir, _ = written
    html = (output_dir / "index.html").read_text(encoding="utf-8")
    embedded = json.loads(
        html.removeprefix(f"<h1>Звіт</h1><script>{JS_ASSIGNMENT_PREFIX}").removesuffix(
            ";</script>"
        )
    )
    assert embedded == read(output_dir / "report_data.json")
    assert any(
        "</script>" in review["comment"] for review in embedded["customer_reviews"]
    )
    assert html.count("</script>") == 1


def test_rerun_overwrites_document_and_writes_empty_lists(spark, awkward_dir, tmp_path):
    (tmp_path / "report_data.json").write_text("an earlier run")
    (tmp_path / "notes.txt").write_text("someone else's file")
    unknown_partner_settings = replace(
        STANDARD_REPORT, group_name='No "such" / partner', partner_display=None
    )
    write_report(
        Sources.from_folder(spark, awkward_dir), unknown_partner_settings, str(tmp_path)
    )

    document = read(tmp_path / "report_data.json")
    assert document["partner_display"] == 'No "such" / partner'
    assert {path: len(rows) for path, rows in extract_lists(document).items()} == {
        path: int(path == "acceptance_current") for path in DOCUMENT_LISTS
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "report_data.json",
    ]


def test_invalid_arguments_raise_before_writing(spark, awkward_dir, tmp_path):
    sources = Sources.from_folder(spark, awkward_dir)
    (tmp_path / "plain.html").write_text("<p></p>")
    with pytest.raises(MissingSettingError, match="output_dir"):
        write_report(sources, STANDARD_REPORT, "")
    with pytest.raises(ValueError, match="placeholder"):
        write_report(
            sources,
            STANDARD_REPORT,
            str(tmp_path / "out"),
            str(tmp_path / "plain.html"),
        )
    assert not (tmp_path / "out").exists()


def test_interrupted_batch_resumes_with_missing_documents(
    spark, written, tmp_path, monkeypatch
):
    defaults = {
        name: getattr(STANDARD_REPORT, name)
        for name in STANDARD_REPORT.__dataclass_fields__
    }
    requests = [
        {**defaults, "request_id": 1, "as_of": "2026-08-01"},
        {**defaults, "request_id": 2},
        {
            **defaults,
            "request_id": 3,
            "group_name": "PARTNER_B",
            "data_start": "2026-07-01",
            "as_of": "2026-08-20",
        },
        {**defaults, "request_id": 4, "as_of": None},
    ]
    data_dir = write_tables(
        tmp_path / "tables", **{**make_edge_case_tables(), "report_requests": requests}
    )
    sources = Sources.from_folder(spark, data_dir)
    output_dir = tmp_path / "reports"
    original_rename = HadoopFileSystem.rename

    def interrupt_second_document(fs, source, target):
        if target == f"{output_dir}/2.json":
            raise KeyboardInterrupt
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "rename", interrupt_second_document)
        batch.write_requested_reports(sources, str(output_dir))
    # Documents are finalized concurrently, so only the interrupted one is missing.
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "1.json",
        "3.json",
        "figures",
    ]
    original_mtime = (output_dir / "1.json").stat().st_mtime_ns

    outcomes = {
        row.request_id: row
        for row in batch.write_requested_reports(sources, str(output_dir)).collect()
    }
    assert (output_dir / "1.json").stat().st_mtime_ns == original_mtime
    assert tuple(outcomes.pop(4)) == (4, "rejected", None, None, None, None, None)
    assert sorted(path.name for path in output_dir.glob("*.json")) == [
        f"{report_id}.json" for report_id in sorted(outcomes)
    ]
    for request_id, outcome in outcomes.items():
        monthly_rows = read(output_dir / f"{request_id}.json")["monthly"]["financial"]
        assert (outcome.month_count, outcome.monthly_orders) == (
            len(monthly_rows),
            sum(row["orders"] for row in monthly_rows),
        )

    single_report = read(written[0] / "report_data.json")
    batch_report = read(output_dir / "2.json")
    assert batch_report == single_report | {
        "generated_at": batch_report["generated_at"]
    }
