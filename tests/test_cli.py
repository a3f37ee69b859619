"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

import json

import pytest

from tallyhaul import STANDARD_REPORT, Sources
from tallyhaul.cli import main
from tallyhaul.plans.report.control_totals import registered
from tallyhaul.plans.report.sections import build_report_section
from tests.support import to_sorted_tuples, make_change, order, review, store

PARTNER_ARGS = ["--country", "ua", "--group", "PARTNER_A", "--data-start", "2026-01-01"]


@pytest.fixture
def data(spark, tables) -> list[str]:
    data_dir = tables(
        orders_fact=[order(order_id=1), order(order_id=2, day="2026-07-01")],
        stores_dim=[store()],
        rating_history=[review(stars=1)],
        order_changes=[make_change(1, 2, deleted=True)],
    )
    return ["--data", data_dir]


def test_report_writes_json_document(data, tmp_path):
    assert (
        main(
            [
                "report",
                *data,
                *PARTNER_ARGS,
                "--as-of",
                "2026-08-05",
                "--display",
                "A",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    document = json.loads((tmp_path / "report_data.json").read_text(encoding="utf-8"))
    assert (document["partner_display"], document["data_end"]) == ("A", "2026-07-31")
    assert [month["period"] for month in document["monthly"]["financial"]] == [
        "2026-07"
    ]


def test_error_names_missing_required_argument(data, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", *data, *PARTNER_ARGS, "--output", str(tmp_path)])
    assert "required: --as-of" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("load-mart", "", 2),
        ("export-reviews", "", 1),
        ("merge-orders", "", 1),
        ("order-history", "", 3),
        ("daily-totals", "", 1),
        ("panel-history --week 2026-08-12", "", 1),
        ("backfill --first 2026-08-10 --last 2026-08-24", "", 2),
        ("stream complaint-feed", "table", 1),
    ],
)
def test_jobs_write_output_tables(spark, data, tmp_path, command, table, rows):
    assert main([*command.split(), *data, "--output", str(tmp_path)]) == 0
    assert (
        spark.read.load(
            str(tmp_path / table), "json" if "export" in command else "parquet"
        ).count()
        == rows
    )


def test_query_accepts_settings_and_does_not_overwrite_output(
    spark, data, tmp_path, capsys
):
    command = [
        "query",
        "financial_monthly",
        *data,
        "--as-of",
        "2026-08-05",
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(command) == 0
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "result")), "period") == [
        ("2026-07",)
    ]
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err


def test_single_section_reads_only_required_catalog_tables(
    spark, data, tmp_path, capsys
):
    with registered(spark, data[1]) as database:
        spark.sql(f"DROP TABLE {database}.rating_history")
        assert (
            main(
                [
                    "query",
                    "financial_weekly",
                    "--database",
                    database,
                    "--output",
                    str(tmp_path / "weeks"),
                ]
            )
            == 0
        )
        assert main(["query", "customer_reviews", "--database", database]) == 1
        with pytest.raises(ValueError, match="no report section 'profits'"):
            build_report_section(
                Sources.from_catalog(spark, database), "profits", STANDARD_REPORT
            )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "weeks")), "period", "orders"
    ) == [("2026-08-10", 1)]
    assert "rating_history" in capsys.readouterr().err
    assert main(["query", "customer_reviews", *data]) == 0


def test_errors_are_reported_to_stderr(data, tmp_path, capsys):
    assert main(["query", "no_such_query", *data]) == 1
    assert main(["validate", "--data", str(tmp_path)]) == 1
    errors = capsys.readouterr().err
    assert (
        "There is no query 'no_such_query'" in errors and "stores_dim.parquet" in errors
    )


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "partner_report " in capsys.readouterr().out
