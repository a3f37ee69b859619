"""Command-line interface: one subcommand per job that writes files, and ``query`` for everything else."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhaul.plans.loads.backfill import backfill_history
from tallyhaul.plans.loads.corrections import write_corrected_orders
from tallyhaul.plans.loads.daily_totals import DailyTotals
from tallyhaul.plans.loads.export import export_reviews
from tallyhaul.plans.loads.mart import OrderMart
from tallyhaul.plans.loads.order_history import write_order_history
from tallyhaul.plans.loads.panel_history import write_panel_history
from tallyhaul.plans.loads.validation import validate
from tallyhaul.plans.report.batch import write_requested_reports
from tallyhaul.plans.report.document import write_report
from tallyhaul.queries import discover_queries
from tallyhaul.session import get_local_session
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import CATALOG_PREFIX, Sources, read_stream
from tallyhaul.streaming import orders, quality, reviews

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 50

# Job name -> (job class, streaming source tables, static tables).
STREAMING_JOBS = {
    "weekly-financials": (orders.WeeklyFinancials, ["orders_fact"], ["stores_dim"]),
    "failure-alerts": (orders.FailureAlerts, ["orders_fact"], []),
    "failure-reasons": (orders.FailureReasons, ["orders_fact", "order_resolution"], []),
    "latest-orders": (orders.LatestOrders, ["order_changes"], []),
    "latest-quality": (quality.LatestQuality, ["store_weekly_metrics"], []),
    "complaint-feed": (reviews.ComplaintFeed, ["rating_history"], ["orders_fact"]),
    "rating-windows": (reviews.RatingWindows, ["rating_history"], []),
    "complaint-bursts": (reviews.ComplaintBursts, ["rating_history"], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = (
        get_local_session(arguments.local)
        if arguments.local
        else SparkSession.builder.getOrCreate()
    )
    try:
        arguments.run(Sources.at(spark, arguments.data), arguments)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"tallyhaul {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _write_report(sources: Sources, arguments: Arguments) -> None:
    """Write one partner's report as JSON and, if a template is given, render it as a page."""
    write_report(
        sources,
        ReportSettings(**_get_setting_overrides(arguments)),
        arguments.output,
        arguments.template,
    )


def _write_pending_reports(sources: Sources, arguments: Arguments) -> None:
    """Write the pending reports listed in the requests table."""
    write_requested_reports(sources, arguments.output).groupBy("status").count().show()


def _validate_sources(sources: Sources, arguments: Arguments) -> None:
    """Validate the report's source tables and count the rows that violate each rule."""
    validate(sources).show(MAX_DISPLAY_ROWS, truncate=False)


def _run_backfill(sources: Sources, arguments: Arguments) -> None:
    """Backfill the four-week headline metrics for a range of Mondays."""
    backfill_history(
        sources, arguments.output, arguments.first, arguments.last, arguments.redo
    )


def _load_mart(sources: Sources, arguments: Arguments) -> None:
    """Load the order mart and its quarantine table."""
    OrderMart(sources.spark, arguments.output).load(sources.orders, sources.stores)


def _export_reviews(sources: Sources, arguments: Arguments) -> None:
    """Export all reviews as JSON lines."""
    export_reviews(sources.reviews, sources.orders, arguments.output)


def _write_panel_history(sources: Sources, arguments: Arguments) -> None:
    """Write the weekly panel data for all stores."""
    write_panel_history(sources, arguments.output, arguments.week)


def _merge_orders(sources: Sources, arguments: Arguments) -> None:
    """Write the orders with all corrections applied."""
    write_corrected_orders(sources.orders, sources.changes, arguments.output)


def _write_order_history(sources: Sources, arguments: Arguments) -> None:
    """Write every version of every order with its validity period (SCD Type 2)."""
    write_order_history(sources.orders, sources.changes, arguments.output)


def _refresh_daily_totals(sources: Sources, arguments: Arguments) -> None:
    """Build the daily store totals if needed, then refresh the days affected by new corrections."""
    totals = DailyTotals(sources.spark, arguments.output)
    if arguments.rebuild or not totals.table.exists():
        totals.build(sources.orders)
    totals.catch_up(sources.orders, sources.changes)


def _run_stream(sources: Sources, arguments: Arguments) -> None:
    """Start or resume a streaming job."""
    job_class, streaming_tables, static_tables = STREAMING_JOBS[arguments.name]
    job = job_class(sources.spark, arguments.output, *map(sources.table, static_tables))
    streams = [
        read_stream(sources.spark, arguments.data, table, arguments.files_per_batch)
        for table in streaming_tables
    ]
    job.start(*streams, every=arguments.every).awaitTermination()


def _run_query(sources: Sources, arguments: Arguments) -> None:
    """Run a predefined query and show its first rows, or write the full result to a new Parquet directory."""
    query = discover_queries().get(arguments.name)
    overrides = _get_setting_overrides(arguments)
    if query is None:
        raise ValueError(
            f"There is no query {arguments.name!r}; the command 'list' shows them all"
        )
    if overrides and "settings" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{arguments.name} covers all partners and dates, and takes no report settings"
        )
    options = (
        {"settings": replace(STANDARD_REPORT, **{"partner_display": None, **overrides})}
        if overrides
        else {}
    )
    result_df = query(sources.spark, arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _catalog_location(database: str) -> str:
    return CATALOG_PREFIX + database


def _get_setting_overrides(arguments: Arguments) -> dict:
    values = {
        field.name: getattr(arguments, field.name) for field in fields(ReportSettings)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhaul", description="Partner reports and store analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready queries.")

    def add_command(
        name: str, handler: Callable, output: bool = True, catalog: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds <table>.parquet for each source",
        )
        if catalog:
            help_text = "catalog database that holds the source tables"
            source_group.add_argument(
                "--database",
                dest="data",
                metavar="NAME",
                type=_catalog_location,
                help=help_text,
            )
        if output:
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                required=True,
                help="where the job keeps its output",
            )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of the cluster",
        )
        return subparser

    report = add_command("report", _write_report)
    _add_settings_arguments(report, required=True)
    report.add_argument(
        "--template", metavar="FILE", help="page template to fill with the report"
    )

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first as-of date"
    )
    backfill.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last as-of date"
    )
    backfill.add_argument(
        "--redo", action="store_true", help="compute finished dates again"
    )

    stream = add_command("stream", _run_stream, catalog=False)
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most input files per micro-batch"
    )

    query = add_command("query", _run_query, output=False)
    query.add_argument("name")
    query.add_argument(
        "--output", metavar="FOLDER", help="new folder for the whole result"
    )
    _add_settings_arguments(query, required=False)

    add_command("panel-history", _write_panel_history).add_argument(
        "--week",
        type=date.fromisoformat,
        action="append",
        help="rewrite only this day's week; can be repeated",
    )
    add_command("daily-totals", _refresh_daily_totals).add_argument(
        "--rebuild", action="store_true", help="build all days anew"
    )
    add_command("reports", _write_pending_reports)
    add_command("validate", _validate_sources, output=False)
    add_command("load-mart", _load_mart)
    add_command("export-reviews", _export_reviews)
    add_command("merge-orders", _merge_orders)
    add_command("order-history", _write_order_history)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--country",
        dest="country_code",
        required=required,
        help="the partner's country code",
    )
    parser.add_argument(
        "--group", dest="group_name", required=required, help="the partner's group name"
    )
    parser.add_argument(
        "--display",
        dest="partner_display",
        help="name shown on the report (default: the group)",
    )
    parser.add_argument(
        "--data-start",
        type=date.fromisoformat,
        required=required,
        help="first day of monthly figures",
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, required=required, help="day of the run"
    )
