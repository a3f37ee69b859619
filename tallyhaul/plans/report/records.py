"""Combine all sections of all reports in a scope into one table of numbered JSON records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhaul.functions.json_forms import to_json_record
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.windows import with_row_number
from tallyhaul.plans.report import kpis, layout, store_lists
from tallyhaul.plans.report.layout import Section
from tallyhaul.plans.report.scope import MONTHLY, REQUEST_ID, WEEKLY, ReportScope
from tallyhaul.session import run_concurrently
from tallyhaul.sources.scratch import stash

REPORT_TABLES = (
    "orders_fact",
    "stores_dim",
    "order_resolution",
    "store_weekly_metrics",
    "rating_history",
)
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M UTC"


def build_report_records(
    scope: ReportScope, generated_at: datetime | None = None
) -> DataFrame:
    """Compute the reports and return materialized ``request_id, section, record_no, record`` rows.

    ``section`` is a path in the document, ``record_no`` is the 1-based position within it, and ``record`` is a JSON
    string. Sections are never collected into a single row, so they scale with the size of the partner.
    """
    spark = scope.sources.spark
    grains = (MONTHLY, WEEKLY)
    run_concurrently(spark, scope.sources.table, REPORT_TABLES)
    order_sections = (
        layout.FINANCIAL,
        layout.OPERATIONAL,
        layout.FAILED_ORDERS,
        layout.CAMPAIGNS,
    )
    jobs = [
        lambda: _build_section_records(_compute_all_order_kpis(scope), *order_sections),
        lambda: _build_section_records(
            kpis.failed_reasons(scope, *grains), layout.FAILED_REASONS
        ),
        lambda: _build_section_records(kpis.quality(scope, *grains), layout.QUALITY),
        lambda: _build_section_records(
            kpis.current_quality(scope), layout.CURRENT_QUALITY
        ),
        lambda: _build_store_records(scope),
        lambda: _build_section_records(
            store_lists.network(scope), layout.NETWORK_STORES
        ),
        lambda: _build_section_records(
            store_lists.newest_reviews(scope), layout.CUSTOMER_REVIEWS
        ),
        lambda: _build_section_records(
            _build_header(scope, generated_at or datetime.now(UTC)), layout.HEADER
        ),
    ]
    return union_by_name(*run_concurrently(spark, lambda job: stash(job()), jobs))


def parse_record_values(records: DataFrame) -> DataFrame:
    """Parse the JSON in ``records`` into one row per field, with numeric and text values in separate columns."""
    fields = F.explode(F.from_json("record", "map<string, variant>")).alias(
        "field_name", "value"
    )
    is_text = F.schema_of_variant("value") == "STRING"
    return records.select(REQUEST_ID, "section", "record_no", fields).select(
        REQUEST_ID,
        "section",
        "record_no",
        "field_name",
        F.when(~is_text, F.col("value").cast("double")).alias("number_value"),
        F.when(is_text, F.col("value").cast("string")).alias("text_value"),
    )


def _build_header(scope: ReportScope, generated_at: datetime) -> DataFrame:
    request_stores = union_by_name(
        store_lists.network(scope), scope.requests.select(REQUEST_ID)
    )
    store_counts = request_stores.groupBy(REQUEST_ID).agg(
        F.count("provider_id").alias("network_store_count")
    )
    return scope.requests.join(store_counts, REQUEST_ID).withColumns(
        {
            "generated_at": F.lit(
                generated_at.astimezone(UTC).strftime(TIMESTAMP_FORMAT)
            ),
            "partner_name": F.col("group_name"),
            "partner_display": F.col("display_name"),
        }
    )


def _compute_all_order_kpis(scope: ReportScope) -> DataFrame:
    measures = (
        kpis.financial_measures(),
        kpis.operational_measures(),
        kpis.failure_measures(),
        kpis.campaign_measures(),
    )
    return kpis.compute_order_kpis(
        scope, scope.sources.orders, measures, MONTHLY, WEEKLY
    )


def _build_store_records(scope: ReportScope) -> DataFrame:
    sales = store_lists.compute_recent_sales(scope)
    top_stores = _build_section_records(
        store_lists.best_sellers(scope, sales), layout.TOP_STORES
    )
    return union_by_name(
        top_stores,
        _build_section_records(store_lists.panel(scope, sales), layout.STORE_PANEL),
    )


def _build_section_records(df: DataFrame, *sections: Section) -> DataFrame:
    """Convert ``df`` to numbered JSON records for sections that share the same sort order."""
    exploded = df.select(
        REQUEST_ID,
        *sections[0].order,
        F.inline(F.array(*map(_section_record_struct, sections))),
    )
    records = exploded.filter(F.col("section").isNotNull())
    keys = [REQUEST_ID, "section"]
    order = sections[0].sort_order()
    if sections[0].bounded:
        row_number = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            if order
            else F.lit(1)
        )
        numbered = records.withColumn("record_no", row_number.cast("long"))
    else:
        numbered = with_row_number(stash(records), keys, order, "record_no")
    return numbered.select(*keys, "record_no", "record")


def _section_record_struct(section: Section) -> Column:
    name = F.lit(section.name)
    path = (
        F.concat_ws(".", "grain", name) if section in layout.PERIOD_SECTIONS else name
    )
    if section in (layout.FINANCIAL, layout.OPERATIONAL, layout.CAMPAIGNS):
        path = F.when(F.col("delivered") > 0, path)
    return F.struct(
        path.alias("section"), to_json_record(*section.columns).alias("record")
    )
