"""Resumable batch generation of reports for multiple partners and run dates, driven by a requests table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import as_double, or_zero
from tallyhaul.plans.report.document import write_documents
from tallyhaul.plans.report.records import build_report_records
from tallyhaul.plans.report.scope import REQUEST_ID, ReportScope
from tallyhaul.settings import REQUIRED_SETTINGS, ReportSettings
from tallyhaul.sources.files import HadoopFileSystem
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

REQUESTS_PER_PASS = 500
KPI_TYPES = {
    "month_count": "long",
    "monthly_orders": "long",
    "gmv_local": "double",
    "weekly_orders": "long",
    "network_store_count": "long",
}


def write_requested_reports(
    sources: Sources, output_dir: str, batch_size: int = REQUESTS_PER_PASS
) -> DataFrame:
    """Write ``<request_id>.json`` for each request unless it already exists; return each request's status and KPIs.

    Requests missing a country, group, data start or as-of date are rejected without affecting the others. Requests
    in the same batch share their fact table scans, and an interruption loses at most the batch in progress.
    """
    kpi_table = OutputTable(sources.spark, f"{output_dir}/figures")
    for batch in batched(_iter_pending_requests(sources, output_dir), batch_size):
        scope = ReportScope(sources, dict(batch))
        records = build_report_records(scope)
        # Upsert the KPIs before writing the documents, so that every document skipped on restart has its KPIs.
        kpis = _extract_headline_kpis(records)
        if kpi_table.exists():
            kpis = kpis.unionByName(
                kpi_table.read().join(scope.requests, REQUEST_ID, "left_anti")
            )
        kpi_table.replace(kpis)
        write_documents(
            records,
            output_dir,
            {request_id: document_name(request_id) for request_id in scope.reports},
        )

    status = F.when(present(*REQUIRED_SETTINGS), "written").otherwise("rejected")
    request_statuses = sources.requests.select(REQUEST_ID, status.alias("status"))
    if not kpi_table.exists():
        return request_statuses.withColumns(
            {name: F.lit(None).cast(data_type) for name, data_type in KPI_TYPES.items()}
        )
    return request_statuses.join(
        kpi_table.read().withColumn("status", F.lit("written")),
        [REQUEST_ID, "status"],
        "left",
    )


def document_name(request_id: int) -> str:
    """Return the file name of a request's document."""
    return f"{request_id}.json"


def partner_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per row of the requests table and return each request's status and headline KPIs."""
    return write_requested_reports(
        Sources.at(spark, data_dir), new_scratch_folder(spark, "reports")
    )


def _iter_pending_requests(
    sources: Sources, output_dir: str
) -> Iterator[tuple[int, ReportSettings]]:
    existing_files = set(
        HadoopFileSystem(sources.spark, output_dir).names(str(output_dir))
    )
    for request in sources.requests.filter(
        present(*REQUIRED_SETTINGS)
    ).toLocalIterator():
        settings = request.asDict()
        request_id = settings.pop(REQUEST_ID)
        if document_name(request_id) not in existing_files:
            yield request_id, ReportSettings(**settings)


def _extract_headline_kpis(records: DataFrame) -> DataFrame:
    """Extract KPIs from the same records that make up the documents, so that the two are always consistent."""
    parsed = F.from_json(
        "record", "orders long, gmv_local decimal(38, 2), network_store_count long"
    )

    def get_field(section: str, field: str) -> Column:
        return F.when(F.col("section") == section, parsed[field])

    agg_exprs = named(
        month_count=F.count(get_field("monthly.financial", "orders")),
        monthly_orders=or_zero(F.sum(get_field("monthly.financial", "orders"))),
        gmv_local=as_double(
            or_zero(F.sum(get_field("monthly.financial", "gmv_local")))
        ),
        weekly_orders=or_zero(F.sum(get_field("weekly.financial", "orders"))),
        network_store_count=F.max(get_field("header", "network_store_count")),
    )
    return records.groupBy(REQUEST_ID).agg(*agg_exprs)
