"""Streaming results do not depend on batch sizes, arrival order or restarts."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhaul.cli import STREAMING_JOBS
from tallyhaul.crosscheck import get_duckdb_sql
from tallyhaul.sources.tables import Sources, read_stream
from tallyhaul.streaming import orders, quality, reviews
from tests.support import (
    add_file,
    configure_for_large_data,
    assert_same_rows,
    to_sorted_tuples,
    make_change,
    metric,
    order,
    review,
    run_sql,
    store,
)

QUERIES = {
    "weekly-financials": orders.stream_financial_weekly,
    "failure-alerts": orders.stream_failure_alerts,
    "failure-reasons": orders.stream_failed_reasons,
    "latest-orders": orders.stream_orders_upsert,
    "latest-quality": quality.stream_quality_latest,
    "complaint-feed": reviews.stream_review_feed,
    "rating-windows": reviews.stream_store_rating_windows,
    "complaint-bursts": reviews.stream_complaint_bursts,
}


def few_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def run_with_stops(session, name: str, data_dir: str, folder: str):
    """Stream one file per micro-batch, restarting after failures injected before, during and after a commit."""
    job_type, streaming_tables, static_tables = STREAMING_JOBS[name]

    def run_job(failure_point: str | None):
        job = job_type(
            session,
            folder,
            *map(Sources.from_folder(session, data_dir).table, static_tables),
        )
        original_commit = job.table._switch

        def inject_failure(*_):
            raise RuntimeError("stopped")

        def commit_with_failure(schema, batch_id, *args, **kwargs):
            if (failure_point, batch_id) == ("before", 1):
                inject_failure()
            if (failure_point, batch_id) == ("amid", 1):
                job.table._files.move = inject_failure
            original_commit(schema, batch_id, *args, **kwargs)
            if (failure_point, batch_id) == ("after", 2):
                inject_failure()

        job.table._switch = commit_with_failure
        return job, job.catch_up(
            *(
                read_stream(session, data_dir, table, files_per_batch=1)
                for table in streaming_tables
            )
        )

    for failure_point in ("before", "amid", "after"):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_job(failure_point)
    job, result = run_job(None)
    assert job.table.mark() == job.last_written.mark() == 2
    assert (
        session.read.parquet(job.table.folder).count()
        == job.table.read().distinct().count()
    )
    return result.toArrow()


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_with_stops,
                few_partitions(spark),
                name,
                awkward_dir,
                str(root / name),
            )
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_matches_batch_result(interrupted_runs, awkward_dir, name):
    expected = run_sql(awkward_dir, get_duckdb_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(
        interrupted_runs[name].result().select(expected.column_names), expected
    )


def test_stream_reads_partition_column_from_date_partitioned_source(
    spark, tables, tmp_path
):
    failed_df = Sources.from_folder(
        spark, tables(orders_fact=[order(state="failed") for _ in range(5)])
    ).orders
    failed_df.write.partitionBy("order_created_date").parquet(
        str(tmp_path / "orders_fact.parquet")
    )
    alerts_df = orders.stream_failure_alerts(few_partitions(spark), str(tmp_path))
    assert to_sorted_tuples(alerts_df, "week_start", "failed_total") == [
        (date(2026, 8, 10), 5)
    ]


@pytest.fixture
def arrive(spark, tables, tmp_path):
    """Provide a function that appends source rows, resumes a job as if after a restart, and returns its result."""
    session = few_partitions(spark)
    data_dir = tables()

    def append_and_run(name: str, **rows_by_table: list[dict]):
        job_type, streaming_tables, _ = STREAMING_JOBS[name]
        for table, rows in rows_by_table.items():
            add_file(data_dir, table, rows)
        return job_type(session, str(tmp_path)).catch_up(
            *(read_stream(session, data_dir, table) for table in streaming_tables)
        )

    return append_and_run


def test_alert_is_retracted_when_new_orders_lower_failure_rate(arrive):
    weekly_orders = [
        order(state=state) for state in ["failed"] * 2 + ["delivered"] * 5 + [None]
    ]
    assert to_sorted_tuples(
        arrive("failure-alerts", orders_fact=weekly_orders),
        "total_placed",
        "failed_rate_pct",
    ) == [(8, 25.0)]
    assert to_sorted_tuples(arrive("failure-alerts", orders_fact=[order()])) == []


def test_unmatched_resolution_is_buffered_until_its_order_arrives(
    spark, arrive, tmp_path
):
    resolution = {"order_id": 1, "reason": "store_closed"}
    assert (
        to_sorted_tuples(arrive("failure-reasons", order_resolution=[resolution] * 2))
        == []
    )
    matched_df = arrive(
        "failure-reasons",
        orders_fact=[order(order_id=1, state="failed")],
        order_resolution=[resolution],
    )
    assert to_sorted_tuples(matched_df) == [("2026-08-10", "store_closed", None, 3)]
    assert (
        to_sorted_tuples(orders.FailureReasons(spark, str(tmp_path)).waiting.read())
        == []
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_plan_has_no_python_udfs(spark, awkward_dir, tmp_path, capsys, name):
    job_type, streaming_tables, static_tables = STREAMING_JOBS[name]
    job = job_type(
        spark,
        str(tmp_path),
        *map(Sources.from_folder(spark, awkward_dir).table, static_tables),
    )
    job.updates(
        *(read_stream(spark, awkward_dir, table) for table in streaming_tables)
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("name", "join"),
    [("weekly-financials", "with_partner"), ("failure-reasons", "fetch")],
)
def test_skewed_join_key_is_distributed_across_partitions(
    spark, tables, monkeypatch, name, join
):
    keys = [1 if i < 200 else i for i in range(600)]
    folder = tables(
        files=4,
        orders_fact=[order(key, order_id=i, user_id=i) for i, key in enumerate(keys)],
        order_resolution=[
            {"order_id": key, "reason": f"note {i}"} for i, key in enumerate(keys)
        ],
        stores_dim=[store(key) for key in set(keys)],
    )
    session = configure_for_large_data(spark.newSession())
    original_join = getattr(orders, join)
    rows_per_partition = Counter()
    session.conf.set("spark.sql.shuffle.partitions", "8")

    def spy_on_join(*args):
        joined_df = original_join(*args)
        rows_per_partition.update(
            to_sorted_tuples(
                joined_df.where(F.col(joined_df.columns[0]) == 1).select(
                    F.spark_partition_id()
                )
            )
        )
        return joined_df

    monkeypatch.setattr(orders, join, spy_on_join)
    QUERIES[name](session, folder)
    assert rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 100


def test_out_of_order_update_does_not_restore_deleted_order(arrive):
    deletion = make_change(1, 7, "2026-09-16", deleted=True)
    arrive("latest-orders", order_changes=[deletion])
    latest_df = arrive(
        "latest-orders",
        order_changes=[deletion, make_change(2, 7, "2026-09-15", order_gmv=5)],
    )
    assert to_sorted_tuples(
        latest_df, "last_change_id", "change_count", "is_deleted", "order_gmv"
    ) == [(1, 2, True, None)]


def test_metrics_are_aggregated_only_within_the_same_timestamp(arrive):
    arrive(
        "latest-quality",
        store_weekly_metrics=[
            metric(stamp="2026-08-17", rating_value=5.0, rating_weight=3)
        ],
    )
    second_batch = [
        metric(stamp="2026-08-17", rating_value=1.0, rating_weight=1),
        metric(active_value=1.0, active_weight=1),
    ]
    assert to_sorted_tuples(
        arrive("latest-quality", store_weekly_metrics=second_batch)
    ) == [(1, datetime(2026, 8, 17), None, None, 4.0)]


def test_late_complaint_merges_two_sessions_at_exact_72_hour_gap(arrive):
    def make_complaints(*timestamps: str) -> list[dict]:
        return [
            review(stars=1, created=f"2026-{timestamp}") for timestamp in timestamps
        ]

    first_batch = make_complaints(
        "07-29 12:00", "08-04 12:00", "08-05 12:00", "08-08 12:00:00.000001"
    )
    assert to_sorted_tuples(
        arrive("complaint-bursts", rating_history=first_batch), "complaints"
    ) == [(2,)]
    merged_df = arrive(
        "complaint-bursts", rating_history=make_complaints("08-01 12:00", "08-04 12:00")
    )
    assert to_sorted_tuples(merged_df) == [
        (1, datetime(2026, 7, 29, 12), datetime(2026, 8, 5, 12), 4)
    ]
