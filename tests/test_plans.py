"""Test the scans, broadcasts and shuffles in the physical query plans."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tallyhaul import STANDARD_REPORT, Sources
from tallyhaul.plans.customers.overlap import partner_customer_overlap
from tallyhaul.plans.partners.scorecard import kpi_rollup_quarterly
from tallyhaul.plans.report import sections
from tallyhaul.plans.report.document import partner_report
from tallyhaul.plans.report.scope import MONTHLY, WEEKLY, ReportScope
from tallyhaul.plans.reviews.reading_lists import latest_reviews_per_store


@pytest.fixture
def plan(data_root, monkeypatch):
    """Return a function that captures the physical plans of a query and its intermediate Parquet checkpoints."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan(df) -> None:
        plans.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    def explain(query, session) -> str:
        plans.clear()
        record_plan(query(session, str(data_root / "sf0.01")))
        return "\n\n".join(plans)

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_plan(writer._df) or write_parquet(writer, path),
    )
    return explain


@pytest.fixture
def large_facts(spark):
    """Return a session whose broadcast threshold fits the store dimension but not the fact tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


def find_table_scans(table: str, plan_text: str) -> list[str]:
    return [block for block in plan_text.split("\n\n") if f"{table}.parquet" in block]


def test_date_state_and_partner_filters_are_pushed_down(spark, large, plan):
    for session in (spark, large):
        plan_text = plan(sections.operational_weekly, session)
        (orders_scan,), (stores_scan,) = find_table_scans(
            "orders_fact", plan_text
        ), find_table_scans("stores_dim", plan_text)
        assert "EqualTo(order_state,delivered)" in orders_scan
        assert "GreaterThanOrEqual(order_created_date,2026-08-10)" in orders_scan
        assert "LessThanOrEqual(order_created_date,2026-09-06)" in orders_scan
        assert "EqualTo(group_name,PARTNER_A)" in stores_scan


def test_unused_columns_are_pruned(any_size, plan):
    (orders_scan,) = find_table_scans(
        "orders_fact", plan(sections.failed_orders_monthly, any_size)
    )
    assert (
        "ReadSchema: struct<provider_id:bigint,order_created_date:date,order_state:string>"
        in orders_scan
    )


def test_store_dimension_is_broadcast_only_below_threshold(large_facts, large, plan):
    assert "SortMergeJoin" not in plan(sections.financial_monthly, large_facts)
    salted_join_pattern = r"SortMergeJoin\nLeft keys \[2\]: \[provider_id#\d+L, _salt"
    assert re.search(salted_join_pattern, plan(sections.financial_monthly, large))


def test_multiple_distinct_counts_avoid_expand(spark, plan):
    assert "Expand" not in plan(sections.financial_monthly, spark)


def test_top_n_queries_avoid_full_sort(spark, plan):
    assert "TakeOrderedAndProject" in plan(sections.top_stores, spark)
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .* 5, Partial",
        plan(latest_reviews_per_store, spark),
    )


def test_order_reference_lookup_uses_broadcast_semi_join(large_facts, plan):
    assert "BroadcastHashJoin LeftSemi" in plan(sections.customer_reviews, large_facts)


@pytest.mark.parametrize(
    "query", [sections.store_panel, kpi_rollup_quarterly, partner_customer_overlap]
)
def test_plans_have_no_cartesian_or_nested_loop_joins(any_size, plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(query, any_size))


def test_full_report_scans_orders_five_times(any_size, plan):
    assert len(find_table_scans("orders_fact", plan(partner_report, any_size))) == 5


def test_multiple_as_of_dates_do_not_fan_out_partner_orders(spark, data_root):
    sources = Sources.from_folder(spark, str(data_root / "sf0.01"))
    reports = {
        days: replace(STANDARD_REPORT, as_of=STANDARD_REPORT.as_of - timedelta(days))
        for days in range(50)
    }
    single_count, batch_count = (
        ReportScope(sources, selected_reports)
        .periods(sources.orders, "order_created_date", MONTHLY, WEEKLY)
        .count()
        for selected_reports in ({0: reports[0]}, reports)
    )
    assert single_count < batch_count < 1.2 * single_count
