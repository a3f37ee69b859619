"""Tests for reruns, restarts and incremental refreshes of the output tables."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhaul.plans.loads import backfill
from tallyhaul.plans.loads.corrections import (
    apply_changes,
    corrected_orders,
    write_corrected_orders,
)
from tallyhaul.plans.loads.daily_totals import DailyTotals, daily_totals
from tallyhaul.plans.loads.export import export_reviews
from tallyhaul.plans.loads.mart import OrderMart
from tallyhaul.plans.loads.panel_history import write_panel_history
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.schemas import ORDERS_SCHEMA
from tallyhaul.sources.tables import Sources
from tests.support import to_sorted_tuples, make_change, metric, order, review, store


@pytest.fixture
def sources(spark, tables):
    return lambda **rows: Sources.from_folder(spark, tables(**rows))


def test_mart_load_quarantines_invalid_orders_and_is_idempotent(
    spark, sources, tmp_path
):
    order_specs = [
        (1, "2026-07-31"),
        (3, "2026-08-01"),
        (2, None),
        (2, "2026-08-01"),
        (9, "2026-08-01"),
    ]
    inputs = sources(
        orders_fact=[
            order(provider_id, day, order_id=order_id)
            for order_id, (provider_id, day) in enumerate(order_specs)
        ],
        stores_dim=[
            store(1),
            store(1, "Twin"),
            store(2),
            store(2, group_name=None),
            store(3, group_name=None),
        ],
    )
    mart = OrderMart(spark, str(tmp_path))
    mart.load(inputs.orders, inputs.stores)
    OrderMart(spark, str(tmp_path)).load(inputs.orders, inputs.stores)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "order_id") == [
        (order_id,) for order_id in range(5)
    ]

    loaded = to_sorted_tuples(
        mart.loaded(), "order_id", "group_name", "order_month", "order_week"
    )
    assert loaded == [
        (0, "PARTNER_A", "2026-07", "2026-07-27"),
        (1, None, "2026-08", "2026-07-27"),
    ]
    assert set(ORDERS_SCHEMA.names) <= set(mart.loaded().columns)
    partition_dirs = {Path(file).parent.name for file in mart.loaded().inputFiles()}
    assert partition_dirs == {"order_month=2026-07", "order_month=2026-08"}
    quarantined = to_sorted_tuples(mart.quarantined(), "order_id", "outcome")
    assert quarantined == [(2, "no_date"), (3, "ambiguous_store"), (4, "unknown_store")]


@pytest.mark.parametrize("job", ["mart", "corrections"])
@pytest.mark.parametrize(
    ("size", "days"), [(100, ["2026-07-31", "2026-08-01", None]), (400, ["2026-08-01"])]
)
def test_rows_per_write_task_do_not_grow_with_input_file_size(
    spark, tables, tmp_path, job, size, days
):
    session = spark.newSession()
    session.conf.set("spark.tallyhaul.writeTaskRows", "50")
    orders = [
        order(day=days[order_id % len(days)], order_id=order_id)
        for order_id in range(size)
    ]
    inputs = Sources.from_folder(
        session, tables(orders_fact=orders, stores_dim=[store()])
    )
    if job == "mart":
        OrderMart(session, str(tmp_path)).load(inputs.orders, inputs.stores)
        output_df = session.read.parquet(str(tmp_path))
    else:
        output_df = write_corrected_orders(inputs.orders, inputs.changes, str(tmp_path))

    assert to_sorted_tuples(output_df, "order_id") == [
        (order_id,) for order_id in range(size)
    ]
    task_id = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    assert to_sorted_tuples(output_df.groupBy(task_id).count(), "count") == [(50,)] * (
        size // 50
    )


def test_export_preserves_text_nulls_large_ids_and_dst_gap_timestamps(
    spark, tables, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    comment = ' Їжа "ok"\n\U0001f44d '
    large_id = 2**53 + 1
    reviews = [
        review(
            comment=comment,
            created="2026-03-29 02:30:00.120",
            order_id=large_id,
            ignore_rating=True,
        )
    ]
    for rows in ([review()] * 3, reviews):
        inputs = Sources.from_folder(session, tables(rating_history=rows))
        exported = export_reviews(inputs.reviews, inputs.orders, str(tmp_path))

    assert (
        spark.read.schema(exported.schema).json(str(tmp_path)).collect()
        == exported.collect()
    )
    (line,) = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert "Їжа".encode() in line
    assert [json.loads(line)] == [row.asDict() for row in exported.collect()]
    assert json.loads(line) == {
        "order_id": large_id,
        "provider_id": 1,
        "rating_value": 5.0,
        "comment": comment,
        "created": "2026-03-29T02:30:00.120000",
        "created_date": "2026-03-29",
        "ignore_rating": 1.0,
        "order_reference_id": None,
        "order_gmv": None,
    }


def test_panel_rerun_overwrites_only_requested_weeks(sources, tmp_path):
    write_panel_history(
        sources(orders_fact=[order(day=f"2026-08-{day}") for day in (10, 17, 24)]),
        str(tmp_path),
    )
    updated_inputs = sources(
        orders_fact=[order(3, "2026-08-17")],
        store_weekly_metrics=[metric(2, "2026-08-16 23:00")],
    )
    panel = write_panel_history(
        updated_inputs, str(tmp_path), weeks=[date(2026, 8, 12), date(2026, 8, 24)]
    )
    assert to_sorted_tuples(panel, "week_start", "provider_id", "orders") == [
        (date(2026, 8, 10), 2, 0),
        (date(2026, 8, 17), 1, 1),
    ]


def test_merge_applies_latest_change_and_is_idempotent(spark, sources, tmp_path):
    changes = [
        make_change(10, 1, "2026-09-15", order_gmv=None),
        make_change(11, 1, "2026-09-14", order_gmv=7),
        make_change(20, 2, deleted=True),
        make_change(21, 2, order_gmv=8),
        make_change(30, 3, deleted=True),
        make_change(50, 5, order_gmv=9),
        make_change(60, 6, deleted=True),
    ]
    inputs = sources(
        orders_fact=[order(order_id=n, order_gmv=1) for n in (1, 2, 3, 4)],
        order_changes=changes * 2,
    )
    merged = write_corrected_orders(inputs.orders, inputs.changes, str(tmp_path))
    assert merged.columns == [*ORDERS_SCHEMA.names, "last_change_id"]
    expected = [(1, None, 10), (2, 8, 21), (4, 1, None), (5, 9, 50)]
    assert (
        to_sorted_tuples(merged, "order_id", "order_gmv", "last_change_id") == expected
    )
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        write_corrected_orders(merged, inputs.changes, str(tmp_path))
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(expected)


def test_corrections_do_not_shuffle_orders_from_unaffected_days(large, tables, capsys):
    orders = [order(day=f"2026-08-0{day}", order_id=day) for day in (1, 2, 3)]
    inputs = Sources.from_folder(
        large, tables(orders_fact=orders, order_changes=[make_change(1, 2)])
    )
    corrected_orders(inputs.orders, inputs.changes).explain()
    plan_before_exchange = capsys.readouterr().out.partition("Exchange")[0]
    assert re.search(
        r"Union.*NOT \(order_created_date#\d+ = 2026-08-02\).*FileScan",
        plan_before_exchange,
        re.DOTALL,
    )


def test_daily_totals_catch_up_skips_already_refreshed_days(spark, sources, tmp_path):
    inputs = sources(
        order_changes=[make_change(day, day, day=f"2026-08-0{day}") for day in (1, 2)]
    )
    DailyTotals(spark, str(tmp_path)).build(inputs.orders)
    for changes, expected_days in (
        (inputs.changes.filter("change_id = 2"), [2]),
        (inputs.changes, [1]),
        (inputs.changes, []),
    ):
        assert [
            day.day
            for day in DailyTotals(spark, str(tmp_path)).catch_up(
                inputs.orders, changes
            )
        ] == expected_days
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_daily_totals_refresh_only_old_and_new_dates_of_changed_orders(
    spark, sources, tmp_path
):
    inputs = sources(
        orders_fact=[
            order(day=f"2026-08-0{day}", order_id=day, user_id=day) for day in (1, 2, 3)
        ],
        order_changes=[
            make_change(1, 1, day="2026-08-04"),
            make_change(2, 2, deleted=True),
            make_change(3, 1, day="2026-08-05"),
        ],
    )
    totals = DailyTotals(spark, str(tmp_path))
    totals.build(inputs.orders)
    unaffected_files = totals.table.read(["2026-08-03"]).inputFiles()

    assert [
        day.day
        for day in totals.refresh(inputs.orders, inputs.changes.filter("change_id < 3"))
    ] == [1, 2, 4]
    for _ in range(2):
        refreshed_days = totals.refresh(
            inputs.orders,
            inputs.changes,
            arrived=inputs.changes.filter("change_id = 3"),
        )
        assert [day.day for day in refreshed_days] == [1, 4, 5]
        assert to_sorted_tuples(totals.table.read()) == to_sorted_tuples(
            daily_totals(apply_changes(inputs.orders, inputs.changes))
        )
    assert [
        day.day
        for (day,) in to_sorted_tuples(totals.table.read(), "order_created_date")
    ] == [3, 5]
    assert totals.table.read(["2026-08-03"]).inputFiles() == unaffected_files


def test_backfill_resumes_after_interruption_and_reprocesses_single_date(
    spark, sources, tmp_path, monkeypatch
):
    inputs = sources(
        orders_fact=[order(day="2026-08-09"), order(day="2026-08-10")],
        stores_dim=[store()],
    )
    start_date = date(2026, 7, 28)
    end_date = date(2026, 8, 25)
    output_dir = str(tmp_path)
    batches = []
    original_headline_figures = backfill.headline_figures

    def interrupt_second_batch(orders, stores, mondays):
        batches.append([monday.day for monday in mondays])
        if len(batches) == 2:
            raise KeyboardInterrupt
        return original_headline_figures(orders, stores, mondays)

    monkeypatch.setattr(backfill, "headline_figures", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        backfill.backfill_history(
            inputs, output_dir, start_date, end_date, mondays_per_pass=2
        )
    history = backfill.backfill_history(inputs, output_dir, start_date, end_date)
    assert batches == [[3, 10], [17, 24], [17, 24]]
    assert [
        (as_of.day, orders)
        for as_of, orders in to_sorted_tuples(history, "as_of", "orders")
    ] == [(10, 1), (17, 2), (24, 2)]

    rerun_date = date(2026, 8, 17)
    backfill.backfill_history(
        sources(stores_dim=[store()]), output_dir, rerun_date, rerun_date, redo=True
    )
    assert [
        as_of.day
        for (as_of,) in to_sorted_tuples(OutputTable(spark, output_dir).read(), "as_of")
    ] == [10, 24]
