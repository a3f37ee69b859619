"""Helpers for building small source tables and comparing query results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhaul.sources.schemas import SCHEMAS

_order_ids = count(1_000_000)


def order(provider_id=1, day="2026-08-12", state="delivered", **columns) -> dict:
    """Build an order row that by default falls within both of the standard report's windows."""
    return {
        "order_id": next(_order_ids),
        "provider_id": provider_id,
        "order_created_date": day,
        "order_state": state,
        **columns,
    }


def store(provider_id=1, name="Store", **columns) -> dict:
    """Build a store row, defaulting to an active store of the standard report's partner."""
    return {
        "provider_id": provider_id,
        "provider_name": name,
        "city_name": "Town",
        "country_code": "ua",
        "group_name": "PARTNER_A",
        "provider_status": "active",
        "lifecycle_status": "ready_for_work",
        **columns,
    }


def metric(provider_id=1, stamp="2026-08-10", **columns) -> dict:
    return {"provider_id": provider_id, "metric_timestamp_local": stamp, **columns}


def review(
    provider_id=1, stars=5, comment="fine", created="2026-08-12 12:00", **columns
) -> dict:
    created_date = created[:10] if created else None
    row = {
        "provider_id": provider_id,
        "rating_value": stars,
        "comment": comment,
        "created": created,
    }
    return {**row, "created_date": created_date, **columns}


def make_change(
    change_id, order_id, changed_at="2026-09-14", deleted=False, **columns
) -> dict:
    payload = {} if deleted else order(**columns)
    return {
        **payload,
        "change_id": change_id,
        "order_id": order_id,
        "changed_at": changed_at,
        "is_deleted": deleted,
    }


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every source table to ``data_dir``, distributing its rows round-robin across ``files`` files."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Dates, timestamps and decimals may be strings; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    assert {name for row in rows for name in row} <= set(schema.names)
    columns = {
        field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def _cast_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def configure_for_large_data(session: SparkSession) -> SparkSession:
    session.conf.set("spark.tallyhaul.hotKeyRows", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(values(df, *columns), key=nulls_first)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order and floating-point summation error."""
    assert _column_types(actual) == _column_types(expected)
    names = sorted(
        actual.schema.names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            zip(*(table[name].to_pylist() for name in names)), key=nulls_first
        )

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{names}: {actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return dict(zip(table.schema.names, table.schema.types))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
