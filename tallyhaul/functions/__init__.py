"""Column expressions shared across jobs. All use built-in Spark functions and run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Resolve a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def named(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
