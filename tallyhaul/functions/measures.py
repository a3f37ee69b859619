"""Aggregates that follow the report's rules for nulls and division by zero.

A fact row counts once per matching store dimension row. To avoid join fan-out, the dimension is
deduplicated with a ``copies`` count column, which ``weighted_count`` and ``sum_copies`` use as a weight.
Monetary amounts are summed as exact decimals and cast to double only when divided or returned.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName, as_column

COPIES = "copies"


def as_double(amount: ColumnOrName) -> Column:
    """Cast the amount to double."""
    return as_column(amount).cast("double")


def or_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the result of :func:`safe_divide` as a percentage."""
    return safe_divide(numerator, denominator) * 100


def weighted_count(condition: Column | None = None) -> Column:
    """Count all rows, or only those matching ``condition``, weighted by ``copies``."""
    return F.sum(
        COPIES if condition is None else F.when(condition, F.col(COPIES)).otherwise(0)
    )


def sum_copies(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts weighted by ``copies``, returning null if there are none."""
    amount, copies = as_column(amount), F.col(COPIES)
    # Decimal multiplication is slow, so skip it when copies is 1, as it is for almost every row.
    return F.sum(F.when(copies == 1, amount).otherwise(amount * copies))
