"""Calendar periods and their labels. Weeks start on Monday, and results are independent of the session time zone.

Jobs group by a period's start date, which is cheap, and format its label only after aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName, as_column


def day_of(moment: ColumnOrName) -> Column:
    """Return the date part of a date or a timestamp without time zone."""
    return as_column(moment).cast("date")


def week_of(moment: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(day_of(moment), "week")


def month_of(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(moment), "month")


def quarter_start(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the calendar quarter."""
    return F.trunc(day_of(moment), "quarter")


def day_label(day: ColumnOrName) -> Column:
    """Format a date as ``2026-08-10``."""
    return as_column(day).cast("string")


def month_label(day: ColumnOrName) -> Column:
    """Format a date's month as ``2026-08``."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date's quarter as ``2026-Q3``."""
    return F.date_format(day, "yyyy-'Q'Q")


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(number).cast("int"))


def week_number(day: ColumnOrName) -> Column:
    """Return the number of weeks since Monday 1969-12-29, so that consecutive weeks differ by one."""
    return F.floor((F.unix_date(day) + 3) / 7).cast("int")


def week_from_number(number: ColumnOrName) -> Column:
    """Convert a :func:`week_number` to the Monday of that week."""
    return F.date_from_unix_date(as_column(number).cast("int") * 7 - 3)
