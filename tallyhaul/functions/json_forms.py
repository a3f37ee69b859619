"""Value formatting and serialization for JSON exports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhaul.functions import ColumnOrName, as_column

# Spark omits null fields from JSON by default.
KEEP_NULLS = {"ignoreNullFields": "false"}
ISO_LENGTH_WITH_MICROSECONDS = len("2026-01-31T12:00:00.000000")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``2026-01-31T12:00:00``, adding six fractional digits if microseconds are non-zero."""
    # Avoid date_format, which converts through the session time zone and shifts times that fall in a DST gap.
    text = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.when(
        text.contains("."), F.rpad(text, ISO_LENGTH_WITH_MICROSECONDS, "0")
    ).otherwise(text)


def cast_for_export(schema: StructType, identifiers: Collection[str]) -> list[Column]:
    """Return all columns of ``schema``, casting numerics and booleans to double and dates and times to ISO strings.

    Columns in ``identifiers`` remain integers, because a double would lose precision above 2**53.
    """

    def cast_field(field: StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            return format_iso_timestamp(column)
        if isinstance(field.dataType, DateType):
            return column.cast("string")
        if (
            isinstance(field.dataType, (NumericType, BooleanType))
            and field.name not in identifiers
        ):
            return column.cast("double")
        return column

    return [cast_field(field).alias(field.name) for field in schema]


def to_json_record(*columns: ColumnOrName) -> Column:
    """Serialize the columns as one JSON object, keeping nulls and leaving non-ASCII text unescaped."""
    return F.to_json(F.struct(*columns), KEEP_NULLS)
