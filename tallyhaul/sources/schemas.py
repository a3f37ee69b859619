"""Declared schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CAMPAIGN_TYPES = (
    "am",
    "liquidity",
    "marketing",
    "user_lifecycle",
    "merchant_lifecycle",
    "other",
)
PLATFORM_SPEND_COLUMNS = tuple(
    f"platform_spend_{campaign_type}" for campaign_type in CAMPAIGN_TYPES
)
MERCHANT_SPEND_COLUMNS = tuple(
    f"provider_spend_{campaign_type}" for campaign_type in CAMPAIGN_TYPES
)

_LONG = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_REAL = DoubleType()
_MONEY = DecimalType(18, 2)
_DAY = DateType()
_MOMENT = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS_SCHEMA = _build_schema(
    order_id=_LONG,
    order_reference_id=_TEXT,
    user_id=_LONG,
    provider_id=_LONG,
    provider_name=_TEXT,
    city_name=_TEXT,
    order_created_date=_DAY,
    order_state=_TEXT,
    provider_price_before_discount=_MONEY,
    order_gmv=_MONEY,
    order_gmv_eur=_REAL,
    total_refunded_amount=_MONEY,
    demand_incentives_local=_MONEY,
    **dict.fromkeys(PLATFORM_SPEND_COLUMNS + MERCHANT_SPEND_COLUMNS, _MONEY),
    is_first_delivery_order=_FLAG,
    is_honey_order=_FLAG,
    is_bad_order=_FLAG,
    is_late_delivery=_FLAG,
    is_late_pickup=_FLAG,
    order_delivery_minutes=_REAL,
    courier_delivery_time_min=_REAL,
)

SCHEMAS = {
    "orders_fact": ORDERS_SCHEMA,
    "stores_dim": _build_schema(
        provider_id=_LONG,
        provider_name=_TEXT,
        city_name=_TEXT,
        country_code=_TEXT,
        group_name=_TEXT,
        provider_status=_TEXT,
        lifecycle_status=_TEXT,
    ),
    "order_resolution": _build_schema(order_id=_LONG, reason=_TEXT, actor_type=_TEXT),
    "store_weekly_metrics": _build_schema(
        provider_id=_LONG,
        metric_timestamp_local=_MOMENT,
        acceptance_value=_REAL,
        acceptance_weight=_LONG,
        active_value=_REAL,
        active_weight=_LONG,
        rating_value=_REAL,
        rating_weight=_LONG,
    ),
    "rating_history": _build_schema(
        order_id=_LONG,
        provider_id=_LONG,
        rating_value=IntegerType(),
        comment=_TEXT,
        created=_MOMENT,
        created_date=_DAY,
        ignore_rating=_FLAG,
    ),
    "order_changes": _build_schema(
        change_id=_LONG,
        changed_at=_MOMENT,
        is_deleted=_FLAG,
        **{field.name: field.dataType for field in ORDERS_SCHEMA},
    ),
    "report_requests": _build_schema(
        request_id=_LONG,
        country_code=_TEXT,
        group_name=_TEXT,
        partner_display=_TEXT,
        data_start=_DAY,
        as_of=_DAY,
    ),
    "review_tags": _build_schema(
        order_id=_LONG, created=_MOMENT, language=_TEXT, tag=_TEXT
    ),
    "campaign_calendar": _build_schema(
        campaign_id=_LONG,
        provider_id=_LONG,
        campaign_type=_TEXT,
        first_day=_DAY,
        last_day=_DAY,
        is_holdout=_FLAG,
        spend_eur=_MONEY,
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong data type."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual_type = actual_types[field.name].simpleString()
            declared_type = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual_type}, not {declared_type}")
    if errors:
        raise SchemaMismatchError(
            f"Table {table_name} does not match its declared schema: {'; '.join(errors)}"
        )
