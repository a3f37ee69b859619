"""Output columns, sort order and document position of each report section."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Section:
    """Layout of a report section. ``order`` breaks all ties between distinct rows and may use non-output columns.

    Columns sort ascending with nulls first, except those in ``descending``, which sort descending with nulls last.
    The row count of a ``bounded`` section is limited by the calendar or a top-N cutoff, so one task can sort it.
    """

    name: str
    columns: tuple[str, ...]
    order: tuple[str, ...] = ("period",)
    descending: tuple[str, ...] = ()
    is_top_list: bool = False

    @property
    def bounded(self) -> bool:
        """Whether the row count stays small regardless of the partner's size."""
        return self.is_top_list or self.order in ((), ("period",))

    def sort_order(self, without: tuple[str, ...] = ()) -> list[Column]:
        """Return ``order`` as Spark sort expressions, excluding the columns in ``without``."""
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.order
            if name not in without
        ]

    def present(self, df: DataFrame) -> DataFrame:
        """Sort a single report's rows and select the section's output columns."""
        if self.order:
            df = (df.coalesce(1).sortWithinPartitions if self.bounded else df.orderBy)(
                *self.sort_order()
            )
        return df.select(*self.columns)


_STORE_COLUMNS = ("provider_id", "provider_name", "city_name")
_QUALITY_COLUMNS = ("acceptance_rate", "availability_rate", "avg_rating")
_STORE_SALES_COLUMNS = ("orders", "merchant_price_local", "aov_local")
_STORE_QUALITY_COLUMNS = ("availability_rate", "acceptance_rate", "avg_rating")
_STORE_RATING_COLUMNS = ("avg_review_rating", "reviews_count", "comments_count")

HEADER = Section(
    "header",
    (
        "generated_at",
        "data_start",
        "data_end",
        "weekly_start",
        "weekly_end",
        "partner_name",
        "partner_display",
        "network_store_count",
    ),
    order=(),
)
FINANCIAL = Section(
    "financial",
    (
        "period",
        "orders",
        "merchant_price_local",
        "merchant_price_per_order",
        "gmv_local",
        "aov_local",
        "users_activated",
        "active_users",
        "refund_rate_pct",
        "local_per_eur",
    ),
)
OPERATIONAL = Section(
    "operational",
    (
        "period",
        "delivered_orders",
        "active_stores",
        "honey_order_rate",
        "bad_order_rate",
        "late_delivery_rate",
        "late_pickup_rate",
        "avg_delivery_minutes",
        "avg_courier_delivery_min",
    ),
)
FAILED_ORDERS = Section(
    "failed_orders",
    ("period", "total_placed", "delivered", "failed_total", "failed_rate_pct"),
)
FAILED_REASONS = Section(
    "failed_reasons",
    ("period", "reason", "actor_type", "cnt"),
    order=("period", "cnt", "reason", "actor_type"),
    descending=("cnt",),
)
CAMPAIGNS = Section(
    "campaigns",
    (
        "period",
        "campaigns_discount_local",
        "platform_spend_eur",
        "merchant_spend_eur",
        "campaign_orders",
    ),
)
QUALITY = Section("acceptance_availability", ("period", *_QUALITY_COLUMNS))
CURRENT_QUALITY = Section("acceptance_current", _QUALITY_COLUMNS, order=())
TOP_STORES = Section(
    "top_stores",
    ("provider_name", "city_name", "orders", "merchant_price_local"),
    order=("exact_price", "provider_name", "city_name"),
    descending=("exact_price",),
    is_top_list=True,
)
NETWORK_STORES = Section(
    "network_stores",
    _STORE_COLUMNS,
    order=("provider_name", "provider_id", "city_name"),
)
STORE_SALES = Section(
    "store_sales",
    ("period", *_STORE_COLUMNS, *_STORE_SALES_COLUMNS),
    order=("period", "orders", *_STORE_COLUMNS),
    descending=("orders",),
)
STORE_QUALITY = Section(
    "store_quality",
    ("period", "provider_id", "provider_name", *_STORE_QUALITY_COLUMNS),
    order=("period", "provider_name", "provider_id"),
)
STORE_RATINGS = Section(
    "store_ratings",
    ("period", "provider_id", *_STORE_RATING_COLUMNS),
    order=("period", "provider_id"),
)
STORE_PANEL = Section(
    "store_weekly",
    (
        "period",
        *_STORE_COLUMNS,
        *_STORE_SALES_COLUMNS,
        *_STORE_QUALITY_COLUMNS,
        *_STORE_RATING_COLUMNS,
    ),
    order=("without_orders", "period", "orders", "listed_name", *_STORE_COLUMNS),
    descending=("orders",),
)
CUSTOMER_REVIEWS = Section(
    "customer_reviews",
    (
        "period",
        *_STORE_COLUMNS,
        "rating_value",
        "comment",
        "created_at",
        "order_reference_id",
    ),
    order=(
        "created",
        "order_id",
        "provider_id",
        "comment",
        "period",
        "provider_name",
        "city_name",
        "rating_value",
    ),
    descending=("created",),
    is_top_list=True,
)

PERIOD_SECTIONS = (
    FINANCIAL,
    OPERATIONAL,
    FAILED_ORDERS,
    FAILED_REASONS,
    CAMPAIGNS,
    QUALITY,
)
TOP_LEVEL_SECTIONS = (
    CURRENT_QUALITY,
    TOP_STORES,
    NETWORK_STORES,
    STORE_PANEL,
    CUSTOMER_REVIEWS,
)

# Sections keyed by JSON path, in write order. The header fields are written before them.
DOCUMENT_LISTS = {
    **{
        f"{grain}.{section.name}": section
        for grain in ("monthly", "weekly")
        for section in PERIOD_SECTIONS
    },
    **{section.name: section for section in TOP_LEVEL_SECTIONS},
}
