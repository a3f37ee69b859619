"""Monthly and weekly partner-level KPIs. Both grains can be computed in a single pass over the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_delivered, is_failed, present
from tallyhaul.functions.measures import (
    COPIES,
    sum_columns,
    as_double,
    weighted_count,
    indicator,
    percent,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import day_of
from tallyhaul.functions.quality import quality_sums, rounded_quality_metrics
from tallyhaul.operators.joins import skew_safe_join, union_by_name
from tallyhaul.plans.catalogue import delivered
from tallyhaul.plans.report.scope import (
    CURRENT,
    PERIOD_KEYS,
    REQUEST_ID,
    WEEKLY,
    ReportScope,
    DateRange,
    period_label,
)
from tallyhaul.sources.schemas import MERCHANT_SPEND_COLUMNS, PLATFORM_SPEND_COLUMNS
from tallyhaul.sources.scratch import stash

# Label weekly metrics with their own date, so that a non-Monday timestamp appears as a separate period.
METRIC_WEEKLY = replace(WEEKLY, period_of=day_of)

FLAG_RATES = {
    "honey_order_rate": "is_honey_order",
    "bad_order_rate": "is_bad_order",
    "late_delivery_rate": "is_late_delivery",
    "late_pickup_rate": "is_late_pickup",
}
MEAN_TIMES = {
    "avg_delivery_minutes": "order_delivery_minutes",
    "avg_courier_delivery_min": "courier_delivery_time_min",
}

DATE_COLUMN = "order_created_date"


@dataclass(frozen=True)
class Measures:
    """Per-order input expressions (``amounts``) and the aggregates over them that a section reports (``figures``).

    If ``customers`` is set, the aggregation input also has one row of ``user_id`` and ``activated`` per customer
    and period.
    """

    amounts: dict[str, Column]
    figures: dict[str, Column]
    customers: bool = False


def compute_order_kpis(
    scope: ReportScope,
    orders: DataFrame,
    measures: Sequence[Measures],
    *grains: DateRange,
) -> DataFrame:
    """Compute any combination of ``measures`` in a single aggregation of ``orders``."""
    amounts = {name: expr for spec in measures for name, expr in spec.amounts.items()}
    df = scope.periods(
        orders.select("provider_id", DATE_COLUMN, *named(**amounts)),
        DATE_COLUMN,
        *grains,
        amounts=list(amounts),
    )
    if any(spec.customers for spec in measures):
        # Shuffle only IDs by customer. Computing two distinct counts alongside the sums would also send every sum
        # through that shuffle twice, which costs more than a separate scan for the IDs.
        orders_by_customer = scope.periods(
            delivered(orders), DATE_COLUMN, *grains
        ).groupBy(*PERIOD_KEYS, "user_id")
        df = union_by_name(
            df,
            orders_by_customer.agg(
                F.bool_or("is_first_delivery_order").alias("activated")
            ),
        )
    totals = df.groupBy(*PERIOD_KEYS).agg(
        *(expr for spec in measures for expr in named(**spec.figures))
    )
    return scope.to_reports(totals, *grains).withColumn("period", period_label())


def financial_measures() -> Measures:
    """Return sales, order value, customer, refund and implied exchange rate measures for delivered orders."""
    monetary_columns = (
        "provider_price_before_discount",
        "order_gmv",
        "order_gmv_eur",
        "total_refunded_amount",
    )
    order_count, price, gmv, gmv_eur, refunded = map(
        sum_copies, ("deliveries", *monetary_columns)
    )
    return Measures(
        amounts={
            "deliveries": indicator(is_delivered()),
            **{name: F.when(is_delivered(), F.col(name)) for name in monetary_columns},
        },
        figures={
            "orders": order_count,
            "merchant_price_local": as_double(price),
            "merchant_price_per_order": safe_divide(price, order_count),
            "gmv_local": as_double(gmv),
            "aov_local": safe_divide(gmv, order_count),
            "users_activated": F.count(F.when(F.col("activated"), F.col("user_id"))),
            "active_users": F.count("user_id"),
            "refund_rate_pct": percent(refunded, gmv),
            "local_per_eur": safe_divide(gmv, gmv_eur),
        },
        customers=True,
    )


def operational_measures() -> Measures:
    """Return active store, quality flag, lateness and delivery time measures for delivered orders.

    Null flags are treated as false.
    """
    was_delivered = is_delivered()
    delivered_count = sum_copies("deliveries")
    amounts = {"deliveries": indicator(was_delivered)}
    agg_exprs = {
        "delivered_orders": delivered_count,
        "active_stores": F.count_distinct(
            F.when(F.col("deliveries") > 0, F.col("provider_id"))
        ),
    }
    for kpi_name, flag_col in FLAG_RATES.items():
        amounts[flag_col] = indicator(was_delivered & F.col(flag_col))
        agg_exprs[kpi_name] = percent(sum_copies(flag_col), delivered_count)
    for kpi_name, duration_col in MEAN_TIMES.items():
        amounts |= {
            duration_col: F.when(was_delivered, F.col(duration_col)),
            f"has_{duration_col}": indicator(was_delivered & present(duration_col)),
        }
        agg_exprs[kpi_name] = safe_divide(
            sum_copies(duration_col), sum_copies(f"has_{duration_col}")
        )
    return Measures(amounts, agg_exprs)


def failure_measures() -> Measures:
    """Return placed, delivered and failed order measures. Orders with a null state count only as placed."""
    placed_count = sum_copies("orders")
    failed_count = sum_copies("failures")
    return Measures(
        amounts={
            "orders": F.lit(1),
            "deliveries": indicator(is_delivered()),
            "failures": indicator(is_failed()),
        },
        figures={
            "total_placed": placed_count,
            "delivered": sum_copies("deliveries"),
            "failed_total": failed_count,
            "failed_rate_pct": percent(failed_count, placed_count),
        },
    )


def campaign_measures() -> Measures:
    """Return campaign measures for delivered orders: discounts in local currency and spend by payer in euros."""
    was_delivered = is_delivered()
    discount = F.col("demand_incentives_local")
    monetary_exprs = {
        "campaigns_discount_local": F.when(was_delivered, discount),
        "platform_spend_eur": F.when(
            was_delivered, sum_columns(PLATFORM_SPEND_COLUMNS)
        ),
        "merchant_spend_eur": F.when(
            was_delivered, sum_columns(MERCHANT_SPEND_COLUMNS)
        ),
    }
    return Measures(
        amounts={
            **monetary_exprs,
            "discounted": indicator(was_delivered & (discount > 0)),
        },
        figures={
            **{name: as_double(sum_copies(name)) for name in monetary_exprs},
            "campaign_orders": sum_copies("discounted"),
        },
    )


def failed_reasons(scope: ReportScope, *grains: DateRange) -> DataFrame:
    """Count the resolutions of failed orders by reason and actor. An order is counted once per resolution."""
    failed_orders = scope.periods(
        scope.sources.orders.filter(is_failed()), DATE_COLUMN, *grains
    )
    failed_orders = stash(failed_orders.select(*PERIOD_KEYS, "order_id", COPIES))
    resolutions = skew_safe_join(scope.sources.resolutions, failed_orders, ["order_id"])
    counts = resolutions.groupBy(*PERIOD_KEYS, "reason", "actor_type").agg(
        weighted_count().alias("cnt")
    )
    return scope.to_reports(counts, *grains).withColumn("period", period_label())


def quality(scope: ReportScope, *grains: DateRange) -> DataFrame:
    """Compute weighted acceptance, availability and rating across all of the partner's stores."""
    grains = tuple(METRIC_WEEKLY if grain == WEEKLY else grain for grain in grains)
    metrics = scope.stamped(scope.sources.metrics, "metric_timestamp_local", *grains)
    totals = metrics.groupBy(REQUEST_ID, "grain", "period_start").agg(
        *quality_sums(F.col(COPIES))
    )
    return totals.withColumns({"period": period_label(), **rounded_quality_metrics()})


def current_quality(scope: ReportScope) -> DataFrame:
    """Compute weighted acceptance, availability and rating from seven days before the run date onwards.

    Returns one row per report, with null metrics if there is no data.
    """
    metrics = scope.stamped(scope.sources.metrics, "metric_timestamp_local", CURRENT)
    totals = (
        union_by_name(metrics, scope.requests.select(REQUEST_ID))
        .groupBy(REQUEST_ID)
        .agg(*quality_sums(F.col(COPIES)))
    )
    return totals.withColumns(rounded_quality_metrics())
