"""Cost of failed and refunded orders, by reason.

An order with multiple reasons is allocated equally across them, so a partner's amounts sum to its actual total. A null
reason means that no reason was recorded for the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_failed, present
from tallyhaul.functions.measures import (
    as_double,
    weighted_count,
    or_zero,
    percent,
    sum_copies,
)
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.joins import skew_safe_join, union_by_name
from tallyhaul.operators.windows import with_group_totals
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, with_partner
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources


def compute_losses_by_reason(
    orders: DataFrame, resolutions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute failed orders, lost GMV and share of failures per partner and reason."""
    failed_orders = with_partner(
        orders.filter(is_failed()).select("order_id", "provider_id", "order_gmv"),
        stores,
    )
    agg_exprs = named(
        failed_orders=weighted_count(),
        lost_gmv_local=sum_copies(as_double(or_zero("order_gmv")) * F.col("part")),
        failures=sum_copies("part"),
    )
    losses_by_reason = stash(
        _allocate_orders_to_reasons(failed_orders, resolutions)
        .groupBy(*PARTNER_KEYS, "reason")
        .agg(*agg_exprs)
    )
    failure_share = percent("failures", "all_failures").alias("failure_share_pct")
    losses_with_totals = with_group_totals(
        losses_by_reason, PARTNER_KEYS, all_failures=F.sum("failures")
    )
    return losses_with_totals.select(
        *PARTNER_KEYS, "reason", "failed_orders", "lost_gmv_local", failure_share
    )


def compute_refunds_by_reason(
    orders: DataFrame, resolutions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Break down the refund rate into refunded deliveries and refund amounts per partner, month and reason."""
    refunded_orders = delivered(orders, "order_created_date").filter(
        F.col("total_refunded_amount") != 0
    )
    refund_columns = named(
        month=month_of("order_created_date"), refund=as_double("total_refunded_amount")
    )
    partner_refunds = with_partner(
        refunded_orders.select("order_id", "provider_id", *refund_columns), stores
    )
    agg_exprs = {
        "refunded_orders": weighted_count(),
        "refunded_local": sum_copies(F.col("refund") * F.col("part")),
    }
    monthly_totals = (
        _allocate_orders_to_reasons(partner_refunds, resolutions)
        .groupBy(*PARTNER_KEYS, "month", "reason")
        .agg(*named(**agg_exprs))
    )
    return monthly_totals.select(
        *PARTNER_KEYS, month_label("month").alias("period"), "reason", *agg_exprs
    )


def failure_reason_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost GMV per partner and failure reason, without double counting order value across reasons."""
    sources = Sources.at(spark, data_dir)
    return compute_losses_by_reason(sources.orders, sources.resolutions, sources.stores)


def refund_reasons_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund counts and amounts for delivered orders per partner, month and reason."""
    sources = Sources.at(spark, data_dir)
    return compute_refunds_by_reason(
        sources.orders, sources.resolutions, sources.stores
    )


def _allocate_orders_to_reasons(orders: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Expand each order into one row per distinct ``reason``, with its allocation weight in ``part``."""
    orders = stash(orders)
    reasons = stash(
        resolutions.filter(present("order_id", "reason"))
        .select("order_id", "reason")
        .distinct()
    )
    matched_orders = skew_safe_join(
        with_group_totals(reasons, ["order_id"], reasons=F.count("*")),
        orders,
        ["order_id"],
    )
    unmatched_orders = orders.join(
        reasons.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_by_name(matched_orders, unmatched_orders).withColumn(
        "part", 1 / F.coalesce("reasons", F.lit(1))
    )
