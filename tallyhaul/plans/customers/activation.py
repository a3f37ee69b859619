"""Customer activation: first-order flag validation and repeat orders after activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_true
from tallyhaul.functions.measures import sum_columns, as_double, or_zero
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.plans.catalogue import delivered
from tallyhaul.sources.schemas import MERCHANT_SPEND_COLUMNS, PLATFORM_SPEND_COLUMNS
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

FOLLOW_UP_DAYS = 28


def audit_first_order_flags(orders: DataFrame) -> DataFrame:
    """Return customers whose delivered orders have a missing, repeated or misplaced first-order flag."""
    is_flagged = is_true(F.col("is_first_delivery_order"))
    first_order = F.min(
        F.struct("order_created_date", "order_id", is_flagged.alias("flagged"))
    )
    customers = (
        delivered(orders, "user_id", "order_created_date")
        .groupBy("user_id")
        .agg(*named(first=first_order, flagged_orders=F.count_if(is_flagged)))
    )
    finding = (
        F.when(F.col("flagged_orders") == 0, "unflagged")
        .when(F.col("flagged_orders") > 1, "repeated")
        .when(~F.col("first.flagged"), "misplaced")
    )
    return customers.filter(finding.isNotNull()).select(
        "user_id",
        F.col("first.order_id").alias("first_order_id"),
        F.col("first.order_created_date").alias("first_order_date"),
        "flagged_orders",
        finding.alias("finding"),
    )


def compute_activation_payback(
    orders: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Aggregate activations, their cost and repeat orders within ``follow_up_days`` by month and discount status."""
    delivered_orders = delivered(orders, "user_id", "order_created_date")
    incentive_cols = named(
        discounted=is_true(F.col("demand_incentives_local") > 0),
        spend=sum_columns(PLATFORM_SPEND_COLUMNS + MERCHANT_SPEND_COLUMNS),
    )
    first_order = F.min(
        F.struct(
            F.col("order_created_date").alias("activated_on"),
            "order_id",
            *incentive_cols,
        )
    )
    activations = (
        delivered_orders.filter("is_first_delivery_order")
        .groupBy("user_id")
        .agg(first_order.alias("first"))
    )
    activations = stash(
        activations.select(
            "user_id", "first.activated_on", "first.discounted", "first.spend"
        )
    )

    orders_with_activation = skew_safe_join(
        delivered_orders, activations.select("user_id", "activated_on"), ["user_id"]
    )
    repeat_order_totals = (
        orders_with_activation.filter(
            F.datediff("order_created_date", "activated_on").between(1, follow_up_days)
        )
        .groupBy("user_id")
        .agg(*named(orders=F.count("*"), gmv=F.sum("order_gmv_eur")))
    )
    metrics = {
        "users_activated": F.count("*"),
        "activation_spend_eur": as_double(F.sum("spend")),
        "repeat_users": F.count("orders"),
        "repeat_orders": or_zero(F.sum("orders")),
        "repeat_gmv_eur": or_zero(F.sum("gmv")),
    }
    monthly_metrics = (
        activations.join(repeat_order_totals, "user_id", "left")
        .groupBy(month_of("activated_on").alias("month"), "discounted")
        .agg(*named(**metrics))
    )
    return monthly_metrics.select(
        month_label("month").alias("period"), "discounted", *metrics
    )


def first_order_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose first-order flag contradicts their order history and distorts the activation count."""
    return audit_first_order_flags(Sources.at(spark, data_dir).orders)


def campaign_activation_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer acquisition cost, with and without a discount, to repeat orders in the next four weeks."""
    return compute_activation_payback(Sources.at(spark, data_dir).orders)
