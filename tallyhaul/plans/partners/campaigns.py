"""Campaign spend by type and payer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.measures import as_double, or_zero, percent
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, aggregate_by_partner
from tallyhaul.sources.schemas import CAMPAIGN_TYPES
from tallyhaul.sources.tables import Sources


def uses_campaign(campaign_type: str) -> Column:
    """Check whether an order has non-zero platform or merchant spend, including refunds, for the campaign type."""
    return (F.col(f"platform_spend_{campaign_type}") != 0) | (
        F.col(f"provider_spend_{campaign_type}") != 0
    )


def compute_spend_by_type(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute order count, EUR spend by payer and merchant share per partner, month and campaign type in use."""
    stack_args = []
    for campaign_type in CAMPAIGN_TYPES:
        stack_args += [
            F.when(uses_campaign(campaign_type), campaign_type),
            f"platform_spend_{campaign_type}",
            f"provider_spend_{campaign_type}",
        ]
    unpivoted_spend = delivered(orders, "order_created_date").select(
        "provider_id",
        month_of("order_created_date").alias("month"),
        F.stack(F.lit(len(CAMPAIGN_TYPES)), *stack_args).alias(
            "campaign_type", "platform", "merchant"
        ),
    )
    agg_exprs = {payer: or_zero(F.sum(payer)) for payer in ("platform", "merchant")}
    campaign_spend = unpivoted_spend.filter(F.col("campaign_type").isNotNull())
    totals = aggregate_by_partner(
        campaign_spend,
        stores,
        ["month", "campaign_type"],
        orders=F.count("*"),
        **agg_exprs,
    )
    return totals.select(
        *PARTNER_KEYS,
        month_label("month").alias("period"),
        "campaign_type",
        "orders",
        as_double("platform").alias("platform_spend_eur"),
        as_double("merchant").alias("merchant_spend_eur"),
        percent("merchant", F.col("platform") + F.col("merchant")).alias(
            "merchant_share_pct"
        ),
    )


def campaign_spend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform and merchant spend for each campaign type, per partner and month."""
    sources = Sources.at(spark, data_dir)
    return compute_spend_by_type(sources.orders, sources.stores)
