"""Campaign lift measured against holdout stores.

Each campaign yields a 2x2 table of delivered orders: treated vs. holdout stores, and campaign vs. baseline period.
Its odds ratio is the lift, controlling for store size and seasonality. Campaigns are pooled per partner and type with
the Mantel-Haenszel estimator, which remains reliable when most campaigns are very small. The standard error assumes
random arrivals (Robins, Breslow and Greenland, 1986) and is inflated by the observed overdispersion across campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import as_double, or_zero, safe_divide
from tallyhaul.models.verdicts import with_verdict
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, get_partner_stores
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

BASELINE_DAYS = 56
# Minimum number of campaigns per partner and type needed to estimate dispersion.
MIN_CAMPAIGNS = 4

_GROUP_KEYS = (*PARTNER_KEYS, "campaign_type")


def estimate_lift_by_type(
    orders: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate the lift in delivered orders, and incremental orders and GMV per euro, by partner and campaign type.

    Metrics and spend include only ``measured_campaigns``: those with orders on both sides of the comparison. Metrics
    are null if there are none. Identical calendar rows are deduplicated; spend from additional bookings is summed.
    """
    campaigns = _aggregate_campaigns(orders, stores, calendar)
    treated_during = F.col("treated_during")
    treated_before = F.col("treated_before")
    total_orders = (
        treated_during + treated_before + F.col("held_during") + F.col("held_before")
    )
    numerator = safe_divide(treated_during * F.col("held_before"), total_orders)
    denominator = safe_divide(treated_before * F.col("held_during"), total_orders)
    is_measured = numerator + denominator > 0
    diagonal_share = safe_divide(treated_during + F.col("held_before"), total_orders)
    aggregates = named(
        campaigns=F.count("*"),
        measured_campaigns=F.count_if(is_measured),
        **{
            name: F.sum(F.when(is_measured, F.col(name)))
            for name in ("spend_eur", "treated_during", "gmv_eur")
        },
        up=F.sum(numerator),
        down=F.sum(denominator),
        up_up=F.sum(numerator * numerator),
        up_down=F.sum(numerator * denominator),
        down_down=F.sum(denominator * denominator),
        diagonal_up=F.sum(diagonal_share * numerator),
        diagonal_down=F.sum(diagonal_share * denominator),
    )
    pooled = stash(campaigns.groupBy(*_GROUP_KEYS).agg(*aggregates))
    odds_ratio = F.when(F.least("up", "down") > 0, safe_divide("up", "down"))
    std_error, campaign_count = _standard_error(pooled, odds_ratio)
    incremental_share = 1 - 1 / odds_ratio
    metrics = named(
        lift_pct=100 * (odds_ratio - 1),
        standard_error_pct=100 * std_error,
        extra_orders=incremental_share * treated_during,
        extra_orders_per_eur=safe_divide(
            incremental_share * treated_during, "spend_eur"
        ),
        extra_gmv_per_eur=safe_divide(
            incremental_share * F.col("gmv_eur"), "spend_eur"
        ),
        verdict=F.when(odds_ratio.isNull(), "too_little_data"),
    )
    estimates = pooled.select(
        *_GROUP_KEYS, "campaigns", "measured_campaigns", "spend_eur", *metrics
    )
    # Test on the log scale, where the error of a ratio of small counts is approximately symmetric.
    ratio_pct = 100 + F.col("lift_pct")
    return with_verdict(
        estimates,
        F.ln(ratio_pct / 100),
        safe_divide("standard_error_pct", ratio_pct),
        F.lit(campaign_count),
    )


def campaign_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lift per partner and campaign type, measured against holdout stores."""
    sources = Sources.at(spark, data_dir)
    return estimate_lift_by_type(sources.orders, sources.stores, sources.calendar)


def _standard_error(pooled: DataFrame, odds_ratio: Column) -> tuple[Column, int]:
    """Return the standard error of the pooled ``odds_ratio`` and the total number of measured campaigns."""
    count = F.col("measured_campaigns")
    weight = F.col("diagonal_up") + odds_ratio * F.col("diagonal_down")
    sampling_variance = (weight + odds_ratio * (2 * F.col("up") - weight)) / 2
    residual_sum_squares = (
        F.col("up_up")
        - 2 * odds_ratio * F.col("up_down")
        + odds_ratio**2 * F.col("down_down")
    )
    variance_ratio = F.when(
        count >= MIN_CAMPAIGNS,
        safe_divide(residual_sum_squares * count, sampling_variance * (count - 1)),
    )
    dispersion, campaign_count = pooled.agg(
        or_zero(F.avg(variance_ratio)), or_zero(F.sum(count))
    ).first()
    return (
        safe_divide(F.sqrt(max(dispersion, 1.0) * sampling_variance), "down"),
        campaign_count,
    )


def _aggregate_campaigns(
    orders: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each campaign's spend, 2x2 order counts, and treated-store GMV in euros during the campaign."""
    booking_keys = [
        "campaign_id",
        "campaign_type",
        "provider_id",
        "first_day",
        "last_day",
        "is_holdout",
    ]
    valid_calendar = calendar.filter(
        present(*booking_keys) & (F.col("first_day") <= F.col("last_day"))
    ).distinct()
    bookings = valid_calendar.withColumn(
        "campaign_type", F.lower("campaign_type")
    ).groupBy(*booking_keys)
    bookings = stash(
        bookings.agg(F.sum("spend_eur").alias("spend_eur")).join(
            get_partner_stores(stores), "provider_id"
        )
    )
    daily_totals = delivered(orders).groupBy(
        "provider_id", F.col("order_created_date").alias("day")
    )
    # Use the median so that unconverted or mistyped amounts do not distort daily GMV.
    daily_totals = daily_totals.agg(
        *named(
            orders=F.count("*"),
            gmv_eur=F.count("*") * F.percentile_approx("order_gmv_eur", 0.5),
        )
    )

    groups = {"treated": ~F.col("is_holdout"), "held": F.col("is_holdout")}
    periods = {
        "during": F.col("day").between(F.col("first_day"), F.col("last_day")),
        "before": F.datediff("first_day", "day").between(1, BASELINE_DAYS),
    }
    counts = {
        f"{group}_{period}": as_double(
            or_zero(F.sum(F.when(in_group & in_period, F.col("orders"))))
        )
        for group, in_group in groups.items()
        for period, in_period in periods.items()
    }
    treated_gmv = F.sum(F.when(groups["treated"] & periods["during"], F.col("gmv_eur")))
    campaign_keys = [*_GROUP_KEYS, "campaign_id"]
    order_totals = (
        bookings.join(daily_totals, "provider_id")
        .groupBy(*campaign_keys)
        .agg(*named(**counts, gmv_eur=treated_gmv))
    )
    spend_totals = bookings.groupBy(*campaign_keys).agg(
        as_double(F.sum("spend_eur")).alias("spend_eur")
    )
    return spend_totals.join(order_totals, campaign_keys, "left")
