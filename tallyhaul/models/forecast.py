"""Weekly order forecasts per store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.measures import or_zero
from tallyhaul.plans.catalogue import delivered
from tallyhaul.settings import REPORT_WEEKS, STANDARD_REPORT, ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.7, 0.85, 0.55, 0.3)
TREND_WEEKS = 12
MAX_WEEKLY_GROWTH = 0.05
# A store is treated as closed once it has been inactive for as long as it usually takes to receive this many orders.
MISSED_ORDERS_WHEN_CLOSED = 5


def forecast_orders(
    orders: DataFrame, first_monday: date, horizon_weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Return forecast and actual orders for ``horizon_weeks`` weeks from ``first_monday``, per store with prior orders.

    A store's level is the exponentially weighted mean of its past weeks, each adjusted for marketplace-wide growth.
    The decay factor is selected by backtesting on the weeks just before the forecast.
    """
    week_offset = F.floor(
        F.datediff("order_created_date", F.lit(first_monday)) / 7
    ).cast("int")
    delivered_orders = delivered(orders, "provider_id").filter(
        F.col("order_created_date") < first_monday + timedelta(weeks=horizon_weeks)
    )
    weekly_counts = stash(
        delivered_orders.groupBy("provider_id", week_offset.alias("week")).agg(
            F.count("*").alias("orders")
        )
    )
    history = weekly_counts.filter(F.col("week") < 0)

    growth = _estimate_weekly_growth(history)
    backtest = _forecast_by_decay(
        history.withColumn("week", F.col("week") + horizon_weeks),
        horizon_weeks,
        growth,
        DECAYS,
    )
    abs_errors = [
        F.abs(F.col("forecasts")[index] - F.col("actual"))
        for index in range(len(DECAYS))
    ]
    total_errors = backtest.agg(*map(F.sum, abs_errors)).first()
    best_decay = min(
        DECAYS, key=lambda candidate: total_errors[DECAYS.index(candidate)] or 0.0
    )
    return _forecast_by_decay(
        weekly_counts, horizon_weeks, growth, (best_decay,)
    ).select(
        "provider_id",
        F.date_add(F.lit(first_monday), 7 * F.col("ahead")).alias("week_start"),
        F.col("actual").alias("actual_orders"),
        F.col("forecasts")[0].alias("forecast_orders"),
    )


def store_orders_forecast(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return each store's out-of-sample forecast and actual orders for the report's four weeks."""
    return forecast_orders(Sources.at(spark, data_dir).orders, settings.weekly_start)


def _estimate_weekly_growth(history: DataFrame) -> float:
    """Estimate the recent weekly growth factor of total orders across all stores."""
    totals = (
        history.filter(F.col("week") >= -TREND_WEEKS)
        .groupBy("week")
        .agg(F.sum("orders").alias("orders"))
    )
    rate = (
        totals.agg(F.expm1(F.regr_slope(F.ln("orders"), F.col("week")))).first()[0]
        or 0.0
    )
    return 1 + max(-MAX_WEEKLY_GROWTH, min(rate, MAX_WEEKLY_GROWTH))


def _forecast_by_decay(
    weekly_counts: DataFrame,
    horizon_weeks: int,
    growth: float,
    decays: tuple[float, ...],
) -> DataFrame:
    """Return ``actual`` and one forecast per decay for each store and week from 0, fitted on negative weeks only."""
    age = F.when(F.col("week") < 0, -1 - F.col("week"))
    actuals = [
        or_zero(F.sum(F.when(F.col("week") == week, F.col("orders"))))
        for week in range(horizon_weeks)
    ]
    store_stats = weekly_counts.groupBy("provider_id").agg(
        (F.max(age) + 1).alias("weeks_open"),
        F.min(age).alias("weeks_silent"),
        F.array(
            *(F.sum(F.col("orders") * F.pow(decay * growth, age)) for decay in decays)
        ).alias("weighted"),
        F.array(*actuals).alias("actuals"),
    )

    def build_forecast(index: int, decay: float) -> Column:
        def estimate_level(min_age: Column) -> Column:
            # Weeks without orders have no row, so the weights are summed as a geometric series.
            return (
                F.col("weighted")[index]
                * (1 - decay)
                / (F.pow(decay, min_age) - F.pow(decay, "weeks_open"))
            )

        inactive_weeks = F.col("weeks_silent")
        is_closed = (inactive_weeks > TREND_WEEKS) | (
            estimate_level(inactive_weeks) * inactive_weeks >= MISSED_ORDERS_WHEN_CLOSED
        )
        return F.when(is_closed, 0.0).otherwise(
            estimate_level(F.lit(0)) * F.pow(growth, F.col("ahead") + 1)
        )

    horizon = store_stats.filter(F.col("weeks_open") > 0).select(
        "*", F.posexplode("actuals").alias("ahead", "actual")
    )
    return horizon.withColumn(
        "forecasts",
        F.array(*(build_forecast(index, decay) for index, decay in enumerate(decays))),
    )
