"""Predict lateness and delivery time from features available when an order is placed.

Both models use the store's and city's historical performance, the weekday, a discount flag and the basket value
relative to the store's average. No other fields of a scored order are used, which prevents target leakage.

Features are discretized onto a fine grid, and orders at the same grid point are aggregated before fitting. The solver
therefore iterates over a bounded number of weighted rows, regardless of the number of orders.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_true
from tallyhaul.functions.measures import as_double, or_zero, safe_divide
from tallyhaul.models.fitting import (
    feature_vector,
    with_ridge_prediction,
    with_predicted_probability,
)
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.plans.catalogue import delivered
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

MAX_MINUTES = 240
# Pseudo-counts for smoothing a store's mean towards its city's mean, and a city's mean towards the global mean.
PRIOR_ORDERS = {"store": 10, "city": 200}
_LEVEL_KEYS = {"store": "provider_id", "city": "city_name"}
_SUM_COLUMNS = ("orders", "labels", "priced", "log_prices")


def predict_lateness_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on delivered orders before ``cutoff`` and predict each later order's probability of arriving late."""
    history, score_df = _build_train_and_score_sets(
        orders,
        cutoff,
        as_double("is_late_delivery"),
        lambda mean: _round_to_step(_log_odds(mean), 0.1),
    )
    predictions = with_predicted_probability(
        _aggregate_grid_points(history.groupBy("point", "label")),
        score_df,
        "late_probability",
    )
    return predictions.select("order_id", "is_late_delivery", "late_probability")


def predict_delivery_minutes(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on in-range delivery times before ``cutoff`` and predict each later order's delivery time in minutes."""
    minutes = F.col("order_delivery_minutes")
    # Delivery times are skewed. Fitting on the log scale targets the median, which keeps the absolute error low.
    label = F.when(minutes.between(0, MAX_MINUTES), F.log1p(minutes))
    history, score_df = _build_train_and_score_sets(
        orders, cutoff, label, lambda mean: _round_to_step(mean, 0.01)
    )
    train_df = _aggregate_grid_points(history.groupBy("point"), label=F.avg("label"))
    estimate = _clip(F.expm1("estimate"), 0.0, MAX_MINUTES).alias("predicted_minutes")
    return with_ridge_prediction(train_df, score_df, "estimate").select(
        "order_id", minutes, estimate
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Predict lateness risk for delivered orders from the last complete month onwards, training on earlier orders."""
    return predict_lateness_risk(
        Sources.at(spark, data_dir).orders, settings.previous_month_start
    )


def delivery_time_estimate(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Predict delivery minutes for delivered orders from the last complete month onwards, training on earlier ones."""
    return predict_delivery_minutes(
        Sources.at(spark, data_dir).orders, settings.previous_month_start
    )


def _build_train_and_score_sets(
    orders: DataFrame,
    cutoff: date,
    label: Column,
    link_func: Callable[[Column], Column],
) -> tuple[DataFrame, DataFrame]:
    """Return labelled orders before ``cutoff`` and all delivered orders from then on, each with its grid ``point``."""
    deliveries = delivered(orders).withColumn(
        "log_price", F.ln("provider_price_before_discount")
    )
    history = deliveries.filter(
        (F.col("order_created_date") < cutoff) & label.isNotNull()
    ).withColumn("label", label)
    score_df = deliveries.filter(F.col("order_created_date") >= cutoff)

    aggs = named(
        orders=F.count("*"),
        labels=F.sum("label"),
        priced=F.count("log_price"),
        log_prices=F.sum("log_price"),
    )
    totals = stash(history.groupBy(*_LEVEL_KEYS.values()).agg(*aggs))
    global_mean = (
        totals.agg(safe_divide(F.sum("labels"), F.sum("orders"))).first()[0] or 0.0
    )

    level_totals = {
        level: totals.groupBy(key).agg(
            *(F.sum(name).alias(f"{level}_{name}") for name in _SUM_COLUMNS)
        )
        for level, key in _LEVEL_KEYS.items()
    }

    def with_grid_point(
        df: DataFrame, excluded_label: Column, excluded_count: int
    ) -> DataFrame:
        mean = F.lit(global_mean)
        for level in ("city", "store"):
            df = skew_safe_join(df, level_totals[level], [_LEVEL_KEYS[level]], "left")
            prior_count = PRIOR_ORDERS[level]
            # Leave-one-out target encoding: exclude a training order's own label, or the model would overfit to it.
            label_sum = F.col(f"{level}_labels") - excluded_label
            count = F.col(f"{level}_orders") - excluded_count
            mean = (or_zero(label_sum) + prior_count * mean) / (
                or_zero(count) + prior_count
            )
        avg_log_price = F.coalesce(
            safe_divide("store_log_prices", "store_priced"),
            safe_divide("city_log_prices", "city_priced"),
        )
        basket = _round_to_step(
            _clip(or_zero(F.col("log_price") - avg_log_price), -2.0, 2.0), 0.1
        )
        discounted = is_true(F.col("demand_incentives_local") > 0)
        weekday = F.weekday("order_created_date")
        point = F.struct(
            *named(
                record=link_func(mean),
                basket=basket,
                discounted=discounted,
                weekday=weekday,
            )
        )
        return df.withColumn("point", point)

    return with_grid_point(history, F.col("label"), 1), with_grid_point(
        score_df, F.lit(0.0), 0
    ).select("*", _build_features())


def _aggregate_grid_points(grouped: GroupedData, **aggs: Column) -> DataFrame:
    return stash(grouped.agg(*named(weight=F.count("*"), **aggs))).select(
        "*", _build_features()
    )


def _build_features() -> Column:
    point = F.col("point")
    weekday_dummies = [point["weekday"] == weekday for weekday in range(1, 7)]
    return feature_vector(
        [point["record"], point["basket"], point["discounted"], *weekday_dummies]
    )


def _round_to_step(value: Column, step: float) -> Column:
    return F.floor(value / step + 0.5) * step


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _log_odds(probability: Column) -> Column:
    return -F.ln(1 / _clip(probability, 1e-4, 1 - 1e-4) - 1)
