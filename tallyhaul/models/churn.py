"""Churn prediction for recently active customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_delivered, is_failed, present
from tallyhaul.functions.measures import as_double, safe_divide
from tallyhaul.models.fitting import feature_vector, with_predicted_probability
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

RECENT_DAYS = 56
HORIZON_DAYS = 28


def predict_churn_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict churn (no delivery in the four weeks from ``cutoff``) for customers active in the eight weeks before.

    The model is trained on a snapshot from four weeks earlier, whose labels are fully observed by ``cutoff``.
    The ``churned`` output column reports the actual outcome and is not used for prediction.
    """
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    history = orders.filter(
        present("user_id")
        & (F.col("order_created_date") < cutoff + timedelta(days=HORIZON_DAYS))
    )
    snapshots = history.withColumn("asked_on", F.explode(F.lit([train_cutoff, cutoff])))

    age_days = F.datediff("asked_on", "order_created_date")
    is_past_delivery = is_delivered() & (age_days > 0)
    is_recent = age_days.between(1, RECENT_DAYS)
    aggs = named(
        all_orders=F.count_if(is_past_delivery),
        recent_orders=F.count_if(is_past_delivery & is_recent),
        newest_orders=F.count_if(is_past_delivery & (age_days <= HORIZON_DAYS)),
        days_since_last=F.min(F.when(is_past_delivery, age_days)),
        days_since_first=F.max(F.when(is_past_delivery, age_days)),
        failed=F.count_if(is_recent & is_failed()),
        let_down=F.count_if(
            is_past_delivery
            & is_recent
            & (F.col("is_late_delivery") | F.col("is_bad_order"))
        ),
        churned=F.count_if(is_delivered() & age_days.between(1 - HORIZON_DAYS, 0)) == 0,
    )
    customers = stash(
        snapshots.groupBy("asked_on", "user_id")
        .agg(*aggs)
        .filter(F.col("recent_orders") > 0)
    )

    count_cols = (
        "all_orders",
        "recent_orders",
        "newest_orders",
        "days_since_last",
        "days_since_first",
    )
    issue_rates = [
        safe_divide("failed", F.col("failed") + F.col("recent_orders")),
        safe_divide("let_down", "recent_orders"),
    ]
    examples = customers.select(
        "*",
        feature_vector(
            [*map(F.log1p, count_cols), F.col("days_since_last"), *issue_rates]
        ),
    )
    label_and_weight = named(label=as_double("churned"), weight=F.lit(1))
    train_df = examples.filter(F.col("asked_on") == train_cutoff).select(
        "features", *label_and_weight
    )
    predictions = with_predicted_probability(
        train_df, examples.filter(F.col("asked_on") == cutoff), "churn_probability"
    )
    return predictions.select(
        "user_id", "recent_orders", "churned", "churn_probability"
    )


def user_churn_risk(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return each recent customer's churn probability and actual outcome for the four-week reporting period."""
    return predict_churn_risk(Sources.at(spark, data_dir).orders, settings.weekly_start)
