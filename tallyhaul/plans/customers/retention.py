"""Customer retention: cohorts, monthly lifecycle states and rolling active customer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import percent
from tallyhaul.functions.periods import month_from_number, month_label, month_number
from tallyhaul.operators.series import active_steps, fill_gaps, rolling_distinct
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    with_country,
    with_partner,
)
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources

ROLLING_DAYS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def compute_cohort_retention(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly retention per partner, with cohorts defined by the month of a customer's first order there."""
    activity = with_partner(_select_customer_orders(orders), stores).withColumn(
        "month", month_number("order_created_date")
    )
    cohort_counts = (
        active_steps(activity, PARTNER_KEYS, "user_id", "month")
        .groupBy(
            *PARTNER_KEYS,
            "first_step",
            (F.col("month") - F.col("first_step")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_users = F.max("active_users").over(
        Window.partitionBy(*PARTNER_KEYS, "first_step")
    )
    return cohort_counts.withColumn("cohort_users", cohort_users).select(
        *PARTNER_KEYS,
        month_label(month_from_number("first_step")).alias("cohort_month"),
        "months_since",
        "cohort_users",
        "active_users",
        percent("active_users", "cohort_users").alias("retention_pct"),
    )


def compute_monthly_lifecycle(
    orders: DataFrame, stores: DataFrame, end_date: date
) -> DataFrame:
    """Count active (new, retained or returned) and lapsed customers per country and month through ``end_date``."""
    orders_in_range = _select_customer_orders(orders).filter(
        F.col("order_created_date") <= end_date
    )
    activity = with_country(orders_in_range, stores).withColumn(
        "month", month_number("order_created_date")
    )
    months_since_active = F.col("month") - F.col("previous_step")
    counts = named(
        active_users=F.count("*"),
        new_users=F.count_if(months_since_active.isNull()),
        retained_users=F.count_if(months_since_active == 1),
        returned_users=F.count_if(months_since_active > 1),
    )
    monthly_counts = (
        active_steps(activity, ["country_code"], "user_id", "month")
        .groupBy("country_code", "month")
        .agg(*counts)
    )
    filled_counts = fill_gaps(
        monthly_counts, ["country_code"], "month", through=month_number(F.lit(end_date))
    )
    previous_active_users = F.lag("active_users", default=0).over(
        Window.partitionBy("country_code").orderBy("month")
    )
    return filled_counts.select(
        "country_code",
        month_label(month_from_number("month")).alias("period"),
        "active_users",
        "new_users",
        "retained_users",
        "returned_users",
        (previous_active_users - F.col("retained_users")).alias("lapsed_users"),
    )


def count_rolling_customers(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact trailing 1, 7 and 28-day distinct customer counts, from a country's first order date to its last."""
    activity = with_country(_select_customer_orders(orders), stores).withColumn(
        "day", F.unix_date("order_created_date")
    )
    counts = rolling_distinct(
        activity, ["country_code"], "user_id", "day", **ROLLING_DAYS
    )
    last_day = F.max(F.when(F.col("users_1d") > 0, F.col("day"))).over(
        Window.partitionBy("country_code")
    )
    daily_counts = (
        fill_gaps(counts, ["country_code"], "day")
        .withColumn("last_day", last_day)
        .filter("day <= last_day")
    )
    return daily_counts.select(
        "country_code", F.date_from_unix_date("day").alias("as_of"), *ROLLING_DAYS
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each partner's monthly acquisition cohorts."""
    sources = Sources.at(spark, data_dir)
    return compute_cohort_retention(sources.orders, sources.stores)


def user_lifecycle_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Report new, retained, returned and lapsed customers per country for each complete month."""
    sources = Sources.at(spark, data_dir)
    return compute_monthly_lifecycle(sources.orders, sources.stores, settings.data_end)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1, 7 and 28-day active customers per country and day."""
    sources = Sources.at(spark, data_dir)
    return count_rolling_customers(sources.orders, sources.stores)


def _select_customer_orders(orders: DataFrame) -> DataFrame:
    return delivered(orders, "user_id", "order_created_date").select(
        "provider_id", "user_id", "order_created_date"
    )
