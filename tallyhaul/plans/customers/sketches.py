"""Approximate distinct customer counts for any range of months from stored sketches, without rescanning orders.

Distinct counts are not additive across months, but sketches can be merged. A sketch's size is bounded by
``SKETCH_BITS`` regardless of the number of customers, and its standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions.periods import month_label, month_of, quarter_label
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    with_country,
    with_partner,
)
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

SKETCH_BITS = 14


def partner_sketches(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per partner and month."""
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS)
    return (
        with_partner(_select_customer_activity(orders), stores)
        .groupBy(*PARTNER_KEYS, "month")
        .agg(sketch.alias("customers"))
    )


def country_sketches(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per country and month. Theta sketches also support intersection."""
    sketch = F.theta_sketch_agg("user_id", SKETCH_BITS)
    return (
        with_country(_select_customer_activity(orders), stores)
        .groupBy("country_code", "month")
        .agg(sketch.alias("customers"))
    )


def save_sketches(sketches: DataFrame, output_dir: str) -> DataFrame:
    """Write the sketches to a table in ``output_dir`` and read them back."""
    table = OutputTable(sketches.sparkSession, output_dir)
    table.replace(sketches)
    return table.read()


def estimate_active(sketches: DataFrame) -> DataFrame:
    """Estimate active customers per month, per quarter and over ``all`` time from :func:`partner_sketches`."""
    periods = F.explode(
        F.array(month_label("month"), quarter_label("month"), F.lit("all"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        sketches.withColumn("period", periods)
        .groupBy(*PARTNER_KEYS, "period")
        .agg(estimate.alias("active_users"))
    )


def estimate_returning(sketches: DataFrame) -> DataFrame:
    """Estimate the customer overlap between each month and every later month from :func:`country_sketches`."""
    last_month = F.max("month").over(Window.partitionBy("country_code"))
    later_months = F.explode(
        F.sequence(F.add_months("month", 1), "last_month", F.expr("interval 1 month"))
    )
    before_last_month = sketches.withColumn("last_month", last_month).filter(
        "month < last_month"
    )
    earlier_sketches = before_last_month.withColumn("later_month", later_months)
    later_sketches = sketches.withColumnsRenamed(
        {"month": "later_month", "customers": "later_customers"}
    )
    return earlier_sketches.join(
        later_sketches, ["country_code", "later_month"]
    ).select(
        "country_code",
        month_label("month").alias("period_a"),
        month_label("later_month").alias("period_b"),
        F.theta_sketch_estimate(
            F.theta_intersection("customers", "later_customers")
        ).alias("shared_users"),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly customer sketches per partner and estimate monthly, quarterly and all-time active customers."""
    sources = Sources.at(spark, data_dir)
    sketches = partner_sketches(sources.orders, sources.stores)
    return estimate_active(
        save_sketches(sketches, new_scratch_folder(spark, "partner-sketches"))
    )


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly customer sketches per country and estimate the customer overlap for each pair of months."""
    sources = Sources.at(spark, data_dir)
    sketches = country_sketches(sources.orders, sources.stores)
    return estimate_returning(
        save_sketches(sketches, new_scratch_folder(spark, "country-sketches"))
    )


def _select_customer_activity(orders: DataFrame) -> DataFrame:
    delivered_orders = delivered(orders, "user_id", "order_created_date")
    return delivered_orders.select(
        "provider_id", "user_id", month_of("order_created_date").alias("month")
    )
