"""Estimate the orders and GMV lost to store downtime and declined orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import (
    as_double,
    weighted_count,
    or_zero,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import month_label, month_of, week_number, week_of
from tallyhaul.functions.quality import ACCEPTANCE, AVAILABILITY
from tallyhaul.operators.joins import union_by_name
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, get_partner_stores
from tallyhaul.sources.tables import Sources

NEARBY_WEEKS = 4


def estimate_missed_sales(sources: Sources) -> DataFrame:
    """Estimate the additional orders and GMV per partner and month at 100% availability and acceptance.

    Offline time and the declined share of online time are valued at the store's sales per second spent online and
    accepting orders. That rate covers the week itself and four weeks on either side, so weeks without sales still
    count in full. ``unestimated_weeks`` counts store-weeks with no valid availability or no online time in that
    window. Each week is assigned to the month of its Monday. Unlike in the report, null or out-of-range rates are
    ignored.
    """
    planned_secs = F.col("planned")
    availability = safe_divide(AVAILABILITY.points, AVAILABILITY.weight)
    acceptance = F.coalesce(
        safe_divide(ACCEPTANCE.points, ACCEPTANCE.weight), F.lit(1.0)
    )
    selling_secs = planned_secs * availability * acceptance
    offline_secs = planned_secs * (1 - availability)
    declined_secs = planned_secs * availability * (1 - acceptance)
    rolling_window = (
        Window.partitionBy("provider_id")
        .orderBy(week_number("week"))
        .rangeBetween(-NEARBY_WEEKS, NEARBY_WEEKS)
    )

    def rate_per_second(col_name: str) -> Column:
        return safe_divide(
            F.sum(F.when(selling_secs > 0, F.col(col_name))).over(rolling_window),
            F.sum(selling_secs).over(rolling_window),
        )

    order_rate = F.col("order_rate")
    gmv_rate = F.col("gmv_rate")
    agg_exprs = {
        "store_weeks": weighted_count(),
        "unestimated_weeks": weighted_count(~present("planned", "order_rate")),
        "orders": sum_copies("orders"),
        "orders_missed_offline": sum_copies(order_rate * offline_secs),
        "orders_missed_declined": sum_copies(order_rate * declined_secs),
        "gmv_local": sum_copies("gmv"),
        "missed_gmv_local": sum_copies(gmv_rate * (offline_secs + declined_secs)),
    }
    return (
        _aggregate_store_weeks(sources)
        .withColumns(
            {
                "order_rate": rate_per_second("orders"),
                "gmv_rate": rate_per_second("gmv"),
            }
        )
        .join(get_partner_stores(sources.stores), "provider_id")
        .groupBy(*PARTNER_KEYS, month_of("week").alias("month"))
        .agg(*named(**agg_exprs))
        .select(*PARTNER_KEYS, month_label("month").alias("period"), *agg_exprs)
    )


def missed_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's estimated monthly orders and GMV lost to store downtime and declined orders."""
    return estimate_missed_sales(Sources.at(spark, data_dir))


def _aggregate_store_weeks(sources: Sources) -> DataFrame:
    """Aggregate metrics and sales per store and week, for every week that has either.

    Planned time is averaged rather than summed because multiple metric rows describe the same planned time.
    """
    valid_weights = {
        rate.weight: F.when(
            F.col(f"{rate.source}_value").between(0, 1) & (F.col(rate.weight) > 0),
            F.col(rate.weight),
        )
        for rate in (AVAILABILITY, ACCEPTANCE)
    }
    events = union_by_name(
        sources.metrics.withColumns(
            {**valid_weights, "week": week_of("metric_timestamp_local")}
        ),
        delivered(sources.orders).withColumn("week", week_of("order_created_date")),
    )
    agg_exprs = named(
        orders=F.count("order_state"),
        gmv=as_double(or_zero(F.sum("order_gmv"))),
        planned=F.avg(AVAILABILITY.weight),
        **AVAILABILITY.sums(),
        **ACCEPTANCE.sums(),
    )
    return (
        events.filter(present("provider_id", "week"))
        .groupBy("provider_id", "week")
        .agg(*agg_exprs)
    )
