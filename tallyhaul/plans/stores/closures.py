"""Customer retention after store closures."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_live_store, present
from tallyhaul.functions.measures import percent
from tallyhaul.operators.joins import skew_safe_join, union_by_name
from tallyhaul.operators.windows import with_previous_non_null
from tallyhaul.plans.catalogue import (
    PARTNER_KEYS,
    delivered,
    get_partner_stores,
    with_partner,
)
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

WINDOW_DAYS = 28

_CLOSURE_KEYS = (*PARTNER_KEYS, "provider_id", "last_order_date")


def compute_closure_retention(
    orders: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """For each closed store and partner, count the customers of its last four weeks by outcome in the next four.

    A store is closed if no catalogue row marks it live and it has no deliveries in the four weeks up to ``as_of``.
    A customer counts as kept if they reordered from the same partner, moved if only from others, and lost otherwise.
    """
    sales = delivered(orders, "provider_id", "order_created_date")
    sales = sales.select(
        "provider_id", "user_id", F.col("order_created_date").alias("day")
    )
    last_order_dates = sales.groupBy("provider_id").agg(
        F.max("day").alias("last_order_date")
    )
    inactive_stores = last_order_dates.filter(
        F.col("last_order_date") <= as_of - timedelta(days=WINDOW_DAYS)
    )
    closed_stores = inactive_stores.join(
        stores.filter(is_live_store()), "provider_id", "left_anti"
    )
    closed_stores = stash(
        closed_stores.join(get_partner_stores(stores), "provider_id").select(
            *_CLOSURE_KEYS
        )
    )

    user_orders = sales.filter(present("user_id"))
    cohort = skew_safe_join(user_orders, closed_stores, ["provider_id"]).filter(
        F.datediff("last_order_date", "day") < WINDOW_DAYS
    )
    cohort = stash(cohort.drop("day").distinct())
    cohort_orders = stash(
        skew_safe_join(
            user_orders, cohort.select("user_id").distinct(), ["user_id"], "left_semi"
        ).distinct()
    )
    cohort = _with_return_flag(cohort, cohort_orders, ["user_id"], "returned")
    cohort = _with_return_flag(
        stash(cohort),
        with_partner(cohort_orders, stores),
        ["user_id", *PARTNER_KEYS],
        "kept",
    )

    is_retained = F.col("kept")
    has_returned = F.col("returned")
    aggregations = named(
        customers=F.count("user_id"),
        kept_users=F.count_if(is_retained),
        moved_users=F.count_if(has_returned & ~is_retained),
        lost_users=F.count_if(~has_returned),
        kept_pct=percent(F.count_if(is_retained), F.count("user_id")),
    )
    return (
        union_by_name(cohort, closed_stores).groupBy(*_CLOSURE_KEYS).agg(*aggregations)
    )


def store_closure_retention(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Count each closed store's customers who stayed with its partner, moved to other stores, or churned."""
    sources = Sources.at(spark, data_dir)
    return compute_closure_retention(sources.orders, sources.stores, settings.as_of)


def _with_return_flag(
    cohort: DataFrame, orders: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Flag whether the first order with the same keys after ``last_order_date`` falls within ``WINDOW_DAYS``.

    Closures and orders are unioned and sorted by date, because a many-to-many join would explode for frequent customers.
    """
    events = union_by_name(
        cohort.withColumn("day", F.col("last_order_date")), orders.select(*keys, "day")
    )
    is_order = F.col("last_order_date").isNull()
    events = with_previous_non_null(
        events,
        keys,
        [F.desc("day"), is_order],
        F.when(is_order, F.col("day")),
        flag_col,
    )
    is_within_window = F.coalesce(
        F.datediff(flag_col, "day") <= WINDOW_DAYS, F.lit(False)
    )
    return events.filter(~is_order).withColumn(flag_col, is_within_window)
