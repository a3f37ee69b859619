"""Benchmark each store against the other stores in its city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import present
from tallyhaul.functions.measures import or_zero, percent, safe_divide
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.windows import with_group_totals
from tallyhaul.plans.catalogue import delivered
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

CITY_KEYS = ("country_code", "city_name")


def compute_peer_benchmark(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly average order value and late delivery rate for each store and for its peers' pooled orders.

    Peer totals are the city totals minus the store's own, which avoids a pairwise join of stores.
    """
    measures = {
        "orders": F.count("*"),
        "gmv": or_zero(F.sum("order_gmv")),
        "late": F.count_if("is_late_delivery"),
    }
    store_cities = (
        stores.filter(present(*CITY_KEYS)).select("provider_id", *CITY_KEYS).distinct()
    )
    store_months = (
        delivered(orders, "order_created_date")
        .groupBy("provider_id", month_of("order_created_date").alias("month"))
        .agg(*named(**measures))
        .join(store_cities, "provider_id")
    )
    city_totals = {f"city_{name}_total": F.sum(name) for name in measures}
    with_city_totals = with_group_totals(
        stash(store_months),
        [*CITY_KEYS, "month"],
        city_stores=F.count("*"),
        **city_totals,
    )
    peer_totals = {name: F.col(f"city_{name}_total") - F.col(name) for name in measures}
    return with_city_totals.select(
        *CITY_KEYS,
        month_label("month").alias("period"),
        "provider_id",
        "orders",
        safe_divide("gmv", "orders").alias("aov_local"),
        percent("late", "orders").alias("late_delivery_rate"),
        (F.col("city_stores") - 1).alias("peer_stores"),
        safe_divide(peer_totals["gmv"], peer_totals["orders"]).alias("peer_aov_local"),
        percent(peer_totals["late"], peer_totals["orders"]).alias(
            "peer_late_delivery_rate"
        ),
    )


def store_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly average order value and late delivery rate with the rest of its city."""
    sources = Sources.at(spark, data_dir)
    return compute_peer_benchmark(sources.orders, sources.stores)
