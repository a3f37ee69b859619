"""Measure how much duplicate catalogue rows inflate the reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import COPIES, as_double, or_zero, sum_copies
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.windows import with_group_totals
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, get_partner_stores
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources


def find_double_counts(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the partner months in which the report counts an order more than once.

    ``repeated_*`` is the excess caused by duplicate store rows under the same partner. ``shared_orders`` counts
    the orders that also appear in another partner's report.
    """
    partner_stores = with_group_totals(
        stash(get_partner_stores(stores)), ["provider_id"], partners=F.count("*")
    )
    is_shared = F.col("partners") > 1
    agg_exprs = {
        "affected_stores": F.count_if(is_shared | (F.col(COPIES) > 1)),
        "reported_orders": sum_copies("orders"),
        "repeated_orders": sum_copies("orders") - F.sum("orders"),
        "shared_orders": or_zero(F.sum(F.when(is_shared, F.col("orders")))),
        "reported_gmv_local": as_double(sum_copies("gmv")),
        "repeated_gmv_local": as_double(sum_copies("gmv") - F.sum("gmv")),
    }
    return (
        delivered(orders, "order_created_date")
        .groupBy("provider_id", month_of("order_created_date").alias("month"))
        .agg(*named(orders=F.count("*"), gmv=or_zero(F.sum("order_gmv"))))
        .join(partner_stores, "provider_id")
        .groupBy(*PARTNER_KEYS, "month")
        .agg(*named(**agg_exprs))
        .filter(F.col("affected_stores") > 0)
        .select(*PARTNER_KEYS, month_label("month").alias("period"), *agg_exprs)
    )


def catalogue_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and GMV attributable to duplicate or conflicting catalogue rows, per partner and month."""
    sources = Sources.at(spark, data_dir)
    return find_double_counts(sources.orders, sources.stores)
