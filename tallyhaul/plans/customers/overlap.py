"""Customer overlap between competing partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.measures import safe_divide
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.overlap import count_overlaps
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, with_partner
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources


def compute_customer_overlap(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity of each overlapping pair of partners in a country."""
    customers = stash(
        with_partner(delivered(orders, "user_id"), stores)
        .select(*PARTNER_KEYS, "user_id")
        .distinct()
    )
    customer_counts = stash(
        customers.groupBy(*PARTNER_KEYS).agg(F.count("*").alias("users"))
    )
    pairs = count_overlaps(customers, "group_name", "user_id", ["country_code"])
    for side in "ab":
        side_counts = customer_counts.withColumnsRenamed(
            {"group_name": f"set_{side}", "users": f"users_{side}"}
        )
        pairs = skew_safe_join(
            stash(pairs), side_counts, ["country_code", f"set_{side}"]
        )
    return pairs.select(
        "country_code",
        F.col("set_a").alias("group_a"),
        F.col("set_b").alias("group_b"),
        "users_a",
        "users_b",
        F.col("shared").alias("shared_users"),
        safe_divide(
            "shared", F.col("users_a") + F.col("users_b") - F.col("shared")
        ).alias("jaccard"),
    )


def partner_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of customers shared by each pair of partners in a country."""
    sources = Sources.at(spark, data_dir)
    return compute_customer_overlap(sources.orders, sources.stores)
