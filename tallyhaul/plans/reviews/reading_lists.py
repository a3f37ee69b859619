"""Select and sample reviews with comments for manual inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.conditions import (
    has_comment,
    has_valid_stars,
    is_counted_review,
    present,
)
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.joins import fetch
from tallyhaul.operators.windows import top_n_per_group
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

REVIEWS_PER_STORE = 5
REVIEWS_PER_STRATUM = 20


def get_latest_reviews_per_store(
    reviews: DataFrame, orders: DataFrame, count: int = REVIEWS_PER_STORE
) -> DataFrame:
    """Return each store's latest reviews with comments, deduplicated and joined to their order references."""
    commented = reviews.filter(
        present("provider_id", "created") & is_counted_review() & has_comment()
    )
    deduplicated = commented.select(
        "provider_id", "created", "order_id", "rating_value", "comment"
    ).distinct()
    newest_first = [F.desc("created"), "order_id", "rating_value", "comment"]
    latest = stash(
        top_n_per_group(deduplicated, ["provider_id"], newest_first, count, "review_no")
    )
    enriched = fetch(
        latest, orders.select("order_id", "order_reference_id"), "order_id"
    )
    return enriched.select(
        "provider_id",
        "review_no",
        "created",
        "rating_value",
        "comment",
        "order_reference_id",
    )


def stratified_sample(
    reviews: DataFrame, count: int = REVIEWS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ``count`` distinct reviews with comments per month and star rating, or all if fewer.

    Reviews are ranked by a seeded hash of their content, so the same rows and seed give the same sample regardless
    of storage layout. ``sample_weight`` is the number of reviews that each sampled review represents.
    """
    review_cols = ["rating_value", "order_id", "provider_id", "created_date", "comment"]
    stratum_keys = ["month", "rating_value"]
    eligible = reviews.filter(
        present("created_date")
        & has_valid_stars()
        & is_counted_review()
        & has_comment()
    )
    population = stash(
        eligible.select(*review_cols)
        .distinct()
        .withColumn("month", month_of("created_date"))
    )
    # xxhash64 skips nulls, so without the flag, (order_id, provider_id) pairs (x, null) and (null, x) would collide.
    sample_hash = F.xxhash64(F.lit(seed), *review_cols, F.col("order_id").isNull())
    sampled = top_n_per_group(
        population, stratum_keys, [sample_hash, *review_cols], count, "draw"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(count))
    return sampled.join(stratum_sizes, stratum_keys).select(
        month_label("month").alias("period"),
        *review_cols,
        "stratum_size",
        weight.alias("sample_weight"),
    )


def latest_reviews_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five reviews with comments per store, so that low-volume stores are also represented."""
    sources = Sources.at(spark, data_dir)
    return get_latest_reviews_per_store(sources.reviews, sources.orders)


def review_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 reviews with comments per month and star rating."""
    return stratified_sample(Sources.at(spark, data_dir).reviews)
