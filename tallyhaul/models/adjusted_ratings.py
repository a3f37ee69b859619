"""Store ratings adjusted for customer rating bias and small-sample noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import has_valid_stars, is_counted_review, present
from tallyhaul.functions.measures import or_zero, safe_divide
from tallyhaul.operators.joins import skew_safe_join, repeated_lookup
from tallyhaul.sources.scratch import release_stashes, stash
from tallyhaul.sources.tables import Sources

ITERATIONS = 10
# Shrink each effect towards 0 by adding this many pseudo-reviews at the global mean.
PRIOR_REVIEWS = 5


def fit_adjusted_ratings(
    reviews: DataFrame, orders: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit rating = global mean + customer effect + store effect, and rate each store as global mean + store effect.

    Uses alternating least squares: each set of effects is fitted to the residuals of the other.
    """
    valid_reviews = reviews.filter(
        present("provider_id", "order_id") & has_valid_stars() & is_counted_review()
    )
    joined = skew_safe_join(
        valid_reviews,
        orders.filter(present("user_id")).select("order_id", "user_id"),
        ["order_id"],
    )
    aggs = named(reviews=F.count("*"), stars=F.sum("rating_value"))
    totals = stash(joined.groupBy("user_id", "provider_id").agg(*aggs))
    raw_mean = safe_divide(F.sum("stars"), F.sum("reviews"))
    global_mean = totals.agg(raw_mean).first()[0] or 0.0

    residual_sum = F.sum(
        F.col("stars") - F.col("reviews") * (or_zero("effect") + global_mean)
    )
    effect = (residual_sum / (F.sum("reviews") + PRIOR_REVIEWS)).alias("effect")
    store_effects = stash(
        totals.select("provider_id", F.lit(0.0).alias("effect")).limit(0)
    )
    with repeated_lookup(totals, "provider_id") as join_on_store, repeated_lookup(
        totals, "user_id"
    ) as join_on_user:
        for _ in range(iterations):
            previous_effects = store_effects
            customer_effects = (
                join_on_store(previous_effects).groupBy("user_id").agg(effect)
            )
            store_effects = stash(
                join_on_user(customer_effects).groupBy("provider_id").agg(effect)
            )
            release_stashes(previous_effects)

    stores = totals.groupBy("provider_id").agg(
        *named(reviews_count=F.sum("reviews"), avg_review_rating=raw_mean)
    )
    store_ratings = stores.join(store_effects, "provider_id", "left")
    return store_ratings.withColumn(
        "adjusted_rating", or_zero("effect") + global_mean
    ).drop("effect")


def store_rating_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's rating, corrected for customer bias and shrunk towards the mean when it has few reviews."""
    sources = Sources.at(spark, data_dir)
    return fit_adjusted_ratings(sources.reviews, sources.orders)
