"""Store segmentation by order volume and service quality."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_failed, present
from tallyhaul.functions.measures import safe_divide
from tallyhaul.models.fitting import feature_vector
from tallyhaul.session import run_concurrently
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

NUM_SEGMENTS = 5
MIN_ORDERS = 20
SEEDS = (1, 2, 3, 4)


def segment_stores(orders: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster stores with enough orders by standardised log volume and shares of failed, late and bad orders.

    K-means can converge to a poor local optimum, so it is fitted with each of ``SEEDS`` and the lowest-cost model is used.
    """
    conditions = {
        "failed_share": is_failed(),
        "late_share": F.col("is_late_delivery"),
        "bad_share": F.col("is_bad_order"),
    }
    shares = {
        name: safe_divide(F.count_if(condition), F.count("*"))
        for name, condition in conditions.items()
    }
    aggregates = named(total_placed=F.count("*"), **shares)
    profiles = (
        orders.filter(present("provider_id")).groupBy("provider_id").agg(*aggregates)
    )
    stores = stash(profiles.filter(F.col("total_placed") >= MIN_ORDERS))

    features = [F.ln("total_placed"), *map(F.col, shares)]
    stddev_exprs = [
        F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
        for feature in features
    ]
    means, stddevs = stores.agg(
        F.array(*map(F.avg, features)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return stores.withColumn("segment", F.lit(0))
    scaled = [
        safe_divide(feature - mean, F.lit(stddev))
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    store_features = stores.select("*", feature_vector(scaled))

    k_means = partial(
        KMeans,
        k=num_segments,
        solver="row",
        maxIter=100,
        tol=0.01,
        predictionCol="segment",
    )
    models = run_concurrently(
        orders.sparkSession, lambda seed: k_means(seed=seed).fit(store_features), SEEDS
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(store_features)
        .drop("features")
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store with enough orders to one of five segments by volume and service quality."""
    return segment_stores(Sources.at(spark, data_dir).orders)
