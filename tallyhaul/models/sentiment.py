"""Language-agnostic complaint classification of review text, using star ratings as labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.conditions import (
    has_comment,
    has_low_stars,
    has_valid_stars,
    is_counted_review,
    present,
)
from tallyhaul.functions.measures import as_double
from tallyhaul.functions.text import words
from tallyhaul.models.fitting import with_predicted_probability
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

# Feature hashing fixes the number of model weights regardless of vocabulary size.
WORD_BUCKETS = 1 << 16
# Regularisation strength, expressed in reviews: it matters for small samples and diminishes for large ones.
PRIOR_REVIEWS = 10


def predict_complaint_probabilities(
    reviews: DataFrame, cutoff: date, num_features: int = WORD_BUCKETS
) -> DataFrame:
    """Train on rated comments before ``cutoff`` and predict the probability of one or two stars from ``cutoff`` on."""
    text_reviews = reviews.filter(is_counted_review() & has_comment()).withColumns(
        {
            "is_low": F.when(has_valid_stars(), has_low_stars()),
            "words": words("comment"),
        }
    )
    training_reviews = text_reviews.filter(
        (F.col("created_date") < cutoff) & present("is_low")
    )
    # Common phrases repeat, so identical examples are deduplicated and weighted by their count.
    examples = stash(
        training_reviews.groupBy("words", as_double("is_low").alias("label")).agg(
            F.count("*").alias("weight")
        )
    )
    review_count = examples.agg(F.sum("weight")).first()[0] or 1

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    scored = with_predicted_probability(
        hashing_tf.transform(examples),
        hashing_tf.transform(text_reviews.filter(F.col("created_date") >= cutoff)),
        "low_probability",
        regParam=PRIOR_REVIEWS / review_count,
        standardization=False,
    )
    return scored.select(
        "order_id",
        "provider_id",
        "created_date",
        "comment",
        "is_low",
        "low_probability",
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Predict complaint probabilities for comments from the last two complete months on, training on older ones."""
    cutoff = (settings.previous_month_start - timedelta(days=1)).replace(day=1)
    return predict_complaint_probabilities(Sources.at(spark, data_dir).reviews, cutoff)
