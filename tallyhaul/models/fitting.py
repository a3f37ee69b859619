"""Helpers for fitting a Spark ML model on one DataFrame and scoring another.

Training rows have ``features``, a ``label`` and a ``weight``, which is the number of examples the row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions.measures import as_double, or_zero


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the columns into a ``features`` vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(or_zero(as_double(feature)) for feature in features))
    ).alias("features")


def with_predicted_probability(
    train_df: DataFrame, score_df: DataFrame, output_col: str, **params
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add P(label = 1) to ``score_df``; 0.5 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return score_df.withColumn(output_col, F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    model = estimator.setParams(**params).fit(train_df)
    # The training summary references the session, which Spark 4.1 cannot serialize once it has observed a metric.
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model.transform(score_df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )


def with_ridge_prediction(
    train_df: DataFrame, score_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit a one-pass ridge regression on ``train_df`` and add predictions to ``score_df``; 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return score_df.withColumn(output_col, F.lit(0.0))
    estimator = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-4, predictionCol=output_col
    )
    return estimator.fit(train_df).transform(score_df)
