"""Ratings by delivery time and refund status, and reconciliation of the report's two store ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName, named
from tallyhaul.functions.conditions import (
    has_low_stars,
    has_valid_stars,
    is_counted_review,
    is_true,
    present,
)
from tallyhaul.functions.measures import percent
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.functions.quality import RATING
from tallyhaul.operators.joins import union_by_name
from tallyhaul.plans.catalogue import delivered
from tallyhaul.sources.tables import Sources

BUCKET_MINUTES = 10
LAST_BUCKET_MINUTES = 90
# Half a star, plus a margin for floating-point error.
AGREEMENT_TOLERANCE = 0.500001


def aggregate_ratings_by_delivery_time(
    orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate review counts and ratings of delivered orders by ten-minute delivery bucket and refund status.

    Reviews are deduplicated to the latest valid one per order, with ties broken by the lowest rating.
    """
    latest_rating = F.max_by(
        "rating_value", F.struct("created", -F.col("rating_value"))
    )
    valid_reviews = reviews.filter(
        present("order_id") & has_valid_stars() & is_counted_review()
    )
    order_ratings = valid_reviews.groupBy("order_id").agg(
        latest_rating.alias("rating_value")
    )

    minutes = F.col("order_delivery_minutes")
    bucket = F.when(
        minutes >= 0,
        F.floor(F.least(minutes, F.lit(LAST_BUCKET_MINUTES)) / BUCKET_MINUTES)
        * BUCKET_MINUTES,
    )
    group_cols = named(
        band_start=bucket.cast("int"),
        refunded=is_true(F.col("total_refunded_amount") > 0),
    )
    aggregations = named(
        orders=F.count("*"),
        reviewed_orders=F.count("rating_value"),
        avg_review_rating=F.avg("rating_value"),
        low_rating_pct=percent(F.count_if(has_low_stars()), F.count("rating_value")),
    )
    orders_with_ratings = (
        delivered(orders)
        .select("order_id", *group_cols)
        .join(order_ratings, "order_id", "left")
    )
    return orders_with_ratings.groupBy("band_start", "refunded").agg(*aggregations)


def reconcile_ratings(metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare the platform's weighted rating with the average review rating for each store and month."""

    def select_with_month(
        df: DataFrame, time_col: str, *columns: ColumnOrName
    ) -> DataFrame:
        valid_rows = df.filter(present("provider_id", time_col))
        return valid_rows.select(
            "provider_id", month_of(time_col).alias("month"), *columns
        )

    ratings = union_by_name(
        select_with_month(
            metrics, "metric_timestamp_local", "rating_value", "rating_weight"
        ),
        select_with_month(
            reviews.filter(is_counted_review()),
            "created_date",
            F.col("rating_value").alias("stars"),
        ),
    )
    store_months = ratings.groupBy("provider_id", "month").agg(
        *named(**RATING.sums(), review_rating=F.avg("stars"))
    )
    metric_avg = RATING.exact()
    review_avg = F.col("review_rating")
    status = (
        F.when(review_avg.isNull(), "metric_only")
        .when(metric_avg.isNull(), "reviews_only")
        .when(F.abs(metric_avg - review_avg) > AGREEMENT_TOLERANCE, "differs")
        .otherwise("agrees")
    )
    return store_months.filter(metric_avg.isNotNull() | review_avg.isNotNull()).select(
        "provider_id",
        *named(
            period=month_label("month"),
            metric_rating=metric_avg,
            review_rating=review_avg,
            status=status,
        ),
    )


def rating_by_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and ratings of delivered orders by delivery time and refund status."""
    sources = Sources.at(spark, data_dir)
    return aggregate_ratings_by_delivery_time(sources.orders, sources.reviews)


def rating_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's monthly rating from the weekly metrics with its average review rating."""
    sources = Sources.at(spark, data_dir)
    return reconcile_ratings(sources.metrics, sources.reviews)
