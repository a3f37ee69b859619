"""Streaming jobs that derive complaints and ratings from reviews."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import (
    has_comment,
    has_low_stars,
    is_counted_review,
    is_true,
    present,
)
from tallyhaul.functions.periods import day_of, month_of, week_of
from tallyhaul.operators.joins import fetch, union_by_name
from tallyhaul.operators.writing import upsert
from tallyhaul.settings import REPORT_WEEKS
from tallyhaul.sources.scratch import new_scratch_folder, stashed
from tallyhaul.sources.tables import Sources, read_stream
from tallyhaul.streaming.live_table import StreamingTable
from tallyhaul.streaming.repeats import deduplicate_stream

BURST_GAP = timedelta(hours=72)
BURST_MIN_COMPLAINTS = 2


class ComplaintFeed(StreamingTable):
    """Deduplicated one- and two-star reviews with comments, enriched with the order reference ID.

    A micro-batch's files are staged under a hidden name and published atomically with its commit marker, so an
    interruption at any point cannot leave duplicate complaints in the output.
    """

    keys = ("provider_id", "order_id", "created", "rating_value", "comment")

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame) -> None:
        super().__init__(spark, folder)
        self._codes = orders.select("order_id", "order_reference_id")

    def updates(self, reviews: DataFrame) -> DataFrame:
        """Filter the review stream to complaints with comments and deduplicate them."""
        return deduplicate_stream(
            _filter_complaints(reviews).filter(has_comment()).select(*self.keys)
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Look up order reference IDs and append the batch to the table."""
        self.table.append(fetch(rows, self._codes, "order_id"), batch_id)

    def read(self) -> DataFrame:
        """Return all complaints published so far."""
        return self.table.read().select(*self.keys, "order_reference_id")


class RatingWindows(StreamingTable):
    """Review count, average rating and comment count per store over four-week sliding windows starting each Monday."""

    keys = ("provider_id", "window_start")
    split_by = "window_start"

    def updates(self, reviews: DataFrame) -> DataFrame:
        """Aggregate the review stream by store and sliding window."""
        # Spark's sliding window() is aligned to UTC; date arithmetic keeps windows starting on Monday in any time zone.
        window_starts = F.array(
            *(
                F.date_sub(week_of("created_date"), 7 * weeks)
                for weeks in range(REPORT_WEEKS)
            )
        )
        aggregations = named(
            reviews_count=F.count("*"),
            avg_review_rating=F.avg("rating_value"),
            comments_count=F.count_if(has_comment()),
        )
        valid_reviews = reviews.filter(
            present("provider_id", "created_date") & is_counted_review()
        )
        return (
            valid_reviews.withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.keys)
            .agg(*aggregations)
        )


class ComplaintBursts(StreamingTable):
    """Complaints sessionized per store, with a maximum gap of 72 hours between consecutive complaints.

    Single-complaint sessions are stored too, since a late complaint can extend them or merge two sessions. The table
    is partitioned by session end month, so a micro-batch skips sessions that ended well before its earliest complaint.
    """

    keys = ("provider_id", "last_at", "month")
    split_by = "month"

    def updates(self, reviews: DataFrame) -> DataFrame:
        """Filter the review stream to complaints with timestamps and deduplicate them."""
        return deduplicate_stream(
            _filter_complaints(reviews)
            .filter(present("created"))
            .select("provider_id", "order_id", "created")
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge new complaints into each store's existing sessions and rewrite the sessions that change."""
        # Same-day complaints always share a session, so pre-aggregate to at most one new interval per store and day.
        aggregations = named(
            first_at=F.min("created"),
            last_at=F.max("created"),
            complaints=F.count("*"),
            is_new=F.lit(True),
        )
        intervals = rows.groupBy("provider_id", day_of("created").alias("day")).agg(
            *aggregations
        )
        if self.table.exists():
            min_month = rows.agg(month_of(F.min("created") - F.lit(BURST_GAP))).first()[
                0
            ]
            candidates = self.table.read().filter(F.col("month") >= F.lit(min_month))
            intervals = union_by_name(
                intervals,
                candidates.join(
                    rows.select("provider_id").distinct(), "provider_id", "left_semi"
                ),
            )
        with stashed(_merge_complaint_sessions(intervals)) as updates:
            upsert(self.table, updates, self.keys, F.col("complaints") > 0, batch_id)

    def read(self) -> DataFrame:
        """Return the sessions with at least two complaints."""
        return (
            self.table.read()
            .filter(F.col("complaints") >= BURST_MIN_COMPLAINTS)
            .drop("month")
        )


def stream_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into a deduplicated feed of complaints with comments, and return it."""
    job = ComplaintFeed(
        spark,
        new_scratch_folder(spark, "complaint-feed"),
        Sources.at(spark, data_dir).orders,
    )
    return job.catch_up(read_stream(spark, data_dir, "rating_history"))


def stream_store_rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into a table of store ratings over four-week sliding windows, and return it."""
    job = RatingWindows(spark, new_scratch_folder(spark, "rating-windows"))
    return job.catch_up(read_stream(spark, data_dir, "rating_history"))


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into a table of complaint bursts per store, and return it."""
    job = ComplaintBursts(spark, new_scratch_folder(spark, "complaint-bursts"))
    return job.catch_up(read_stream(spark, data_dir, "rating_history"))


def _filter_complaints(reviews: DataFrame) -> DataFrame:
    return reviews.filter(
        present("provider_id") & has_low_stars() & is_counted_review()
    )


def _merge_complaint_sessions(intervals: DataFrame) -> DataFrame:
    """Sessionize intervals. Return new or changed sessions, plus a zero-count tombstone per superseded interval."""
    store_window = Window.partitionBy("provider_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        ~is_true(F.col("first_at") <= previous_end + F.lit(BURST_GAP)),
        F.col("first_at"),
    )
    sessionized = intervals.withColumn("opening", session_start).withColumn(
        "run", F.max("opening").over(store_window)
    )

    session_window = Window.partitionBy("provider_id", "run")
    is_session_end = F.col("last_at") == F.max("last_at").over(session_window)
    session_columns = named(
        first_at=F.col("run"),
        last_at=F.col("last_at"),
        complaints=F.when(
            is_session_end, F.sum("complaints").over(session_window)
        ).otherwise(0),
        month=month_of("last_at"),
        is_new=F.bool_or("is_new").over(session_window),
    )
    return (
        sessionized.select("provider_id", *session_columns)
        .filter("is_new")
        .drop("is_new")
        .distinct()
    )
