"""Shared helpers for reading corpus tables and for keying and filtering their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.sources.scratch import stash

ROW_KEY = ("doc_id", "row_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the text cleaned by :func:`sanitize_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_hash() -> Column:
    """Build the ``row_hash`` column, which distinguishes different texts with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("row_hash")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether a document is in the held-out evaluation fold. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Wrap each row of ``docs`` in a ``row`` struct and add a join ``key``, which unlike ``doc_id`` is never null."""
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), row_hash())
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def result_key() -> Column:
    """Build the join ``key`` that matches an operator's output rows to :func:`to_keyed_rows`."""
    return F.struct(*ROW_KEY).alias("key")


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id`` and ``row_hash``. Texts are shuffled at most once."""
    return skew_safe_join(
        to_keyed_rows(docs), excluded_df.select(result_key()), ["key"], "left_anti"
    ).select("row.*")


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, key: str, text_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows of ``labels`` by a hash of their unique ``key`` and join the full ``text_col``.

    Only the sampled texts are shuffled. If ``df`` has duplicate keys, the first text in sort order is used.
    """
    sampled_labels = stash(labels.orderBy(F.xxhash64(key), key).limit(sample_size))
    joined_df = df.select(key, sanitize_text(text_col).alias(text_col)).join(
        F.broadcast(sampled_labels), key
    )
    return joined_df.groupBy(*labels.columns).agg(F.min(text_col).alias(text_col))
