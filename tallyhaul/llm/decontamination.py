"""Benchmark contamination detection with a positional inverted index, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.llm.corpus import ROW_KEY, read_table, result_key, sanitize_text, without
from tallyhaul.llm.positional_index import (
    MAX_PHRASE_WORDS,
    PHRASE_BROADCAST_BYTES,
    document_lengths,
    find_phrases,
    build_inverted_index,
    tokenize_words,
)
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.sources.scratch import release_stashes, stash

WINDOW_WORDS = 10
SLOP = 1


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the benchmark's distinct word n-grams as ``phrase_id``, ``words`` and ``items`` (item ids as strings).

    An item shorter than ``ngram_size`` words yields a single n-gram, and an item with no words yields none.
    """
    if not 1 <= ngram_size <= MAX_PHRASE_WORDS:
        raise ValueError(f"A window has 1 to {MAX_PHRASE_WORDS} words")
    items = benchmark.select(
        *named(
            item=F.col("item_id").cast("string"), words=tokenize_words(sanitize_text())
        )
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    )
    windows = items.filter(F.size("words") > 0).withColumn("start", starts)
    ngrams = windows.groupBy(F.slice("words", "start", ngram_size).alias("words")).agg(
        F.collect_set("item").alias("items")
    )
    return stash(ngrams.withColumn("phrase_id", F.monotonically_increasing_id()))


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Measure the n-gram overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    A word counts as a hit if an exact n-gram match covers it. Returns ``doc_id``, ``row_hash``, ``n_words``,
    ``n_hit``, ``contaminated`` and two sorted arrays: ``items`` with an exact match, and ``near_items`` with only an
    approximate match, where every word of an n-gram is at most ``slop`` positions off (e.g. after a light edit).

    Each input row produces one result from its own text, even if its id is null or duplicated. Null or empty text has
    zero words. Items with a null id count towards hits but are not listed, and duplicate items are listed once.
    """
    ngrams, postings, matches = _find_benchmark_matches(
        docs, benchmark, ngram_size, slop
    )
    matches = stash(matches).withColumn("key", result_key())

    hit_positions = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit_counts = (
        matches.filter("exact")
        .select("key", hit_positions)
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n_hit"))
    )
    phrase_matches = matches.groupBy("key", "phrase_id").agg(
        F.bool_or("exact").alias("exact")
    )
    item_matches = skew_safe_join(
        phrase_matches,
        ngrams.drop("words"),
        ["phrase_id"],
        allowance=PHRASE_BROADCAST_BYTES,
    )
    exact_items = F.collect_set(F.when(F.col("exact"), F.col("item")))
    matched_items = F.collect_set("item")
    item_aggs = named(
        items=F.sort_array(exact_items),
        near_items=F.sort_array(F.array_except(matched_items, exact_items)),
    )
    items_by_doc = (
        item_matches.withColumn("item", F.explode_outer("items"))
        .groupBy("key")
        .agg(*item_aggs)
    )

    metrics = stash(items_by_doc.join(hit_counts, "key", "left"))
    doc_metrics = skew_safe_join(
        document_lengths(postings).withColumn("key", result_key()),
        metrics,
        ["key"],
        "left",
    )
    return doc_metrics.select(
        *ROW_KEY,
        "n_words",
        *named(n_hit=or_zero("n_hit"), contaminated=F.col("n_hit").isNotNull()),
        *(F.coalesce(name, F.array()).alias(name) for name in ("items", "near_items")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, preserving all columns."""
    _, postings, matches = _find_benchmark_matches(docs, benchmark, ngram_size, slop=0)
    contaminated_keys = stash(matches.select(*ROW_KEY).distinct())
    release_stashes(postings)
    return without(docs, contaminated_keys)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, how many words overlap the benchmark and a summary of the matched items."""
    metrics = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = named(
        n_items=F.size("items").cast("long"),
        items_sha256=F.sha2(F.array_join("items", ","), 256),
    )
    near_item_count = F.size("near_items").cast("long").alias("n_near_items")
    return metrics.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", near_item_count
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, slop: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark n-grams, the stashed postings for their terms, and their matches in ``docs``."""
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    postings = stash(
        build_inverted_index(docs, ngrams.select(F.explode("words").alias("term")))
    )
    return ngrams, postings, find_phrases(postings, ngrams, slop)
