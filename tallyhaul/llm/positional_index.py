"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is a table of postings: ``term``, ``doc_id``, ``row_hash`` and ``position``. Each task indexes its own
partition into a segment clustered by term. Building the index therefore needs no shuffle, and even the most
frequent term is spread across all segments.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.llm.corpus import ROW_KEY, select_id_and_text, row_hash
from tallyhaul.operators.joins import join_null_safe, skew_safe_join
from tallyhaul.sources.scratch import release_stashes, stash

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel appended to every document, so its position equals the word count. Real words are never empty.
END_OF_TEXT = ""
# The phrase side of a join does not grow with the corpus. Broadcast it if its measured size is within this limit.
PHRASE_BROADCAST_BYTES = 128 << 20
MAX_PHRASE_WORDS = 63

_CANDIDATE_KEY = (*ROW_KEY, "phrase_id", "start")


def tokenize_words(text: Column) -> Column:
    """Split text into an array of words, lowercasing only A to Z. All non-ASCII characters are word characters."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def build_inverted_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build ready-to-write postings for ``docs``. If ``terms`` is given, index only the words in its ``term`` column."""
    tokens = F.array_append(tokenize_words(F.col("text")), END_OF_TEXT)
    texts = select_id_and_text(docs).select("doc_id", row_hash(), "text")
    postings = texts.select(*ROW_KEY, F.posexplode(tokens).alias("position", "term"))
    if terms is not None:
        indexed_terms = stash(
            terms.select("term")
            .union(docs.sparkSession.range(1).select(F.lit(END_OF_TEXT)))
            .distinct()
        )
        postings = skew_safe_join(
            postings, indexed_terms, ["term"], "left_semi", PHRASE_BROADCAST_BYTES
        )
    # Sorting by hash clusters a term's postings as well as sorting by the string would, and enables radix sort.
    return postings.sortWithinPartitions(F.hash("term"))


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and ``n_words`` for each indexed row."""
    sentinel_postings = postings.filter(F.col("term") == END_OF_TEXT)
    return sentinel_postings.select(
        *ROW_KEY, F.col("position").cast("long").alias("n_words")
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases`` (``phrase_id`` and an array of 1 to 63 ``words``) in stored ``postings``.

    Candidate ``start`` positions are the positions of a phrase's rarest term minus its offset in the phrase.
    Candidates are intersected with the posting list of the second-rarest term, then with the lists of all terms,
    pruned to the remaining candidate documents. A phrase matches if every word is within ``slop`` of its expected
    position relative to the rarest term. ``exact`` is true if every word is at its expected position.

    Returns ``doc_id``, ``row_hash``, ``phrase_id``, ``start``, ``length`` and ``exact``.
    """
    terms = _rank_terms_by_rarity(postings, phrases)
    rarest_terms = terms.filter("rarity = 1")
    second_rarest_terms = terms.filter("rarity = least(length, 2)")
    rare_postings = stash(_filter_postings(postings, terms.filter("rarity <= 2")))

    anchors = skew_safe_join(
        rare_postings, rarest_terms, ["term"], allowance=PHRASE_BROADCAST_BYTES
    )
    anchors = anchors.withColumn("start", F.col("position") - F.col("offset"))
    candidates = _intersect_postings(
        anchors,
        second_rarest_terms,
        _filter_postings(rare_postings, second_rarest_terms),
        slop,
        "left_semi",
    )
    candidates = stash(candidates.select(*_CANDIDATE_KEY).distinct())
    release_stashes(rare_postings)

    pruned_postings = skew_safe_join(
        postings,
        stash(candidates.select("row_hash").distinct()),
        ["row_hash"],
        "left_semi",
    )
    word_bit = F.expr("shiftleft(1L, offset)")
    matched_mask = F.bit_or(word_bit)
    exact_mask = F.bit_or(F.when(F.col("shift") == 0, word_bit))
    agg_exprs = named(found=F.bit_count(matched_mask), exact=matched_mask == exact_mask)
    matches = (
        _intersect_postings(candidates, terms, pruned_postings, slop, "inner")
        .groupBy(*_CANDIDATE_KEY, "length")
        .agg(*agg_exprs)
    )
    return matches.filter("found = length").drop("found")


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return skew_safe_join(
        postings,
        terms.select("term").distinct(),
        ["term"],
        "left_semi",
        PHRASE_BROADCAST_BYTES,
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase word, with its ``offset`` and ``rarity`` rank in the phrase (1 = shortest posting list)."""
    length = F.size("words").alias("length")
    terms = phrases.select(
        "phrase_id", length, F.posexplode("words").alias("offset", "term")
    )
    frequencies = stash(_filter_postings(postings, terms).groupBy("term").count())
    terms_with_counts = skew_safe_join(
        terms, frequencies, ["term"], "left", PHRASE_BROADCAST_BYTES
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(or_zero("count"), "offset")
    return stash(
        terms_with_counts.withColumn("rarity", F.row_number().over(rarity_window)).drop(
            "count"
        )
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each candidate to the postings of its phrase's ``terms`` within ``slop`` of their expected positions."""
    max_shift = F.when(F.col("rarity") == 1, 0).otherwise(slop)
    probes = skew_safe_join(
        candidates.select(*_CANDIDATE_KEY),
        terms,
        ["phrase_id"],
        allowance=PHRASE_BROADCAST_BYTES,
    )
    probes = probes.withColumn("shift", F.explode(F.sequence(-max_shift, max_shift)))
    probes = probes.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    return join_null_safe(probes, postings, [*ROW_KEY, "position", "term"], how)
