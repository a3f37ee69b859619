"""Extraction of recurring wordings from free text, for any language and vocabulary size.

A sentence's wording is its most characteristic bigram: "good deal on cheese" and "good deal on apples" both map to
"good deal". All counts are kept in DataFrames, so no fixed vocabulary or number of clusters is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import ColumnOrName
from tallyhaul.functions.conditions import present
from tallyhaul.functions.text import words
from tallyhaul.operators.joins import join_aggregates, union_by_name
from tallyhaul.sources.scratch import stash

SENTENCE_END_PATTERN = r"[.!?;\n]+"
SHORT_WORDS = 3
APOSTROPHES = "'’ʼ"
# Matches HTML tags, character references, and any token containing a backslash or a URL scheme.
MARKUP_PATTERN = r"</?[A-Za-z!][^<>]*>|&#?\w+;|(?<!\S)\S*?(?:\\|://)\S*"


def extract_phrases(text: ColumnOrName) -> Column:
    """Strip markup and split text into sentences, each normalised to lower-case, space-separated words."""
    sentences = F.split(
        F.translate(F.regexp_replace(text, MARKUP_PATTERN, " "), APOSTROPHES, ""),
        SENTENCE_END_PATTERN,
    )
    return F.array_remove(
        F.transform(sentences, lambda sentence: F.array_join(words(sentence), " ")), ""
    )


def find_wordings(phrases: DataFrame) -> DataFrame:
    """Return ``phrase``, ``mentions`` and ``wording`` for a stashed table of distinct phrases and their mentions.

    A bigram's score is its mention count times the summed inverse document frequency (IDF) of its words, which
    penalises both rare bigrams and common words. In a short phrase, each unigram is also a candidate at half its IDF,
    and scores highest if it occurs with many different words, as in "stale bread", "stale milk" and so on.
    """
    total_mentions = phrases.agg(F.sum("mentions")).first()[0] or 0
    tokenised = phrases.withColumn("words", F.split("phrase", " ")).withColumn(
        "phrase_no", F.monotonically_increasing_id()
    )
    tokenised = stash(tokenised)
    word_mentions = tokenised.select(
        "mentions", F.explode(F.array_distinct("words")).alias("word")
    )
    tokens = tokenised.select(
        "phrase_no", "mentions", "words", F.posexplode("words").alias("place", "one")
    )
    ngrams = tokens.withColumn("other", F.get("words", F.col("place") + 1)).filter(
        present("other")
    )
    ngrams = (
        union_by_name(ngrams, tokens.filter(F.size("words") <= SHORT_WORDS))
        .drop("words", "place")
        .distinct()
    )
    ngrams = stash(ngrams.withColumn("wording", F.concat_ws(" ", "one", "other")))

    idf = F.ln((total_mentions + 1) / F.sum("mentions"))
    scored = join_aggregates(
        ngrams, "wording", ngrams, "wording", together=F.sum("mentions")
    )
    scored = join_aggregates(scored, "one", word_mentions, "word", of_one=idf)
    scored = join_aggregates(scored, "other", word_mentions, "word", of_other=idf)
    ngram_idf = F.coalesce(F.col("of_one") + F.col("of_other"), F.col("of_one") / 2)
    sort_key = F.struct((F.col("together") * ngram_idf).alias("score"), "wording")
    best_wordings = scored.groupBy("phrase_no").agg(
        F.max(sort_key)["wording"].alias("wording")
    )
    return tokenised.join(best_wordings, "phrase_no").select(
        "phrase", "mentions", "wording"
    )
