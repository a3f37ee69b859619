"""Find terms that distinguish a partner's low-rated reviews from its high-rated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import (
    has_comment,
    has_high_stars,
    has_low_stars,
    is_counted_review,
)
from tallyhaul.functions.measures import weighted_count
from tallyhaul.functions.text import WORD_PATTERN, words
from tallyhaul.operators.windows import top_n_per_group, with_group_totals
from tallyhaul.plans.catalogue import PARTNER_KEYS, with_partner
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

TERM_COUNT = 20
MIN_LOW_REVIEWS = 2
MIN_LIFT = 2
# Sentinel term added to every review to count reviews in the same pass. Real tokens are never empty.
_ANY_WORD = ""


def find_complaint_terms(
    reviews: DataFrame, stores: DataFrame, count: int = TERM_COUNT
) -> DataFrame:
    """Return each partner's most frequent terms that are at least twice as common in low- as in high-rated reviews."""
    is_non_neutral = is_counted_review() & (has_low_stars() | has_high_stars())
    commented = with_partner(
        reviews.filter(
            is_non_neutral & has_comment() & F.col("comment").rlike(WORD_PATTERN)
        ),
        stores,
    )
    terms = commented.withColumn(
        "term", F.explode(F.array_append(F.array_distinct(words("comment")), _ANY_WORD))
    )
    counts = terms.groupBy(*PARTNER_KEYS, "term").agg(
        *named(
            low_reviews=weighted_count(has_low_stars()),
            high_reviews=weighted_count(has_high_stars()),
        )
    )
    counts = with_group_totals(
        stash(counts),
        PARTNER_KEYS,
        all_low=F.max("low_reviews"),
        all_high=F.max("high_reviews"),
    )

    # Compare proportions by cross-multiplying decimals, so rounding cannot exclude a lift of exactly two.
    low, high = (
        F.col(name).cast("decimal(18, 0)") for name in ("low_reviews", "high_reviews")
    )
    is_complaint_term = (low >= MIN_LOW_REVIEWS) & (
        low * F.col("all_high") >= MIN_LIFT * high * F.col("all_low")
    )
    candidates = counts.filter(is_complaint_term & (F.col("term") != _ANY_WORD))
    ranked = top_n_per_group(
        candidates, PARTNER_KEYS, [F.desc("low_reviews"), "term"], count, "term_rank"
    )
    return ranked.select(
        *PARTNER_KEYS, "term", "term_rank", "low_reviews", "high_reviews"
    )


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms overrepresented in each partner's one- and two-star reviews."""
    sources = Sources.at(spark, data_dir)
    return find_complaint_terms(sources.reviews, sources.stores)
