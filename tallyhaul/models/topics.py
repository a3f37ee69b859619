"""Detection of recurring themes in review text, across languages.

A review often covers several topics, so themes are assigned per sentence. Each sentence is first reduced to a
language-specific wording (its key bigram or word). Wordings are then clustered into themes, without translation, if:

- they spike in the same stores and weeks with similar ratings, as reports of one incident do in any language;
- or staff, where they tag reviews, mostly assign them the same tag.

Any remaining wording becomes its own theme, so unanticipated topics are still reported.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import (
    has_comment,
    has_valid_stars,
    is_counted_review,
    present,
)
from tallyhaul.functions.measures import (
    weighted_count,
    percent,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import month_label, month_of, week_of
from tallyhaul.models.wordings import find_wordings, extract_phrases
from tallyhaul.operators.graph import connected_components
from tallyhaul.operators.joins import join_aggregates, skew_safe_join
from tallyhaul.operators.overlap import build_similarity_graph
from tallyhaul.operators.windows import top_n_per_group, with_group_totals
from tallyhaul.plans.catalogue import PARTNER_KEYS, with_partner
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

# A wording spikes when its share of sentences reaches this multiple of its baseline share.
SPIKE_LIFT = 1.5
MIN_SHARED_SPIKES = 3
MIN_SHARED_SPIKE_RATIO = Fraction(2, 5)
MIN_TAGGED_REVIEWS = 2
CATCH_ALL_TAG = "other"
MAX_DISPLAY_WORDINGS = 6


def monthly_themes(
    reviews: DataFrame, stores: DataFrame, tags: DataFrame | None = None
) -> DataFrame:
    """Return the sentence count, share of monthly sentences and mean review rating per partner, month and theme."""
    keys = [*PARTNER_KEYS, "period"]
    rating = F.when(has_valid_stars(), F.col("rating_value"))
    aggregates = named(
        mentions=weighted_count(),
        avg_review_rating=safe_divide(
            sum_copies(rating), weighted_count(has_valid_stars())
        ),
    )
    sentences = stash(
        assign_sentence_themes(reviews, tags).withColumn(
            "period", month_label("created_date")
        )
    )
    monthly_totals = (
        with_partner(sentences, stores)
        .groupBy(*keys, "theme", "wordings")
        .agg(*aggregates)
    )
    monthly_totals = with_group_totals(
        stash(monthly_totals), keys, in_month=F.sum("mentions")
    )
    share = percent("mentions", "in_month").alias("share_pct")
    return monthly_totals.select(
        *keys, "theme", "wordings", "mentions", share, "avg_review_rating"
    )


def assign_sentence_themes(
    reviews: DataFrame, tags: DataFrame | None = None
) -> DataFrame:
    """Return each sentence of the counted, dated reviews with its ``theme`` and that theme's most frequent ``wordings``.

    A theme is named after its staff tag, falling back to its most frequent sentence.
    """
    text_reviews = reviews.filter(
        present("created_date") & is_counted_review() & has_comment()
    )
    sentences = stash(
        text_reviews.withColumn("phrase", F.explode(extract_phrases("comment"))).drop(
            "comment", "ignore_rating"
        )
    )
    phrases = stash(
        find_wordings(
            stash(sentences.groupBy("phrase").agg(F.count("*").alias("mentions")))
        )
    )
    aggregates = named(
        mentions=F.sum("mentions"),
        example=F.max(F.struct("mentions", "phrase"))["phrase"],
    )
    wordings = stash(phrases.groupBy("wording").agg(*aggregates))
    sentences = stash(skew_safe_join(sentences, phrases.drop("mentions"), ["phrase"]))

    if tags is None:
        wordings = wordings.withColumn("tag", F.lit(None).cast("string"))
    else:
        wordings = stash(
            wordings.join(_find_dominant_tags(sentences, tags), "wording", "left")
        )
    tagged = wordings.filter(present("tag"))
    tag_edges = join_aggregates(
        tagged, "tag", tagged, "tag", first=F.min("wording")
    ).select("wording", "first")
    components = connected_components(
        tag_edges.union(_build_shared_spike_edges(sentences, wordings)),
        "wording",
        "first",
    )

    members = wordings.join(
        components.withColumnRenamed("node", "wording"), "wording", "left"
    )
    members = stash(members.withColumn("root", F.coalesce("root", "wording")))
    themes = (
        members.select("wording", "root")
        .join(_assign_theme_names(members), "root")
        .drop("root")
    )
    return skew_safe_join(sentences, stash(themes), ["wording"])


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly distribution of review themes, across all languages."""
    sources = Sources.at(spark, data_dir)
    return monthly_themes(
        sources.reviews,
        sources.stores,
        sources.tags if sources.has("review_tags") else None,
    )


def _build_shared_spike_edges(sentences: DataFrame, wordings: DataFrame) -> DataFrame:
    """Build edges between wordings that spike in largely the same (store, week, rating polarity) buckets."""
    bucket = F.xxhash64(
        "provider_id",
        week_of("created_date"),
        F.signum(F.col("rating_value").cast("double") - 3),
    )
    counts = stash(sentences.groupBy(bucket.alias("occasion"), "wording").count())
    baseline_share = F.col("mentions") / max(sentences.count(), 1)
    with_totals = join_aggregates(
        skew_safe_join(counts, wordings, ["wording"]),
        "occasion",
        counts,
        "occasion",
        said=F.sum("count"),
    )
    spikes = with_totals.filter(
        F.col("count") >= SPIKE_LIFT * baseline_share * F.col("said")
    ).select("wording", "occasion")
    return build_similarity_graph(
        stash(spikes), "wording", "occasion", MIN_SHARED_SPIKES, MIN_SHARED_SPIKE_RATIO
    ).edges


def _find_dominant_tags(sentences: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each wording's majority tag, if any, counting votes from the month that tag was first used.

    A tag describes only one topic of a review, so a review with n distinct wordings gives each a vote of 1/n^2.
    """
    review_keys = ["order_id", "created"]
    review_tags = stash(
        tags.filter(present(*review_keys, "tag")).select(*review_keys, "tag").distinct()
    )
    tagged = stash(
        skew_safe_join(sentences, review_tags, review_keys)
        .select(*review_keys, "tag", "wording")
        .distinct()
    )
    tagged = with_group_totals(tagged, [*review_keys, "tag"], subjects=F.count("*"))
    aggregates = named(votes=F.sum(1 / F.col("subjects") ** 2), reviews=F.count("*"))
    votes = stash(
        tagged.groupBy("wording", "tag", month_of("created").alias("month")).agg(
            *aggregates
        )
    )

    candidates = votes.groupBy("wording", "tag").agg(
        *named(earned=F.sum("votes"), reviews=F.sum("reviews"))
    )
    candidates = candidates.filter(
        (F.col("reviews") >= MIN_TAGGED_REVIEWS) & (F.col("tag") != CATCH_ALL_TAG)
    )
    candidates = join_aggregates(candidates, "tag", votes, "tag", since=F.min("month"))
    eligible_votes = candidates.join(
        votes.select("wording", "month", "votes"), "wording"
    ).filter("month >= since")
    majority_tags = (
        eligible_votes.groupBy("wording", "tag", "earned")
        .agg(F.sum("votes").alias("cast"))
        .filter("2 * earned > cast")
    )
    return majority_tags.groupBy("wording").agg(
        F.max(F.struct("earned", "tag"))["tag"].alias("tag")
    )


def _assign_theme_names(members: DataFrame) -> DataFrame:
    top_wordings = top_n_per_group(
        members,
        ["root"],
        [F.desc("mentions"), "wording"],
        MAX_DISPLAY_WORDINGS,
        "place",
    )
    ranked = F.sort_array(F.collect_list(F.struct("place", "example", "tag")))
    theme = F.coalesce(F.get(F.array_compact(ranked["tag"]), 0), ranked[0]["example"])
    return top_wordings.groupBy("root").agg(
        *named(theme=theme, wordings=F.array_join(ranked["example"], "; "))
    )
