"""Exact overlaps between sets stored as distinct ``(set, element)`` rows, such as stores and their customers.

Only sets that share an element are compared, and each element's sets are split into baskets to bound task size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.operators.joins import join_aggregates, skew_safe_join, union_by_name
from tallyhaul.operators.sizing import get_shuffle_partitions
from tallyhaul.operators.windows import with_row_number, with_group_totals
from tallyhaul.sources.scratch import stash

BASKET_SIZE = 32
_SET_COLUMNS = ("set", "size", "held")


def count_overlaps(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    keys: Sequence[str] = (),
    basket_size: int = BASKET_SIZE,
) -> DataFrame:
    """Count the ``shared`` elements of every overlapping pair ``set_a < set_b`` with the same ``keys``.

    The sets containing an element are collected into a basket. Identical baskets are counted first and expanded
    into pairs once. An element in more than ``basket_size`` sets is hashed into several baskets, which are then
    self-joined to spread the work across tasks.
    """
    element_keys = [*keys, element_col]
    shared_elements = with_group_totals(
        memberships, element_keys, _sets=F.count("*")
    ).filter(F.col("_sets") > 1)
    with_basket_count = shared_elements.withColumn(
        "_baskets", F.ceil(F.col("_sets") / basket_size)
    )
    baskets = stash(
        with_basket_count.groupBy(
            *element_keys,
            "_baskets",
            F.pmod(F.xxhash64(set_col), "_baskets").alias("_number"),
        ).agg(F.sort_array(F.collect_list(set_col)).alias("_basket"))
    )

    distinct_baskets = baskets.groupBy(*keys, "_basket").count()
    within_basket = distinct_baskets.select(
        "*", F.posexplode("_basket").alias("_at", "_one")
    ).withColumn("_others", F.slice("_basket", F.col("_at") + 2, F.size("_basket")))
    split_baskets = baskets.filter(F.col("_baskets") > 1)
    cross_basket = (
        split_baskets.filter(F.col("_number") > 0)
        .withColumn("_number", F.explode(F.sequence(F.lit(0), F.col("_number") - 1)))
        # These few rows explode into many pairs. A fixed partition count keeps AQE from coalescing them into one task.
        .repartition(get_shuffle_partitions(memberships), *element_keys, "_number")
        .join(
            split_baskets.select(
                *element_keys, "_number", F.col("_basket").alias("_others")
            ),
            [*element_keys, "_number"],
        )
        .select(
            *keys,
            F.explode("_basket").alias("_one"),
            "_others",
            F.lit(1).alias("count"),
        )
    )
    pairs = (
        within_basket.select(*cross_basket.columns)
        .union(cross_basket)
        .withColumn("_other", F.explode("_others"))
    )
    pair_keys = named(
        set_a=F.least("_one", "_other"), set_b=F.greatest("_one", "_other")
    )
    return pairs.groupBy(*keys, *pair_keys).agg(F.sum("count").alias("shared"))


class SimilarityGraph(NamedTuple):
    """The ``degrees`` of linked sets (column ``links``), and ``edges`` that preserve the connected components."""

    degrees: DataFrame
    edges: DataFrame


def find_similar_sets(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    min_shared: int,
    min_jaccard: Fraction,
    basket_size: int = BASKET_SIZE,
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with overlap >= ``min_shared`` and Jaccard similarity >= ``min_jaccard``."""
    shared_elements = _find_shared_elements(
        memberships, set_col, element_col, min_shared
    )
    return _prefix_filter_join(
        shared_elements, _SimilarityThreshold(min_shared, min_jaccard), basket_size
    )


def build_similarity_graph(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    min_shared: int,
    min_jaccard: Fraction,
    basket_size: int = BASKET_SIZE,
) -> SimilarityGraph:
    """Build the :func:`find_similar_sets` graph without enumerating all pairs that match on frequent elements alone.

    Sets with the same size and frequent elements form an equivalence class (``twins``): those elements link them
    all to the same sets. Each class has one representative (``leader``), and degrees are derived from class sizes.
    Other pairs are enumerated only if they also need a rare element, which occurs in at most ``basket_size`` sets.
    """
    threshold = _SimilarityThreshold(min_shared, min_jaccard)
    shared_elements = _find_shared_elements(
        memberships, set_col, element_col, min_shared
    )
    frequent_elements = shared_elements.filter(F.col("reach") > basket_size)
    if frequent_elements.isEmpty():
        similar_pairs = stash(
            _prefix_filter_join(shared_elements, threshold, basket_size)
        )
        return SimilarityGraph(
            _compute_degrees(_explode_endpoints(similar_pairs), set_col), similar_pairs
        )

    # Two independent hashes give an order-independent 128-bit digest of any number of frequent elements.
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "element")).alias(half)
            for half in ("high", "low")
        )
    )
    signatures = frequent_elements.groupBy("set", "size").agg(
        *named(held=F.count("*"), profile=F.struct("size", digest))
    )
    signatures = stash(signatures)
    class_members = stash(
        join_aggregates(
            signatures,
            "profile",
            signatures,
            "profile",
            leader=F.min("set"),
            twins=F.count("*"),
        )
    )
    leaders = class_members.filter("set = leader")
    leader_elements = stash(
        skew_safe_join(frequent_elements, leaders.select("set"), ["set"]).drop("reach")
    )
    leader_elements = stash(
        with_group_totals(leader_elements, ["element"], reach=F.count("*"))
    )
    leader_edges = stash(_prefix_filter_join(leader_elements, threshold, basket_size))

    clique_leaders = leaders.filter(
        threshold.met(F.col("held"), 2 * F.col("size")) & (F.col("twins") > 1)
    )
    neighbour_counts = union_by_name(
        skew_safe_join(
            _explode_endpoints(leader_edges).drop("links"),
            leaders.select(F.col("set").alias("other"), "twins"),
            ["other"],
        ),
        clique_leaders.select("set", (F.col("twins") - 1).alias("twins")),
    )
    linked_sets = stash(
        join_aggregates(
            class_members, "leader", neighbour_counts, "set", links=F.sum("twins")
        ).filter("links > 0")
    )

    rare_elements = stash(
        skew_safe_join(
            shared_elements.filter(F.col("reach") <= basket_size),
            class_members.select("set", "held"),
            ["set"],
            "left",
        )
    )
    candidates = _with_suffix_overlap(
        stash(_find_candidate_pairs(rare_elements, threshold, basket_size)),
        frequent_elements,
        frequent_elements,
    )
    suffix_overlap = F.col("shared_late")
    rare_edges = stash(
        candidates.filter(
            threshold.met(F.col("shared") + suffix_overlap)
            & ~threshold.met(suffix_overlap)
        ).select("set_a", "set_b")
    )
    edges = leader_edges.union(rare_edges).union(linked_sets.select("leader", "set"))
    return SimilarityGraph(
        _compute_degrees(
            union_by_name(linked_sets, _explode_endpoints(rare_edges)), set_col
        ),
        edges,
    )


class _SimilarityThreshold(NamedTuple):
    min_shared: int
    min_jaccard: Fraction

    def met(self, overlap: Column, combined_size: Column | None = None) -> Column:
        union_size = (
            F.col("size_a") + F.col("size_b")
            if combined_size is None
            else combined_size
        ) - overlap
        min_jaccard = self.min_jaccard
        return (overlap >= self.min_shared) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )


def _find_shared_elements(
    memberships: DataFrame, set_col: str, element_col: str, min_shared: int
) -> DataFrame:
    """Add set ``size`` and element frequency (``reach``), dropping undersized sets and then unshared elements."""
    memberships = memberships.select(
        F.col(set_col).alias("set"), F.col(element_col).alias("element")
    )
    eligible_sets = stash(
        with_group_totals(memberships, ["set"], size=F.count("*")).filter(
            F.col("size") >= min_shared
        )
    )
    return stash(
        with_group_totals(eligible_sets, ["element"], reach=F.count("*")).filter(
            F.col("reach") > 1
        )
    )


def _prefix_filter_join(
    shared_elements: DataFrame, threshold: _SimilarityThreshold, basket_size: int
) -> DataFrame:
    """Find similar pairs of sets using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    A frequent element would pair up every set that contains it. However, a set that needs k shared elements can
    exclude its k - 1 most frequent ones (the suffix) and still match every similar set on the rest (the prefix).
    Suffix elements are then counted only for the resulting candidate pairs.
    """
    frequent_elements = shared_elements.filter(F.col("reach") > basket_size)
    if frequent_elements.isEmpty():
        return _find_candidate_pairs(
            shared_elements.withColumn("held", F.lit(0)), threshold, basket_size
        ).select("set_a", "set_b")

    in_suffix = ~threshold.met(F.col("rank"), F.col("size") + F.col("rank"))
    ranked = stash(
        with_row_number(
            frequent_elements, ["set"], [F.desc("reach"), "element"], "rank"
        )
    )
    suffixes = ranked.filter(in_suffix)
    prefixes = shared_elements.filter(F.col("reach") <= basket_size).unionByName(
        ranked.filter(~in_suffix).drop("rank")
    )
    prefixes = stash(
        skew_safe_join(
            prefixes,
            suffixes.groupBy("set").agg(F.count("*").alias("held")),
            ["set"],
            "left",
        )
    )
    candidates = _with_suffix_overlap(
        stash(_find_candidate_pairs(prefixes, threshold, basket_size)),
        suffixes,
        frequent_elements,
    )
    return candidates.filter(
        threshold.met(F.col("shared") + F.col("shared_late"))
    ).select("set_a", "set_b")


def _find_candidate_pairs(
    prefixes: DataFrame, threshold: _SimilarityThreshold, basket_size: int
) -> DataFrame:
    """Return pairs with overlapping prefixes that could meet the threshold, given their suffix lengths (``held``)."""
    # Pack the set size and suffix length with the set ID so that pairs can be pruned without a join.
    set_struct = F.struct("set", "size", or_zero("held").alias("held"))
    overlaps = count_overlaps(
        prefixes.select(set_struct.alias("set"), "element"),
        "set",
        "element",
        basket_size=basket_size,
    )
    pair_cols = [
        F.col(f"set_{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in _SET_COLUMNS
    ]
    max_overlap = F.least(
        F.col("shared") + F.greatest("held_a", "held_b"), "size_a", "size_b"
    )
    return overlaps.select("shared", *pair_cols).filter(threshold.met(max_overlap))


def _with_suffix_overlap(
    pairs: DataFrame, suffixes: DataFrame, frequent_elements: DataFrame
) -> DataFrame:
    """Add ``shared_late``, the number of common elements that are in the suffix of either set."""
    both_directions = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a").alias(
        "holder", "set"
    )
    suffix_elements = suffixes.select(F.col("set").alias("holder"), "element")
    probes = skew_safe_join(
        pairs.select("set_a", "set_b", both_directions), suffix_elements, ["holder"]
    )
    matches = skew_safe_join(
        probes,
        frequent_elements.select("set", "element"),
        ["set", "element"],
        "left_semi",
    )
    suffix_overlaps = matches.groupBy("set_a", "set_b").agg(
        F.count_distinct("element").alias("shared_late")
    )
    return pairs.join(suffix_overlaps, ["set_a", "set_b"], "left").withColumn(
        "shared_late", or_zero("shared_late")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a").alias(
        "set", "other"
    )
    return edges.select(both_directions, F.lit(1).alias("links"))


def _compute_degrees(endpoints: DataFrame, set_col: str) -> DataFrame:
    return endpoints.groupBy(F.col("set").alias(set_col)).agg(
        F.sum("links").alias("links")
    )
