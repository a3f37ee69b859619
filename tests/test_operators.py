"""Test the skew-safe operators against plain Python references, with and without hot-key splitting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhaul.operators.graph import connected_components, page_rank
from tallyhaul.operators.joins import (
    fetch,
    skew_safe_join,
    repeated_lookup,
    within_key_ranges,
)
from tallyhaul.operators.overlap import (
    count_overlaps,
    find_similar_sets,
    build_similarity_graph,
)
from tallyhaul.operators.percentiles import exact_percentiles
from tallyhaul.operators.series import fill_gaps, rolling_distinct
from tallyhaul.operators.sizing import find_hot_keys, fits_broadcast
from tallyhaul.operators.windows import (
    with_previous_non_null,
    with_row_number,
    running_totals,
    top_n_per_group,
    with_group_totals,
)
from tallyhaul.sources.scratch import new_scratch_folder
from tests.support import configure_for_large_data, to_sorted_tuples, nulls_first


def make_df(session, rows: list[tuple], *columns: str):
    return session.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return ``(key, place, value)`` rows with a long run of null values; keys 0 and null each hold about a third."""
    rng = random.Random(1)
    return [
        (
            rng.choice([0, None, rng.randint(1, 60)]),
            position,
            None if 90 < position < 500 else rng.randint(-5, 5),
        )
        for position in range(600)
    ]


def group_rows(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return list(groups.values())


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(large, skewed, how):
    df = make_df(large, skewed, "key", "place", "value")
    lookup_df = make_df(
        large, [(0, "a"), (0, "b"), (None, "c"), (7, "d"), (99, "e")], "key", "label"
    )
    assert to_sorted_tuples(
        skew_safe_join(df, lookup_df, ["key"], how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_fetch_and_repeated_lookup_match_left_join(any_size, skewed):
    df = make_df(any_size, skewed, "key", "place", "value")
    lookup_df = make_df(any_size, [(0, "a"), (7, "d"), (99, "e")], "key", "label")
    expected = to_sorted_tuples(df.join(lookup_df, "key", "left"))
    assert to_sorted_tuples(fetch(df, lookup_df, "key")) == expected
    with repeated_lookup(df, "key") as join_lookup:
        assert to_sorted_tuples(join_lookup(lookup_df)) == expected


def test_skew_safe_join_rejects_mismatched_key_types(large, skewed):
    df = make_df(large, skewed, "key", "place", "value")
    with pytest.raises(TypeError, match="key"):
        skew_safe_join(df, df.select(F.col("key").cast("int")), ["key"])


def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    session = configure_for_large_data(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 3200, numPartitions=32).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).alias("key")
    )
    lookup_df = session.range(10).toDF("key").withColumn("label", F.col("key") * 2)

    assert largest_task_share(df.join(lookup_df, "key", "left")) >= 0.75
    assert largest_task_share(skew_safe_join(df, lookup_df, ["key"], "left")) < 0.2
    assert largest_task_share(with_group_totals(df, ["key"], size=F.count("*"))) < 0.2
    numbered_df = with_row_number(df, ["key"], ["key"], "number")
    assert largest_task_share(numbered_df) < 0.2
    assert to_sorted_tuples(numbered_df.filter("key is null"), "number") == [
        (number,) for number in range(1, 2401)
    ]


def test_hot_keys_are_found_only_in_large_skewed_input(spark, large, skewed):
    assert (
        find_hot_keys(make_df(spark, skewed, "key", "place", "value"), ["key"]) is None
    )
    df = make_df(large, skewed, "key", "place", "value")
    assert find_hot_keys(df, ["place"]) is None
    assert {(0,), (None,)} <= set(
        to_sorted_tuples(find_hot_keys(df, ["key"]).split(df)[1], "key")
    )


def test_fits_broadcast_accounts_for_string_length(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert fits_broadcast(make_df(session, [(1, "short")], "key", "text"))
    assert not fits_broadcast(make_df(session, [(1, "long" * 300)], "key", "text"))
    assert not fits_broadcast(session.range(1000))


def test_running_totals(any_size, skewed):
    expected = []
    for group in group_rows(skewed):
        totals = list(accumulate(value or 0 for _, _, value in reversed(group)))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(reversed(group), totals)
        ]
    df = make_df(any_size, skewed, "key", "place", "value")
    totals_df = running_totals(df, ["key"], [F.desc("place")], sum=F.col("value"))
    assert to_sorted_tuples(totals_df) == sorted(expected, key=nulls_first)


def test_previous_non_null_carries_across_all_null_blocks(any_size, skewed):
    expected = []
    for group in group_rows(skewed):
        previous = None
        for key, position, value in group:
            expected.append((key, position, value, previous))
            previous = previous if value is None else value
    df = make_df(any_size, skewed, "key", "place", "value")
    assert to_sorted_tuples(
        with_previous_non_null(df, ["key"], ["place"], F.col("value"), "before")
    ) == sorted(expected, key=nulls_first)


def test_group_totals_treat_null_as_a_key(any_size, skewed):
    expected = [(*row, len(group)) for group in group_rows(skewed) for row in group]
    totals_df = with_group_totals(
        make_df(any_size, skewed, "key", "place", "value"), ["key"], size=F.count("*")
    )
    assert to_sorted_tuples(totals_df) == sorted(expected, key=nulls_first)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(large, count):
    df = large.range(3000).select((F.col("id") % 2).alias("key"), "id")
    top_df = top_n_per_group(df, ["key"], ["id"], count, "place")
    assert to_sorted_tuples(top_df, "id", "place") == [
        (row_id, row_id // 2 + 1) for row_id in range(2 * count)
    ]


def test_exact_percentiles(any_size, skewed):
    histogram = [
        (key, position / 7, 1 + abs(value or 0)) for key, position, value in skewed
    ]
    quantiles = {"lowest": 0.0, "median": 0.5, "tail": 0.99, "highest": 1.0}
    percentiles_df = exact_percentiles(
        make_df(any_size, histogram, "key", "value", "n"),
        ["key"],
        "value",
        "n",
        **quantiles,
    )
    actual = {key: stats for key, *stats in percentiles_df.collect()}
    assert len(actual) == len(group_rows(histogram))
    for group in group_rows(histogram):
        sample = [value for _, value, frequency in group for _ in range(frequency)]
        assert actual[group[0][0]] == pytest.approx(
            [len(sample), *np.quantile(sample, list(quantiles.values()))]
        )


def test_fill_gaps(spark):
    series_df = make_df(
        spark, [("a", 1, 5), ("a", 3, None), ("b", 4, 7)], "key", "step", "amount"
    )
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), ("b", 4, 7)]
    assert to_sorted_tuples(fill_gaps(series_df, ["key"], "step")) == expected
    assert to_sorted_tuples(
        fill_gaps(series_df, ["key"], "step", through=F.lit(4))
    ) == sorted([*expected, ("a", 4, 0)])


def test_rolling_distinct(spark):
    rng = random.Random(2)
    visits = [
        ("k", rng.randint(1, 6), rng.choice([*range(-9, 20), 60])) for _ in range(80)
    ]

    def count_members(step: int, window_size: int) -> int:
        return len(
            {
                member
                for _, member, visit_step in visits
                if step - window_size < visit_step <= step
            }
        )

    counts_df = rolling_distinct(
        make_df(spark, visits, "key", "member", "step"),
        ["key"],
        "member",
        "step",
        one=1,
        five=5,
    )
    assert to_sorted_tuples(counts_df) == [
        ("k", step, count_members(step, 1), count_members(step, 5))
        for step in range(-9, 70)
        if count_members(step, 5)
    ]


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Return sets of widely varying sizes. A few elements occur in most sets, and some sets contain only those."""
    rng = random.Random(3)
    return {
        set_id: {element for element in range(8) if rng.random() < 0.95 - element / 10}
        | set(
            rng.sample(range(10 + set_id, 110 + set_id), rng.choice([0, 2, 10, 30, 60]))
        )
        for set_id in range(70)
    }


def make_membership_df(session, sets):
    return make_df(
        session,
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "set",
        "element",
    )


def test_overlap_counts_are_exact_when_elements_span_multiple_baskets(any_size, sets):
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    assert (
        to_sorted_tuples(
            count_overlaps(
                make_membership_df(any_size, sets), "set", "element", basket_size=4
            )
        )
        == expected
    )


@pytest.mark.parametrize("basket_size", [2, 20, 100])
def test_frequent_element_filtering_preserves_all_similar_pairs(
    spark, sets, basket_size
):
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= max(30, len(sets[a] | sets[b]))
    ]
    assert (
        to_sorted_tuples(
            find_similar_sets(
                make_membership_df(spark, sets),
                "set",
                "element",
                3,
                Fraction(1, 10),
                basket_size,
            )
        )
        == expected
    )


@pytest.mark.parametrize("basket_size", [2, 20])
def test_similarity_graph_matches_brute_force_degrees_and_components(
    spark, sets, basket_size
):
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 3 * len(sets[a] & sets[b]) >= max(9, len(sets[a] | sets[b]))
    ]
    graph = build_similarity_graph(
        make_membership_df(spark, sets),
        "set",
        "element",
        3,
        Fraction(1, 3),
        basket_size,
    )
    assert dict(to_sorted_tuples(graph.degrees)) == Counter(
        node for edge in edges for node in edge
    )
    expected_df = connected_components(make_df(spark, edges, "a", "b"), "a", "b")
    assert to_sorted_tuples(
        connected_components(graph.edges, "set_a", "set_b")
    ) == to_sorted_tuples(expected_df)


def test_dense_similarity_graph_does_not_materialize_all_edges(spark):
    sets = {
        n: {-1, -2, -3, n // 2, *range(9000 + 9 * n, 9000 + 9 * n + n % 4)}
        for n in range(5000)
    }
    graph = build_similarity_graph(
        make_membership_df(spark, sets), "set", "element", 3, Fraction(1, 10)
    )
    assert dict(to_sorted_tuples(graph.degrees)) == dict.fromkeys(sets, 4999)
    assert graph.edges.count() < 2 * len(sets)


def test_key_range_filter_stays_selective_with_outlier_keys(spark):
    keys = [-(2**63), 5, *range(90_000, 91_000, 7)]
    for lookup_keys in (keys, keys[1:]):
        range_filter = within_key_ranges(
            make_df(spark, [(key,) for key in [None, *lookup_keys]], "id"), "id"
        )
        assert make_df(spark, [(key,) for key in lookup_keys], "id").filter(
            range_filter
        ).count() == len(lookup_keys)
        assert spark.range(100_000).filter(range_filter).count() < 1100


def test_page_rank_cleans_up_intermediate_checkpoints(spark):
    nodes_df = make_df(spark, [(1,), (2,)], "node")
    edges_df = make_df(spark, [(1, 2, 1)], "source", "target", "weight")
    scratch_root = Path(new_scratch_folder(spark, "probe").removeprefix("file:")).parent
    existing_paths = set(scratch_root.iterdir())
    page_rank(nodes_df, edges_df, "node", iterations=6)
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1101)
    ]
    assert (
        to_sorted_tuples(
            connected_components(make_df(spark, edges, "a", "b"), "a", "b")
        )
        == expected
    )


def test_page_rank_redistributes_dangling_node_scores(any_size):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1)]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0.25] * 4, [0.25] * 4]
    )
    expected = np.full(4, 0.25)
    for _ in range(3):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    ranks_df = page_rank(
        any_size.range(4),
        make_df(any_size, edges, "source", "target", "weight"),
        "id",
        iterations=3,
    )
    assert [score for _, score in to_sorted_tuples(ranks_df)] == pytest.approx(expected)
