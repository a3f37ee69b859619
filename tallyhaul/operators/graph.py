"""Graph algorithms built on joins and aggregations. Each iteration is stashed to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.operators.joins import join_aggregates, repeated_lookup
from tallyhaul.operators.windows import with_group_totals
from tallyhaul.sources.scratch import release_stashes, stash


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until convergence. The edge count never
    grows, and even a long chain takes only logarithmically many iterations.
    """
    current_edges = stash(
        edges.select(
            *named(
                node=F.greatest(source_col, target_col),
                root=F.least(source_col, target_col),
            )
        ).filter("node != root")
    )
    while True:
        large_star_edges = stash(_large_star(current_edges))
        small_star_edges = stash(_small_star(large_star_edges))
        release_stashes(current_edges, large_star_edges)
        current_edges = small_star_edges
        if not current_edges.filter("moved").count():
            return current_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_min_neighbour = join_aggregates(
        edges, "root", edges, "node", lowest=F.min("root")
    )
    return with_min_neighbour.select(
        "node",
        *named(root=F.coalesce("lowest", "root"), moved=F.col("lowest").isNotNull()),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    is_reconnected = F.col("root") != F.col("lowest")
    endpoints = named(
        node=F.when(is_reconnected, F.col("root")).otherwise(F.col("node")),
        root=F.col("lowest"),
    )
    with_min_neighbour = join_aggregates(
        edges, "node", edges, "node", lowest=F.min("root")
    )
    return with_min_neighbour.groupBy(*endpoints).agg(
        F.bool_or(F.col("moved") | is_reconnected).alias("moved")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    node_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Add a weighted PageRank ``score`` to ``nodes``, using ``source, target, weight`` edges and uniform initial scores.

    Dangling nodes (no outgoing edges) distribute their score uniformly. All rank not propagated along an edge is
    redistributed the same way, so one observed total per iteration accounts for both dangling nodes and damping.
    """
    node_count = max(nodes.count(), 1)
    outgoing = with_group_totals(edges, ["source"], total=F.sum("weight"))
    transitions = stash(
        outgoing.select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )

    base_score = 1 / node_count
    contributions = stash(
        transitions.select("source", F.lit(0.0).alias("received")).limit(0)
    )
    with repeated_lookup(transitions, "source") as join_transitions:
        for _ in range(iterations):
            contribution_sum = F.sum(
                F.col("share") * (or_zero("received") + base_score)
            ).alias("received")
            next_contributions = (
                join_transitions(contributions)
                .groupBy(F.col("target").alias("source"))
                .agg(contribution_sum)
            )
            observation, previous_contributions = Observation(), contributions
            contributions = stash(
                next_contributions.observe(
                    observation, or_zero(F.sum("received")).alias("total")
                )
            )
            base_score = (1 - observation.get["total"]) / node_count
            release_stashes(previous_contributions)
    release_stashes(transitions)
    scored = nodes.join(
        contributions.withColumnRenamed("source", node_col), node_col, "left"
    )
    return scored.withColumn("score", or_zero("received") + base_score).drop("received")
