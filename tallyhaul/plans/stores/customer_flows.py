"""Graph analysis of customer overlap and switching between stores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.operators.graph import connected_components, page_rank
from tallyhaul.operators.joins import union_by_name
from tallyhaul.operators.overlap import build_similarity_graph
from tallyhaul.operators.windows import with_previous_non_null, with_group_totals
from tallyhaul.plans.catalogue import delivered
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

MIN_SHARED_CUSTOMERS = 3
MIN_JACCARD_SIMILARITY = Fraction(1, 10)
PAGERANK_ITERATIONS = 20


def find_trade_areas(orders: DataFrame) -> DataFrame:
    """Assign each store to a trade area: its connected component, identified by the lowest store id.

    Two stores are linked if they share at least three customers and have a Jaccard similarity of at least 0.1.
    """
    store_customers = stash(
        delivered(orders, "provider_id", "user_id")
        .select("provider_id", "user_id")
        .distinct()
    )
    graph = build_similarity_graph(
        store_customers,
        "provider_id",
        "user_id",
        MIN_SHARED_CUSTOMERS,
        MIN_JACCARD_SIMILARITY,
    )
    components = connected_components(graph.edges, "set_a", "set_b").withColumnRenamed(
        "node", "provider_id"
    )
    store_attributes = union_by_name(
        store_customers.select("provider_id"), graph.degrees, components
    )
    stores = store_attributes.groupBy("provider_id").agg(
        *named(
            area_id=F.coalesce(F.min("root"), "provider_id"),
            linked_stores=or_zero(F.sum("links")),
        )
    )
    areas = with_group_totals(stash(stores), ["area_id"], area_stores=F.count("*"))
    return areas.select("provider_id", "area_id", "area_stores", "linked_stores")


def compute_switch_pagerank(
    orders: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank over switches, where a switch is a customer's two consecutive orders at different stores."""
    sort_cols = ["order_created_date", "order_id"]
    sales = delivered(orders, "user_id", "provider_id", "order_created_date").select(
        "user_id", "provider_id", *sort_cols
    )
    transitions = with_previous_non_null(
        sales, ["user_id"], sort_cols, F.col("provider_id"), "previous"
    )
    # Keep non-switch orders with a null source, so that the same table also lists every store.
    source = F.nullif("previous", "provider_id")
    edge_cols = named(source=source, target=F.col("provider_id"))
    edge_weights = stash(
        transitions.groupBy(*edge_cols).agg(F.count(source).alias("weight"))
    )
    switches = edge_weights.filter(F.col("source").isNotNull())

    flows = union_by_name(
        edge_weights.select(
            *named(provider_id=F.col("target"), switches_in=F.col("weight"))
        ),
        switches.select(
            *named(provider_id=F.col("source"), switches_out=F.col("weight"))
        ),
    )
    totals = [
        or_zero(F.sum(name)).alias(name) for name in ("switches_in", "switches_out")
    ]
    return page_rank(
        stash(flows.groupBy("provider_id").agg(*totals)),
        switches,
        "provider_id",
        iterations,
    )


def store_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into trade areas by customer overlap."""
    return find_trade_areas(Sources.at(spark, data_dir).orders)


def store_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store by how strongly it attracts customers from other stores."""
    return compute_switch_pagerank(Sources.at(spark, data_dir).orders)
