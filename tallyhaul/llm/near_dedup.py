"""Near-duplicate clustering with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Each bucket forms a star graph around its most representative member, so n members give n - 1 candidate edges. Every
   edge is verified against the full shingle sets, and verified edges merge documents into connected components.
3. A star can miss an edge between two of its leaves, which matters only if the bucket still spans multiple
   components. Members of those buckets go through an exact prefix filter that finds every edge between their
   components. Buckets therefore need no size cap, and no link within a bucket is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    read_table,
    row_hash,
    without,
)
from tallyhaul.llm.minhash import MinHash
from tallyhaul.llm.ragged import RaggedArray
from tallyhaul.llm.workers import Batches, map_slices, sliced_udf
from tallyhaul.operators.graph import connected_components
from tallyhaul.operators.joins import join_aggregates, skew_safe_join
from tallyhaul.operators.windows import with_group_totals
from tallyhaul.sources.scratch import release_stashes, stash


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest ``doc_id`` in a connected component of near duplicates, and that document is kept.
    Texts are compared without truncation. Rows with no words or a null id are never matched and are kept. Rows that
    share an id are treated as one document with the edges of all its texts.
    """
    texts = select_id_and_text(docs)
    sketches = stash(_compute_sketches(texts, minhash))
    unique_sketches, duplicate_edges = _deduplicate_sketches(
        sketches.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
    )

    stars = stash(_build_bucket_stars(unique_sketches))
    candidates = stash(
        skew_safe_join(
            texts, stash(stars.select("doc_id").distinct()), ["doc_id"], "left_semi"
        ).distinct()
    )
    components = connected_components(
        _verify_candidate_edges(stars, candidates, minhash).union(duplicate_edges),
        "doc_id",
        "centre",
    )

    unresolved_docs = stash(
        candidates.join(_find_cross_component_buckets(stars, components), "doc_id")
    )
    missed_edges = _verify_candidate_edges(
        _prefix_filter_candidates(unresolved_docs, minhash), unresolved_docs, minhash
    )
    components = connected_components(components.union(missed_edges), "node", "root")
    release_stashes(unique_sketches, stars, candidates, unresolved_docs)

    is_canonical = F.col("doc_id").eqNullSafe(F.col("component"))
    result_cols = named(
        n_shingles=F.col("size"), component_id=F.col("component"), kept=is_canonical
    )
    return _with_component(sketches, components).select(*ROW_KEY, *result_cols)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    return without(
        docs,
        stash(
            find_near_duplicates(docs, minhash).filter(~F.col("kept")).select(*ROW_KEY)
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the id of its canonical document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY} | minhash.sketch(batch["text"])
            )

    schema = "doc_id long, row_hash long, size long, digest binary, buckets array<long>"
    return map_slices(
        texts.select("doc_id", row_hash(), "text"), "text", sketch_batches, schema
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per shingle set, keyed by its lowest ``doc_id``, and edges from its duplicates to that id."""
    sketch_aggs = named(
        doc_id=F.min("doc_id"), last=F.max("doc_id"), buckets=F.any_value("buckets")
    )
    unique_sketches = stash(sketches.groupBy("digest").agg(*sketch_aggs))
    duplicate_digests = unique_sketches.filter("doc_id != last").select(
        "digest", F.col("doc_id").alias("first")
    )
    return unique_sketches, skew_safe_join(
        sketches, duplicate_digests, ["digest"]
    ).select("doc_id", "first")


def _build_bucket_stars(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centre`` for each member of every bucket with multiple documents.

    The centre is the member with the most collisions across all its buckets. Among edited copies, this is the one
    closest to the original and therefore the most likely to match each of the others.
    """
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    members = with_group_totals(members, ["bucket"], members=F.count("*")).filter(
        F.col("members") > 1
    )
    collision_count = F.sum("members").over(Window.partitionBy("doc_id")).alias("met")
    members = stash(members.select("bucket", "doc_id", collision_count))
    stars = join_aggregates(
        members, "bucket", members, "bucket", centre=F.max(F.struct("met", "doc_id"))
    )
    return stars.select("bucket", "doc_id", F.col("centre.doc_id").alias("centre"))


def _verify_candidate_edges(
    edges: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the distinct ``doc_id, centre`` edges whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Batches) -> Batches:
        get_centre_shingles = lru_cache(maxsize=1)(minhash.shingles)
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["centre_text"].to_pylist())
            is_similar = [
                minhash.are_alike(minhash.shingles(text), get_centre_shingles(centre))
                for text, centre in pairs
            ]
            yield batch.select(["doc_id", "centre"]).filter(is_similar)

    edges = stash(
        edges.select("doc_id", "centre").filter("doc_id != centre").distinct()
    )
    texts = texts.select("doc_id", F.col("text").cast("binary"))
    # Join the centre's text last to avoid shuffling a copy of it for every leaf.
    pairs = skew_safe_join(
        edges.join(texts, "doc_id"), texts.toDF("centre", "centre_text"), ["centre"]
    )
    return map_slices(pairs, "text", verify_batches, "doc_id long, centre long")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _find_cross_component_buckets(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``component`` and ``weight`` for members of buckets that span multiple components.

    ``weight`` is the number of returned documents in the same component.
    """
    members = stash(_with_component(stars.drop("centre"), components))
    members = join_aggregates(
        members,
        "bucket",
        members,
        "bucket",
        mixed=F.min("component") != F.max("component"),
    )
    unresolved_docs = stash(
        members.filter("mixed").select("doc_id", "component").distinct()
    )
    return join_aggregates(
        unresolved_docs, "component", unresolved_docs, "component", weight=F.count("*")
    )


def _prefix_filter_candidates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate ``doc_id, centre`` edges covering every similar pair of ``texts`` in different components.

    Such a pair can only share shingles that occur in multiple components. With those sorted rarest first, the pair's
    overlap is at most the number of shingles either document has remaining (``left``) from their first common shingle.
    This gives an upper bound (``reach``) on the size of any document it can first match there. A text that shares only
    a frequent passage has too few shingles remaining at that point and is pruned before any pairs are generated.
    """

    def hash_shingles(column: pa.Array) -> pa.Array:
        hashes = minhash.shingle_hashes(column)
        return RaggedArray(hashes.values.view(np.int64), hashes.offsets).to_lists()

    shingle_sets = texts.withColumn(
        "shingles", sliced_udf(texts.sparkSession, hash_shingles, "array<long>")("text")
    )
    shingle_sets = stash(
        shingle_sets.drop("text").withColumn("size", F.size("shingles").cast("long"))
    )
    postings = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_aggs = {
        "holders": F.count("*"),
        "lowest": F.min("component"),
        "highest": F.max("component"),
    }
    shared_postings = with_group_totals(postings, ["shingle"], **shingle_aggs).filter(
        "lowest != highest"
    )

    suffix_length = (
        F.dense_rank()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    max_match_size = F.floor(
        F.col("left") * (100 + minhash.percent) / minhash.percent
    ) - F.col("size")
    prefixes = shared_postings.withColumn("left", suffix_length).filter(
        100 * F.col("left") >= minhash.percent * F.col("size")
    )
    prefixes = stash(
        prefixes.select(
            "shingle",
            "doc_id",
            "component",
            "weight",
            "size",
            max_match_size.alias("reach"),
        )
    )
    release_stashes(shingle_sets)

    # Documents in a shingle's highest-weight component are already connected, so only the others become star centres.
    bound_aggs = {
        "smallest": F.min("size"),
        "widest": F.max("reach"),
        "heaviest": F.max(F.struct("weight", "component")),
    }
    candidates = join_aggregates(prefixes, "shingle", prefixes, "shingle", **bound_aggs)
    candidates = candidates.filter("smallest <= reach AND size <= widest")
    candidates = stash(
        candidates.withColumn(
            "outside", F.col("component") != F.col("heaviest.component")
        ).drop(*bound_aggs)
    )
    centre = F.struct("doc_id", "component", "size", "reach").alias("centre")
    pairs = skew_safe_join(
        candidates, candidates.filter("outside").select("shingle", centre), ["shingle"]
    ).filter(
        "component != centre.component AND size <= centre.reach AND centre.size <= reach"
    )
    is_canonical_order = ~F.col("outside") | (F.col("doc_id") > F.col("centre.doc_id"))
    return pairs.filter(is_canonical_order).select(
        "doc_id", F.col("centre.doc_id").alias("centre")
    )
