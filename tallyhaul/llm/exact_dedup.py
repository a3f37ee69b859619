"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an identifier, and a document is represented
by its *recipe*, the ordered list of its chunk identifiers. Chunks are shuffled once, for a byte-for-byte comparison
with others that share their fingerprint. Later stages shuffle only recipes, which are about 1% of the text size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    to_keyed_rows,
    read_table,
    result_key,
    row_hash,
    without,
)
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.sources.scratch import stash

IGNORED_CHARACTERS = " \t\n\v\f\r"
# This encoding maps each byte to one character, so the same regex can chunk text in any script.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_DOCUMENT_COLUMNS = (*ROW_KEY, "length", "text_sha256")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk boundary and fingerprint width settings. None of them affects the deduplication result.

    After ``min_bytes``, a chunk ends with ``window`` bytes of which the k-th has bit k set in a fixed random table.
    This occurs about once every ``2 ** window`` bytes. Chunk size is capped at ``max_bytes``.
    """

    min_bytes: int = 1024
    max_bytes: int = 8192
    window: int = 8
    fingerprint_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split the text into an array of chunks, with one character per UTF-8 byte."""
        hash_table = [
            int.from_bytes(hashlib.sha256(bytes([byte])).digest())
            for byte in range(256)
        ]
        byte_classes = (
            [byte for byte in range(256) if hash_table[byte] >> bit & 1]
            for bit in range(self.window)
        )
        boundary = "".join(
            "[" + "".join(rf"\x{byte:02x}" for byte in members) + "]"
            for members in byte_classes
        )
        pattern = f"(?s).{{{self.min_bytes},{self.max_bytes - self.window}}}?{boundary}|.{{1,{self.max_bytes}}}"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), _BYTE_PRESERVING_ENCODING), F.lit(pattern), 0
        )

    def fingerprint(self, chunk: Column) -> Column:
        """Hash the chunk to ``fingerprint_bits`` bits. Collisions are possible."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.fingerprint_bits)


def normalise_text(text: Column) -> Column:
    """Remove ASCII whitespace. Texts are duplicates if their normalised forms are identical."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), IGNORED_CHARACTERS, text
    )


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the ``recipe`` and row count (``rows``) for each distinct (id, text) pair.

    A chunk identifier is a fingerprint plus a variant number that distinguishes chunks with the same fingerprint,
    so equal recipes imply equal normalised texts even under hash collisions. ``text_sha256`` is the content address
    of the normalised text for other systems and is not used to compare texts.
    """
    text_cols = named(length=F.length("text"), text=normalise_text(F.col("text")))
    texts = (
        select_id_and_text(docs)
        .select("doc_id", row_hash(), *text_cols)
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    chunks = texts.select(
        *_DOCUMENT_COLUMNS,
        F.posexplode_outer(chunking.chunks(F.col("text"))).alias("place", "chunk"),
    )
    chunks = chunks.withColumn("fingerprint", chunking.fingerprint(F.col("chunk")))

    chunks_by_fingerprint = chunks.groupBy("fingerprint").agg(
        F.collect_set(F.coalesce("chunk", F.lit(""))).alias("contents")
    )
    collisions = chunks_by_fingerprint.filter(F.size("contents") > 1)
    variants = stash(
        collisions.select(
            F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
        )
    )

    entry = F.struct(
        "place",
        F.struct("fingerprint", or_zero("variant").alias("variant")).alias(
            "identifier"
        ),
    )
    recipe_aggs = named(
        recipe=F.sort_array(F.collect_set(entry))["identifier"],
        rows=F.count_if(or_zero("place") == 0),
    )
    return (
        skew_safe_join(chunks, variants, ["chunk"], "left")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(*recipe_aggs)
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents by normalised text and choose one to keep from each group.

    Returns ``doc_id``, ``row_hash``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``rows``.

    The document with the most code points is kept, with ties broken by lowest id, nulls last. Null, empty and blank
    texts are all equal. Rows with the same id and text appear once, but all count towards ``rows`` and
    ``group_size``. Rows that share only an id are separate documents. Texts are compared without truncation.
    """
    recipes = stash(build_chunk_recipes(docs, chunking))
    sort_key = F.struct(
        *named(shortness=-F.col("length"), lacks_id=F.col("doc_id").isNull()), *ROW_KEY
    )
    groups = recipes.groupBy("recipe").agg(
        *named(keeper=F.min(sort_key), group_size=F.sum("rows"))
    )
    joined = skew_safe_join(
        recipes, stash(groups.filter(F.col("group_size") > 1)), ["recipe"], "left"
    )
    canonical = F.coalesce("keeper", sort_key)
    result_cols = named(
        keep_id=canonical["doc_id"],
        group_size=F.coalesce("group_size", "rows"),
        kept=canonical == sort_key,
    )
    return joined.select(*ROW_KEY, *result_cols, "text_sha256", "rows")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per normalised text, preserving all columns."""
    duplicates = stash(
        find_exact_duplicates(docs)
        .filter(~F.col("kept") | (F.col("rows") > 1))
        .select(*ROW_KEY, "kept")
    )
    unique_docs = without(docs, duplicates)
    repeated_keys = duplicates.filter("kept").select(result_key())
    if not repeated_keys.count():
        return unique_docs
    deduplicated = skew_safe_join(
        to_keyed_rows(docs), repeated_keys, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated.select("row.*"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
