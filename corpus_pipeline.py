"""Pipeline from raw documents to training tokens: language filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the input columns, including extra columns of any name. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.llm import bpe
from tallyhaul.llm.corpus import read_table
from tallyhaul.llm.decontamination import drop_contaminated
from tallyhaul.llm.exact_dedup import drop_exact_duplicates
from tallyhaul.llm.language_id import drop_unidentified, fit_language_model
from tallyhaul.llm.near_dedup import drop_near_duplicates
from tallyhaul.llm.pieces import resolve_vocabulary_path
from tallyhaul.sources.scratch import release_stashes, stash

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the corpus's own labels.

    Texts that are null or contain no letters are dropped. Each row is classified by its text alone, regardless of a
    null ``lang``, a null id or duplicates. Documents tied between two languages are kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by lowest id.

    Null, empty and blank texts form one group. Null ids sort last, and a duplicated row is kept at most once.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Rows with no words or a null id are kept. Rows that share an id count as one document and are kept or dropped
    together.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    Each row is checked independently, even if its id is null or duplicated. Texts with no words are kept, and
    nothing is dropped if the benchmark has no words.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and token count, with digests of the ids and the decoded bytes.

    Each input row yields one output row, even if its id is null or duplicated. Null or empty texts have no tokens.
    """
    return bpe.with_digests(
        bpe.round_trip(docs, resolve_vocabulary_path(bpe.RANKS_FILE))
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the tokens of the documents that pass every stage.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, read back by the next stage,
    and deleted once that stage has finished.
    """
    (_, first_stage), *remaining_stages = STAGES
    docs = stash(first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir))
    for _, stage in remaining_stages:
        previous_docs = docs
        docs = stash(stage(spark, docs, sf_dir))
        release_stashes(previous_docs)
    return docs
