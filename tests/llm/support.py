"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhaul.crosscheck import get_duckdb_sql
from tallyhaul.llm.pieces import TOKENIZER_FILE, resolve_vocabulary_path
from tallyhaul.sources.scratch import stash
from tests.support import assert_same_rows, run_sql

# Column names that the operators use internally. Every test corpus includes them all to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row row_hash size length position score kept chunk bucket term words start shard slot found verdict count "
    "repeat toxic content _salt _block _slices"
).split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate words from random syllables. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(word_count)
    )


LONG_TEXT = generate_text(0, 200_000)
# Null, empty, blank and very long texts, null and duplicate IDs, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (None, "a row without an id"),
    (None, None),
    (5, "one row twice"),
    (5, "one row twice"),
    (6, "two texts"),
    (6, "under the same id"),
    (-(2**63), "Żółć, 你好 \U0001f44d\x00 <|endoftext|> it's 3½"),
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, backed by several files, adding any ``CONFLICTING_COLUMNS`` not in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows or [()]], arrow_schema
    )
    df = spark.createDataFrame(table).limit(len(rows))
    return stash(
        df.withColumns(
            {
                name: F.lit(name)
                for name in CONFLICTING_COLUMNS
                if name not in arrow_schema.names
            }
        ).repartition(3)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def library_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the ``tokenizers`` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_sql(spark: SparkSession, query, data_dir: Path) -> None:
    assert_same_rows(
        query(spark, str(data_dir)).toArrow(), run_sql(data_dir, get_duckdb_sql(query))
    )
