"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm import characters
from tallyhaul.llm.corpus import is_held_out, read_table, sanitize_text
from tallyhaul.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from tallyhaul.llm.ragged import RaggedArray
from tallyhaul.llm.workers import Batches, map_slices, sliced_udf
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.sources.scratch import stash

UNDETERMINED = "und"
PPM_ORDER = 3
MAX_TRAINING_BYTES = 4 << 20
MIN_SCORE = 0.5
# Prose takes 2 to 3 bits per byte and random letters about 10. Unknown scripts and binary data take far more.
MAX_BITS_PER_BYTE = 12.0
FOLDS, HELD_OUT_FOLD = 4, 2

_SAMPLING_BUCKETS = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, with labelled document counts that serve as class priors."""

    order: int
    trees: dict[str, ContextTree]
    documents: dict[str, int]

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return code lengths in bits per text (rows) and language (columns), looking up each distinct n-gram once."""
        encoded = pa.array(extract_ngrams(texts, self.order)).dictionary_encode()
        ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy().astype(np.int64), return_inverse=True
        )
        ngram_indices = inverse.take(encoded.indices.to_numpy())
        costs = (
            RaggedArray(tree.bits(ngrams).take(ngram_indices), texts.offsets)
            for tree in self.trees.values()
        )
        return np.column_stack([cost.sums() for cost in costs])

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``bits_per_byte`` for each text."""
        texts = RaggedArray.of_bytes(column)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scorable = _contains_letters(texts) & bool(self.trees)
        if is_scorable.any():
            bits = self.code_lengths(texts)[is_scorable]
            costs = bits - np.log2(
                [self.documents[language] for language in self.trees]
            )
            best = costs.argmin(axis=1)
            languages[is_scorable] = np.array(list(self.trees), object)[best]
            scores[is_scorable] = 1 / np.exp2(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
            bits_per_byte[is_scorable] = (
                bits[np.arange(len(best)), best] / texts.lengths[is_scorable]
            )
        fields = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_language_model(
    labelled: DataFrame,
    order: int = PPM_ORDER,
    training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Count the n-grams in ``labelled`` (``doc_id``, ``text``, ``lang``) and build one context tree per language.

    To bound tree size, a language with more than ``training_bytes`` of text is trained on a deterministic sample of
    whole documents with that expected size. The sample always includes at least one document, however long it is.
    Rows with no language or no text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"A context has 0 to {MAX_ORDER} bytes")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = RaggedArray.of_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams, counts = np.unique(
                    extract_ngrams(texts, order), return_counts=True
                )
                columns = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "seen": counts,
                }
                yield pa.record_batch(columns)

    texts = labelled.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    sample_key = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )
    language_aggs = named(
        documents=F.count("*"),
        size=F.sum(F.octet_length("text")),
        lowest_draw=F.min(sample_key),
    )
    language_stats = stash(texts.groupBy("lang").agg(*language_aggs))
    is_sampled = sample_key <= F.greatest(training_bytes / F.col("size"), "lowest_draw")
    sample = (
        skew_safe_join(texts, language_stats, ["lang"])
        .filter(is_sampled)
        .select("lang", "text")
    )
    ngram_counts = map_slices(
        sample, "text", count_ngrams, "lang string, gram long, seen long"
    )
    ngram_counts = (
        ngram_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toArrow()
    )

    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        language_ngrams = ngram_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_ngrams["gram"].to_numpy(),
            language_ngrams["seen"].to_numpy(),
            order,
        )
    return LanguageModel(
        order, trees, dict(language_stats.select("lang", "documents").collect())
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, based only on its full text.

    The score is the predicted language's probability among the trained languages, with ties broken alphabetically.
    Null text, text with no letters, or an empty model yields ``und`` with a score of 0 and null ``bits_per_byte``.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Filter ``docs`` to rows in one of the model's languages, preserving all columns. No shuffle is required.

    A row is dropped if its text has no letters, if no language reaches ``min_score``, or if the best language needs
    more than ``max_bits_per_byte``. With an empty model, only the first check applies.
    """
    if not model.trees:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the 75% of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(FOLDS, HELD_OUT_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return sliced_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), schema
    )(sanitize_text())


def _contains_letters(texts: RaggedArray) -> np.ndarray:
    has_letters = (
        RaggedArray(
            (texts.values | 0x20) - np.uint8(ord("a")) < 26, texts.offsets
        ).sums()
        > 0
    )
    # Only texts with no ASCII letters need to be decoded.
    for row in np.flatnonzero(~has_letters):
        has_letters[row] = (
            characters.LETTER
            in characters.categories()[characters.decode_code_points(texts[row])]
        )
    return has_letters
