"""Toxicity scoring by k-nearest neighbours (k-NN), with the labelled neighbours returned as evidence.

Abuse is often a few words in a long text, so neighbours over the full vocabulary would only match on language and
topic. Vectors therefore have one TF-IDF weight per term selected using the labels, plus one shared weight for all
other words, which dilutes an isolated term in a long text. The search is exact and votes are distance-weighted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm.block_max import BlockMaxIndex
from tallyhaul.llm.corpus import (
    select_id_and_text,
    is_held_out,
    sample_labelled_rows,
    read_table,
    sanitize_text,
)
from tallyhaul.llm.minhash import MinHash
from tallyhaul.llm.ragged import RaggedArray
from tallyhaul.llm.terms import Vocabulary, select_vocabulary
from tallyhaul.llm.workers import Batches, map_slices, sliced_udf
from tallyhaul.sources.scratch import release_stashes, stash

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
NUM_NEIGHBOURS = 7
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1

# Added to every distance so that a single exact match does not get infinite weight.
_DISTANCE_FLOOR = 0.05
# Prior (intercept, slope) and regularization strength for calibration. The prior only dominates with few examples.
_PRIOR_CURVE = np.array([-3.0, 6.0])
_PRIOR_PULL = 0.25
_NEWTON_STEPS = 50
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.float64()})
)


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer that produces L2-normalized vectors of (1 + ln count) * ``idf``."""

    vocabulary: Vocabulary
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the term ids and TF-IDF weights of each text."""
        terms, counts = self.vocabulary.count(texts)
        weights = (1 + np.log(counts)) * self.idf[terms.values]
        norms = np.sqrt(RaggedArray(weights**2, terms.offsets).sums())
        return terms, RaggedArray(
            weights / np.repeat(norms, terms.lengths), terms.offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model. Examples with identical vectors share an index entry with their lowest id and toxic fraction."""

    tf_idf: TfIdf
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (-np.inf, 0.0)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and ``evidence`` for each text."""

        @cache
        def score_vector(terms: bytes, weights: bytes) -> tuple:
            vector = np.frombuffer(terms, np.int64), np.frombuffer(weights)
            indices, similarities = self.index.nearest(*vector, self.neighbours)
            intercept, slope = self.calibration
            evidence = zip(
                self.doc_ids[indices].tolist(),
                similarities.tolist(),
                self.toxic[indices].tolist(),
            )
            return _sigmoid(
                intercept + slope * _weighted_vote(similarities, self.toxic[indices])
            ), list(evidence)

        terms, weights = self.tf_idf.vectors(texts)
        predictions = [
            score_vector(terms[row].tobytes(), weights[row].tobytes())
            for row in range(len(terms))
        ]
        return pa.array(
            predictions, pa.struct({"score": pa.float64(), "evidence": _EVIDENCE_TYPE})
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of up to ``max_examples`` documents in ``labels`` (``doc_id``, ``toxic``).

    ``max_examples`` and ``max_terms`` bound the size of the broadcast model. Document frequencies use all ``docs``.
    Labels that are null, have no id or match no document are ignored. Conflicting labels resolve to toxic.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = stash(
        sample_labelled_rows(
            select_id_and_text(docs), valid_labels, "doc_id", "text", max_examples
        )
    )
    examples = _deduplicate_examples(sample)
    vocabulary = select_vocabulary(examples, "toxic", max_terms)
    tf_idf = TfIdf(vocabulary, _inverse_document_frequencies(docs, vocabulary))
    entries = _entries(examples, tf_idf)
    release_stashes(sample)

    terms, weights = (
        RaggedArray.of_lists(entries[name].combine_chunks())
        for name in ("terms", "weights")
    )
    index = BlockMaxIndex(terms, weights.values, len(vocabulary))
    model = ToxicityModel(
        tf_idf,
        index,
        entries["doc_id"].to_numpy(),
        entries["toxic"].to_numpy(),
        n_neighbours,
    )
    return (
        _calibrate(model, terms, weights, entries["examples"].to_numpy())
        if len(terms)
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence``, scoring each row's full text independently without a shuffle.

    The score is the calibrated probability of the label "toxic". The evidence lists the nearest examples, closest
    first, with their cosine similarity and label; ties are broken by index order. A text that is null or has no words
    has no neighbours and is scored as if all were non-toxic. A model without examples scores every text 0.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: double>>"
    prediction = sliced_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), return_type
    )(sanitize_text())
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the two thirds of the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(FOLDS, HELD_OUT_FOLD)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping the examples that have the lowest ``doc_id`` in all their MinHash buckets.

    Otherwise, every rare word in a heavily duplicated text would appear predictive of its label.
    """
    minhash = MinHash()
    buckets = sliced_udf(
        sample.sparkSession,
        lambda texts: minhash.sketch(texts)["buckets"],
        "array<long>",
    )("text")
    by_bucket = sample.select("doc_id", F.explode(buckets).alias("bucket")).groupBy(
        "bucket"
    )
    min_id_counts = (
        by_bucket.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = stash(min_id_counts.filter(F.col("count") == minhash.bands))
    return sample.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            terms, _ = vocabulary.count(batch["text"])
            doc_freqs += np.append(
                np.bincount(terms.values, minlength=len(vocabulary)), len(batch)
            )
        yield pa.record_batch({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})

    counts = map_slices(
        select_id_and_text(docs).select("text"),
        "text",
        count_doc_freqs,
        "term long, holders long",
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, total in counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _entries(examples: DataFrame, tf_idf: TfIdf) -> pa.Table:
    """Return one index entry per distinct vector, sorted by terms so that similar vectors share index blocks."""

    def vectorise(batches: Batches) -> Batches:
        for batch in batches:
            terms, weights = tf_idf.vectors(batch["text"])
            vectors = {"terms": terms.to_lists(), "weights": weights.to_lists()}
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "toxic")} | vectors
            )

    schema = "doc_id long, toxic boolean, terms array<long>, weights array<double>"
    vectors = map_slices(examples, "text", vectorise, schema).filter(
        F.size("terms") > 0
    )
    aggs = named(
        doc_id=F.min("doc_id"),
        toxic=F.avg(F.col("toxic").cast("int")),
        examples=F.count("*"),
    )
    return (
        stash(vectors.groupBy("terms", "weights").agg(*aggs))
        .orderBy("terms", "weights")
        .toArrow()
    )


def _calibrate(
    model: ToxicityModel, terms: RaggedArray, weights: RaggedArray, counts: np.ndarray
) -> ToxicityModel:
    """Calibrate the model by Platt scaling (Platt, 1999), fitting a sigmoid from leave-one-out votes to labels."""
    samples = []
    for entry, count in enumerate(counts):
        indices, similarities = model.index.nearest(
            terms[entry], weights[entry], model.neighbours + int(count == 1)
        )
        mask = (indices != entry) | (count > 1)
        toxic_count = round(model.toxic[entry] * count)
        for label, frequency in ((1, toxic_count), (0, count - toxic_count)):
            toxic_rates = np.where(
                indices == entry,
                (toxic_count - label) / max(count - 1, 1),
                model.toxic[indices],
            )
            samples.append(
                (
                    _weighted_vote(similarities[mask], toxic_rates[mask]),
                    label,
                    frequency,
                )
            )
    votes, labels, frequency = np.array(samples).T
    positives = frequency @ labels
    negatives = frequency @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack((np.ones(len(votes)), votes))
    coefs = _PRIOR_CURVE
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ coefs)
        gradient = inputs.T @ (frequency * (targets - probs)) - _PRIOR_PULL * (
            coefs - _PRIOR_CURVE
        )
        hessian = inputs.T * (
            frequency * probs * (1 - probs)
        ) @ inputs + _PRIOR_PULL * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(np.abs(step).max(), 1)
    return replace(model, calibration=tuple(coefs))


def _weighted_vote(similarities: np.ndarray, toxic_rates: np.ndarray) -> float:
    """Return the neighbours' mean toxic rate, weighted by cosine similarity divided by squared distance."""
    weights = similarities / (1 - similarities + _DISTANCE_FLOOR) ** 2
    return float(weights @ toxic_rates / weights.sum()) if len(weights) else 0.0


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))
