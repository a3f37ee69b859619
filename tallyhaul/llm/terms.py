"""Feature selection and term counting for binary text classification.

A term is a lowercase word or word prefix, so inflected forms of the same stem can share statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import or_zero
from tallyhaul.llm import characters
from tallyhaul.llm.ragged import RaggedArray
from tallyhaul.llm.workers import Batches, map_slices
from tallyhaul.sources.scratch import stashed

STEM_LENGTHS = range(3, 9)
MIN_EXAMPLES = 3
MIN_LIFT = 4.0
MIN_EVIDENCE = 18.0

# Suffix that distinguishes a whole word from a stem with the same letters.
_WORD_END = " "


@dataclass(frozen=True)
class Vocabulary:
    """``terms`` in descending score order. A word maps to its top-ranked match, or to a final out-of-vocabulary id."""

    terms: pa.Array

    def __len__(self) -> int:
        return len(self.terms) + 1

    def count(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's term ids in ascending order, and the corresponding term frequencies."""
        unique_words, word_ids = _tokenize(texts)
        word_to_term = np.full(len(unique_words), len(self.terms))
        for word_indices, forms in _extract_term_forms(unique_words):
            term_ids = (
                pc.index_in(forms, self.terms).fill_null(len(self.terms)).to_numpy()
            )
            word_to_term[word_indices] = np.minimum(
                word_to_term[word_indices], term_ids
            )
        return _count_items_per_row(
            word_ids.owners(), word_to_term[word_ids.values], len(word_ids), len(self)
        )


def select_vocabulary(
    examples: DataFrame, label_col: str, max_terms: int
) -> Vocabulary:
    """Select up to ``max_terms`` terms that are overrepresented in ``examples`` whose boolean ``label_col`` is true.

    Each text adds 1 + ln(term frequency) to the weight of each of its terms. A term is selected if it occurs in at
    least ``MIN_EXAMPLES`` positive texts, its share of the positive weight is at least ``MIN_LIFT`` times its share of
    the negative weight, and the likelihood-ratio statistic of that difference is at least ``MIN_EVIDENCE``.
    """

    def compute_term_weights(batches: Batches) -> Batches:
        for batch in batches:
            unique_words, word_ids = _tokenize(batch["text"])
            doc_words, word_counts = _count_items_per_row(
                word_ids.owners(), word_ids.values, len(word_ids), len(unique_words)
            )
            labels = batch[label_col].to_numpy(zero_copy_only=False)
            row_ids = doc_words.owners()
            for word_indices, forms in _extract_term_forms(unique_words):
                dict_encoded = forms.dictionary_encode()
                word_to_term = np.full(len(unique_words), -1)
                word_to_term[word_indices] = dict_encoded.indices.to_numpy()
                has_term, n_terms = word_to_term[doc_words.values] >= 0, len(
                    dict_encoded.dictionary
                )
                doc_terms, term_counts = _count_items_per_row(
                    row_ids[has_term],
                    word_to_term[doc_words.values[has_term]],
                    len(word_ids),
                    n_terms,
                    word_counts[has_term],
                )
                is_positive = labels[doc_terms.owners()]
                weights = 1 + np.log(term_counts)
                metrics = {
                    "texts": is_positive,
                    "positive": weights * is_positive,
                    "negative": weights * ~is_positive,
                }
                partial_sums = {
                    name: np.bincount(doc_terms.values, metric, n_terms).astype(float)
                    for name, metric in metrics.items()
                }
                yield pa.record_batch({"term": dict_encoded.dictionary} | partial_sums)

    agg_exprs = [F.sum(name).alias(name) for name in ("texts", "positive", "negative")]
    schema = "term string, texts double, positive double, negative double"
    with stashed(
        map_slices(
            examples.select("text", label_col), "text", compute_term_weights, schema
        )
        .groupBy("term")
        .agg(*agg_exprs)
    ) as term_stats:
        total_positive, total_negative = term_stats.agg(
            F.sum("positive"), F.sum("negative")
        ).first()
        if not total_positive or not total_negative:
            return Vocabulary(pa.array([], pa.string()))
        positive = F.col("positive")
        negative = F.col("negative")
        pooled_rate = (positive + negative) / (total_positive + total_negative)
        g_statistic = 2 * (
            _log_likelihood_term(positive, pooled_rate * total_positive)
            + _log_likelihood_term(negative, pooled_rate * total_negative)
        )
        is_discriminative = (F.col("texts") >= MIN_EXAMPLES) & (
            positive / total_positive >= MIN_LIFT * negative / total_negative
        )
        selected_terms = term_stats.filter(is_discriminative).select(
            "term", *named(evidence=F.round(g_statistic, 2))
        )
        selected_terms = selected_terms.filter(
            F.col("evidence") >= MIN_EVIDENCE
        ).orderBy(F.desc("evidence"), F.desc("term"))
        return Vocabulary(
            pa.array(
                [term for term, _ in selected_terms.limit(max_terms).collect()],
                pa.string(),
            )
        )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return or_zero(observed * F.log(observed / expected))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct lowercase alphanumeric words, and each text as a row of indices into them."""
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
    char_offsets = characters.character_offsets(text_bytes.values)
    categories = characters.categories().take(
        characters.decode_code_points(text_bytes.values)
    )
    is_word_char = (categories == characters.LETTER) | (categories == characters.NUMBER)
    is_run_start = np.diff(is_word_char, prepend=False)
    is_run_start[
        np.searchsorted(char_offsets, text_bytes.offsets[:-1][text_bytes.lengths > 0])
    ] = True
    run_starts = char_offsets[is_run_start]
    is_word = is_word_char[is_run_start]
    dict_encoded = (
        RaggedArray(text_bytes.values, np.append(run_starts, len(text_bytes.values)))
        .to_bytes()
        .filter(is_word)
        .dictionary_encode()
    )
    word_ids = RaggedArray(
        dict_encoded.indices.to_numpy(),
        np.searchsorted(run_starts[is_word], text_bytes.offsets),
    )
    return dict_encoded.dictionary.cast(pa.string()), word_ids


def _extract_term_forms(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (word indices, terms) for whole words, then for each stem length, skipping words that are too short."""
    yield np.arange(len(words)), pc.binary_join_element_wise(words, "", _WORD_END)
    word_lengths = pc.utf8_length(words).to_numpy()
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(word_lengths >= stem_length)
        yield word_indices, pc.utf8_slice_codeunits(
            words.take(word_indices), 0, stem_length
        )


def _count_items_per_row(
    row_ids: np.ndarray,
    item_ids: np.ndarray,
    n_rows: int,
    n_items: int,
    weights: np.ndarray | None = None,
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct items in each row with their occurrence counts, or their summed ``weights`` if given."""
    if weights is None:
        flat_indices, totals = np.unique(
            row_ids * n_items + item_ids, return_counts=True
        )
    else:
        flat_indices, inverse = np.unique(
            row_ids * n_items + item_ids, return_inverse=True
        )
        totals = np.bincount(inverse, weights)
    return (
        RaggedArray(
            flat_indices % max(n_items, 1),
            np.searchsorted(flat_indices, np.arange(n_rows + 1) * n_items),
        ),
        totals,
    )
