"""Feature selection and TF-IDF vectors for toxicity classification.

A few words can make a long text toxic, so over the full vocabulary its nearest neighbours are texts on the same
topic, toxic or not. As is usual for nearest-neighbour text classifiers (Yang and Pedersen, 1997), terms are
therefore selected by their association with the label. All other words map to a single catch-all term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sparse import SparseVectors
from tillhouse.llm.words import (
    TokenizedWords,
    lookup_term_indices,
    extract_normalized_words,
)
from tillhouse.llm.workers import share, ship_library, slice_by_bytes

# Word prefixes of these lengths are also terms, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)
FOLDS = 5


@dataclass(frozen=True)
class TermSpace:
    """A feature space: ``chosen`` masks the candidate terms, and ``idf`` covers all candidates, then the catch-all."""

    chosen: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: SparseVectors) -> SparseVectors:
        """Convert ``count_terms`` output to unit-length TF-IDF vectors with sublinear term frequency."""
        is_selected = np.append(self.chosen, True)[counts.features]
        rows = counts.rows[is_selected]
        features = counts.features[is_selected]
        weights = (1 + np.log(counts.values[is_selected], dtype=np.float64)) * self.idf[
            features
        ]
        return replace(
            counts, rows=rows, features=features, values=weights
        ).normalised()


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseVectors:
    """Count each ``vocabulary`` term in each text, plus a final catch-all term that matches every word."""
    words = extract_normalized_words(texts)
    rows = [words.rows]
    features = [np.full(len(words.rows), len(vocabulary))]
    for terms in _generate_term_variants(words):
        term_indices = lookup_term_indices(vocabulary, terms)
        matches = np.flatnonzero((term_indices >= 0)[words.codes])
        rows.append(words.rows[matches])
        features.append(term_indices[words.codes[matches]])
    return SparseVectors.tally(
        np.concatenate(rows), np.concatenate(features), len(texts)
    )


def choose_terms(
    examples: DataFrame, min_evidence: float | None, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the candidate terms and their selection masks: one per held-out fold, then one for the full sample.

    ``examples`` has ``text``, ``label`` and ``fold`` columns. A term is selected if the toxic rate of the examples
    containing it is closer to 1 than to the base rate, and its G statistic is at least ``min_evidence``.
    The default is twice the logarithm of the number of examples, because larger samples have more terms that could
    pass by chance.
    """
    ship_library(examples.sparkSession)
    cells = [f"cell_{cell}" for cell in range(2 * FOLDS)]
    examples = examples.select(
        "text", (F.col("label") * FOLDS + F.col("fold")).alias("cell")
    )
    cell_sizes = dict(examples.groupBy("cell").count().collect())
    if min_evidence is None:
        min_evidence = 2 * math.log(2 + sum(cell_sizes.values()))
    totals = [F.lit(cell_sizes.get(cell, 0)) for cell in range(len(cells))]
    schema = ", ".join(["term string", *(f"{cell} long" for cell in cells)])
    partial_counts = examples.mapInArrow(
        partial(_count_examples_by_term, cells), schema
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(cell).alias(cell) for cell in cells)
    )
    scores = [
        _evidence_score([F.col(cell) for cell in cells], totals, test_fold)
        for test_fold in range(FOLDS + 1)
    ]
    candidates = counts.select("term", F.array(*scores).alias("evidence")).filter(
        F.array_max("evidence") >= min_evidence
    )
    top_terms = (
        candidates.orderBy(F.array_max("evidence").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    term_masks = (
        np.array([row.evidence for row in top_terms])
        .reshape(len(top_terms), FOLDS + 1)
        .T
        >= min_evidence
    )
    return pa.array([row.term for row in top_terms], pa.string()), term_masks


def compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each ``count_terms`` term, ignoring texts with no words."""
    broadcast_vocab = share(texts.sparkSession, vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                np.add.at(
                    doc_counts,
                    count_terms(
                        batch["text"][row_slice], broadcast_vocab.value
                    ).features,
                    1,
                )
        term_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"term": term_indices, "documents": doc_counts[term_indices]}
        )

    frequencies = np.zeros(len(vocabulary) + 1)
    totals = (
        texts.mapInArrow(count_documents, "term long, documents long")
        .groupBy("term")
        .sum("documents")
    )
    for term, doc_count in totals.collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def format_terms(terms: pa.Array) -> pa.Array:
    """Format terms for display: whole words as they are, and stems with a trailing ``*``."""
    return pc.replace_substring(pc.binary_join_element_wise(terms, "", "*"), " *", "")


def _generate_term_variants(words: TokenizedWords) -> Iterator[pa.Array]:
    """Yield the distinct words with a trailing space, then their stems of each length (null for shorter words)."""
    distinct = words.distinct.cast(pa.string())
    yield pc.binary_join_element_wise(distinct, "", " ")
    lengths = pc.utf8_length(distinct)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(distinct, 0, length),
            None,
        )


def _count_examples_by_term(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-slice counts of the examples containing each term, with one column per (label, fold) cell."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 4 * 2**20):
            words = extract_normalized_words(batch["text"][row_slice])
            cell_ids = batch["cell"][row_slice].to_numpy()
            for terms in map(pc.dictionary_encode, _generate_term_variants(words)):
                indices = terms.indices.fill_null(-1).to_numpy()[words.codes]
                doc_terms = SparseVectors.tally(
                    words.rows[indices >= 0], indices[indices >= 0], words.text_count
                )
                n_terms = len(terms.dictionary)
                counts = np.bincount(
                    cell_ids[doc_terms.rows] * n_terms + doc_terms.features,
                    minlength=len(cells) * n_terms,
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts.reshape(len(cells), n_terms)],
                    names=["term", *cells],
                )


def _evidence_score(
    counts: list[Column], totals: list[Column], test_fold: int
) -> Column:
    def sum_for_label(cells: list[Column], label: int) -> Column:
        return sum(
            cells[label * FOLDS + fold] for fold in range(FOLDS) if fold != test_fold
        )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    n_clean = sum_for_label(counts, 0)
    n_toxic = sum_for_label(counts, 1)
    n_total = n_clean + n_toxic
    base_rate = F.try_divide(
        sum_for_label(totals, 1), sum_for_label(totals, 0) + sum_for_label(totals, 1)
    )
    g_statistic = g_test_term(n_toxic, n_total * base_rate) + g_test_term(
        n_clean, n_total * (1 - base_rate)
    )
    return F.when(n_toxic >= n_total * (1 + base_rate) / 2, g_statistic).otherwise(0.0)
