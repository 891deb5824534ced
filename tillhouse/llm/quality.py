"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's score is the dot product of its hashed features with a single weight vector. The probability of a given
grade or higher is the sigmoid of that score minus the grade's threshold. Thresholds increase with the grade.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from tillhouse.llm.sparse import VECTOR_TYPE, SparseVectors
from tillhouse.llm.training import (
    collect_examples,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from tillhouse.llm.words import split_on_whitespace
from tillhouse.llm.workers import with_text_features

# Maps each character class to the symbol that replaces a run of it in a word shape.
SHAPE_SYMBOLS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\pN+": "0",
}

# Number of examples decoded at a time during training. The rest of the sample stays in compact Arrow format.
EXAMPLES_PER_BATCH = 1000


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model in which ``thresholds[i]`` separates ``grades[i]`` from the next higher grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def judge(
        self, texts: pa.Array, min_grade: int, min_probability: float
    ) -> dict[str, pa.Array | np.ndarray]:
        """Score a batch of texts and return the output columns."""
        vectors = extract_hashed_features(texts, len(self.weights))
        if len(self.grades):
            tail_probabilities = sigmoid(
                vectors.dot(self.weights)[:, None] - _pad_thresholds(self.thresholds)
            )
            expected_grade = -np.diff(tail_probabilities, axis=1) @ self.grades
            tail_probability = tail_probabilities[
                :, np.searchsorted(self.grades, min_grade)
            ]
        else:
            expected_grade = pa.nulls(len(texts), pa.float64())
            tail_probability = np.ones(len(texts))
        selected = (tail_probability >= min_probability) & (
            np.diff(vectors.starts()) > 0
        )
        return {
            "expected_grade": expected_grade,
            "tail_probability": tail_probability,
            "selected": selected,
        }


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_column: str,
    *,
    max_examples: int = 10_000,
    max_entries: int = 3_000_000,
    buckets: int = 2**18,
    penalty: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on the ``docs`` that have integer grades in ``ratings``, with any number of grade levels.

    Training uses a random sample of at most ``max_examples`` rated texts with at most ``max_entries`` features in
    total. Rows with a null id or grade are ignored, and duplicate rows count once. ``penalty`` is the L2
    regularisation strength on the weight vector, relative to the log likelihood.
    """
    sample = sample_labelled_documents(
        docs, ratings, grade_column, max_examples, id_column, text_column
    )
    features_df = with_text_features(
        sample,
        "text",
        partial(_build_feature_column, buckets=buckets),
        f"vector {VECTOR_TYPE}",
    )
    examples = collect_examples(features_df.drop("text"), max_entries)
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(buckets))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = np.concatenate(
            [penalty * params[:buckets], np.zeros(len(grades) - 1)]
        )
        loss = gradient @ params / 2
        for start in range(0, len(levels), EXAMPLES_PER_BATCH):
            batch = slice(start, start + EXAMPLES_PER_BATCH)
            batch_loss, batch_gradient = ordinal_loss(
                SparseVectors.from_arrow(examples["vector"][batch]),
                levels[batch],
                buckets,
                params,
            )
            loss = loss + batch_loss
            gradient = gradient + batch_gradient
        return loss, gradient

    fitted_params = minimise(
        objective, np.zeros(buckets + len(grades) - 1), tolerance=1e-4
    )
    return QualityModel(
        grades, _to_ordered_thresholds(fitted_params[buckets:]), fitted_params[:buckets]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``selected`` to every row.

    A row is selected if that probability is at least ``min_probability``. Scores depend only on the text, so duplicate
    rows get identical results. A null or blank text is graded by the thresholds alone and is never selected. A model
    trained on a single grade always predicts that grade. A model trained on no examples returns a null expected grade
    and selects every non-blank text.
    """
    score_batch = partial(
        model.judge, min_grade=min_grade, min_probability=min_probability
    )
    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_text_features(docs, text_column, score_batch, schema)


def extract_hashed_features(texts: pa.Array, buckets: int) -> SparseVectors:
    """Return L2-normalised vectors of square-root counts of hashed words, word shapes and shape bigrams.

    A shape encodes case, digits and punctuation, e.g. ``Aa,`` for ``Hello,``. A shape bigram combines the shapes of
    two adjacent words with a flag for whether the second word repeats the first.
    """
    words = split_on_whitespace(texts)
    shapes = words.distinct
    for pattern, symbol in SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = pc.dictionary_encode(shapes)
    word_hashes = _hash_terms(pc.utf8_lower(words.distinct), seed=0)[words.codes]
    shape_hashes = _hash_terms(shapes.dictionary, seed=1)[shapes.indices.to_numpy()][
        words.codes
    ]
    bigram_starts = words.followed()
    bigram_hashes = (
        shape_hashes[bigram_starts] * 31
        + shape_hashes[bigram_starts + 1] * 2
        + (words.codes[bigram_starts] == words.codes[bigram_starts + 1])
    )
    rows = np.concatenate([words.rows, words.rows, words.rows[bigram_starts]])
    counts = SparseVectors.tally(
        rows,
        np.concatenate([word_hashes, shape_hashes, bigram_hashes]) % buckets,
        len(texts),
    )
    return replace(counts, values=np.sqrt(counts.values)).normalised()


def ordinal_loss(
    vectors: SparseVectors, levels: np.ndarray, buckets: int, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood and its gradient.

    ``params`` holds the weights, the lowest threshold, and the log increments between consecutive thresholds.
    """
    weights = params[:buckets]
    threshold_params = params[buckets:]
    bounds = _pad_thresholds(_to_ordered_thresholds(threshold_params))
    scores = vectors.dot(weights)
    lower_logits = scores - bounds[levels]
    upper_logits = scores - bounds[levels + 1]
    interval_factor = -np.expm1(bounds[levels] - bounds[levels + 1])
    loss = np.sum(
        np.logaddexp(0, -lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(interval_factor)
    )

    grad_interval = (1 - interval_factor) / interval_factor
    grad_lower = sigmoid(-lower_logits) + grad_interval
    grad_upper = -sigmoid(upper_logits) - grad_interval
    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
        [[1.0], np.exp(threshold_params[1:])]
    )
    return loss, np.concatenate(
        [-vectors.weighted_sum(grad_lower + grad_upper, buckets), grad_threshold_params]
    )


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh32_intdigest(term, seed) for term in encoded), np.int64, len(terms)
    )


def _build_feature_column(texts: pa.Array, buckets: int) -> dict[str, pa.Array]:
    return {"vector": extract_hashed_features(texts, buckets).to_arrow()}
