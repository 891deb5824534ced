"""Toxicity classification with k-nearest neighbours and exact TF-IDF cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.sparse import VECTOR_TYPE, SparseVectors
from tillhouse.llm.toxicity_terms import (
    FOLDS,
    TermSpace,
    choose_terms,
    count_terms,
    compute_idf,
    format_terms,
)
from tillhouse.llm.training import (
    collect_examples,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from tillhouse.llm.workers import build_list_array, records, with_text_features
from tillhouse.scratch import ScratchDir

# Added to a neighbour's cosine distance before it is inverted, so that an exact match has a finite weight.
DISTANCE_FLOOR = 0.05

RESULT_SCHEMA = (
    "score double, predicted int, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: long, cosine: double, examples: long, toxic_share: double>>"
)


class KnnClassifier:
    """A kNN classifier on a block-max index. Examples with identical vectors share one point and vote together."""

    def __init__(
        self,
        space: TermSpace,
        counts: SparseVectors,
        labels: np.ndarray,
        ids: np.ndarray,
        k: int,
    ):
        vectors = space.vectors(counts)
        # Sorting by these keys also puts points with the same terms in one block, keeping its upper bounds tight.
        features = vectors.features.astype(">i4")
        values = vectors.values
        starts = vectors.starts()
        keys = [
            features[start:end].tobytes() + values[start:end].tobytes()
            for start, end in pairwise(starts)
        ]
        _, first_indices, points = np.unique(
            np.array(keys, dtype=object), return_index=True, return_inverse=True
        )
        sizes = np.bincount(points, minlength=len(first_indices))
        self.space, self._voters = space, k
        self._index = BlockMaxIndex(vectors.take(first_indices), len(space.idf))
        # Append a sentinel entry to each array for missing neighbours, which have index -1.
        self.ids = np.append(ids[first_indices], 0)
        self.sizes = np.append(sizes, 0)
        self.toxic_shares = np.append(
            np.bincount(points, labels, len(first_indices)) / sizes, 0
        )

    def vote(self, counts: SparseVectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's weighted toxic vote share, neighbour indices (padded with -1) and cosine similarities."""
        points, cosines = self._index.search(self.space.vectors(counts), self._voters)
        vote_counts = np.diff(
            np.minimum(np.cumsum(self.sizes[points], axis=1), self._voters),
            axis=1,
            prepend=0,
        )
        weights = vote_counts / (1 - cosines + DISTANCE_FLOOR)
        total_weight = weights.sum(axis=1)
        votes = (weights * self.toxic_shares[points]).sum(axis=1) / np.where(
            total_weight > 0, total_weight, 1
        )
        return votes, np.where(vote_counts > 0, points, -1), cosines


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``calibration`` is the slope and intercept from vote to log odds, or None if it was not fitted."""

    vocabulary: pa.Array
    electorate: KnnClassifier
    calibration: np.ndarray | None

    def judge(
        self, texts: pa.Array, threshold: float
    ) -> dict[str, pa.Array | np.ndarray]:
        """Score a batch of texts and return the ``RESULT_SCHEMA`` columns."""
        counts = count_terms(texts, self.vocabulary)
        votes, points, cosines = self.electorate.vote(counts)
        scores = (
            votes
            if self.calibration is None
            else sigmoid(np.polyval(self.calibration, votes))
        )
        is_selected = np.append(self.electorate.space.chosen, False)[counts.features]
        terms = format_terms(self.vocabulary.take(counts.features[is_selected]))
        is_neighbour = points >= 0
        neighbours = records(
            doc_id=self.electorate.ids[points[is_neighbour]],
            cosine=cosines[is_neighbour],
            examples=self.electorate.sizes[points[is_neighbour]],
            toxic_share=self.electorate.toxic_shares[points[is_neighbour]],
        )
        return {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
            "vote": votes,
            "terms": build_list_array(counts.rows[is_selected], terms, len(texts)),
            "neighbours": build_list_array(
                np.nonzero(is_neighbour)[0], neighbours, len(texts)
            ),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    k: int = 9,
    max_examples: int = 30_000,
    max_entries: int = 1_000_000,
    max_terms: int = 50_000,
    min_evidence: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a ``k``-nearest-neighbour model on the labelled texts in ``docs``. Labels above 0 are toxic.

    Model size is bounded: the training set is a random sample of at most ``max_examples`` texts with at most
    ``max_entries`` vector entries in total, and the vocabulary has at most ``max_terms`` terms. Document frequencies
    are computed over all of ``docs``. Training examples are deduplicated and exclude null ids and labels. Votes are
    calibrated by cross-validation, with each held-out fold also excluded from feature selection to avoid leakage.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(
            docs, labels, label_column, max_examples, id_column, text_column
        )
        fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS))
        sample = scratch.stage(
            sample.withColumns(
                {"label": (F.col("label") > 0).cast("int"), "fold": fold}
            )
        )
        vocabulary, term_masks = choose_terms(sample, min_evidence, max_terms)
        vectorised = with_text_features(
            sample,
            "text",
            partial(_build_term_count_column, vocabulary),
            f"vector {VECTOR_TYPE}",
        )
        examples = collect_examples(vectorised.drop("text"), max_entries)
    idf = compute_idf(docs.select(sanitize_text(text_column).alias("text")), vocabulary)
    counts = SparseVectors.from_arrow(examples["vector"])
    ids, is_toxic, folds = (
        examples[name].to_numpy() for name in ("id", "label", "fold")
    )

    def fit_knn(test_fold: int) -> KnnClassifier:
        train_idx = np.flatnonzero(folds != test_fold)
        return KnnClassifier(
            TermSpace(term_masks[test_fold], idf),
            counts.take(train_idx),
            is_toxic[train_idx],
            ids[train_idx],
            k,
        )

    votes = np.zeros(len(ids))
    for test_fold in range(FOLDS):
        test_idx = np.flatnonzero(folds == test_fold)
        votes[test_idx] = fit_knn(test_fold).vote(counts.take(test_idx))[0]
    return ToxicityModel(vocabulary, fit_knn(FOLDS), _platt_scaling(votes, is_toxic))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 when ``score >= threshold``.

    Also adds explanatory columns: the raw ``vote``, the selected ``terms`` found in the text, and the ``neighbours``
    that voted, each with a representative example id. Examples with identical vectors share their votes equally.
    Results depend only on the text, so duplicate rows get equal results. A text has no neighbours and a vote of
    zero if it is null, contains no words, or the model has no training examples.
    """
    return with_text_features(
        docs, text_column, partial(model.judge, threshold=threshold), RESULT_SCHEMA
    )


def _platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray | None:
    """Fit a sigmoid to smoothed labels (Platt, 1999). Return None unless toxic examples have the higher mean vote."""
    positives = int(labels.sum())
    negatives = int((1 - labels).sum())
    if (
        not positives
        or not negatives
        or votes[labels == 1].mean() <= votes[labels == 0].mean()
    ):
        return None
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.polyval(coefficients, votes)
        errors = sigmoid(logits) - targets
        return np.sum(np.logaddexp(0, logits) - targets * logits), np.array(
            [errors @ votes, errors.sum()]
        )

    return minimise(loss, np.zeros(2))


def _build_term_count_column(
    vocabulary: pa.Array, texts: pa.Array
) -> dict[str, pa.Array]:
    return {"vector": count_terms(texts, vocabulary).to_arrow()}
