"""Detect license notices with a paragraph classifier and confirm them against the predicted family's templates."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.license_templates import FAMILIES, PHRASES, VERSIONS, LicenseFamily
from tillhouse.llm.sparse import SparseVectors
from tillhouse.llm.training import sample_bottom_k, minimise
from tillhouse.llm.words import (
    TokenizedWords,
    lookup_term_indices,
    extract_normalized_words,
)
from tillhouse.llm.workers import build_list_array, records, with_text_features

UNKNOWN = "unknown"
FINDING_TYPE = "struct<paragraph: int, family: string, probability: double, match: double, confirmed: boolean>"

# Minimum words for a passage fragment, such as one line of a wrapped notice, to count as a full match.
FRAGMENT_WORDS = 10
MIN_MATCH = 0.8
CALIBRATION_SHARE = 0.2


class Templates:
    """The templates of each family as sets of word unigrams and bigrams, which are also the classifier's features."""

    def __init__(self, families: Mapping[str, LicenseFamily]):
        texts = [
            pa.array([*family.names, *family.passages]) for family in families.values()
        ]
        words = extract_normalized_words(
            pa.concat_arrays([*texts, pa.array([*PHRASES, *VERSIONS])])
        )
        self._words = words.distinct
        self._grams = np.unique(self._known_grams(words)[1])
        self.width = len(self._grams)
        self._by_family = [_as_sets(self.features(templates)[0]) for templates in texts]

    def features(self, paragraphs: pa.Array) -> tuple[SparseVectors, np.ndarray]:
        """Return a binary n-gram feature vector and a word count for each paragraph."""
        words = extract_normalized_words(paragraphs)
        rows, ngrams = self._known_grams(words)
        feature_indices = np.minimum(
            np.searchsorted(self._grams, ngrams), self.width - 1
        )
        in_vocabulary = self._grams[feature_indices] == ngrams
        counts = SparseVectors.tally(
            rows[in_vocabulary], feature_indices[in_vocabulary], len(paragraphs)
        )
        return replace(counts, values=np.ones(len(counts.values))), words.per_text()

    def match(self, family: int, ngrams: set[int], word_count: int) -> float:
        """Return the highest n-gram overlap coefficient between a paragraph and any of the family's templates.

        Short paragraphs are scored as if they had ``FRAGMENT_WORDS`` words.
        """
        ngram_count = 2 * max(word_count, FRAGMENT_WORDS) - 1
        return max(
            len(ngrams & template) / min(len(template), ngram_count)
            for template in self._by_family[family]
        )

    def _known_grams(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and n-gram id of every unigram and bigram made of in-vocabulary words."""
        word_ids = lookup_term_indices(self._words, words.distinct)[words.codes]
        unigram_pos = np.flatnonzero(word_ids >= 0)
        bigram_pos = words.followed()
        bigram_pos = bigram_pos[
            (word_ids[bigram_pos] >= 0) & (word_ids[bigram_pos + 1] >= 0)
        ]
        bigram_ids = (word_ids[bigram_pos] + 1) * len(self._words) + word_ids[
            bigram_pos + 1
        ]
        return words.rows[np.concatenate([unigram_pos, bigram_pos])], np.concatenate(
            [word_ids[unigram_pos], bigram_ids]
        )


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression. ``weights`` has one row per class (unknown last) and a final bias column."""

    classes: pa.Array
    templates: Templates
    weights: np.ndarray

    def scan(
        self, texts: pa.Array, separator: str, min_match: float
    ) -> dict[str, pa.Array]:
        """Return the license findings for a batch of texts."""
        paragraphs = pc.split_pattern(texts, separator)
        vectors, word_counts = self.templates.features(paragraphs.flatten())
        probabilities = np.exp(_log_softmax(_logits(vectors, self.weights)))
        predictions = probabilities.argmax(axis=0)
        candidates = np.flatnonzero(predictions < len(self.classes) - 1)
        families = predictions[candidates]
        rows = pc.list_parent_indices(paragraphs).to_numpy()[candidates]
        score_iter = map(
            self.templates.match,
            families,
            _as_sets(vectors.take(candidates)),
            word_counts[candidates],
        )
        match_scores = np.fromiter(score_iter, np.float64, len(candidates))
        findings = records(
            paragraph=candidates - paragraphs.offsets.to_numpy()[rows],
            family=self.classes.take(families),
            probability=probabilities[families, candidates],
            match=match_scores,
            confirmed=match_scores >= min_match,
        )
        return {"findings": build_list_array(rows, findings, len(texts))}


def fit_licenses(
    docs: DataFrame,
    *,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    examples_per_family: int = 200,
    max_background: int = 2_000,
    max_background_chars: int = 5_000,
    penalty: float = 0.1,
    separator: str = "\n",
    seed: int = 0,
    text_column: str = "text",
) -> LicenseModel:
    """Train a classifier to distinguish the license ``families`` from each other and from ordinary text in ``docs``.

    Positive examples are generated from each family's templates. The unknown class is trained on hard negatives and
    a random sample of up to ``max_background`` paragraphs from ``docs``, each at most ``max_background_chars`` long.
    Negatives that match a template are dropped. A fifth of all examples is held out to calibrate the temperature
    and the unknown-class bias. If the corpus is empty, the model is trained on the templates alone.
    """
    paragraph = F.col("paragraph")
    paragraphs = docs.select(
        F.explode(F.split(sanitize_text(text_column), rf"\Q{separator}\E")).alias(
            "paragraph"
        )
    )
    eligible = paragraphs.filter(F.length(paragraph).between(1, max_background_chars))
    sampled = sample_bottom_k(
        eligible,
        F.xxhash64(paragraph, F.lit(seed)),
        max_background,
        population=docs.count(),
    )
    templates = Templates(families)
    rng = random.Random(seed)
    background = _filter_out_notices(
        sampled.toArrow()["paragraph"].unique().to_pylist(), templates, len(families)
    )
    filler = " ".join(background).split() or ["text"]

    classes = [
        [_generate_notice(family, filler, rng) for _ in range(examples_per_family)]
        for family in families.values()
    ]
    hard_negatives = list(
        _generate_hard_negatives(families, filler, 2 * examples_per_family, rng)
    )
    classes.append(
        background + _filter_out_notices(hard_negatives, templates, len(families))
    )
    labels = np.repeat(np.arange(len(classes)), [len(examples) for examples in classes])
    vectors, _ = templates.features(
        pa.array([example for examples in classes for example in examples])
    )
    shuffled = np.random.default_rng(seed).permutation(len(labels))
    holdout, train = np.split(shuffled, [int(CALIBRATION_SHARE * len(labels))])
    weights = _fit_logistic_regression(
        vectors.take(train), labels[train], (len(classes), templates.width + 1), penalty
    )
    weights = _calibrate_weights(weights, vectors.take(holdout), labels[holdout])
    return LicenseModel(pa.array([*families, UNKNOWN]), templates, weights)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    separator: str = "\n",
    min_match: float = MIN_MATCH,
    text_column: str = "text",
) -> DataFrame:
    """Classify every paragraph of every row, without a shuffle, and add ``findings``, ``licenses`` and ``license``.

    A finding is a paragraph (zero-based index) classified as a license family. It is confirmed if its match score
    against one of that family's templates is at least ``min_match``. ``licenses`` lists the confirmed families in
    order of first occurrence, and ``license`` is the first of them, or ``unknown``. Null or empty text has no
    findings. Results depend only on the text, so duplicate rows get identical results.
    """
    scan = partial(model.scan, separator=separator, min_match=min_match)
    scanned = with_text_features(
        docs, text_column, scan, f"findings array<{FINDING_TYPE}>"
    )
    confirmed = F.array_distinct(
        F.filter("findings", lambda finding: finding["confirmed"])["family"]
    )
    return scanned.withColumns(
        {
            "licenses": confirmed,
            "license": F.coalesce(F.get(confirmed, 0), F.lit(UNKNOWN)),
        }
    )


def _generate_notice(
    family: LicenseFamily, filler: Sequence[str], rng: random.Random
) -> str:
    """Generate a notice from a license name, passage or passage fragment, sometimes padded with filler words."""
    template = rng.choice([*family.names, *family.passages])
    if template in family.names:
        words = rng.choice(PHRASES).format(f"{template} {rng.choice(VERSIONS)}").split()
    else:
        words = template.split()
        num_trimmed = rng.randint(0, max(0, len(words) - FRAGMENT_WORDS))
        start = rng.randint(0, num_trimmed)
        words = words[start : len(words) - num_trimmed + start]
    prefix, suffix = (
        rng.choices(filler, k=rng.choice([0, 0, 3, 40])) for _ in range(2)
    )
    return " ".join([*prefix, *words, *suffix])


def _generate_hard_negatives(
    families: Mapping[str, LicenseFamily],
    filler: Sequence[str],
    count: int,
    rng: random.Random,
) -> Iterator[str]:
    """Yield negatives that resemble notices: phrases with made-up license names, and random template words."""
    template_words = " ".join(
        [
            *PHRASES,
            *(passage for family in families.values() for passage in family.passages),
        ]
    ).split()
    for _ in range(count):
        fake_name = [
            *rng.choices(filler, k=2),
            rng.choice(["", "License", "Public License"]),
            rng.choice(VERSIONS),
        ]
        yield rng.choice(PHRASES).format(" ".join(fake_name))
        yield " ".join(rng.choices(template_words, k=rng.choice([0, 1, 3, 10, 40])))


def _filter_out_notices(
    paragraphs: list[str], templates: Templates, family_count: int
) -> list[str]:
    vectors, word_counts = templates.features(pa.array(paragraphs, pa.string()))
    return [
        paragraph
        for paragraph, ngrams, word_count in zip(
            paragraphs, _as_sets(vectors), word_counts, strict=True
        )
        if all(
            templates.match(family, ngrams, word_count) < MIN_MATCH
            for family in range(family_count)
        )
    ]


def _fit_logistic_regression(
    vectors: SparseVectors, labels: np.ndarray, shape: tuple[int, int], penalty: float
) -> np.ndarray:
    targets = np.eye(shape[0])[:, labels]

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _cross_entropy(_logits(vectors, params.reshape(shape)), targets)
        gradient = np.concatenate(
            [
                np.append(vectors.weighted_sum(row, shape[1] - 1), row.sum())
                for row in errors
            ]
        )
        return value + penalty * (params @ params) / 2, gradient + penalty * params

    return minimise(loss, np.zeros(shape).ravel(), tolerance=1e-4).reshape(shape)


def _calibrate_weights(
    weights: np.ndarray, vectors: SparseVectors, labels: np.ndarray
) -> np.ndarray:
    """Return ``weights`` with temperature scaling and an unknown-class bias fitted on held-out examples."""
    logits = _logits(vectors, weights)
    unknown_mask = np.eye(len(weights))[:, -1:]
    label_smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(weights))[:, labels] * (
        1 - label_smoothing
    ) + label_smoothing / len(weights)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _cross_entropy(
            params[0] * logits + params[1] * unknown_mask, targets
        )
        return value, np.array([np.sum(errors * logits), errors[-1].sum()])

    scale, offset = minimise(loss, np.array([1.0, 0.0]))
    calibrated = scale * weights
    calibrated[-1, -1] += offset
    return calibrated


def _logits(vectors: SparseVectors, weights: np.ndarray) -> np.ndarray:
    return np.array([vectors.dot(row) + row[-1] for row in weights])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = _log_softmax(logits)
    return -np.sum(targets * log_probs), np.exp(log_probs) - targets


def _as_sets(vectors: SparseVectors) -> list[set[int]]:
    return [
        set(vectors.features[start:end].tolist())
        for start, end in pairwise(vectors.starts())
    ]
