"""Test ordinal quality regression against held-out grades. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import documents, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    fit_quality,
    extract_hashed_features,
    ordinal_loss,
    score_quality,
)
from tillhouse.llm.training import collect_examples, minimise
from tillhouse.session import create_local_df

RATINGS_SCHEMA = "doc_id long, stars int"
UPPERCASE_RATIO_BY_GRADE = {1: 1.0, 2: 0.7, 3: 0.4, 5: 0.15, 8: 0.0}
GRADES = list(UPPERCASE_RATIO_BY_GRADE) * 120
_rng = random.Random(2)
TEXTS = [
    corpus.generate_low_quality_text(_rng, 150, UPPERCASE_RATIO_BY_GRADE[grade])
    for grade in GRADES
]


@pytest.fixture(scope="module")
def model(spark):
    ratings = [*enumerate(GRADES[:450]), (0, GRADES[0]), (None, 1), (451, None)]
    return fit_quality(
        documents(spark, TEXTS),
        create_local_df(spark, ratings, RATINGS_SCHEMA),
        "stars",
        buckets=2**14,
    )


def test_predicts_all_five_grades_on_held_out_texts(spark, model):
    assert model.grades.tolist() == list(UPPERCASE_RATIO_BY_GRADE) and np.all(
        np.diff(model.thresholds) > 0
    )
    rows = collect_dicts(
        score_quality(
            documents(spark, TEXTS).filter("doc_id >= 450"), model, min_grade=4
        )
    )
    assert (
        np.mean([abs(row["expected_grade"] - GRADES[row["doc_id"]]) for row in rows])
        < 0.2
    )
    assert (
        np.mean([row["selected"] == (GRADES[row["doc_id"]] >= 4) for row in rows])
        > 0.95
    )


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(model):
    predictions = [
        model.judge(pa.array(TEXTS[:20]), grade, 0.5) for grade in range(1, 10)
    ]
    tail_probs = np.array([columns["tail_probability"] for columns in predictions])
    assert (
        np.all(tail_probs[0] == 1)
        and np.all(tail_probs[-1] == 0)
        and np.all(np.diff(tail_probs, axis=0) <= 0)
    )
    assert tail_probs.sum(axis=0) == pytest.approx(predictions[0]["expected_grade"])


def test_gradient_matches_finite_differences():
    features = extract_hashed_features(pa.array(TEXTS[:15]), 8)
    levels = np.arange(15) % 5
    params = np.random.default_rng(0).normal(size=12)

    def loss(x):
        return ordinal_loss(features, levels, 8, x)

    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(12) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_minimise_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 10)
    optimum = np.arange(10.0)
    actual = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(10),
        max_steps=300,
    )
    assert actual == pytest.approx(optimum, abs=1e-3)


def test_collect_examples_respects_entry_limit(spark):
    examples = spark.range(50).withColumn("vector", F.array_repeat(F.lit(1), 10))
    assert [
        len(collect_examples(examples, max_entries)) for max_entries in (9, 125, 500)
    ] == [0, 12, 50]


def test_edge_case_rows_are_scored_and_blank_texts_are_not_selected(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark)
    ).withColumn("selected", F.lit("replaced"))
    actual = collect_dicts(score_quality(docs, model, min_grade=1))
    assert len(actual) == docs.count() and all(
        1 <= row["expected_grade"] <= 8 + 1e-9 for row in actual
    )
    assert all(row["selected"] == bool((row["text"] or "").strip()) for row in actual)
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, 1.0)), ([(3, 2), (100, 2)], (2.0, 0.0))]
)
def test_scores_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs = corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    scored = score_quality(
        docs,
        fit_quality(docs, create_local_df(spark, ratings, RATINGS_SCHEMA), "stars"),
        min_grade=3,
    )
    assert scored.select("expected_grade", "tail_probability").distinct().collect() == [
        expected
    ]


def test_empty_corpus_returns_no_grades(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs,
            fit_quality(docs, create_local_df(spark, [], RATINGS_SCHEMA), "stars"),
            min_grade=1,
        ).collect()
        == []
    )


def test_held_out_sample_documents_are_classified_accurately(spark, large_dir):
    graded = queries.quality_grades(spark, large_dir).join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row["quality"], row["selected"])
        for row in collect_dicts(graded.filter("held_out"))
    )
    assert (
        confusion_matrix[1, True] >= 199 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]
    )
