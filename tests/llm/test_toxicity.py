"""Tests for the toxicity index against brute force, and scores against held-out labels. The insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import documents, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.sparse import SparseVectors
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.training import sample_labelled_documents
from tillhouse.session import create_local_df

LABELS_SCHEMA = "doc_id long, toxic int"
_rng = random.Random(1)
TEXTS = [
    (corpus.generate_prose if doc_id % 5 else corpus.generate_toxic_text)(
        _rng, _rng.randint(20, 200)
    )
    for doc_id in range(400)
]


def to_sparse_vectors(matrix):
    rows, features = np.nonzero(matrix)
    return SparseVectors(rows, features, matrix[rows, features], len(matrix))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, TEXTS), create_local_df(spark, labels, LABELS_SCHEMA), "toxic"
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_block_max_search_matches_brute_force_including_ties(count):
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.integers(1, 4, (num_rows, 30)) * (rng.random((num_rows, 30)) < 0.1) / 4
        for num_rows in (count, 80)
    )
    top_ids, top_scores = BlockMaxIndex(
        to_sparse_vectors(vectors), 30, block_size=16
    ).search(to_sparse_vectors(query_vectors), 7)
    for dot_products, neighbour_ids, scores in zip(
        query_vectors @ vectors.T, top_ids, top_scores
    ):
        expected_ids = [
            vector_id
            for vector_id in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[vector_id] > 0
        ]
        assert neighbour_ids.tolist() == expected_ids + [-1] * (7 - len(expected_ids))
        assert (
            scores[: len(expected_ids)].tolist() == dot_products[expected_ids].tolist()
        )


def test_block_max_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.arange(1.0, 1025.0)[:, None]), 1, block_size=16
    )
    scored_blocks = []
    score_blocks = index.block_products
    monkeypatch.setattr(
        index,
        "block_products",
        lambda query_vectors, blocks: scored_blocks.extend(blocks)
        or score_blocks(query_vectors, blocks),
    )
    assert index.search(to_sparse_vectors(np.ones((1, 1))), 20)[0].tolist() == [
        list(range(1023, 1003, -1))
    ]
    assert scored_blocks == [63, 62]


def test_classifies_unlabelled_texts_and_reports_exact_cosine_similarity(spark, model):
    vocabulary = model.vocabulary.filter(model.electorate.space.chosen).to_pylist()

    def count_terms(text):
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        return Counter(
            term
            for word in words
            for term in ["", *vocabulary]
            if f"{word} ".startswith(term)
        )

    term_counts = list(map(count_terms, TEXTS))
    doc_frequency = Counter(term for doc_terms in term_counts for term in doc_terms)

    def build_tfidf_vector(doc_id):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEXTS)) / (1 + doc_frequency[term])))
            for term, count in term_counts[doc_id].items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    training_vectors = list(map(build_tfidf_vector, range(300)))
    for row in collect_dicts(
        score_toxicity(documents(spark, TEXTS).filter("doc_id >= 300"), model)
    ):
        query_vector = build_tfidf_vector(row["doc_id"])
        cosines = [
            sum(weight * vector[term] for term, weight in query_vector.items())
            for vector in training_vectors
        ]
        assert row["predicted"] == (row["doc_id"] % 5 == 0)
        assert set(row["terms"]) == {
            f"{term}*".removesuffix(" *") for term in query_vector if term
        }
        assert row["neighbours"][0]["cosine"] == pytest.approx(max(cosines))
        assert all(
            neighbour["cosine"] == pytest.approx(cosines[neighbour["doc_id"]])
            for neighbour in row["neighbours"]
        )


def test_learns_single_insult_from_twelve_examples(spark):
    texts = [
        f"you {'dunce' if doc_id % 2 else 'there'}, this is note {doc_id}"
        for doc_id in range(16)
    ]
    docs = documents(spark, texts)
    labels = create_local_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(12)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels, "toxic"))
    assert all(
        row["predicted"] == row["doc_id"] % 2 for row in collect_dicts(scored_df)
    )


def test_detects_insults_at_end_of_very_long_text(spark, model):
    suffix = " ".join(corpus.INSULTS * 2)
    scored_df = score_toxicity(
        documents(spark, [f"{corpus.EDGE_CASE_TEXTS[-1]} {suffix}"]), model
    )
    assert scored_df.first().predicted == 1


def test_scores_all_edge_case_rows_as_non_toxic(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark)
    ).withColumn("score", F.lit("replaced"))
    invalid_utf8_df = docs.limit(1).withColumn(
        "text", F.unhex(F.lit("61FF62")).cast("string")
    )
    actual = collect_dicts(
        score_toxicity(docs.union(invalid_utf8_df), model).drop("text")
    )
    assert len(actual) == docs.count() + 1 and all(
        0 <= row["score"] < 0.3 and not row["predicted"] for row in actual
    )
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (3, 0), (100, 0)]], ids=["no_labels", "one_class"]
)
def test_model_without_toxic_examples_scores_zero(spark, labels):
    docs = corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    model = fit_toxicity(docs, create_local_df(spark, labels, LABELS_SCHEMA), "toxic")
    assert {
        row["score"]
        for row in collect_dicts(score_toxicity(docs, model).select("score"))
    } == {0}


def test_empty_corpus_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs,
            fit_toxicity(
                docs, create_local_df(spark, [(1, 1)], LABELS_SCHEMA), "toxic"
            ),
        ).collect()
        == []
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    labels = create_local_df(
        spark, [(doc_id, 0) for doc_id in range(500)], LABELS_SCHEMA
    )
    assert (
        sample_labelled_documents(
            documents(spark, TEXTS), labels, "toxic", 25, "doc_id", "text"
        ).count()
        == 25
    )
    assert (
        sample_labelled_documents(
            documents(spark, ["copy"] * 50), labels, "toxic", 25, "doc_id", "text"
        ).count()
        == 1
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    assert dict(scores.dtypes[:4]) == {
        "doc_id": "bigint",
        "held_out": "boolean",
        "score": "double",
        "predicted": "int",
    }
    rows = collect_dicts(
        scores.join(queries.read_table(spark, large_dir, "labels"), "doc_id", "left")
    )
    held_out_ids = {row["doc_id"] for row in rows if row["held_out"]}
    assert not any(
        neighbour["doc_id"] in held_out_ids
        for row in rows
        for neighbour in row["neighbours"]
    )
    eval_rows = [row for row in rows if row["held_out"] and row["toxic"] is not None]
    confusion_matrix = Counter((row["toxic"], row["predicted"]) for row in eval_rows)
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
    )
    assert np.mean([(row["score"] - row["toxic"]) ** 2 for row in eval_rows]) < 0.02
