"""Test temperature-based source mixing against its mathematical definition."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.mixing import find_exponent, mix_sources, estimate_token_count
from tillhouse.session import create_local_df

MAX_DOC_TOKENS = 60
_rng = random.Random(3)
_sources = ["hot"] * 1500 + ["books"] * 400 + [None] * 150 + [""] * 40
ROWS = [
    (doc_id, source, _rng.randint(1, MAX_DOC_TOKENS))
    for doc_id, source in enumerate(_sources)
]
TOKENS_BY_SOURCE = {
    source: sum(size for _, doc_source, size in ROWS if doc_source == source)
    for source in dict.fromkeys(_sources)
}
SOURCE_SIZES = np.array(list(TOKENS_BY_SOURCE.values()))


def compute_weights(exponent):
    return SOURCE_SIZES**exponent / np.sum(SOURCE_SIZES**exponent)


@pytest.fixture
def docs(spark):
    return create_local_df(spark, ROWS, "doc_id long, source string, size int")


@pytest.fixture
def sources(spark):
    return create_local_df(spark, zip(TOKENS_BY_SOURCE.values()), "tokens long")


def test_exponent_meets_target_entropy(sources):
    weights = compute_weights(
        find_exponent(sources, int(SOURCE_SIZES.sum()), 0.9, math.inf)
    )
    assert -np.sum(weights * np.log(weights)) == pytest.approx(
        0.9 * math.log(len(SOURCE_SIZES)), abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy(sources):
    budget = 2 * int(SOURCE_SIZES.sum())
    assert (
        4 - 1e-5
        < np.max(
            compute_weights(find_exponent(sources, budget, 0.9, 4))
            * budget
            / SOURCE_SIZES
        )
        <= 4
    )


def test_exponent_is_clamped_between_uniform_and_proportional_weights(sources):
    assert [find_exponent(sources, 1, entropy, math.inf) for entropy in (1.0, 0.1)] == [
        0,
        1,
    ]


@pytest.mark.parametrize("budget", [20_000, 150_000])
def test_each_source_meets_token_budget_and_samples_documents_evenly(docs, budget):
    actual = collect_dicts(
        mix_sources(docs, F.col("size"), budget=budget, target_entropy=0.9)
    )
    counts = Counter(row["doc_id"] for row in actual)
    assert {(row["doc_id"], row["epoch"]) for row in actual} == {
        (doc_id, epoch) for doc_id in counts for epoch in range(counts[doc_id])
    }
    first_half = sorted(actual, key=lambda row: row["position"])[: len(actual) // 2]
    for source, weight in zip(TOKENS_BY_SOURCE, compute_weights(actual[0]["exponent"])):
        source_rows = [row for row in actual if row["source"] == source]
        assert source_rows[0]["source_weight"] == pytest.approx(weight)
        assert (
            abs(sum(row["size"] for row in source_rows) - weight * budget)
            <= MAX_DOC_TOKENS / 2 + 1
        )
        epochs = weight * budget / TOKENS_BY_SOURCE[source]
        assert {
            counts[doc_id] for doc_id, doc_source, _ in ROWS if doc_source == source
        } <= {math.floor(epochs), math.ceil(epochs)}
        assert (
            0.2
            < sum(row["source"] == source for row in first_half) / len(source_rows)
            < 0.8
        )


def test_sampling_depends_on_seed_not_query_plan(docs, configure):
    def sample(df, seed):
        return mix_sources(df, F.col("size"), max_epochs=2, seed=seed).select(
            "doc_id", "epoch"
        )

    baseline = collect_rows(sample(docs, 1))
    assert set(collect_rows(sample(docs, 2))) != set(baseline)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(sample(docs.repartition(7), 1), baseline)


def test_proportional_weights_return_each_edge_case_row_once(spark):
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark)
    ).withColumn("epoch", F.lit("replaced"))
    actual = collect_dicts(
        mix_sources(docs, estimate_token_count("text"), target_entropy=0)
    )
    expected = collect_rows(docs.select("doc_id", "text", "source", F.lit(0)))
    assert_same_rows(
        [(row["doc_id"], row["text"], row["source"], row["epoch"]) for row in actual],
        expected,
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_result_is_empty_without_rows_tokens_or_budget(docs):
    assert mix_sources(docs.limit(0), F.col("size")).collect() == []
    assert mix_sources(docs, F.when(F.col("size") > 9, -1)).collect() == []
    assert mix_sources(docs, F.col("size"), budget=0).collect() == []


def test_raises_when_budget_requires_more_than_max_epochs(docs):
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(docs, F.col("size"), budget=10**9, max_epochs=4)


def test_mixing_reduces_source_imbalance_in_sample_documents(spark, small_dir):
    def compute_token_stddev(df):
        return np.std(
            [
                tokens
                for _, tokens in collect_rows(
                    df.groupBy("source").agg(F.sum(estimate_token_count("text")))
                )
            ]
        )

    input_stddev = compute_token_stddev(
        queries.read_table(spark, small_dir, "documents")
    )
    assert (
        compute_token_stddev(queries.source_mixture(spark, small_dir))
        < 0.6 * input_stddev
    )
