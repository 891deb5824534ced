"""Test inverted multi-index search against brute-force k-nearest neighbours."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.codebooks import Codebooks
from tillhouse.llm.neighbours import build_index, tune_probe_depth, search
from tillhouse.session import create_local_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], np.float64), axis=1
        )
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def test_traverse_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in codebooks.first
            for second in codebooks.second
        ]
    )
    order = np.argsort(np.square(centroids - query).sum(axis=1)).tolist()
    assert (
        list(codebooks.traverse(query)) == order
        and codebooks.cells_of(query[None]).tolist() == order[:1]
    )


def test_exhaustive_search_is_exact_and_skewed_cell_is_split_across_segments(spark):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [1.0] * 4 if vec_id % 3 == 0 else rng.normal(size=4).tolist()
        for vec_id in range(600)
    }
    embeddings = create_local_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, segment_values=4 * 25)
    assert (
        max(size for _, size in collect_rows(index.entries.groupBy("segment").count()))
        <= 3 * 25
    )
    actual = search(
        index, embeddings.filter("vec_id < 20"), 5, depth=10**6, queries_per_task=8
    )
    assert_same_rows(actual, brute_force_knn(vectors, range(20), 5))


def test_clustered_vectors_reach_target_recall_at_low_probe_depth(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_local_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, max_sample_values=16 * 1000)
    depth = tune_probe_depth(index, 10, 0.95)
    assert len(index.sample) == 1000 and index.directory.sizes.sum() == 4000
    assert depth < np.count_nonzero(index.directory.sizes) / 10
    actual = collect_rows(
        search(index, embeddings.filter("vec_id % 40 = 0"), 10, depth)
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 40), 10)) >= 0.9


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (2, [5.0, 5.0]),
    ]
    embeddings = with_conflicting_columns(
        create_local_df(
            spark, [*valid_vectors.items(), *edge_case_rows], EMBEDDINGS_SCHEMA
        )
    )
    assert_same_rows(
        search(build_index(embeddings), embeddings, 10, depth=1),
        brute_force_knn(valid_vectors, valid_vectors, 10),
    )


@pytest.mark.parametrize(
    "vectors", [[], [(0, [2.0])], [(0, None)]], ids=["empty", "alone", "unusable"]
)
def test_search_without_candidates_returns_no_rows(spark, vectors):
    embeddings = create_local_df(spark, vectors, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings)
    assert (
        search(index, embeddings, 10, tune_probe_depth(index, 10, 0.9)).collect() == []
    )


def test_sample_embeddings_reach_target_recall_with_exact_scores(spark, large_dir):
    vectors = dict(
        collect_rows(
            queries.read_table(spark, large_dir, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    result = queries.nearest_embeddings(spark, large_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_rows(result)
    expected = list(
        brute_force_knn(vectors, [key for key in vectors if key % 100 == 0], 10)
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.93
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), rel=1e-13
        )
