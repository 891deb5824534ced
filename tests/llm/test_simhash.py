"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    simhash,
    simhash_groups,
)
from tillhouse.session import create_local_df

UINT64_MODULUS = 2**64


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % UINT64_MODULUS).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def reference_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        set(fingerprints.values()),
        find_pairs_within_distance(set(fingerprints.values()), 2),
    )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize(
    "text", corpus.EDGE_CASE_TEXTS, ids=range(len(corpus.EDGE_CASE_TEXTS))
)
def test_fingerprints_match_reference(text):
    assert simhash((text or "").encode(), 3) % UINT64_MODULUS == reference_simhash(text)


@pytest.mark.parametrize("distance", range(5))
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, UINT64_MODULUS - 1, rng.getrandbits(64)]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample([*range(20), 63], rng.randint(1, 6)))
        )
    signed = sorted(
        {
            fingerprint - UINT64_MODULUS * (fingerprint >> 63)
            for fingerprint in fingerprints
        }
    )
    edges = collect_rows(
        build_hamming_edges(
            create_local_df(spark, zip(signed), "fingerprint long"), distance
        )
    )
    expected = find_pairs_within_distance(signed, distance)
    assert len(set(edges)) == len(edges) and set(edges) <= set(expected)
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, expected
    )


def test_chained_near_duplicate_groups_match_brute_force(spark):
    words = corpus.generate_prose(random.Random(0), 1200).split()
    texts = [" ".join(words[start : start + 1000]) for start in range(0, 200, 4)]
    expected = reference_groups(dict(enumerate(texts)))
    assert (
        1
        < len({component_id for *_, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
    )
    actual = collect_rows(simhash_groups(corpus.documents(spark, texts)))
    assert_same_rows(
        [
            (doc_id, f"{fingerprint % UINT64_MODULUS:016x}", component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )


def test_sample_document_groups_match_brute_force(spark, small_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    result = queries.near_duplicate_groups(spark, small_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(result, reference_groups(texts))


def test_groups_all_edge_case_rows_with_auto_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = simhash_groups(
        corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    ).drop("fingerprint")
    blank_rows = [(0, 0), (1, 0), (2, 0), (None, 0)]
    non_blank_rows = [
        (doc_id, doc_id)
        for doc_id in (*range(3, len(corpus.EDGE_CASE_TEXTS)), 100, 100, 100, 100, None)
    ]
    assert_same_rows(actual, blank_rows + non_blank_rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    actual = collect_dicts(
        drop_near_duplicates(
            corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
        )
    )
    edge_case_id_rows = [
        (100, "the same row again and again"),
        (100, "another text for this id"),
        (None, "a text without any id"),
    ]
    expected = [
        (0, None),
        *list(enumerate(corpus.EDGE_CASE_TEXTS))[3:],
        *edge_case_id_rows,
    ]
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], expected)
    corpus.assert_conflicting_columns_preserved(actual)


def test_empty_corpus_returns_no_groups(spark):
    assert simhash_groups(corpus.documents(spark, [])).collect() == []
