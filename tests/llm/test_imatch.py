"""Test I-Match signatures against a set-based reference implementation."""

import math
import random
import struct
from collections import Counter

import pytest
import regex
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.measure import measure_shuffle_bytes
from tillhouse.llm.imatch import (
    SUBLEXICON_MASK_BITS,
    build_lexicon,
    format_fingerprint,
    imatch_signatures,
    lexicon_masks,
    signature_similarity,
)
from tillhouse.scratch import stage
from tillhouse.session import create_local_df

_rng = random.Random(6)
TEXTS = [corpus.generate_prose(_rng, 300) for _ in range(200)]


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxh64_intdigest(
            part.encode() if isinstance(part, str) else struct.pack("<q", part), value
        )
    return value - 2**64 * (value >> 63)


def hash_terms(text):
    return set(
        map(spark_hash, set(regex.findall(r"[\pL\pM\pN]+", (text or "").lower())))
    )


def reference_signatures(text, lexicon):
    terms = sorted(hash_terms(text) & lexicon)
    subsets = [
        [term for term in terms if not term & mask]
        for mask in lexicon_masks(SUBLEXICON_MASK_BITS, 0)
    ]
    return len(terms), [
        spark_hash(*terms or [text or ""]),
        *(spark_hash(*subset) if subset else None for subset in subsets),
    ]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus.with_conflicting_columns(documents(spark, TEXTS)))


def test_lexicon_keeps_terms_within_idf_range(spark):
    frequencies = Counter(term for text in TEXTS for term in hash_terms(text))
    actual = build_lexicon(
        documents(spark, [*TEXTS, None]), min_idf=math.log(10), max_idf=math.log(50)
    )
    assert_same_rows(
        actual,
        [(term,) for term, count in frequencies.items() if 10 <= 201 / count <= 50],
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_signatures_match_reference_for_regular_and_edge_case_rows(
    spark, configure, lexicon, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark).union(documents(spark, TEXTS[:30]))
    )
    actual = collect_rows(
        imatch_signatures(docs, lexicon, max_broadcast_terms=10**6 * broadcast)
    )
    lexicon_terms = {term for (term,) in collect_rows(lexicon)}
    expected = [
        (doc_id, *reference_signatures(text, lexicon_terms))
        for doc_id, text in set(collect_rows(docs.select("doc_id", "text")))
    ]
    assert sorted(map(str, actual)) == sorted(map(str, expected))


@pytest.mark.parametrize("broadcast", [True, False])
def test_grouping_by_partial_key_preserves_null_keys_and_duplicate_texts_and_ids(
    spark, configure, lexicon, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = corpus.create_edge_case_documents(spark).union(
        documents(spark, [*TEXTS[:5], None, ""] * 2)
    )
    keys = ["doc_id", "source"]
    actual = imatch_signatures(
        docs,
        lexicon,
        key_columns=keys,
        group_columns=["source"],
        max_broadcast_terms=10**6 * broadcast,
    )
    lexicon_terms = {term for (term,) in collect_rows(lexicon)}
    expected = [
        (doc_id, source, *reference_signatures(text, lexicon_terms))
        for doc_id, text, source in set(collect_rows(docs))
    ]
    assert actual.columns == [*keys, "n_terms", "signatures"]
    assert sorted(map(str, collect_rows(actual))) == sorted(map(str, expected))


def test_repeated_terms_are_deduplicated_before_lexicon_join(spark, configure, lexicon):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_bytes(repeats):
        docs = stage(documents(spark, [f"{text} " * repeats for text in TEXTS[:50]]))
        return measure_shuffle_bytes(
            spark, imatch_signatures(docs, lexicon, max_broadcast_terms=0).collect
        )

    assert get_shuffle_bytes(20) < 1.1 * get_shuffle_bytes(1)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0].split()
    trivial_edit = " ".join([*reversed(words), "LO lo", "misspeltword"])
    variants = [
        TEXTS[0],
        trivial_edit,
        " ".join(words[:-10]),
        " ".join(words[:200] + TEXTS[1].split()[:100]),
        TEXTS[2],
    ]
    signatures = dict(
        collect_rows(
            imatch_signatures(documents(spark, variants), lexicon).drop("n_terms")
        )
    )
    pairs = create_local_df(
        spark,
        [(signatures[0], signatures[doc_id]) for doc_id in range(5)],
        "a array<long>, b array<long>",
    )
    identical, reordered, shortened, spliced, unrelated = (
        value for (value,) in collect_rows(pairs.select(signature_similarity("a", "b")))
    )
    assert 1 == identical == reordered > shortened > spliced > unrelated == 0


def test_format_fingerprint_preserves_signature_positions(spark):
    signatures = create_local_df(spark, [([-1, None, 171],)], "signatures array<long>")
    assert (
        signatures.select(format_fingerprint("signatures")).first()[0]
        == "ffffffffffffffff::00000000000000ab"
    )


def test_empty_corpus_returns_no_signatures(spark):
    docs = documents(spark, [])
    assert imatch_signatures(docs, build_lexicon(docs)).collect() == []
