"""Test tokenized pieces against the reference tokenizer, and packing against sequential best-fit-decreasing."""

import bisect
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts
from tillhouse.llm import encoding, packing, queries
from tillhouse.llm.encoding import Encoder, tokenize_and_split
from tillhouse.llm.packing import assemble_sequences, pack_best_fit
from tillhouse.session import create_local_df

_rng = random.Random(4)
LENGTHS = {
    "uniform": [_rng.randint(1, 100) for _ in range(3000)],
    "mostly_short": [min(100, int(_rng.lognormvariate(2, 1)) + 1) for _ in range(3000)],
    "thirds": [_rng.randint(25, 45) for _ in range(3000)],
    "one_hot_size": [34] * 2000 + [_rng.randint(1, 100) for _ in range(300)],
    "single_tokens": [1] * 5000,
}


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and total <= capacity
    return len(sequences)


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def reference_pieces(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, checksum(ids[start:end])


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / queries.BYTE_BPE_FILE)


@pytest.mark.parametrize("memo_bytes", [0, 2**20])
@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_random_texts(
    tokenizer_dir, monkeypatch, name, memo_bytes
):
    monkeypatch.setattr(encoding, "MEMO_BYTES", memo_bytes)
    rng = random.Random(5)
    fragments = [
        *"   \n\t  　\u0085\x1caZé漢😀٣7.,!'",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(str(tokenizer_dir / name))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    for max_fragments in (12, 0, 40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(2000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, ends = encoder.encode(pa.array(["left out", *texts])[1:])
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]
        assert ends.tolist() == list(accumulate(map(len, expected)))


@pytest.mark.parametrize("shape", LENGTHS)
def test_packing_approximates_sequential_best_fit_in_few_supersteps(
    spark, monkeypatch, shape
):
    supersteps = []
    original_fn = packing.sequences_needed
    monkeypatch.setattr(
        packing,
        "sequences_needed",
        lambda *counts: supersteps.append(1) or original_fn(*counts),
    )
    rows = collect_dicts(
        pack_best_fit(
            create_local_df(spark, enumerate(LENGTHS[shape]), "number int, length int"),
            100,
        )
    )
    assert_same_rows(
        [(row["number"], row["length"]) for row in rows], enumerate(LENGTHS[shape])
    )
    assert count_valid_sequences(rows, 100) <= 1.01 * sequential_best_fit(
        LENGTHS[shape], 100
    )
    assert len(supersteps) <= 10


def test_rows_with_invalid_length_get_null_offset(spark):
    pieces = create_local_df(
        spark, zip([None, 0, -1, 11, 10, 5, 5]), "length int"
    ).withColumn("offset", F.lit("replaced"))
    actual = collect_dicts(pack_best_fit(corpus.with_conflicting_columns(pieces), 10))
    expected = [
        (None, None),
        (0, None),
        (-1, None),
        (11, None),
        (10, 0),
        (5, 0),
        (5, 5),
    ]
    assert_same_rows([(row["length"], row["offset"]) for row in actual], expected)
    corpus.assert_conflicting_columns_preserved(actual)


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer_file):
    docs = corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed = pack_best_fit(
        tokenize_and_split(docs, tokenizer_file, max_tokens=64, end_id=2), 64
    )
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed))
    }
    actual = []
    for row in collect_dicts(packed.drop("ids")):
        sequence = sequences[row["sequence_id"]]
        ids = sequence["ids"][row["offset"] :][: row["length"]]
        assert row["offset"] in sequence["offsets"] and len(sequence["ids"]) <= 64
        actual.append(
            (row["doc_id"], row["piece"], row["start"], len(ids), checksum(ids))
        )
    texts = collect_rows(docs.select("doc_id", "text"))
    assert_same_rows(
        actual,
        [piece for doc in texts for piece in reference_pieces(tokenizer, *doc, 64)],
    )


def test_empty_corpus_returns_no_pieces(spark):
    assert queries.pack_documents(corpus.documents(spark, [])).collect() == []


def test_sample_documents_are_split_correctly_and_packed_efficiently(
    spark, small_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    result = queries.packed_pieces(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    texts = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        piece for doc in texts for piece in reference_pieces(tokenizer, *doc, 1024)
    ]
    assert_same_rows(
        result.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    baseline_count = sequential_best_fit([piece[3] for piece in expected], 1024)
    assert count_valid_sequences(collect_dicts(result), 1024) <= baseline_count + 1
