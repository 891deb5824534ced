"""Tests for the token-counting automaton against reference WordPiece tokenizers."""

import random

import pytest
from tokenizers.models import WordPiece

from tests.llm import corpus
from tests.llm.corpus import collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    load_sentencepiece_vocabulary,
)


def count_greedy_pieces(word, vocabulary):
    count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            end
            for end in range(start + 1, min(len(word), start + 20) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[-1]
    return count


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_sentencepiece_vocabulary(str(tokenizer_dir / queries.WORD_PIECE_FILE))


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_greedy_reference_for_random_vocabularies(seed):
    rng = random.Random(seed)

    def random_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    pieces = {rng.choice(["", "##"]) + random_word(5) for _ in range(5 * seed)}
    words = [random_word(12) for _ in range(500)]
    assert list(map(WordPieceCounter(pieces).pieces, words)) == [
        count_greedy_pieces(word, pieces) for word in words
    ]


def test_leading_hashes_are_not_treated_as_continuation_prefix():
    counter = WordPieceCounter(["#", "###", "##a", "##"])
    assert [counter.pieces(word) for word in ("a", "##a", "###a", "#a")] == [0, 2, 3, 2]


def test_counts_all_tokens_in_edge_case_rows(spark, vocabulary):
    docs = corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    actual = collect_dicts(count_tokens(docs, vocabulary))
    known_pieces = set(vocabulary)
    assert len(actual) == docs.count()
    for row in actual:
        piece_counts = [
            count_greedy_pieces(word, known_pieces)
            for word in (row["text"] or "").split()
        ]
        assert (row["n_words"], row["n_unknown"]) == (
            len(piece_counts),
            piece_counts.count(0),
        )
        assert row["n_tokens"] == sum(piece_counts) + piece_counts.count(0)
    corpus.assert_conflicting_columns_preserved(actual)
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_sample_document_counts_match_tokenizers_library(spark, small_dir, vocabulary):
    token_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    docs = queries.read_table(spark, small_dir, "documents")
    rows = collect_dicts(
        queries.word_piece_counts(spark, small_dir).join(docs, "doc_id")
    )
    assert len(rows) == 1000
    assert all(
        row["n_tokens"]
        == sum(len(model.tokenize(word)) for word in row["text"].split())
        for row in rows
    )
