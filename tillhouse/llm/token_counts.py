"""Greedy WordPiece token counts in linear time (LinMaxMatch; Song et al., 2021)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.words import split_on_whitespace
from tillhouse.llm.workers import with_text_features

CONTINUATION_MARK = "##"
WORD_START_MARK = "▁"

# Trie roots for word-initial and continuation pieces, and the sentinel failure link for an untokenizable prefix.
START, CONTINUE, STUCK = 0, 1, -1


class WordPieceCounter:
    """Count WordPiece tokens using a vocabulary trie. Continuation pieces are prefixed with ``##``.

    When the next character has no edge, greedy matching pops the longest pieces off the matched prefix until the
    remaining suffix is a trie path again. Each node precomputes that suffix (its failure link) and the number of
    pieces popped, so matching never backtracks or materialises a piece.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [STUCK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([START, CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure = (
                    (CONTINUE, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def pieces(self, word: str) -> int:
        """Return the number of pieces in ``word`` under greedy longest matching, or 0 if matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, count = START, 0
        for character in word:
            while character not in edges[node]:
                count += pops[node]
                node = links[node]
                if node == STUCK:
                    return 0
            node = edges[node][character]
        while node > CONTINUE:
            count += pops[node]
            node = links[node]
        return count if node == CONTINUE else 0

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the word, token and unknown-token counts for a batch of texts."""
        words = split_on_whitespace(texts)
        piece_counts = np.fromiter(
            map(self.pieces, words.distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        return {
            "n_words": words.per_text(),
            "n_tokens": words.per_text(np.maximum(piece_counts, 1)),
            "n_unknown": words.per_text(piece_counts == 0),
        }

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_MARK) and piece != CONTINUATION_MARK
        )
        node = CONTINUE if is_continuation else START
        for character in (
            piece.removeprefix(CONTINUATION_MARK) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int, int]:
        link = self._links[parent]
        pops = self._pops[parent]
        while link != STUCK and character not in self._edges[link]:
            link, pops = self._links[link], pops + self._pops[link]
        return (STUCK, 0) if link == STUCK else (self._edges[link][character], pops)


def load_sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece model's regular pieces in WordPiece format. Single characters may also start a word."""
    model = SentencePieceProcessor(model_file=model_file)
    vocabulary = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(WORD_START_MARK) or len(piece) == 1:
            vocabulary.add(piece.lstrip(WORD_START_MARK))
        if not piece.startswith(WORD_START_MARK):
            vocabulary.add(CONTINUATION_MARK + piece)
    return sorted(vocabulary - {""})


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Null or blank texts get zero counts. Counts depend only on the text, so duplicate rows get equal counts.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_text_features(
        docs,
        text_column,
        WordPieceCounter(vocabulary).count,
        schema,
        slice_bytes=8 * 2**20,
    )
