"""Tokenize batches of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words of a batch: word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    text_count: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or sum their integer ``values`` (one per distinct word) if given."""
        weights = None if values is None else values[self.codes]
        return np.bincount(self.rows, weights, self.text_count).astype(np.int64)

    def followed(self) -> np.ndarray:
        """Return the indices of words that are followed by another word in the same text."""
        return np.flatnonzero(self.rows[1:] == self.rows[:-1])


def split_on_whitespace(texts: pa.Array) -> TokenizedWords:
    """Split texts on whitespace, preserving case and punctuation."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = pc.dictionary_encode(words.filter(is_non_empty))
    rows = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedWords(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy(), len(texts)
    )


def extract_normalized_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts into lowercase alphanumeric words."""
    return split_on_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def lookup_term_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each term in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
