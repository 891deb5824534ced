"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.sparse import spans
from tillhouse.llm.workers import build_list_array, records, with_text_features

MEMO_BYTES = 48 * 2**20
WORDS_PER_CALL = 4096
PIECE_FIELDS = "piece: int, start: long, length: long, ids_crc32: long"

SPACES, STOPS = b" \n", b".,"

# U+3000 is the highest whitespace code point.
WHITESPACE_BYTES = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]


class Encoder:
    """Encodes text to token ids using a ``tokenizers`` file, without adding special tokens.

    Byte-level BPE never merges whitespace with a preceding non-whitespace character, or a period or comma with a
    preceding letter. For these tokenizers, texts are split at those boundaries and each worker caches the encoded
    words, up to ``MEMO_BYTES`` of words and ids. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _supports_wordwise_encoding(json.loads(self._definition))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        words, cumulative_word_counts = self._cut(texts.cast(pa.large_string()))
        dict_encoded = pc.dictionary_encode(words)
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            cumulative_word_counts
        ].astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a per-task thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _may_end_white_space(self) -> np.ndarray:
        """Lookup table of consecutive byte pairs, true where the second byte may end a whitespace character."""
        table = np.zeros((256, 256), bool)
        for char_bytes in WHITESPACE_BYTES:
            table[
                char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
            ] = True
        return table

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments and return them with cumulative counts per text."""
        if not self._by_word:
            return texts, np.arange(1, len(texts) + 1)
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        spaces = _find_byte_offsets(SPACES, text_bytes[2:]) + 2
        punctuation = _find_byte_offsets(STOPS, text_bytes[1:]) + 1
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[spaces] = ~self._may_end_white_space[
            text_bytes[spaces - 2], text_bytes[spaces - 1]
        ]
        is_boundary[punctuation] = np.char.isalpha(
            text_bytes[punctuation - 1].view("S1")
        )
        is_boundary[offsets - offsets[0]] = True
        word_offsets = np.flatnonzero(is_boundary) + offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return words, np.searchsorted(word_offsets, offsets[1:])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        misses = np.setdiff1d(
            np.arange(len(words)), word_indices[hits], assume_unique=True
        )
        new_words = words.take(misses)
        new_ids = [
            self._encoded(new_words[i : i + WORDS_PER_CALL])
            for i in range(0, len(misses), WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids.take(hits), *new_ids])
        if (
            self._by_word
            and self._known_words.nbytes + self._known_ids.nbytes < MEMO_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([word_indices[hits], misses])))

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int,
    end_id: int,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result if it exceeds ``max_tokens``.

    Every piece of a document except the first has exactly ``max_tokens`` tokens. Each output row has the document
    id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (computed over
    little-endian 32-bit ids) and, if ``keep_ids`` is set, ``ids``. Null or empty text yields one single-token piece.
    Every input row is treated as a document, including duplicates and rows with a null id.
    """
    build_pieces = partial(
        _build_pieces_column, Encoder(tokenizer_file), max_tokens, end_id, keep_ids
    )
    schema = (
        f"pieces array<struct<{PIECE_FIELDS}{', ids: array<int>' if keep_ids else ''}>>"
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = with_text_features(
        texts, "text", build_pieces, schema, slice_bytes=4 * 2**20
    )
    return pieces.select(F.col("id").alias(id_column), F.inline_outer("pieces"))


def _build_pieces_column(
    encoder: Encoder, max_tokens: int, end_id: int, keep_ids: bool, texts: pa.Array
) -> dict[str, pa.Array]:
    ids, text_ends = encoder.encode(texts)
    ids = np.insert(ids, text_ends, end_id).astype("<i4", copy=False)
    token_counts = np.diff(text_ends, prepend=0) + 1
    piece_counts = -(-token_counts // max_tokens)
    rows, piece_indices = spans(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    checksums = np.fromiter(
        map(zlib.crc32, np.split(ids, offsets[1:-1])), np.int64, len(lengths)
    )
    fields = {
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids_crc32": checksums,
    }
    if keep_ids:
        fields["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    return {"pieces": build_list_array(rows, records(**fields), len(texts))}


def _find_byte_offsets(delimiters: bytes, text_bytes: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.flatnonzero(text_bytes == delimiter) for delimiter in delimiters]
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    splitter = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    token_spans_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(SPACES + STOPS)
        for token in config["added_tokens"]
    )
    return (
        is_plain_byte_level
        and not token_spans_boundary
        and not config.get("normalizer")
    )
