"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing."""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import array_literal, unwrap, wrap
from tillhouse.llm.workers import with_text_features
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.scratch import ScratchDir, stage
from tillhouse.session import get_shuffle_partitions

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words for one
    shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hash_bytes = (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hash_bytes[start : start + SHINGLES_PER_BATCH])
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), "little", signed=True
    )


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Any two such values share a bit-flip variant that is at most half that distance, rounded up, from each. Values
    that share a variant are linked to the one nearest to it, which yields the same connected components as linking
    all pairs. There are no hot keys: the rows per variant are bounded by the Hamming ball size, which is 65 when
    ``max_distance`` is 2.
    """
    radius = (max_distance + 1) // 2
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    flip_masks = [
        sum(flipped_bits)
        for count in range(radius + 1)
        for flipped_bits in combinations(bits, count)
    ]
    # Repartition before exploding, otherwise each scan task would hold far too many variants.
    repartitioned_df = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    exploded_df = repartitioned_df.select(
        "fingerprint", F.explode(array_literal(flip_masks, "long")).alias("flip")
    )
    variant = F.col("variant")
    variants_df = exploded_df.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip"
    )
    variant_window = Window.partitionBy(variant).orderBy(
        F.bit_count("flip"), variant.bitwiseXOR(F.col("flip"))
    )
    nearest_mask = F.first("flip").over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = variants_df.select(
        variant.bitwiseXOR(nearest_mask).alias("a"),
        variant.bitwiseXOR(F.col("flip")).alias("b"),
    )
    edges = pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and are deduplicated before
    linking. Null and blank texts have fingerprint zero and are linked like any other. Duplicate input rows are
    preserved in the output. ``component_id`` is null only if every id in the group is null.
    """
    keyed_df = docs.select(
        F.col(id_column).alias("key"), F.col(text_column).alias("text")
    )
    return _assign_groups(keyed_df, shingle_words, max_distance).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per ``simhash_groups`` group: the one with the lowest id, with nulls last.

    Rows with the same id but different text are separate documents. Exact duplicates are reduced to one row.
    """
    keyed_df = wrap(docs, key=_document_key(id_column, text_column))
    texts = keyed_df.select("key", F.col("row")[text_column].alias("text"))
    canonical_keys = (
        _assign_groups(texts, shingle_words, max_distance)
        .select(F.col("first").alias("key"))
        .distinct()
    )
    # Cast to the exact type of the staged keys, whose fields are nullable, so the window and join share one shuffle.
    keyed_df = keyed_df.withColumn(
        "key", F.col("key").cast(canonical_keys.schema["key"].dataType)
    )
    return unwrap(
        dedup_top_row(keyed_df, ["key"], [F.col("key")]).join(canonical_keys, "key")
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def _assign_groups(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the lowest key in its group."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs at least one word, and a distance cannot be negative."
        )
    hashed_df = with_text_features(
        texts,
        "text",
        partial(_build_fingerprint_column, shingle_words),
        "fingerprint long",
    )
    fingerprints = stage(hashed_df.drop("text"))
    with ScratchDir(texts.sparkSession) as scratch:
        distinct_df = scratch.stage(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        components = connected_components(
            build_hamming_edges(distinct_df, max_distance)
        ).toDF("fingerprint", "component")
        members = distinct_df.join(components, "fingerprint", "left")
        members = scratch.stage(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical_keys = members.groupBy("component").agg(F.min("first").alias("first"))
        fingerprint_groups = stage(
            lookup(members.drop("first"), canonical_keys, ["component"]).drop(
                "component"
            )
        )
    return lookup(fingerprints, fingerprint_groups, ["fingerprint"]).select(
        "key", "fingerprint", "first"
    )


def _build_fingerprint_column(
    shingle_words: int, texts: pa.Array
) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return {
        "fingerprint": np.fromiter(
            (simhash(text, shingle_words) for text in encoded), np.int64, len(texts)
        )
    }
