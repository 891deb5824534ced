"""I-Match fingerprints (Chowdhury et al., 2002) over randomised lexicons (Kolcz et al., 2004).

Very common and very rare terms do little to identify a document, so they are dropped. A signature is the hash of
the remaining sorted, distinct terms, so it ignores word order, repetition, stop words and typos. Additional
signatures use random sublexicons, and each is unaffected by edits to terms outside its sublexicon.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import array_literal, sanitize_text
from tillhouse.operators.joins import lookup
from tillhouse.scratch import stage

# Mask bits for each additional signature; each bit halves the lexicon. Large sublexicons detect small edits,
# while small sublexicons still match after much of a long text has been rewritten.
SUBLEXICON_MASK_BITS = tuple(num_bits for num_bits in range(2, 10) for _ in range(4))

# Lexicons with up to this many 8-byte terms are broadcast. Larger ones use a salted shuffle join.
MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``term`` hashes whose inverse document frequency in ``docs`` is within ``[min_idf, max_idf]``.

    Every row counts as a document, including duplicates and nulls. Terms that occur in only one document cannot
    produce a match and are excluded. The lexicon size is bounded regardless of corpus size: it is at most
    ``exp(max_idf)`` times the average number of terms per document.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    doc_words = docs.select(
        F.explode(F.array_distinct(_words(text_column))).alias("word")
    )
    doc_frequencies = doc_words.groupBy(F.xxhash64("word").alias("term")).count()
    return stage(
        doc_frequencies.filter(
            (F.col("count") > 1) & idf.between(min_idf, max_idf)
        ).select("term")
    )


def imatch_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    mask_bits: Sequence[int] = SUBLEXICON_MASK_BITS,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    group_columns: Sequence[str] | None = None,
    text_column: str = "text",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the key columns, ``n_terms`` (matched lexicon terms) and ``signatures`` for each document.

    The first signature uses the full lexicon. Texts with no lexicon terms, including null or empty ones, fall back
    to a hash of the text, so they only match exact duplicates. Each entry in ``mask_bits`` adds one signature,
    which is null if the text has no terms in that sublexicon. Null keys are treated like any other key. Rows are
    deduplicated by key and text, so a key with several distinct texts yields one row per text.

    To aggregate terms, each task sorts one row per term, and each row includes ``group_columns`` (default: all keys).
    For a wide key, pass a high-cardinality subset so that the other key columns are stored only once per text.
    """
    keys = [f"key_{i}" for i in range(len(key_columns))]
    group_keys = (
        [keys[key_columns.index(name)] for name in group_columns]
        if group_columns
        else keys
    )
    passthrough_keys = [key for key in keys if key not in group_keys]
    texts = docs.select(*key_columns, sanitize_text(text_column)).toDF(*keys, "text")
    # Prepend the digest as a sentinel so that texts with no terms still produce a row.
    words = F.array_prepend(
        F.array_distinct(_words("text")),
        F.concat(F.lit(" "), F.col("digest").cast("string")),
    )
    doc_terms = texts.withColumn("digest", F.xxhash64("text")).select(
        *keys, "digest", F.posexplode(words)
    )
    sentinel_keys = F.when(F.col("pos") == 0, F.struct(*passthrough_keys))
    doc_terms = doc_terms.select(
        *group_keys,
        "digest",
        sentinel_keys.alias("lead"),
        F.xxhash64("col").alias("term"),
    )
    lexicon_terms = lexicon.select("term", F.col("term").alias("known"))
    if lexicon.count() <= max_broadcast_terms:
        joined = doc_terms.join(F.broadcast(lexicon_terms), "term", "left")
    else:
        joined = lookup(doc_terms, lexicon_terms, ["term"])
    grouped = joined.filter(F.isnotnull("lead") | F.isnotnull("known")).groupBy(
        *group_keys, "digest"
    )
    terms = F.sort_array(F.collect_set("known"))
    sorted_terms = grouped.agg(
        terms.alias("terms"), F.collect_set("lead").alias("leads")
    )
    if passthrough_keys:
        sorted_terms = sorted_terms.select("*", F.inline("leads"))

    masks = array_literal(lexicon_masks(mask_bits, seed), "long")
    sublexicon_terms = F.transform(
        masks, lambda mask: F.filter("terms", lambda term: term.bitwiseAND(mask) == 0)
    )
    full_signature = F.coalesce(_signature(F.col("terms")), F.col("digest"))
    signatures = F.array_prepend(
        F.transform(sublexicon_terms, _signature), full_signature
    )
    return sorted_terms.select(*keys, F.size("terms"), signatures).toDF(
        *key_columns, "n_terms", "signatures"
    )


def lexicon_masks(mask_bits: Sequence[int], seed: int) -> list[int]:
    """Generate a random bitmask per sublexicon. A term belongs to it if all masked bits of its hash are zero."""
    rng = random.Random(seed)
    return [
        sum(1 << bit for bit in rng.sample(range(63), num_bits))
        for num_bits in mask_bits
    ]


def format_fingerprint(signatures: Column | str) -> Column:
    """Format signatures as colon-separated 16-digit hex values, with an empty field for each null."""
    return F.array_join(
        F.transform(signatures, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))),
        ":",
        "",
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    compared = F.array_compact(matches)
    return F.size(F.array_remove(compared, False)) / F.size(compared)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _signature(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.xxhash64(terms))
