"""Queries that run each operator with its production parameters over the full tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``) for some documents, and ``embeddings`` (``vec_id``, ``embedding``), each as ``<name>.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.encoding import tokenize_and_split
from tillhouse.llm.licenses import fit_licenses, scan_licenses
from tillhouse.llm.mixing import mix_sources, estimate_token_count
from tillhouse.llm.neighbours import build_index, tune_probe_depth, search
from tillhouse.llm.packing import pack_best_fit
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.token_counts import count_tokens, load_sentencepiece_vocabulary
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

GOOD_GRADE = 1
NEIGHBOURS = 10
TARGET_RECALL = 0.98
QUERY_ID_STEP = 100
MAX_EPOCHS = 1.25
SEQUENCE_TOKENS, END_ID = 1024, 2
SHARDS = 16
WORD_PIECE_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"

# Selects a quarter of the documents as a holdout set, whose labels are reserved for evaluation.
HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence, training on the non-holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~F.expr(HOLDOUT_PREDICATE)), "toxic")
    )
    held_out = F.expr(HOLDOUT_PREDICATE).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "vote", "terms", "neighbours"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return search(
        index, queries, NEIGHBOURS, tune_probe_depth(index, NEIGHBOURS, TARGET_RECALL)
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = load_sentencepiece_vocabulary(
        _resolve_tokenizer_path(tokenizer_dir, WORD_PIECE_FILE)
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the corpus across sources, returning one row per sampled occurrence of a document."""
    return mix_documents(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs in which they were detected."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_licenses(docs)).select(
        "doc_id", "license", "licenses", "findings"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = assign_shards(records, uniform_shard_weights(SHARDS))
    return assigned_df.withColumn(
        "grown_shard", rendezvous_shard("doc_id", uniform_shard_weights(SHARDS + 1))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of a good grade, training on the non-holdout ratings."""
    docs = read_table(spark, data_dir, "documents")
    ratings = read_table(spark, data_dir, "labels")
    scored_df = score_quality(
        docs,
        fit_quality(docs, ratings.filter(~F.expr(HOLDOUT_PREDICATE)), "quality"),
        min_grade=GOOD_GRADE,
    )
    held_out = F.expr(HOLDOUT_PREDICATE).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "selected"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` to the same token count, balancing sources as far as a cap of 1.25 epochs each allows."""
    return mix_sources(docs, estimate_token_count("text"), max_epochs=MAX_EPOCHS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Plan the packing of ``docs`` into 1024-token sequences, with a checksum in place of each piece's token ids."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE)
    pieces = tokenize_and_split(
        docs, tokenizer_path, max_tokens=SEQUENCE_TOKENS, end_id=END_ID, keep_ids=False
    )
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
