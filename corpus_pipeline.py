"""Pipeline from raw documents to packed training sequences: quality, toxicity, deduplication, mixing, packing.

Each stage takes the session, the previous stage's output, and the dataset directory, whose labelled documents
are used to train the two classifiers. Every stage except the last returns exactly its input columns, regardless
of their names, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import unwrap, wrap
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.queries import GOOD_GRADE, mix_documents, pack_documents, read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.scratch import ScratchDir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, blank or more likely to be rated poor than good. Duplicate rows get the same result."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "quality",
    )
    return unwrap(
        score_quality(
            wrap(docs, text=F.col("text")), model, min_grade=GOOD_GRADE
        ).filter("selected")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts predicted to be toxic. Null and blank texts get no toxic votes. Duplicate rows get the same result."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return unwrap(
        score_toxicity(wrap(docs, text=F.col("text")), model).filter(
            F.col("predicted") == 0
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source, and a null text as one token."""
    return unwrap(
        mix_documents(
            wrap(
                docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. A null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate_documents),
    ("mixing", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = ScratchDir(spark)
    for _, stage_fn in STAGES:
        with scratch_dir:
            scratch_dir = ScratchDir(spark)
            docs = scratch_dir.stage(stage_fn(spark, docs, sf_dir))
    return docs
