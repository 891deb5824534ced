"""Test that the operators' physical plans scale to a large corpus."""

import re

import pyarrow as pa
import pytest

from tests.measure import measure_shuffle_bytes
from tillhouse.llm import queries
from tillhouse.llm.imatch import build_lexicon, imatch_signatures
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.workers import ROW_OVERHEAD_BYTES, slice_by_bytes
from tillhouse.scratch import ScratchDir, stage


def signatures(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    return imatch_signatures(docs, build_lexicon(docs))


@pytest.mark.parametrize(
    "query", [queries.source_mixture, queries.shard_manifest, signatures]
)
def test_native_operators_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, monkeypatch, capsys, query
):
    original_stage = ScratchDir.stage
    monkeypatch.setattr(
        ScratchDir,
        "stage",
        lambda scratch_dir, df: df.explain() or original_stage(scratch_dir, df),
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plans)


@pytest.mark.parametrize(
    "query",
    [queries.word_piece_counts, queries.license_findings, queries.quality_grades],
)
def test_texts_are_scored_once_and_never_shuffled(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("text_results(") == 1 and "Exchange" not in plan


def test_drop_near_duplicates_shuffles_texts_once(spark, small_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = queries.read_table(spark, small_dir, "documents")
    deduplicated = drop_near_duplicates(docs)
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stage(docs.repartition("doc_id"))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: stage(deduplicated))
        < 1.2 * single_shuffle_bytes
    )


def test_slice_by_bytes_covers_all_texts_with_bounded_batches():
    texts = pa.array(["x" * 100] * 50 + ["x" * 10_000] + [""] * 50)
    batches = [
        texts[batch_slice]
        for batch_slice in slice_by_bytes(texts, 4 * ROW_OVERHEAD_BYTES)
    ]
    assert pa.concat_arrays(batches) == texts and all(
        1 <= len(batch) <= 5 for batch in batches
    )
