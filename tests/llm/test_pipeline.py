"""Test the pipeline stages on a synthetic corpus with known low-quality, toxic and near-duplicate documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_dicts
from tillhouse.llm.queries import read_table
from tillhouse.scratch import stage
from tillhouse.session import create_local_df

CLEAN = range(300)
JUNK = range(300, 360)
TOXIC = range(360, 420)
COPIES = range(420, 440)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    generators = {
        CLEAN: corpus.generate_prose,
        JUNK: corpus.generate_low_quality_text,
        TOXIC: corpus.generate_toxic_text,
    }
    texts = {
        doc_id: generate(rng, 120)
        for doc_ids, generate in generators.items()
        for doc_id in doc_ids
    }
    texts |= {
        doc_id: texts[doc_id % 5].replace(". ", ".\n", doc_id % 3) for doc_id in COPIES
    }
    docs = [
        (doc_id, text, "small" if doc_id % 4 == 0 else "large")
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id % 3
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    create_local_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs, counts_by_stage = read_table(spark, planted_dir, "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, planted_dir))
        counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )
    assert counts_by_stage["quality"] == Counter([*CLEAN, *TOXIC, *COPIES])
    assert counts_by_stage["toxicity"] == Counter([*CLEAN, *COPIES])
    assert counts_by_stage["near_duplicates"] == Counter(CLEAN)
    assert {
        counts_by_stage["mixing"][doc_id] for doc_id in CLEAN if doc_id % 4 == 0
    } == {1, 2}
    assert {counts_by_stage["mixing"][doc_id] for doc_id in CLEAN if doc_id % 4} == {
        0,
        1,
    }
    assert counts_by_stage["packing"] == counts_by_stage["mixing"]
    piece_columns = ["doc_id", "piece", "length", "ids_crc32"]
    assert_same_rows(
        corpus_pipeline.run(spark, planted_dir).select(piece_columns),
        collect_rows(docs.select(piece_columns)),
    )


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, name, function
):
    docs = corpus.with_conflicting_columns(corpus.create_edge_case_documents(spark))
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "selected", "epoch", "fingerprint", "length"], docs["source"]
        )
    )
    result = function(spark, docs, planted_dir)
    if name == "packing":
        assert (
            result.filter("piece = 0 AND sequence_id IS NOT NULL").count()
            == docs.count()
        )
    else:
        assert result.dtypes == docs.dtypes and set(collect_rows(result)) <= set(
            collect_rows(docs)
        )
        corpus.assert_conflicting_columns_preserved(collect_dicts(result))
    empty_result = function(spark, docs.limit(0), planted_dir)
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
