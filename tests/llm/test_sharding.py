"""Tests for rendezvous hashing against a reference implementation and its expected properties."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    find_shard_reassignments,
    write_shards,
)

WEIGHTS = {0: 1.0, 1: 3.0, 7: 0.5, 9: 0.0, 12: 5.5}


def reference_shard(key, weights):
    def weighted_score(shard):
        digest = xxh64_intdigest(
            struct.pack("<i", shard), xxh64_intdigest(struct.pack("<q", key), 42)
        )
        return -math.log(((digest >> 12) + 0.5) / 2**52) / weights[shard]

    return min((shard for shard in weights if weights[shard]), key=weighted_score)


def assert_contiguous_slots(shards_and_slots):
    sizes = Counter(shard for shard, _ in shards_and_slots)
    assert sorted(shards_and_slots) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = dict(
        collect_rows(keys.groupBy(rendezvous_shard("doc_id", WEIGHTS)).count())
    )
    assert sizes == pytest.approx(
        {shard: 4000 * weight for shard, weight in WEIGHTS.items() if weight}, rel=0.06
    )


@pytest.mark.parametrize(
    ("change", "side", "share"),
    [
        ({20: 2.5}, "to_shard", 0.2),
        ({1: 0.0}, "from_shard", 0.3),
        ({0: 6.0}, "to_shard", 0.3),
    ],
    ids=["added", "removed", "reweighted"],
)
def test_changing_one_shard_causes_minimal_reassignment(keys, change, side, share):
    ((shard, moved_count),) = collect_rows(
        find_shard_reassignments(keys, WEIGHTS, WEIGHTS | change).groupBy(side).count()
    )
    assert shard in change and moved_count == pytest.approx(share * 40_000, rel=0.05)


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: 1.0, 1: -1.0}, {0: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("doc_id", weights)


def test_slot_assignment_spreads_hot_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id"
    )
    assigned_df = assign_shards(skewed_df, uniform_shard_weights(2))
    assert_contiguous_slots(collect_rows(assigned_df.select("shard", "slot")))
    assert (
        max(
            size
            for _, size in collect_rows(
                assigned_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 12_000
    )


def test_edge_case_rows_are_assigned_slots_and_round_trip(spark, tmp_path):
    docs = corpus.with_conflicting_columns(
        corpus.create_edge_case_documents(spark)
    ).withColumn("Shard", F.lit("replaced"))
    assigned_df = assign_shards(docs, WEIGHTS)
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        stored_df.select("doc_id", "text"), collect_rows(docs.select("doc_id", "text"))
    )
    assert_contiguous_slots(collect_rows(stored_df.select("shard", "slot")))
    corpus.assert_conflicting_columns_preserved(collect_dicts(stored_df))
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert assign_shards(docs.limit(0), WEIGHTS).collect() == []


def test_sample_document_manifest_matches_reference(spark, small_dir):
    expected, keys_by_shard = [], defaultdict(list)
    for key, text in sorted(
        collect_rows(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    ):
        shard, shard_after_resize = (
            reference_shard(key, uniform_shard_weights(count)) for count in (16, 17)
        )
        content = text.encode()
        expected.append(
            (
                key,
                len(content) + 1,
                zlib.crc32(content),
                "key",
                shard,
                len(keys_by_shard[shard]),
                shard_after_resize,
            )
        )
        keys_by_shard[shard].append(key)
    result = queries.shard_manifest(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert_same_rows(result, expected)
