"""Tests for table write modes: their results, partition isolation and behavior on failure."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.measure import measure_peak_task_memory
from tillhouse.errors import SchemaMismatchError, TableOwnershipError
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.reports.storage import summarize_file_layout
from tillhouse.session import create_local_df
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import TableSpec

ONE, TWO, THREE, FOUR = (date(2023, 9, day) for day in (1, 2, 3, 4))
SCHEMA = "id bigint, note string, day date"
PARTITIONED_SPEC = TableSpec("dated", SCHEMA, ("day",), comment="It's dated")
UNPARTITIONED_SPEC = TableSpec("plain")
EXISTING_ROWS = [(1, "a", ONE), (2, None, ONE), (3, "c", TWO), (4, "d", THREE)]


def get_latest_records(rows):
    return dedup_top_row(rows, ["id"], [F.desc("day")])


def inject_write_failure(rows):
    """Return ``rows`` with an expression that raises an error at write time."""
    return rows.repartition(2).withColumn(
        "note", F.when(F.col("id") > 0, F.raise_error("input lost")).cast("string")
    )


def files(table, dates=None):
    return {Path(urlparse(uri).path) for uri in table.read(dates).inputFiles()}


@pytest.fixture
def frame(spark):
    return lambda rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def dated(namespace, frame):
    table = namespace.table(PARTITIONED_SPEC)
    table.append(frame(EXISTING_ROWS))
    return table


def test_append_upcasts_types_and_preserves_existing_files(spark, dated):
    files_before = files(dated)
    dated.append(
        create_local_df(spark, [(ONE, "e", 5)], "day date, note string, id int")
    )
    assert_same_rows(dated.read(), [*EXISTING_ROWS, (5, "e", ONE)])
    assert files_before < files(dated)


def test_append_does_not_commit_temp_files_from_killed_job(dated, frame):
    (data_file,) = files(dated, [TWO])
    shutil.copytree(
        data_file.parent,
        data_file.parents[1] / "_temporary/0/task_2023_0001_m_000000" / f"day={ONE}",
    )
    dated.append(frame([(5, "e", ONE)]))
    assert_same_rows(dated.read(), [*EXISTING_ROWS, (5, "e", ONE)])


def test_undo_append_rolls_back_unregistered_partition(dated, frame):
    (data_file,) = files(dated, [TWO])
    shutil.copytree(data_file.parent, data_file.parents[1] / f"day={FOUR}")
    dated.undo_append(F.col("day") == FOUR)
    dated.append(frame([(3, "c", FOUR)]))
    assert_same_rows(dated.read(), [*EXISTING_ROWS, (3, "c", FOUR)])


@pytest.mark.parametrize(
    ("schema", "by_name"),
    [
        ("a bigint, b string", False),
        ("a bigint, b string, c date, d date", False),
        ("a double, b string, c date", False),
        ("a string, b string, c date", False),
        ("a decimal(38,9), b string, c date", False),
        ("id bigint, remark string, day date", True),
    ],
)
def test_append_rejects_incompatible_schema(spark, namespace, schema, by_name):
    with pytest.raises(SchemaMismatchError):
        namespace.table(PARTITIONED_SPEC).append(
            create_local_df(spark, [], schema), by_name
        )


def test_append_into_maps_by_position_and_sets_omitted_columns_to_null(spark, dated):
    batch_df = create_local_df(spark, [(FOUR, 5)], "first date, second int")
    dated.append_into(["day", "id"], batch_df)
    for columns in (
        ["day", "nothing"],
        ["day", "day"],
        ["day"],
        ["day", "id", "note"],
        ["day", "note"],
    ):
        with pytest.raises(SchemaMismatchError):
            dated.append_into(columns, batch_df)
    assert_same_rows(dated.read(), [*EXISTING_ROWS, (5, None, FOUR)])


def test_add_columns_is_idempotent_and_does_not_rewrite_files(dated):
    files_before = files(dated)
    for _ in range(2):
        dated.add_columns("note string, extra boolean")
    with pytest.raises(SchemaMismatchError):
        dated.add_columns("extra int")
    assert files(dated) == files_before
    assert_same_rows(
        dated.read().select("id", "note", "day", "extra"),
        [(*row, None) for row in EXISTING_ROWS],
    )


def test_replace_dates_is_idempotent_and_drops_empty_partitions(dated, frame):
    untouched_files = files(dated, [THREE])
    for _ in range(2):
        dated.replace_dates(frame([(9, "z", ONE)]), [ONE, TWO, FOUR])
    assert_same_rows(dated.read(), [(9, "z", ONE), (4, "d", THREE)])
    assert dated.dates() == [ONE, THREE] and files(dated, [THREE]) == untouched_files


@pytest.mark.parametrize("method", ["append", "replace", "reload", "replace_dates"])
def test_failed_write_preserves_existing_rows(namespace, dated, frame, method):
    with pytest.raises(Exception, match="input lost"):
        getattr(dated, method)(
            inject_write_failure(frame([(0, "fine", ONE), (9, "z", ONE)]))
        )
    assert_same_rows(dated.read(), EXISTING_ROWS)
    assert namespace.table_names() == ["dated"]


def test_replace_changes_table_definition_and_reload_preserves_it(
    spark, namespace, frame
):
    table = namespace.table(UNPARTITIONED_SPEC)
    table.append(frame(EXISTING_ROWS))
    spark.sql(f"COMMENT ON TABLE {table.name} IS 'added (later)'")
    table.reload(frame(EXISTING_ROWS[:1]))
    assert spark.catalog.getTable(table.name).description == "added (later)"
    assert_same_rows(table.read(), EXISTING_ROWS[:1])
    table.replace(table.read().select("id"))
    assert_same_rows(table.read(), [(1,)])


def test_replace_interrupted_before_rename_is_recovered(spark, namespace, frame):
    namespace.table("incoming__plain").append(frame(EXISTING_ROWS))
    assert namespace.table(UNPARTITIONED_SPEC).exists()
    assert_same_rows(namespace.table(UNPARTITIONED_SPEC).read(), EXISTING_ROWS)


def test_unowned_table_rejects_destructive_operations(namespace, frame):
    table = namespace.table(PARTITIONED_SPEC)
    rows = frame(EXISTING_ROWS[:1])
    frame(EXISTING_ROWS).write.partitionBy("day").saveAsTable(table.name)
    for method, args in {
        "replace_dates": [rows],
        "replace": [rows],
        "drop_dates": [[ONE]],
        "drop": [],
    }.items():
        with pytest.raises(TableOwnershipError):
            getattr(table, method)(*args)
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_delete_keeps_null_predicate_rows_and_rewrites_only_matching_partitions(dated):
    untouched_files = files(dated, [THREE])
    affected_files = files(dated, [ONE, TWO])
    for _ in range(2):
        dated.delete_where(F.col("note") < "d")
    assert_same_rows(dated.read(), [(2, None, ONE), (4, "d", THREE)])
    assert files(dated, [THREE]) == untouched_files and not any(
        path.exists() for path in affected_files
    )


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_delete_keys_ignores_null_keys_and_removes_old_files(
    spark, namespace, frame, spec
):
    table = namespace.table(spec)
    table.append(frame([(1, "a", ONE), (1, "b", TWO), (None, "c", TWO), (2, "d", TWO)]))
    files_before = files(table)
    table.delete_keys(create_local_df(spark, [(1,), (None,)], "id bigint"))
    assert_same_rows(table.read(), [(None, "c", TWO), (2, "d", TWO)])
    assert not any(path.exists() for path in files_before)


def test_expire_before_drops_old_partitions_and_their_files(dated):
    expired_files = files(dated, [ONE])
    retained_files = files(dated, [TWO, THREE])
    assert dated.expire_before(TWO) == [ONE]
    assert dated.expire_before(TWO) == []
    assert files(dated) == retained_files and not any(
        path.exists() for path in expired_files
    )


def test_merge_moves_updated_rows_and_preserves_unaffected_partitions(dated, frame):
    untouched_files = files(dated, [THREE])
    for _ in range(2):
        merge_rows(
            dated,
            frame([(1, "new", FOUR), (3, None, FOUR), (3, "old", ONE)]),
            ["id"],
            get_latest_records,
        )
    assert_same_rows(
        dated.read(),
        [(1, "new", FOUR), (2, None, ONE), (3, None, FOUR), (4, "d", THREE)],
    )
    assert (
        dated.dates() == [ONE, THREE, FOUR] and files(dated, [THREE]) == untouched_files
    )


def test_failed_merge_preserves_existing_rows(dated, frame):
    with pytest.raises(Exception, match="input lost"):
        merge_rows(
            dated,
            inject_write_failure(frame([(1, "new", FOUR)])),
            ["id"],
            get_latest_records,
        )
    assert_same_rows(dated.read(), EXISTING_ROWS)


def test_clustering_sorts_across_files_and_splits_identical_rows(
    spark, namespace, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = namespace.table(replace(PARTITIONED_SPEC, cluster_by=("id",)))
    rows = spark.range(8000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 0, xxhash64(id)) AS id", "'x' AS note"
    )
    table.append(rows.withColumn("day", F.lit(ONE)))
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist() for path in files(table)
    ]
    assert all(ids == sorted(ids) and len(ids) < 2000 for ids in ids_per_file)
    assert_same_rows(summarize_file_layout(table, "id"), [(ONE, len(ids_per_file), 0)])


@pytest.mark.parametrize(
    "key", ["id", "if(id % 5 = 0, 0, id)"], ids=["distinct_rows", "a_fifth_identical"]
)
def test_compaction_does_not_load_entire_file_into_memory(
    spark, namespace, configure, key
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    row_count, row_width = 100_000, 4000
    rows = spark.range(row_count, numPartitions=1).selectExpr(
        f"{key} AS id", f"repeat('x', {row_width}) AS note"
    )
    namespace.table(PARTITIONED_SPEC).append(rows.withColumn("day", F.lit(ONE)))
    table = namespace.table(replace(PARTITIONED_SPEC, cluster_by=("id",)))
    assert (
        0 < measure_peak_task_memory(spark, table.compact) < row_count * row_width / 2
    )
    assert table.read().count() == row_count


def test_large_clustered_write_scales_beyond_configured_shuffle_partitions(
    spark, namespace, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    table = namespace.table(replace(UNPARTITIONED_SPEC, cluster_by=("id",)))
    table.append(spark.range(1_200_000))
    row_counts = [pq.ParquetFile(path).metadata.num_rows for path in files(table)]
    assert sum(row_counts) == 1_200_000 and max(row_counts) < 1_000_000


def test_overlap_count_matches_brute_force_and_is_zero_after_compaction(
    namespace, frame
):
    ranges = [(1, 5), (1, 5), (5, 9), (3, 3), (5, 5), (0, 20), (None, None)]
    for bounds in ranges:
        namespace.table(PARTITIONED_SPEC).append(
            frame([(bound, "x", ONE) for bound in bounds]).coalesce(1)
        )
    non_null_ranges = ranges[:-1]
    overlaps = sum(
        a[0] < b[1] and b[0] < a[1]
        for i, a in enumerate(non_null_ranges)
        for b in non_null_ranges[:i]
    )
    table = namespace.table(replace(PARTITIONED_SPEC, cluster_by=("id",)))
    assert_same_rows(summarize_file_layout(table, "id"), [(ONE, 7, overlaps)])
    table.compact()
    assert_same_rows(summarize_file_layout(table, "id"), [(ONE, 1, 0)])
    assert table.read().count() == 14


def test_wildcard_scan_matches_prefix_literally_and_prunes_filtered_tables(
    spark, namespace
):
    for name in ("log_2021", "log_2022", "logx2023"):
        namespace.table(name).append(
            create_local_df(spark, [(1, name)], "id int, note string")
        )
    namespace.table("log_2023").append(
        create_local_df(spark, [("reordered", 2)], "note string, id int")
    )
    result_df = namespace.wildcard_scan("log_", lambda suffix: suffix >= "2022")
    assert_same_rows(result_df, [(1, "log_2022", "2022"), (2, "reordered", "2023")])
    assert not any("log_2021" in path for path in result_df.inputFiles())
    with pytest.raises(LookupError):
        namespace.wildcard_scan("other")


def test_drop_tables_removes_only_listed_tables(namespace, dated, frame):
    namespace.table(UNPARTITIONED_SPEC).append(frame(EXISTING_ROWS))
    dropped_files = files(dated)
    namespace.drop_tables(["dated", "dated", "never_made"])
    assert namespace.table_names() == ["plain"] and not any(
        path.exists() for path in dropped_files
    )


def test_run_log_isolates_runs_and_events(namespace):
    RunLog(namespace, "a/b='c'").record("done", ["10:23+00", ONE, "gone"])
    RunLog(namespace, "other").record("done", ["theirs"])
    log = RunLog(namespace, "a/b='c'")
    log.forget("done", ["gone", "unknown"])
    assert log.subjects("done") == {"10:23+00", "2023-09-01"} and not log.subjects(
        "started"
    )
