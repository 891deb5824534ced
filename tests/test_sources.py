"""Test the file readers against pure-Python reference parsers. All lines, including malformed ones, are synthetic."""

import gzip
import json
import math
import random
import re
from collections import Counter
from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.measure import measure_rows_read
from tests.odd_rows import CUSTOMER_HEADER, EDGE_CASE_ROWS, archive
from tillhouse.reports.files import (
    bad_lines,
    audit_files,
    profile_json_fields,
    waiting_customers,
)
from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df
from tillhouse.sources import feeds
from tillhouse.sources.archive import validate_archive, restore_files
from tillhouse.sources.csv import NamedCsv, PositionalCsv
from tillhouse.sources.dataset import ARCHIVE_SCHEMA
from tillhouse.sources.files import read_files, register_files
from tillhouse.sources.layout import Feed

JSON_LINES = {
    '{"customerid": 1, "products": [{"productid": "a\\u00e9\\n"}, null]}': None,
    '\t{"customerid": "x", "customerid": -0}\t': None,
    '{"products": [{"productprice": -9223372036854775808, "qty": [[1], {"": 2.0}]}], "a.b": 1e400}': None,
    '{"Customerid": "x", "products": null, "gift": true, "big": 9223372036854775808}': None,
    '{"customerid": 1, "customerid": "x"}': "type",
    '{"customerid": 1e2}': "type",
    '{"customerid": 9223372036854775808}': "type",
    '{"customerid": true}': "type",
    '{"products": {}}': "type",
    '{"products": "[]"}': "type",
    '{"products": [[]]}': "type",
    '{"products": ["{}"]}': "type",
    '{"products": [{"productname": 5}]}': "type",
    '{"products": [{"productprice": "5"}]}': "type",
    "null": "syntax",
    '"{}"': "syntax",
    "{},{}": "syntax",
    "{}] trailing": "syntax",
    "{},1]": "syntax",
    '{"customerid": 1,}': "syntax",
    '{"customerid": 01}': "syntax",
    '{"other": NaN}': "syntax",
    "{'customerid': 1}": "syntax",
    '{"products": [': "syntax",
    "\t": "syntax",
}


def split_csv_line(line):
    """Split a CSV line into fields character by character, returning None if the quoting is malformed."""
    fields, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            field, rest = rest.split(",", 1)
            fields.append(field or None)
            continue
        field, rest = "", rest[1:]
        while not rest.startswith('",'):
            if not rest or (rest[0] == '"' and rest[1] != '"'):
                return None
            field = field + rest[0]
            rest = rest[2 if rest[0] == '"' else 1 :]
        fields.append(field)
        rest = rest[2:]
    return fields


def validate_csv_line(line):
    """Validate a line of integer, string and float fields and return ``(fault, integer, string, float)``."""
    fields = split_csv_line(line)
    if fields is None or len(fields) != 3:
        return ("quoting" if fields is None else "field_count", None, None, None)
    raw_int, text, raw_float = fields
    try:
        values = (
            int(raw_int) if raw_int else None,
            text,
            float(raw_float) if raw_float else None,
        )
    except ValueError:
        return ("type", None, None, None)
    is_valid = re.fullmatch(
        "[-+.e0-9]*", (raw_int or "") + (raw_float or "")
    ) and math.isfinite(values[2] or 0)
    return (None, *values) if is_valid else ("type", None, None, None)


def infer_json_types(value, path=None):
    """Recursively yield ``(path, type)`` for every field and array element in a parsed JSON value."""
    children = []
    if isinstance(value, dict):
        children = [
            (name if path is None else f"{path}.{name}", child)
            for name, child in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{path}[]", child) for child in value]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
        float: "float",
    }
    for child_path, child in children:
        yield child_path, type_names.get(type(child)) or (
            "integer" if -(2**63) <= child < 2**63 else "float"
        )
        yield from infer_json_types(child, child_path)


@pytest.fixture
def check(spark, tmp_path):
    """Provide a function that writes files, then reads and validates them as the given feed."""

    def write_and_read(feed, files):
        for name, lines in files.items():
            (tmp_path / name).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
        return read_files(spark, str(tmp_path), feed, scratch)

    with ScratchDir(spark) as scratch:
        yield write_and_read


def test_csv_validation_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(0)
    tokens = [
        "",
        "",
        "1",
        "9",
        "-",
        "+",
        ".",
        "e",
        "e999",
        " ",
        '"',
        '""',
        '"1"',
        '"a,""b"',
        "é",
        " ",
        ",",
    ]
    lines = [
        ",".join("".join(rng.choices(tokens, k=rng.randint(1, 2))) for _ in range(3))
        for _ in range(20_000)
    ]
    lines.append('1,"' + 'long ""text"", ' * 20_000 + '",2')
    lines_df = create_local_df(
        spark, enumerate(lines), "number int, line string"
    ).repartition(4)
    parsed_df = PositionalCsv("whole bigint, words string, real double").judge(lines_df)
    actual = parsed_df.selectExpr(
        "*", "if(fault IS NULL, record, NULL) AS good"
    ).select("number", "fault", "good.*")
    expected = [(i, *validate_csv_line(line)) for i, line in enumerate(lines)]
    assert {row[1] for row in expected} == {None, "quoting", "field_count", "type"}
    assert_same_rows(actual, expected)


def test_json_line_must_be_single_object_with_valid_field_types(spark):
    lines_df = create_local_df(
        spark, archive({"file": list(JSON_LINES)}), ARCHIVE_SCHEMA
    )
    assert_same_rows(
        validate_archive(lines_df, feeds.ORDERS.layout).select("line", "fault"),
        JSON_LINES.items(),
    )


def test_json_field_profile_matches_reference_parser(spark):
    lines_df = create_local_df(
        spark, archive({"file": list(JSON_LINES)}), ARCHIVE_SCHEMA
    )
    objects = [
        json.loads(line) for line, fault in JSON_LINES.items() if fault != "syntax"
    ]
    counts = Counter(field for value in objects for field in infer_json_types(value))
    assert_same_rows(
        profile_json_fields(lines_df),
        [(*field, count, 1) for field, count in counts.items()],
    )


def test_header_and_line_numbers_are_correct_across_splits(check, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"{i},A,B,1,C" if i not in (7, 150) else "bad" for i in range(200)]
    result = check(
        feeds.DAILY_CUSTOMERS,
        {"c_20230908": [" " * 50] * 30 + [CUSTOMER_HEADER, *lines]},
    )
    assert_same_rows(
        result.files(), [(f"file:{tmp_path}/c_20230908", 198, 2, "accepted")]
    )
    assert_same_rows(
        result.bad_lines().drop("uri"),
        [(39, "field_count", "bad"), (182, "field_count", "bad")],
    )
    assert_same_rows(
        result.rows().select("custno"), [(i,) for i in range(200) if i not in (7, 150)]
    )


def test_files_are_validated_independently(check, tmp_path):
    (tmp_path / "crlf_20230904").write_bytes(b"\xef\xbb\xbfheader\r\n4,A,B,1,C\r\n")
    files = {
        "two bad_20230901": [CUSTOMER_HEADER, "1,A,B,1,C", "1,A,B,x,C", "1,A"],
        "three_20230902": [
            CUSTOMER_HEADER,
            "2,A,B,1,C",
            "1,A,B,x,C",
            "1,A",
            "1,A,B,1,C,D",
        ],
        "empty_20230903": [],
        "misnamed_20230901.csv": [CUSTOMER_HEADER, "3,A,B,1,C"],
    }
    result = check(feeds.DAILY_CUSTOMERS, files)
    expected = [
        (1, 2, "accepted"),
        (1, 3, "refused"),
        (0, 0, "accepted"),
        (1, 0, "bad_name"),
        (1, 0, "accepted"),
    ]
    uris = [f"file:{tmp_path}/{name}" for name in (*files, "crlf_20230904")]
    assert_same_rows(
        result.files(), [(uri, *summary) for uri, summary in zip(uris, expected)]
    )
    assert_same_rows(result.rows(), [(1, "A", "B", 1, "C"), (4, "A", "B", 1, "C")])


def test_hidden_files_are_reported_but_not_loaded(check, tmp_path):
    (tmp_path / "below").mkdir()
    names = ["_first", "below/.sec ond", "third._COPYING_"]
    result = check(
        feeds.CONSUMERS,
        dict.fromkeys([*names, "_SUCCESS", "plain"], [CUSTOMER_HEADER, "1,A,B,1,C"]),
    )
    statuses = dict.fromkeys(names, "hidden") | {"plain": "accepted"}
    assert_same_rows(
        result.files().select("uri", "status"),
        [(f"file:{tmp_path}/{n}", statuses[n]) for n in statuses],
    )
    assert result.rows().count() == 1


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "]", "-"])
def test_csv_round_trips_with_custom_delimiter(spark, check, delimiter):
    layout = PositionalCsv(
        "whole bigint, words string, day date", has_header=True, delimiter=delimiter
    )
    rows = [
        (-1, f'a{delimiter}"b", c', date(1, 2, 3)),
        (None, "", None),
        (None, None, None),
        (2, " \\ ", None),
    ]
    lines = [
        line
        for (line,) in collect_rows(
            create_local_df(spark, rows, layout.ddl).select(layout.write_line())
        )
    ]
    files = {"written": [layout.header(), *lines]}
    assert_same_rows(check(Feed("positional", layout), files).rows(), rows)
    assert_same_rows(
        check(Feed("named", NamedCsv(layout.ddl, delimiter)), files)
        .rows()
        .drop("added_fields"),
        rows,
    )


def test_added_csv_fields_preserve_types_regardless_of_field_count(
    check, namespace, tmp_path
):
    (tmp_path / "second.csv.gz").write_bytes(
        gzip.compress(b"signal,txnno,TXNNO,seen at\n-7.5,2,x,03:04:05\n")
    )
    wide_lines = [
        "txnno," + ",".join(f"f{i}" for i in range(1001)),
        "3," + ",".join(map(str, range(1001))),
    ]
    table = namespace.table("events")
    files = {
        "first": ["txnno,signal,since,zip", "1,-80,2022-05-01,00123"],
        "wide": wide_lines,
    }
    table.replace(check(feeds.EVENTS, files).rows())
    added_fields_df = table.read().selectExpr("txnno", "explode(added_fields)")
    expected = [
        (1, "signal", "DOUBLE", "-80.0"),
        (1, "since", "DATE", "2022-05-01"),
        (1, "zip", "BIGINT", "123"),
        (2, "signal", "DOUBLE", "-7.5"),
        (2, "TXNNO", "STRING", "x"),
        (2, "seen at", "STRING", "03:04:05"),
        *((3, f"f{i}", "BIGINT", str(i)) for i in range(1001)),
    ]
    assert_same_rows(
        added_fields_df.selectExpr(
            "txnno", "key", "schema_of_variant(value)", "value::string"
        ),
        expected,
    )


def test_csv_type_inference_skips_rows_without_added_fields(spark, check):
    files = {
        "plain": ["txnno,net", *(f"{txnno},4G" for txnno in range(10, 20_010))],
        "adding": ["", "txnno,signal", "1,-80", "1,-80", "  ", ",7", "2,", '3,""'],
        "refused": ["txnno,signal", "4,weak", "x,1"],
        "broken header": ['"txnno,signal', "5,weak"],
        "only header": ["txnno,unused"],
        "empty": [],
    }
    result = check(feeds.EVENTS, files)
    assert measure_rows_read(spark, result.rows) < 5_000
    signal = "added_fields.signal"
    actual = result.rows().selectExpr(
        "txnno", "size(added_fields)", f"schema_of_variant({signal})", f"{signal}::int"
    )
    signal_rows = [
        *[(1, 1, "BIGINT", -80)] * 2,
        (None, 1, "BIGINT", 7),
        (2, 1, None, None),
        (3, 1, None, None),
    ]
    assert_same_rows(
        actual, [*signal_rows, *((txnno, 0, None, None) for txnno in range(10, 20_010))]
    )
    columns = [*feeds.EVENTS.layout.schema.names, "added_fields"]
    assert (
        result.rows().columns
        == feeds.EVENTS.layout.unpacked(result.records()).columns
        == columns
    )


def test_listing_sparse_bad_lines_avoids_full_scan(spark, check):
    lines = ["bad" if i in (7_000, 31_000) else f"{i},A,B,1,C" for i in range(40_000)]
    bad_lines_df = (
        check(feeds.CONSUMERS, {"master": [CUSTOMER_HEADER, *lines]})
        .bad_lines()
        .drop("uri")
    )
    expected = [(7_002, "field_count", "bad"), (31_002, "field_count", "bad")]
    assert (
        measure_rows_read(spark, lambda: assert_same_rows(bad_lines_df, expected))
        < len(lines) / 4
    )


def test_added_json_fields_are_stored_losslessly_without_widening_schema(
    check, namespace
):
    deep_array = "[" * 600 + "]" * 600
    fields = [
        ("CustomerId", "true"),
        ("n", "9007199254740993"),
        ("n", "1" * 23),
        ("n", '["x"]'),
        ("deep", deep_array),
    ]
    fields += [(f"key {i}", '{"rate":0.5}') for i in range(1500)]
    lines = [f'{{"{name}": {value}}}' for name, value in fields]
    files = {
        "accepted": [*lines, '{"customerid": 1, "products": [{"qty": 2}, null]}'],
        "refused": ['{"unseen": 1}', f'{{"customerid": {deep_array}}}'],
    }
    table = namespace.table("orders")
    table.replace(check(feeds.ORDERS, files).rows())
    df = table.read()
    assert df.columns == ["customerid", "products", "added_members"]
    assert_same_rows(
        df.selectExpr("explode(added_members)").selectExpr("key", "to_json(value)"),
        fields,
    )
    nested_df = df.filter("customerid = 1").selectExpr(
        "products[0].added_members.qty::int", "products[1] IS NULL"
    )
    assert_same_rows(nested_df, [(2, True)])


def test_view_reads_and_validates_source_files_on_each_query(spark, tmp_path):
    first_file = tmp_path / "c_20230901"
    second_file = tmp_path / "c_20230902"
    first_file.write_text("1,A,B,1,C\n1,A,B,1,C\nbad\n")
    register_files(spark, "inbox", str(tmp_path), feeds.DAILY_CUSTOMERS)
    assert spark.table("inbox").inputFiles() == [first_file.as_uri()]
    assert_same_rows(
        spark.sql("SELECT custno, datadt FROM inbox"), [(1, date(2023, 9, 1))]
    )
    first_file.write_text(first_file.read_text() + "bad\nbad\n")
    second_file.write_text(f"{CUSTOMER_HEADER}\n2,A,B,1,C\n")
    spark.sql("REFRESH TABLE inbox")
    assert_same_rows(
        spark.sql("SELECT custno, datadt FROM inbox"), [(2, date(2023, 9, 2))]
    )
    assert_same_rows(
        waiting_customers(spark.table("inbox")), [(date(2023, 9, 2), "C", 1, 1)]
    )


@pytest.mark.parametrize(
    ("feed", "content"),
    [(feeds.EVENTS, "net,txnno\n4G,7"), (feeds.ORDERS, '{"customerid": 7}')],
)
def test_view_supports_any_layout(spark, tmp_path, feed, content):
    (tmp_path / "file").write_text(content)
    register_files(spark, "inbox", str(tmp_path), feed)
    assert [row[0] for row in spark.table("inbox").collect()] == [7]


def test_audit_matches_loader_on_byte_order_marks_and_edge_case_filenames(
    spark, tmp_path
):
    lines_df = create_local_df(spark, EDGE_CASE_ROWS["pos_lines"], ARCHIVE_SCHEMA)
    with ScratchDir(spark) as scratch:
        result = read_files(
            spark, restore_files(lines_df, str(tmp_path)), feeds.SALES, scratch
        )
        assert_same_rows(
            result.files(),
            collect_rows(audit_files(lines_df, feeds.SALES).drop("first_bad_line")),
        )
        assert_same_rows(
            result.bad_lines(), collect_rows(bad_lines(lines_df, feeds.SALES))
        )
        assert ("odd/marked", 1, 2, "refused") in collect_rows(result.files())


def test_restored_part_files_are_read_as_single_file(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = ["", "dt,txnno", *(f"2022-05-01,{txnno}" for txnno in range(100)), "bad"]
    restore_files(
        create_local_df(spark, reversed(archive({"a/b c": lines})), ARCHIVE_SCHEMA),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("*/part-*"))) > 2
    with ScratchDir(spark) as scratch:
        result = read_files(spark, str(tmp_path), feeds.EVENTS, scratch)
        assert_same_rows(result.files(), [("a/b c", 100, 1, "refused")])
        assert_same_rows(result.bad_lines(), [("a/b c", 103, "field_count", "bad")])
