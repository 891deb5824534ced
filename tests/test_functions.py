"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.odd_rows import INF, LOWEST, NAN, TODAY
from tillhouse.functions import dates, geo, keys, numbers, text
from tillhouse.session import create_local_df


def assert_expression_results(spark, schema, expression, cases):
    """Assert that ``expression`` returns the expected value for each input.

    ``cases`` maps inputs to expected values. An input is a tuple matching ``schema``, or a scalar for a single column.
    """
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = [
        value
        for (value,) in collect_rows(
            create_local_df(spark, rows, schema).select(expression)
        )
    ]
    assert dict(zip(cases, actual)) == cases


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_extract_digits_concatenates_in_order(spark):
    cases = {
        "34P": 34,
        "4B2A": 42,
        "007": 7,
        "-1.5": 15,
        "ABC": None,
        " ": None,
        "４2": 2,
        "9" * 19: None,
        None: None,
    }
    assert_expression_results(spark, "id string", text.extract_digits("id"), cases)


def test_extract_letters_lowercases_and_falls_back_to_default(spark):
    cases = {
        "34P": "p",
        "4B2A": "ba",
        "007": "na",
        " ": "na",
        "É1": "na",
        "İK": "ik",
        None: "na",
    }
    assert_expression_results(
        spark, "id string", text.extract_letters("id", "na"), cases
    )


def test_full_name_is_null_if_any_part_is_null(spark):
    cases = {
        ("Al", "Ng"): "Al,Ng",
        ("", ""): ",",
        ("Al", None): None,
        (None, "Ng"): None,
    }
    assert_expression_results(
        spark, "first string, last string", text.full_name("first", "last", ","), cases
    )


def test_fill_default_replaces_only_nulls(spark):
    assert_expression_results(
        spark,
        "value string",
        text.fill_default("value", "NA"),
        {None: "NA", "": "", " ": " "},
    )


def test_parse_month_day_year_is_strict(spark):
    cases = {
        "06-26-2011": date(2011, 6, 26),
        "6-2-2011": date(2011, 6, 2),
        "2-29-2024": date(2024, 2, 29),
    }
    invalid = [
        "02-30-2011",
        "2-29-2023",
        "13-1-2011",
        "1-1-0000",
        "2011-06-26",
        "6-2-2011 ",
        "6-2-2011\n",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        "day string",
        dates.parse_month_day_year("day"),
        cases | dict.fromkeys(invalid),
    )


def test_business_date_is_parsed_from_filename_suffix(spark):
    invalid_names = ["custs_20230908.csv", "custs_20230931", "custs_00000101", "230908"]
    cases = {"in/custs_20230908": date(2023, 9, 8)} | dict.fromkeys(invalid_names)
    assert_expression_results(
        spark, "uri string", dates.parse_file_business_date("uri"), cases
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    day = date(2022, 5, 1)
    schema = "day date, hour string"
    timestamp = dates.combine_date_time("day", "hour")
    null_cases = dict.fromkeys([(day, "24:00:00"), (day, None), (None, "1:2:3")])
    assert_expression_results(
        spark,
        schema,
        timestamp,
        {(day, "7:8:9"): utc(2022, 5, 1, 7, 8, 9)} | null_cases,
    )
    assert_expression_results(
        spark,
        schema,
        dates.start_of_hour(timestamp),
        {(day, "23:59:59"): utc(2022, 5, 1, 23)},
    )
    assert_expression_results(
        spark, schema, dates.utc_date(timestamp), {(day, "23:59:59"): day}
    )


def test_load_date_uses_utc():
    assert (
        dates.load_date(datetime(2023, 9, 11, 1, tzinfo=timezone(timedelta(hours=5))))
        == TODAY
    )
    assert dates.load_date(datetime(2023, 9, 10, 23)) == TODAY


def test_only_future_dates_are_clamped(spark):
    cases = {
        date(2025, 1, 1): TODAY,
        TODAY: TODAY,
        date(2020, 1, 1): date(2020, 1, 1),
        None: None,
    }
    assert_expression_results(
        spark, "day date", dates.clamp_future_date(F.col("day"), TODAY), cases
    )


def test_out_of_range_and_null_dates_map_to_boundary_partitions(spark):
    min_month, max_month = dates.PARTITION_MONTH_BOUNDS
    cases = {
        TODAY: date(2023, 9, 1),
        date(1923, 9, 10): min_month,
        None: min_month,
        date.max: max_month,
    }
    assert_expression_results(spark, "day date", dates.partition_month("day"), cases)


def test_year_of_birth(spark):
    assert_expression_results(
        spark,
        "age bigint",
        dates.year_of_birth("age", TODAY),
        {45: 1978, -1: 2024, LOWEST: None, None: None},
    )
    assert_expression_results(
        spark, "age bigint", dates.year_of_birth("age", date(2024, 2, 29)), {1: 2023}
    )


def test_geo_point_wraps_longitude_and_rejects_invalid_coordinates(spark):
    cases = {
        (77.5, 13.0): 77.5,
        (190.0, 0.0): -170.0,
        (180.0, 90.0): 180.0,
        (540.0, 0.0): -180.0,
        (-999.0, 0.0): 81.0,
    }
    invalid = [
        (0.0, 91.0),
        (None, 1.0),
        (1.0, None),
        (NAN, 0.0),
        (0.0, NAN),
        (INF, 0.0),
    ]
    point = geo.geo_point(F.col("lon"), F.col("lat"))
    assert_expression_results(
        spark, "lon double, lat double", point["lon"], cases | dict.fromkeys(invalid)
    )


def test_sums_skip_non_finite_values_and_do_not_overflow(spark):
    df = create_local_df(
        spark,
        [(1.5, 2**62), (NAN, 2**62), (-INF, 2**62), (None, None)],
        "real double, whole bigint",
    )
    sums = numbers.finite_sum("real"), numbers.exact_sum(F.col("whole"))
    assert tuple(df.select(*sums).first()) == (1.5, 3 * 2**62)
    assert tuple(df.filter("real IS NULL").select(*sums).first()) == (0, 0)


def test_surrogate_keys_are_unique_across_partitions_and_loads(spark):
    df = spark.range(100, numPartitions=4)
    load_dates = (date(1969, 12, 31), TODAY, TODAY + timedelta(days=1))
    actual = [
        key
        for day in load_dates
        for (key,) in collect_rows(df.select(keys.key_within_day(F.lit(day))))
    ]
    assert len(set(actual)) == 300 and min(actual) >= 0


def test_surrogate_keys_raise_on_overflow(spark):
    with pytest.raises(Exception, match="Surrogate keys allow"):
        spark.range(1).select(keys.key_within_batch(2**keys.BATCH_BITS)).collect()


def test_stable_keys_distinguish_nulls_from_empty_strings(spark):
    df = create_local_df(
        spark,
        [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)],
        "x string, y string",
    )
    actual = [key for (key,) in collect_rows(df.select(keys.stable_key("x", "y")))]
    assert len(set(actual)) == 5 and min(actual) >= 0
