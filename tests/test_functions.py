"""Check column expressions on edge cases. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from clickloom.functions.dates import (
    HOUR,
    day_number,
    local_time,
    parse_day,
    slice_start,
    utc_time,
    week_start,
)
from clickloom.functions.keys import TRAFFIC_KEY, fact_id_text, surrogate_key
from clickloom.functions.picks import earliest, latest
from clickloom.functions.text import name_key, parse_integer
from tests.comparing import assert_rows, key_of
from tests.rows import table_of


def assert_function_outputs(spark, column_fn, input_type: str, expected: dict) -> None:
    """Assert that `column_fn` maps each key of `expected` to its value. Keys have the SQL type `input_type`."""
    input_df = table_of(spark, f"value {input_type}", *((value,) for value in expected))
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    invalid = ["20230229", "20241301", "00000101", "2024031", "202403011"]
    invalid += [" 20240301", "20240301\n", "2024-3-1", "", None]
    valid = {"20240229": date(2024, 2, 29), "00010101": date.min, "99991231": date.max}
    assert_function_outputs(spark, parse_day, "string", dict.fromkeys(invalid) | valid)


def test_parse_integer_accepts_digits_with_optional_sign_and_surrounding_spaces(spark):
    invalid = [
        "12.5",
        "12.",
        "1e3",
        "0x1A",
        "\t12",
        "12\n",
        "1 2",
        "+",
        "",
        str(2**63),
        None,
    ]
    valid = {" 12 ": 12, "+7": 7, "-007": -7, str(-(2**63)): -(2**63)}
    assert_function_outputs(
        spark, parse_integer, "string", dict.fromkeys(invalid) | valid
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_are_independent_of_session_timezone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    # 02:30 on 2024-03-10 falls in New York's daylight saving time gap.
    micros = 1_710_037_800_000_001
    assert_function_outputs(
        spark,
        utc_time,
        "long",
        {micros: datetime(2024, 3, 10, 2, 30, 0, 1), None: None},
    )
    assert_function_outputs(
        spark,
        lambda ts: local_time(utc_time(ts)),
        "long",
        {micros: datetime(2024, 3, 9, 23, 30, 0, 1)},
    )
    assert_function_outputs(spark, day_number, "long", {0: 0, -1: -1, micros: 19_792})


def test_slice_start_and_week_start_round_down(spark):
    assert_function_outputs(
        spark,
        lambda ts: slice_start(ts, HOUR),
        "long",
        {-1: -HOUR, 0: 0, HOUR - 1: 0, HOUR: HOUR},
    )
    monday = date(2024, 2, 26)
    assert_function_outputs(
        spark, week_start, "date", {monday: monday, date(2024, 3, 3): monday}
    )


def test_name_key_lowercases_and_trims_spaces(spark):
    assert_function_outputs(
        spark,
        name_key,
        "string",
        {" ACME  Ltd ": "acme  ltd", "\tA": "\ta", "  ": None, None: None},
    )


def test_surrogate_key_is_deterministic_hash_of_input(spark):
    assert_function_outputs(
        spark,
        surrogate_key,
        "string",
        {text: key_of(text) for text in ["", "a", "A", "é"]} | {None: None},
    )


def test_traffic_key_defaults_nulls_but_preserves_empty_strings(spark):
    schema = "source string, medium string, campaign string"
    df = table_of(spark, schema, [None] * 3, ("(direct)", None, None), [""] * 3)
    default_key = key_of("(direct)|(none)|(not set)")
    assert_rows(
        df.select(TRAFFIC_KEY.column()), [default_key], [default_key], [key_of("||")]
    )


def test_fact_id_text_has_no_separators_and_propagates_nulls(spark):
    schema = "user_pseudo_id string, event_timestamp long, event_name string"
    df = table_of(
        spark, schema, ("u1", 23, "e"), ("u12", 3, "e"), (None, 3, "e"), ("u1", 3, None)
    )
    assert_rows(df.select(fact_id_text()), ["u123e"], ["u123e"], [None], [None])


def test_earliest_and_latest_ignore_nulls_and_break_ties_by_max_value(spark):
    rows = [(0, None), (1, "a"), (1, "b"), (2, "z"), (3, "c"), (3, "d"), (4, None)]
    df = table_of(spark, "event_timestamp long, value string", *rows)
    assert_rows(df.agg(earliest("value"), latest("value")), ("b", "d"))
