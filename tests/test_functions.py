"""Tests for column expressions on edge cases that vary across SQL engines and settings."""

import hashlib
import random
from datetime import timedelta
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour
from pyspark.sql.types import DataType

from farelane.functions import clock
from farelane.functions.casts import cast_or_null, cast_or_fail
from farelane.functions.keys import format_decimal, hash_key
from farelane.functions.labels import (
    concat_matching_labels,
    decode,
    first_matching_label,
)
from farelane.functions.numbers import (
    clamp,
    ieee_divide,
    is_finite,
    relative_change,
    round_to_cents,
)
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_rows
from tests.records import day, moment


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against `cases`, each a tuple of inputs followed by the expected value."""
    input_df = create_small_df(spark, [case[:-1] for case in cases], schema)
    assert_same_rows(input_df.select("*", expression), cases)


def build_conversion_expr(source_type, target_type):
    return cast_or_null(
        col("x"), DataType.fromDDL(source_type), DataType.fromDDL(target_type)
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_session(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_double_to_integer_cast_rounds_half_to_even_and_overflows_to_null(any_session):
    cases = [
        (0.5, 0),
        (1.5, 2),
        (2.5, 2),
        (-1.5, -2),
        (1.7, 2),
        (None, None),
        (nan, None),
    ]
    cases += [
        (inf, None),
        (2147483647.4, 2147483647),
        (2147483647.5, None),
        (-(2.0**31), -(2**31)),
    ]
    assert_expression_results(
        any_session, "x double", build_conversion_expr("double", "int"), cases
    )
    boundary_cases = [(2.0**63, None), (-(2.0**63), -(2**63))]
    assert_expression_results(
        any_session, "x double", build_conversion_expr("double", "long"), boundary_cases
    )


def test_long_to_int_cast_overflows_to_null(any_session):
    cases = [(2**32 + 1, None), (2**31, None), (2**31 - 1, 2**31 - 1)]
    assert_expression_results(
        any_session, "x long", build_conversion_expr("long", "int"), cases
    )


def test_string_to_integer_cast_rounds_half_away_from_zero_without_precision_loss(
    any_session,
):
    cases = [("2.5", 3), ("-2.5", -3), (".5", 1), ("2.", 2), (" 12\t", 12), ("1E1", 10)]
    cases += [
        ("2.4999999999999999999999", 2),
        ("1e-999999999", 0),
        ("0e99999999999", 0),
    ]
    cases += [
        (invalid, None)
        for invalid in ("1e999999999", "nan", "inf", "", "x", "3d", "１２", None)
    ]
    assert_expression_results(
        any_session, "x string", build_conversion_expr("string", "int"), cases
    )
    precision_cases = [("9007199254740993", 2**53 + 1), ("9223372036854775808", None)]
    assert_expression_results(
        any_session,
        "x string",
        build_conversion_expr("string", "long"),
        precision_cases,
    )


def test_string_to_double_cast_accepts_only_plain_numbers(any_session):
    cases = [
        ("\x0b1.5\r\n", 1.5),
        ("+.5e1", 5.0),
        ("-NAN", nan),
        ("Inf", inf),
        ("1e400", inf),
    ]
    cases += [
        (invalid, None)
        for invalid in ("3d", "1f", "0x1p3", "1,5", "$1", "−3", "\x001", "1 1")
    ]
    assert_expression_results(
        any_session, "x string", build_conversion_expr("string", "double"), cases
    )


def test_strict_cast_preserves_nulls_and_reports_invalid_value(spark):
    types = DataType.fromDDL("string"), DataType.fromDDL("int")
    strict_cast = cast_or_fail(col("x"), *types, "seats")
    assert_expression_results(spark, "x string", strict_cast, [("1", 1), (None, None)])
    with pytest.raises(PySparkException, match="seats .* many"):
        create_small_df(spark, [("many",)], "x string").select(strict_cast).collect()


def test_format_decimal_returns_shortest_round_trip_string(any_session):
    rng = random.Random(1)
    values = [
        0.0,
        3.0,
        -2.5,
        0.001,
        0.0005,
        1e-4,
        1e-5,
        1e7,
        12500004.5,
        1e16,
        1.5e16,
        2e23,
        1e23,
    ]
    values += [9999999999999998.0, 1e-300, 1e300, nan, inf, -inf]
    values += [10 ** rng.uniform(-12, 17) for _ in range(3000)]
    values += [5e-324 * steps for steps in range(-3, 300)]
    values += [10 ** rng.uniform(-323, -307) for _ in range(1000)]
    cases = [(value, repr(value)) for value in values] + [(None, None)]
    assert_expression_results(any_session, "x double", format_decimal(col("x")), cases)


def test_hash_key_preserves_null_position(spark):
    expected = hashlib.md5(b"|2023-03-12 02:30:00.25").hexdigest()
    cases = [(None, moment("2023-03-12 02:30:00.250"), expected)]
    assert_expression_results(
        spark, "a long, b timestamp_ntz", hash_key(col("a"), col("b")), cases
    )


def test_seconds_between_uses_wall_clock_time_across_dst(spark):
    intervals = [
        ("2023-03-12 01:30", "2023-03-12 03:30", 7200.0),
        ("2023-03-12 02:30", "2023-03-12 03:00", 1800.0),
        ("2023-01-01 00:00", "2023-01-02 01:00:00.25", 90000.25),
        ("2023-01-01 00:00:00.000001", "2023-01-01 00:00", -0.000001),
        ("0001-01-01 00:00", "9999-01-01 00:00", 315506361600.0),
    ]
    cases = [(moment(start), moment(end), seconds) for start, end, seconds in intervals]
    elapsed = clock.seconds_between(col("a"), col("b"))
    assert_expression_results(spark, "a timestamp_ntz, b timestamp_ntz", elapsed, cases)


def test_at_hour_is_unaffected_by_dst_gap(spark):
    cases = [(moment("2023-03-12 02:59:59.9"), moment("2023-03-12 02:00"))]
    hour_start = clock.at_hour(col("x").cast("date"), hour("x"))
    assert_expression_results(spark, "x timestamp_ntz", hour_start, cases)


def test_division_by_zero_follows_ieee_754(any_session):
    cases = [(1.5, 0.0, inf), (-1.5, 0.0, -inf), (0.0, 0.0, nan), (nan, 0.0, nan)]
    cases += [(3.0, -2.0, -1.5), (None, 0.0, None), (1.0, None, None)]
    assert_expression_results(
        any_session, "a double, b double", ieee_divide(col("a"), col("b")), cases
    )


def test_non_finite_numbers_are_detected_and_clamped(spark):
    is_finite_cases = [
        (-1e308, True),
        (nan, False),
        (inf, False),
        (-inf, False),
        (None, None),
    ]
    assert_expression_results(spark, "x double", is_finite(col("x")), is_finite_cases)
    clamp_cases = [(5.0, 5.0), (nan, 9.0), (-inf, 1.0), (None, 1.0)]
    assert_expression_results(spark, "x double", clamp(col("x"), 1, 9), clamp_cases)


def test_round_to_cents_matches_spark_round(spark):
    amounts = [
        base + mills / 1000
        for base in (0, 1e6, 9e10, 1e14)
        for mills in range(-3000, 3000)
    ]
    amounts += [0.1 + 0.2, 1e308, nan, inf, -inf, None]
    amount_col = col("x")
    amounts_df = create_small_df(spark, [(amount,) for amount in amounts], "x double")
    assert amounts_df.filter(
        ~round_to_cents(amount_col).eqNullSafe(F.round(amount_col, 2))
    ).isEmpty()


def test_relative_change_is_null_for_zero_or_null_baseline(spark):
    cases = [(79, 100, 0.21), (5, 0, None), (5, None, None)]
    assert_expression_results(
        spark, "a long, b long", relative_change(col("a"), col("b")), cases
    )


def test_labels_follow_condition_order(spark):
    x = col("x")
    conditions = {"big": x > 10, "positive": x > 0}
    first_match_cases = [(11, "big"), (1, "positive"), (None, "other")]
    assert_expression_results(
        spark, "x int", first_matching_label(conditions, "other"), first_match_cases
    )
    assert_expression_results(
        spark,
        "x int",
        concat_matching_labels(conditions),
        [(11, "big,positive"), (None, "")],
    )
    assert_expression_results(
        spark, "x int", decode(x, {"one": 1}, "other"), [(1, "one"), (None, "other")]
    )


@pytest.mark.parametrize(
    "offsets", [[], [3], [5, 0, 1, 2, 5, 7], list(range(0, 600, 2))]
)
def test_is_in_dates_matches_only_listed_dates(spark, offsets):
    all_dates = [day("2023-02-25") + timedelta(days=offset) for offset in range(602)]
    selected_dates = [all_dates[offset] for offset in offsets]
    cases = [(date, date in selected_dates) for date in all_dates]
    assert_expression_results(
        spark, "day date", clock.is_in_dates(col("day"), selected_dates), cases
    )
