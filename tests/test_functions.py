"""Boundary value tests for column expressions."""

from datetime import date

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import (
    format_percentage,
    whole_average,
    integer_divide,
)
from tallyhouse.functions.dates import (
    calendar_month_diff,
    calendar_year_diff,
    parse_yyyymmdd,
)
from tallyhouse.functions.text import (
    full_name,
    has_leading_space,
    is_padded,
    normalise_key,
)
from tests.helpers import make_df, rows_of


def assert_cases(spark, schema, expression, cases):
    """Check the expression against each case, a tuple of input values followed by the expected result."""
    input_df = make_df(spark, [case[:-1] for case in cases], schema)
    assert rows_of(input_df.select("*", expression)) == cases


def test_parse_yyyymmdd_matches_python_date(spark):
    def get_expected_date(date_int):
        try:
            parsed_date = date(date_int // 10000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None
        return parsed_date if parsed_date.year >= 1000 else None

    full_year_values = [
        year * 10000 + mmdd for year in (999, 2023, 2024) for mmdd in range(10000)
    ]
    leap_days = [year * 10000 + 229 for year in range(-5, 10005)]
    values = [
        *full_year_values,
        *leap_days,
        0,
        10000101,
        99991231,
        -20240101,
        2**31 - 1,
        -(2**31),
    ]
    assert_cases(
        spark, "v int", parse_yyyymmdd("v"), [(v, get_expected_date(v)) for v in values]
    )


def test_strict_parsing_raises_only_on_invalid_calendar_dates(spark):
    strict_expr = parse_yyyymmdd("v", strict=True)
    assert_cases(
        spark,
        "v int",
        strict_expr,
        [(0, None), (None, None), (20240229, date(2024, 2, 29))],
    )
    with pytest.raises(DateTimeException):
        make_df(spark, [(20230229,)], "v int").select(strict_expr).collect()


def test_calendar_diffs_count_boundaries_crossed(spark):
    year_boundary = (date(2023, 12, 31), date(2024, 1, 1))
    same_year = (date(2024, 1, 1), date(2024, 12, 31))
    null_start = (None, date(2024, 1, 1))
    month_cases = [
        (*year_boundary, 1),
        (*same_year, 11),
        (*year_boundary[::-1], -1),
        (*null_start, None),
    ]
    year_cases = [(*year_boundary, 1), (*same_year, 0), (*null_start, None)]
    assert_cases(spark, "a date, b date", calendar_month_diff("a", "b"), month_cases)
    assert_cases(spark, "a date, b date", calendar_year_diff("a", "b"), year_cases)


def test_integer_divide_truncates_toward_zero(spark):
    cases = [
        (7, 2, 3),
        (-7, 2, -3),
        (7, 0, None),
        (None, 2, None),
        (2**62 + 1, 1, 2**62 + 1),
    ]
    assert_cases(spark, "a bigint, b bigint", integer_divide("a", "b"), cases)


def test_whole_average_skips_nulls(spark):
    df = make_df(spark, [(1, -1), (1, -2), (1, None), (2, None)], "g int, v int")
    assert rows_of(df.groupBy("g").agg(whole_average("v")).orderBy("g")) == [
        (1, -1),
        (2, None),
    ]


def test_format_percentage_rounds_exactly_and_omits_trailing_zeros(spark):
    cases = [
        (1, 2, "50%"),
        (1, 3, "33.33%"),
        (3, 125, "2.4%"),
        (1, 2000, "0.05%"),
        (1005, 100_000, "1.01%"),
        (0, 9, "0%"),
        (2**63 - 1, 2**63 - 1, "100%"),
        (None, 9, "%"),
        (0, 0, "%"),
    ]
    assert_cases(
        spark, "a bigint, b bigint", format_percentage(F.col("a"), F.col("b")), cases
    )


def test_normalise_key_uppercases_and_trims_only_trailing_spaces(spark):
    cases = [("ab  ", "AB"), (" ab", " AB"), ("é\t", "É\t"), ("  ", ""), (None, None)]
    assert_cases(spark, "v string", normalise_key("v"), cases)


def test_detects_padding_and_leading_spaces(spark):
    padding_cases = [
        (" a", True),
        ("a ", True),
        ("  ", True),
        ("\ta", False),
        ("", False),
    ]
    leading_space_cases = [
        (" a", True),
        ("a ", False),
        ("  ", False),
        ("\u00a0a", False),
    ]
    assert_cases(spark, "v string", is_padded("v"), padding_cases)
    assert_cases(spark, "v string", has_leading_space("v"), leading_space_cases)


def test_full_name_keeps_separator_when_names_are_null(spark):
    cases = [("Ada", "Lund", "Ada Lund"), (None, "Lund", " Lund"), (None, None, " ")]
    assert_cases(spark, "a string, b string", full_name("a", "b"), cases)
