"""Tests for parsing fields, numbers and timestamps. The malformed inputs are synthetic."""

import time
from datetime import date
from decimal import Decimal, InvalidOperation
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from ledgerloom.functions import amounts, dates, fields
from tests.awkward_ledger import EDGE_CASE_NUMBERS
from tests.builders import make_df


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression(col("x"))).collect()]


def parse_reference_decimal(text: str) -> Decimal | None:
    """Parse a field with Python's ``Decimal``, returning None if invalid or out of range."""
    stripped = text.strip(" \t\n\r\f\v")
    if not set(stripped) <= set("0123456789+-.eE"):
        return None
    try:
        number = Decimal(stripped)
    except InvalidOperation:
        return None
    return number if number.copy_abs() < 10**15 else None


def python_integer(text: str) -> int | None:
    return (
        None
        if parse_reference_decimal(text) is None or set(text) & set(".eE")
        else int(text)
    )


def test_lines_are_split_on_every_comma(spark):
    lines_df = make_df(spark, "line string", [("a,b,,",), ("",), (None,), ('"x,y",z',)])
    split_df = fields.with_fields(lines_df).select(
        fields.field_count(), fields.get_field(1)
    )
    assert list(map(tuple, split_df.collect())) == [
        (4, "b"),
        (1, None),
        (0, None),
        (3, 'y"'),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE \t_d", max_size=8), min_size=100))
def test_numeric_parsing_matches_python(spark, texts):
    texts = [
        *texts,
        *EDGE_CASE_NUMBERS,
        "999999999999999.99",
        "1e15",
        "-1e15",
        "9.9e14",
    ]
    is_number = [parse_reference_decimal(text) is not None for text in texts]
    assert evaluate_expression(spark, fields.is_number, texts) == is_number
    integers = list(map(python_integer, texts))
    assert evaluate_expression(spark, fields.to_integer, texts) == integers
    is_non_negative = [integer is not None and integer >= 0 for integer in integers]
    assert evaluate_expression(spark, fields.is_non_negative, texts) == is_non_negative


def test_values_preserve_28_digit_precision(spark):
    texts = ["9" * 28, "-" + "9" * 28, "1" + "0" * 28, " +007 ", "1e18", "1.0"]
    assert evaluate_expression(spark, fields.to_value, texts) == [
        10**28 - 1,
        1 - 10**28,
        None,
        7,
        None,
        None,
    ]


def parts_of(text):
    return struct(
        *fields.split_number(fields.normalize_number(text, fields.VALUE_DIGITS))
    )


def test_number_parts_sum_to_original_value(spark):
    texts = [
        "12",
        "1.",
        ".5",
        "-.5",
        " -2.25\t",
        "2E+3 ",
        "5e-3",
        "0.0",
        "+00.010e+02",
        "1e-25",
    ]
    texts += [
        "9" * 28 + ".99999999999",
        "-1." + "0" * 30 + "7",
        "1.5e27",
        "-123456789e-24",
    ]
    *results, nan_parts = evaluate_expression(spark, parts_of, [*texts, "nan"])
    for text, parts in zip(texts, results):
        assert sum(Fraction(str(part or 0)) for part in parts) == Fraction(text), text
    assert tuple(nan_parts) == (None, None, None)


def test_extreme_exponents_and_lengths_parse_without_hanging(spark):
    texts = [
        "1e-999999999",
        "0e" + "9" * 400,
        "1e999999999",
        "0" * 50_000 + "5",
        f"{10**400}e-398",
    ]
    assert [
        integer_part for integer_part, *_ in evaluate_expression(spark, parts_of, texts)
    ] == [0, 0, None, 5, 100]


def test_valid_timestamps_span_1969_to_2068(spark):
    texts = [
        "-31536001",
        "-31536000",
        "3124223999",
        "3124224000",
        "1672531200000",
        "1.0",
        "",
    ]
    assert (
        evaluate_expression(spark, fields.is_time, texts)
        == [False, True, True] + [False] * 4
    )


def test_address_validation_requires_full_match(spark):
    address = "0x" + "aB" * 20
    texts = [address, f"{address}\n", f" {address}", address[:-1], address.upper()]
    assert evaluate_expression(spark, fields.is_address, texts) == [True] + [False] * 4
    assert evaluate_expression(
        spark, fields.clean_address, [f" {address.upper()} "]
    ) == [address.lower()]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_months_use_utc_regardless_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        -31_536_000,
        -1,
        0,
        1_438_918_233,
        1_672_531_199,
        1_672_531_200,
        3_124_223_999,
    ]
    labels = evaluate_expression(
        spark, lambda x: dates.month_label(dates.utc_month(x)), timestamps, "bigint"
    )
    assert labels == [
        time.strftime("%m-%y", time.gmtime(timestamp)) for timestamp in timestamps
    ]


def test_two_digit_years_from_69_parse_as_1900s(spark):
    months = evaluate_expression(
        spark, dates.parse_month_label, ["01-68", "01-69", "12-99", "02-00"]
    )
    assert months == [
        date(2068, 1, 1),
        date(1969, 1, 1),
        date(1999, 12, 1),
        date(2000, 2, 1),
    ]


def test_sums_and_fees_do_not_overflow_at_64_bits(spark):
    assert evaluate_expression(
        spark, amounts.exact_sum, [2**63 - 1] * 2, "bigint"
    ) == [2**64 - 2]
    max_value = 10**15 - 1
    assert evaluate_expression(
        spark, lambda x: amounts.transaction_fee(x, x), [max_value], "bigint"
    ) == [max_value**2]


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(
        spark, lambda x: amounts.safe_divide(lit(1), x), [0, 4], "bigint"
    ) == [None, 0.25]
