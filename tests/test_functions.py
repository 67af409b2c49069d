"""Tests that compare column expressions with plain Python reference implementations."""

import math
import random
import re
import string
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from drillbook.functions import numbers, times
from drillbook.functions.numbers import LONG_MAX, LONG_MIN
from drillbook.session import temporary_settings
from tests.support import make_df


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply_to_values(spark, column_fn, values, data_type):
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]


def generate_malformed_numbers():
    """Generate random strings of digits and characters easily misparsed as numeric, plus int64 boundary values."""
    rng = random.Random(0)
    alphabet = "0011779+-. \t\x0b\x00\x1f\x7f ٣eLx"
    boundary_values = [
        str(number) for number in (LONG_MIN - 1, LONG_MIN, LONG_MAX, LONG_MAX + 1)
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(1500)
    ] + boundary_values


def integer(text):
    trimmed = text.strip(string.whitespace)
    is_integer = (
        re.fullmatch(r"[+-]?[0-9]+", trimmed) and LONG_MIN <= int(trimmed) <= LONG_MAX
    )
    return int(trimmed) if is_integer else None


def test_parse_integer_is_strict(spark):
    texts = generate_malformed_numbers()
    assert apply_to_values(spark, numbers.parse_integer, texts, "string") == [
        integer(text) for text in texts
    ]


def test_parse_integer_list_parses_each_token(spark):
    texts = generate_malformed_numbers()
    assert apply_to_values(
        spark, numbers.parse_integer_list, [",".join(texts)], "string"
    ) == [list(map(integer, texts))]


def test_list_length_counts_non_blank_tokens(spark):
    assert apply_to_values(
        spark, numbers.list_length, [None, "", " ,\t", "1,,x y, 2 ,"], "string"
    ) == [0, 0, 0, 3]


def test_parse_decimal_rejects_malformed_and_non_finite_values(spark):
    valid_cases = {" 0.55\t": 0.55, "+5e-1": 0.5, "-.5": -0.5, "1": 1.0}
    invalid_cases = ["", "NaN", "Infinity", "1e999", "0x1p1", "1d", "55%", "0,5"]
    parsed = apply_to_values(
        spark, numbers.parse_decimal, [*valid_cases, *invalid_cases], "string"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_truncate_rounds_doubles_toward_zero(spark):
    values = [None, -9.75, 9.75, -0.5, math.nan, math.inf, -1e30, 2.0**63]
    assert apply_to_values(spark, numbers.truncate, values, "double") == [
        None,
        -9,
        9,
        0,
        0,
        LONG_MAX,
        LONG_MIN,
        LONG_MAX,
    ]


def test_rate_text_is_shortest_decimal_without_exponent(spark):
    rng = random.Random(0)
    rates = [0.0, 1.0, 0.5, 0.001, 0.0005]
    rates += [rng.randint(1, 9) / rng.randint(9, 10**digits) for digits in range(1, 9)]
    expected = [np.format_float_positional(rate, trim="0") for rate in rates]
    assert apply_to_values(spark, numbers.rate_text, rates, "double") == expected


def test_format_ratio_rounds_half_up_to_two_decimals(spark):
    expected = [
        str((Decimal(numerator) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for numerator in range(201)
    ]
    assert (
        apply_to_values(
            spark,
            lambda numerator: numbers.format_ratio(numerator, F.lit(200)),
            range(201),
            "long",
        )
        == expected
    )


def test_weeks_begin_on_monday(spark):
    timestamps = [datetime(2024, 3, 10, 23, 59, 59), datetime(2024, 3, 11)]
    weeks = apply_to_values(
        spark, lambda _: times.truncate_to_week("value"), timestamps, "timestamp_ntz"
    )
    assert weeks == [date(2024, 3, 4), date(2024, 3, 11)]


def test_time_buckets_have_fixed_width_across_epoch_and_dst_transitions(spark):
    bucket_width = timedelta(minutes=30)
    epoch = datetime(1970, 1, 1)
    timestamps = [
        epoch - timedelta(microseconds=1),
        epoch,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30),
    ]
    buckets = apply_to_values(
        spark,
        lambda _: times.to_time_bucket("value", bucket_width),
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == [(timestamp - epoch) // bucket_width for timestamp in timestamps]
