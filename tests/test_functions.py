import csv
import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.constants import double_array, sql_double, string_array
from riskloom.functions.numeric import finite, weighted_sum_of_squares, weighted_sum
from riskloom.functions.scores import credit_score, predicted_class, score_band
from riskloom.functions.times import elapsed_days
from tests.support import at


def assert_function_outputs(spark, column_fn, data_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    actual = [result for (result,) in df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_credit_score_rounds_down_and_clamps_to_range(spark):
    cases = {
        -0.5: 850,
        0.0: 850,
        0.001: 849,
        0.1: 795,
        0.25: 712,
        0.5: 575,
        0.999: 300,
        1e308: 300,
    }
    assert_function_outputs(
        spark,
        credit_score,
        "double",
        cases | {None: None, math.nan: None, math.inf: None},
    )


def test_score_band_and_predicted_class_boundaries(spark):
    assert_function_outputs(
        spark,
        score_band,
        "int",
        {300: 300, 349: 300, 350: 350, 849: 800, 850: 800, None: None},
    )
    assert_function_outputs(spark, predicted_class, "double", {0.5: 0, 0.5000001: 1})


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert_function_outputs(
        spark,
        finite,
        "double",
        {-1e308: -1e308, math.nan: None, -math.inf: None, None: None},
    )


def test_elapsed_days_rounds_down(spark):
    cases = {
        ("2025-01-09 23:00", "2025-01-10 01:00"): 0,
        ("2025-01-10 01:00", "2025-01-10 00:00"): -1,
        ("2025-01-11 00:00", "2025-01-10 00:00"): -1,
        ("2025-01-09 00:00:00.000001", "2025-01-10 00:00"): 0,
        ("2024-03-10 02:30", "2024-03-11 02:30"): 1,
    }
    intervals = {(at(start), at(end)): days for (start, end), days in cases.items()}
    assert_function_outputs(
        spark,
        lambda v: elapsed_days(v.a, v.b),
        "struct<a:timestamp_ntz,b:timestamp_ntz>",
        intervals,
    )


def test_parse_integer_is_strict(spark):
    invalid = dict.fromkeys([" 1", "1\n", "1.0", "1e3", "2147483648", "١", "", "-"])
    valid = {"+7": 7, "-007": -7, "2147483647": 2147483647}
    assert_function_outputs(
        spark, lambda v: text.parse_integer(v, "int"), "string", valid | invalid
    )


def test_parse_decimal_is_strict(spark):
    invalid = dict.fromkeys(
        ["1d", "0x10", "1e999", "NaN", "inf", "1,5", " 1", ".", "1e"]
    )
    valid = {"-1.5E+2": -150.0, ".5": 0.5, "5.": 5.0}
    assert_function_outputs(spark, text.parse_decimal, "string", valid | invalid)


def test_parse_clock_time_preserves_wall_clock_time(spark):
    valid = {
        "2024-02-29": at("2024-02-29"),
        "2024-03-10T02:18:49+03:00": at("2024-03-10 02:18:49"),
        "2024-01-01 23:59:59.25Z": at("2024-01-01 23:59:59.250"),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T10:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00:00.1234567",
    ]
    assert_function_outputs(
        spark, text.parse_clock_time, "string", valid | dict.fromkeys(invalid)
    )


def test_csv_fields(spark):
    long_field = 'a,"' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"",",","say ""hi""", x ,': ["", ",", 'say "hi"', " x ", ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    assert_function_outputs(
        spark,
        text.csv_fields,
        "string",
        cases | dict.fromkeys(['a"b', '"a', '"a"b', ' "a"']),
    )


def test_csv_fields_matches_reference_parser_on_all_short_lines(spark):
    def get_encodings(field):
        quoted = '"' + field.replace('"', '""') + '"'
        return [quoted] if set(field) & set('",') else [quoted, field]

    def parse_strict(line):
        fields = next(csv.reader([line]))
        return (
            fields
            if line in map(",".join, product(*map(get_encodings, fields)))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('🎮",', repeat=length)
    ]
    assert_function_outputs(
        spark, text.csv_fields, "string", {line: parse_strict(line) for line in lines}
    )


def test_literals_round_trip_exactly(spark):
    doubles = [0.1 + 0.2, -1e-300, math.inf]
    strings = ["", "it's \\ ${x}", "🎮"]
    df = spark.range(1).select(
        double_array(doubles), string_array(strings), F.expr(sql_double(doubles[0]))
    )
    assert tuple(df.first()) == (doubles, strings, doubles[0])


def test_weighted_sum_handles_overflowing_terms_that_cancel(spark):
    total = weighted_sum(["1e308", "-1e308", "2"], ["10", "10", "3"])
    assert spark.range(1).select(total).first()[0] == 6.0


def test_weighted_sum_of_squares_is_numerically_stable(spark):
    offsets = np.array([0.0, 0.25, 1.0, 3.5])
    weights = np.array([1, 900, 3, 40])
    df = spark.createDataFrame(
        zip((1e9 + offsets).tolist(), weights.tolist()), ["x", "w"]
    )
    expected = weights @ (offsets - np.average(offsets, weights=weights)) ** 2
    assert df.agg(weighted_sum_of_squares("x", "w")).first()[0] == pytest.approx(
        expected, rel=1e-5
    )
