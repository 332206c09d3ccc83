"""Test CSV and number parsing against Python's ``csv`` and ``decimal`` modules. Malformed inputs are synthetic."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from milewatt.functions import codes, text

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), arrow_type)}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, cases, arrow_type=pa.string()):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, arrow_type)))
        == cases
    )


@few_examples_settings
@given(
    st.lists(
        st.lists(st.text("a\", '\\é\u2028", max_size=5), min_size=1, max_size=5),
        min_size=25,
        max_size=25,
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    assert (
        evaluate_column_function(
            spark, text.csv_fields, buffer.getvalue().split("\n")[:-1]
        )
        == rows
    )


def test_malformed_quoting_returns_null(spark):
    assert_function_outputs(
        spark,
        text.csv_fields,
        dict.fromkeys(['"', '"a', 'a,"b"c', '"a" ,b', '"a""', None]),
    )


def test_quote_inside_unquoted_field_is_literal(spark):
    assert_function_outputs(
        spark,
        text.csv_fields,
        {'a"b': ['a"b'], '5" wheel,"x,y", "z"': ['5" wheel', "x,y", ' "z"']},
    )


def test_decimal_places_ignores_trailing_zeros_and_applies_exponent(spark):
    cases = {
        "1.50": 1,
        " -.125 ": 3,
        "120": -1,
        "15e-3": 3,
        "1.2345E+2": 2,
        "0.000": 0,
        "0e-9": 0,
        None: None,
    }
    assert_function_outputs(spark, text.decimal_places, cases)


def test_long_lines_are_parsed_without_truncation(spark):
    (fields,) = evaluate_column_function(
        spark, text.csv_fields, ['"' + 'a""' * 200_000 + '"' + ',"b"' * 50_000]
    )
    assert fields == ['a"' * 200_000] + ["b"] * 50_000


@few_examples_settings
@given(
    st.lists(st.decimals(-2 * 10**9, 2 * 10**9, places=4), min_size=25, max_size=25),
    st.sampled_from("feE"),
)
def test_numbers_round_half_away_from_zero_or_overflow_to_null(
    spark, numbers, notation
):
    rounded = [number.quantize(Decimal("0.001"), ROUND_HALF_UP) for number in numbers]
    formatted = [format(number, notation) for number in numbers]
    parsed = evaluate_column_function(
        spark, lambda value: text.number_or_null(value, "decimal(12,3)"), formatted
    )
    assert parsed == [number if abs(number) < 10**9 else None for number in rounded]


def test_number_parsing_edge_cases(spark):
    valid = {
        " 17.5 ": 17.5,
        "+.5": 0.5,
        "5.": 5,
        "1e-99999999": 0,
        "0e99": 0,
        "0" * 400 + "1": 1,
    }
    invalid = ["", " ", "nan", "inf", "1,204.5", "1d", "0x1p3", "1\n", "١"]
    invalid += ["1e99999999", "999999999.9995", "9" * 400]
    assert_function_outputs(
        spark,
        lambda value: text.number_or_null(value, "decimal(12,3)"),
        valid | dict.fromkeys(invalid),
    )


def test_integer_parsing(spark):
    assert_function_outputs(
        spark,
        text.integer_or_null,
        {" -7 ": -7, "+007": 7, "2.0": None, "1e1": None, "2147483648": None},
    )


def test_fixed_point_rounds_half_to_even(spark):
    cases = {
        0.125: "0.12",
        0.375: "0.38",
        -1.5: "-1.50",
        12345678901.0: "12345678901.00",
    }
    cases |= {1e-9: "0.00", -0.001: "-0.00", None: "n/a"}
    assert_function_outputs(
        spark, lambda value: text.fixed_point(value, 2), cases, pa.float64()
    )


def test_clock_time_parsing_and_formatting(spark):
    invalid = dict.fromkeys(["2400", "1275", "700", "0700\n", "-009", "", None])
    assert_function_outputs(
        spark, codes.minute_of_day, {"0000": 0, "0705": 425, "2359": 1439} | invalid
    )
    assert_function_outputs(
        spark,
        codes.clock_text,
        {0: "0000", 425: "0705", 1439: "2359", None: None},
        pa.int32(),
    )
