"""Tests for number and field parsing against Python references. Malformed inputs are synthetic."""

import csv
import math
import random
import re

import pytest

from tests.made_up import EDGE_CASE_STRINGS
from txnrisk.functions import numbers
from txnrisk.functions.delimited import Dialect, parse_header_names, split_fields
from txnrisk.sources.tables import create_small_dataframe

DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def evaluate_expression(spark, values, expression, data_type="string"):
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, text {data_type}"
    )
    return [row[1] for row in sorted(df.selectExpr("position", expression).collect())]


def parse_finite_decimal(text):
    is_decimal = text is not None and DECIMAL.fullmatch(text)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def random_texts(rng, alphabet, count, length_limit):
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            numbers.as_double,
            {
                " 2 ": 2.0,
                "1e+05": 1e5,
                "-.5": -0.5,
                "INF": math.inf,
                " -infinity": -math.inf,
            }
            | dict.fromkeys(
                ["", "1.5d", "0x10", "1,5", "1\n", "\t1", "−1", "１", "+nan", None]
            ),
        ),
        (numbers.as_decimal, {"7.": 7.0, "inf": None, "NaN": None, "1e": None}),
        (
            numbers.as_integer,
            {" +7 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
            | dict.fromkeys([str(2**63), "7.0", "1e5", "", "-"]),
        ),
    ],
)
def test_parses_only_well_formed_numbers(spark, expression, expected):
    assert evaluate_expression(spark, expected, expression("text")) == list(
        expected.values()
    )


def test_nan_parsing_is_case_insensitive(spark):
    assert all(
        map(
            math.isnan,
            evaluate_expression(spark, ["NaN", " nan "], numbers.as_double("text")),
        )
    )


def test_array_parsing_matches_reference_on_fast_and_slow_paths(spark):
    rng = random.Random(1)
    pool = [
        *random_texts(rng, "0123456789.+- /,$", 600, 5),
        *EDGE_CASE_STRINGS,
        "9" * 400,
        "1e999",
        "1|2",
        None,
    ]
    arrays = [rng.sample(pool, rng.randrange(4)) for _ in range(1_500)] + [
        [text] for text in pool
    ]
    actual = evaluate_expression(
        spark, arrays, numbers.parse_finite_decimals("text"), "array<string>"
    )
    assert actual == [
        [parse_finite_decimal(text) for text in texts] for texts in arrays
    ]


def test_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash\\", '"', "é\n", 0.1 + 0.2, -1e-300, math.inf]
    row = spark.sql("SELECT " + ", ".join(map(numbers.literal, values))).first()
    assert list(row) == values


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect(";", "'"), Dialect("|"), Dialect("\t", "^")]
)
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_through_csv_writer(spark, dialect, quoting):
    class Echo:
        write = staticmethod(lambda line: line)

    rng = random.Random(2)
    alphabet = ["a", "1", " ", "é", "\\", dialect.delimiter, dialect.quote]
    records = [random_texts(rng, alphabet, rng.randrange(2, 6), 4) for _ in range(400)]
    writer = csv.writer(
        Echo,
        delimiter=dialect.delimiter,
        quotechar=dialect.quote,
        quoting=quoting,
        lineterminator="",
    )
    lines = [writer.writerow(record) for record in records]
    assert evaluate_expression(spark, lines, split_fields("text", dialect)) == records


def test_unbalanced_quotes_return_null(spark):
    assert (
        evaluate_expression(spark, ['1,"2,3', '"', 'a"b""'], split_fields("text"))
        == [None] * 3
    )


def test_supports_multi_character_delimiter(spark):
    actual = evaluate_expression(
        spark, ["a||b|c", '"x||y"||z|w||'], split_fields("text", Dialect("||"))
    )
    assert actual == [["a", "b|c"], ["x||y", "z|w", ""]]


def test_large_field_does_not_cause_stack_overflow(spark):
    line = '1,"' + 'a,""' * 200_000 + '",2'
    assert evaluate_expression(
        spark, [line], f"transform({split_fields('text')}, f -> length(f))"
    ) == [[1, 600_000, 1]]


def test_header_names_are_normalised(spark):
    actual = evaluate_expression(
        spark, ['"Time", V1 , "a,B"', 'x,"Y'], parse_header_names("text")
    )
    assert actual == [["time", "v1", "a,b"], ["x", "y"]]
