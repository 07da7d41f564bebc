"""Unit tests for type parsing, key generation and monetary calculations."""

import zlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillstar.functions.keys import (
    content_key,
    extract_file_number,
    global_id,
    wide_key,
)
from tillstar.functions.measures import exact_mean
from tillstar.functions.parsing import parse_as

# Synthetic malformed and boundary values.
PARSING_CASES = {
    "int": {
        **{
            "12": 12,
            "007": 7,
            "+5": 5,
            "-5": -5,
            " 12\t": 12,
            "\r\n3\n": 3,
            "12.7": 12,
            "-0.9": 0,
            "12.": 12,
        },
        **{"2147483647": 2**31 - 1, "-2147483648.9": -(2**31), "0" * 30 + "1": 1},
        **dict.fromkeys(
            ["2147483648", "", " ", "abc", "1,200", "1e2", "1 2", "--1", ".5", "1.2.3"]
        ),
        **dict.fromkeys(["٣", "1\x0b", None]),
    },
    "bigint": {
        "12345678901": 12345678901,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    },
    "decimal(10,2)": {
        **{
            "12.345": "12.35",
            "-12.345": "-12.35",
            "1.5e2": "150",
            "15E-1": "1.5",
            ".5": "0.5",
            "5.": "5",
            " 1 ": "1",
        },
        **{
            "99999999.994": "99999999.99",
            "0.00" + "4" * 50: "0",
            "0e99": "0",
            "1e-99999999999": "0",
        },
        **dict.fromkeys(["99999999.995", "1e8", "1e99999999999"]),
        **dict.fromkeys(["$4.99", "12,50", "NaN", "Infinity", ".", "1e", "1d", ""]),
    },
    "decimal(3,1)": {"4.25": "4.3", "99.94": "99.9", "99.95": None, "4/5": None},
    "date": {
        **{
            "1/5/2021": date(2021, 1, 5),
            "02/29/2024": date(2024, 2, 29),
            "12/31/0999": date(999, 12, 31),
        },
        **dict.fromkeys(
            [
                "2/29/2023",
                "13/1/2021",
                "0/1/2021",
                "1/5/21",
                "1/5/0000",
                "2021-01-05",
                "1/5/2021 10:00",
            ]
        ),
        **dict.fromkeys([" 1/5/2021", "1/5/2021\n", "001/5/2021", ""]),
    },
}


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parse_as_returns_value_or_null_regardless_of_ansi_mode(spark, kind, ansi):
    expected = {
        text: Decimal(value) if isinstance(value, str) else value
        for text, value in PARSING_CASES[kind].items()
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            parse_as(F.col("text"), kind),
            [(text,) for text in expected],
            "text string",
        )
    assert dict(zip(expected, actual)) == expected


def test_file_number_is_first_parenthesized_integer(spark):
    expected = {
        "a (12).csv": 12,
        "2024 (east) (046) (2).csv": 46,
        "a.csv": 0,
        "a ( 1).csv": 0,
        f"({'9' * 20}) (1)": 0,
    }
    names = [(name,) for name in expected]
    assert evaluate(
        spark, extract_file_number(F.col("name")), names, "name string"
    ) == [*expected.values()]


def test_global_ids_do_not_collide_across_files(spark):
    expected = {
        (1, "1000"): 2000,
        (2, "1"): 2001,
        (1, "1001"): None,
        (2, "0"): None,
        (2**63 - 1, "1"): None,
    }
    key = global_id(F.col("file_id"), F.col("id"))
    assert evaluate(spark, key, list(expected), "file_id bigint, id string") == [
        *expected.values()
    ]


def test_wider_id_span_supports_larger_files(spark):
    key = global_id(F.col("file_id"), F.col("id"), span=1_000_000)
    assert evaluate(spark, key, [(3, "60294")], "file_id bigint, id string") == [
        3_060_294
    ]


def test_content_key_is_crc32_of_concatenated_values(spark):
    rows = [("a", "b"), (None, "b"), ("", "b"), ("é😀", " "), (None, None)]
    expected = [
        zlib.crc32("|".join(value or "" for value in row).encode()) for row in rows
    ]
    assert expected[0] == 2523025035
    assert (
        evaluate(spark, content_key(["a", "b"]), rows, "a string, b string") == expected
    )


def test_wide_key_distinguishes_rows_with_colliding_content_keys(spark):
    rows = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("plumless", ""),
        ("buckeroo", ""),
        ("", "x"),
        ("x", ""),
    ]
    assert (
        len(set(evaluate(spark, content_key(["a", "b"]), rows, "a string, b string")))
        == 4
    )
    assert (
        len(
            set(
                evaluate(
                    spark, wide_key("store", ["a", "b"]), rows, "a string, b string"
                )
            )
        )
        == 6
    )


def test_exact_mean_rounds_once_half_away_from_zero(spark):
    # The last mean is 0.0049999750..., which would become 0.01 if it were rounded to six places first.
    expected = {
        ("0.01", 2): "0.01",
        ("-0.01", 2): "-0.01",
        ("2.01", 2): "1.01",
        ("0", 0): None,
        ("1000", 200_001): "0",
    }
    rows = [(Decimal(total), count) for total, count in expected]
    actual = evaluate(
        spark, exact_mean("total", "count"), rows, "total decimal(20,2), count bigint"
    )
    assert actual == [mean and Decimal(mean) for mean in expected.values()]
