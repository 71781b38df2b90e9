"""Edge-case tests for column expressions."""

import random
from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from flowweir.functions import clock, numeric, text
from flowweir.operators.features import derive_features, feature
from flowweir.schema import BIGINT, DOUBLE, INT
from tests.builders import table


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


@pytest.mark.parametrize(
    ("name", "layout", "expected"),
    [
        (
            "duration_category",
            "dur double",
            {-1.0: "very_short", 0.999: "very_short", 1.0: "short", 10.0: "medium"},
        ),
        (
            "duration_category",
            "dur double",
            {100.0: "long", 1000.0: "very_long", None: "very_long", nan: "very_long"},
        ),
        (
            "total_bytes",
            "sbytes int, dbytes int",
            {(2**31 - 1, 1): 2**31, (1, None): None},
        ),
        (
            "byte_ratio",
            "sbytes int, dbytes int",
            {(10, 4): 2.5, (1, 0): 0, (1, -1): 0, (1, None): 0, (None, 4): None},
        ),
        ("log_dur", "dur double", {0.0: 0.0, -1.0: None, None: None, inf: inf}),
        ("is_tcp", "proto string", {"tcp": 1, "TCP": 0, "udp": 0, None: 0}),
        (
            "is_established",
            "state string",
            {"FIN": 1, "CON": 1, "INT": 0, "fin": 0, None: 0},
        ),
        (
            "attack_type",
            "attack_cat string",
            {" ": "normal", "  ": "", " DoS ": "DoS", None: "unknown"},
        ),
        ("is_attack", "label int", {1: 1, 0: 0, 2: 0, None: 0}),
        (
            "traffic_volume",
            "sbytes long, dbytes long",
            {(999, 0): "low", (999, 1): "medium", (99_999, 0): "medium"},
        ),
        (
            "traffic_volume",
            "sbytes long, dbytes long",
            dict.fromkeys([(99_999, 1), (1, None), (2**62, 2**62)], "high"),
        ),
    ],
)
def test_derived_feature(spark, name, layout, expected):
    assert evaluate(spark, layout, expected, feature(name)) == list(expected.values())


def test_skips_features_with_missing_input_columns(spark):
    assert derive_features(table(spark, "label int, state string", [])).columns[2:] == [
        "is_established",
        "is_attack",
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            INT,
            {
                "7": 7,
                "+7": 7,
                "-007": -7,
                "2147483648": None,
                "1.0": None,
                " 7": None,
                "7\n": None,
                "٣": None,
            },
        ),
        (BIGINT, {"2147483648": 2**31, "9" * 19: None, "0x1f": None, "": None}),
        (
            DOUBLE,
            {
                "1e3": 1000.0,
                ".5": 0.5,
                "5.": 5.0,
                "-Inf": -inf,
                "inf": None,
                "1d": None,
                "-": None,
                ".": None,
            },
        ),
    ],
)
def test_parses_only_plain_decimal_numbers(spark, data_type, expected):
    assert evaluate(
        spark, "x string", expected, text.parse_as(F.col("x"), data_type)
    ) == list(expected.values())


def test_csv_fields_round_trip(spark):
    # Generate random fields from characters that commonly break CSV parsers.
    rng, characters = random.Random(1), 'a1 ,"\\#\t\r\0\uffff😀'

    def serialize_field(field):
        needs_quotes = "," in field or '"' in field
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else field
        )

    records = [
        [
            "".join(rng.choices(characters, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(2_000)
    ]
    records.append(["1", 'a,"' * 200_000, "2"])
    lines = [",".join(map(serialize_field, fields)) for fields in records]
    assert (
        evaluate(spark, "x string", lines, text.split_csv_line(F.col("x"))) == records
    )


def test_quote_inside_unquoted_field_is_literal(spark):
    (fields,) = evaluate(
        spark, "x string", ['5" pipe,6" pipe,"'], text.split_csv_line(F.col("x"))
    )
    assert fields == ['5" pipe', '6" pipe', '"']


def test_non_finite_values_become_zero(spark):
    assert evaluate(
        spark, "x double", [None, nan, inf, -inf, -2.0], numeric.finite_or_zero("x")
    ) == [0, 0, 0, 0, -2]


def test_sigmoid_saturates_on_extreme_margins(spark):
    assert evaluate(
        spark, "x double", [-1e308, 0.0, 1e308], numeric.sigmoid(F.col("x"))
    ) == [0, 0.5, 1]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate(spark, "x timestamp", timestamps, clock.utc_date("x")) == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
