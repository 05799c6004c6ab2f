from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from tallywatch.functions.arrays import full_outer_join_arrays
from tallywatch.functions.parsing import parse_as, parse_json
from tallywatch.functions.quantities import format_bytes, memory_setting_mib
from tallywatch.functions.times import format_utc_time, utc_date


def evaluate(spark, column_fn, data_type: str, inputs) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        (
            IntegerType(),
            {"7": 7, "-07": -7, "+2": 2},
            ["", " 7", "7\n", "1.5", "1.0", "2147483648", "x"],
        ),
        (
            DoubleType(),
            {"12.00": 12, "-.5": -0.5, "3": 3, "1.0E7": 1e7},
            ["$3", "1,200", "NaN", "5d", ".", "1e999"],
        ),
        (
            DoubleType(),
            {"1e100": 1e100, "-1e-100": -1e-100, "1e0002": 100},
            ["-1e309", "9" * 400, "1e"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-5", "2024-01-05 10:00", "05/01/2024"],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, accepted, rejected):
    parsed = evaluate(
        spark, lambda text: parse_as(text, data_type), "string", [*accepted, *rejected]
    )
    assert parsed == [*accepted.values(), *[None] * len(rejected)]


def test_parse_json_rejects_malformed_input_and_wrong_top_level_type(spark):
    # The malformed documents are synthetic.
    valid = [
        "[]",
        ' [{"id": 1}] ',
        '[{"id": "wrong type"}]',
        '[null, {"other": {"deep": [1]}}]',
    ]
    invalid = [
        None,
        "",
        "null",
        "{}",
        '{"id": 1}',
        '[{"id": 1}',
        "[]]",
        "[]}",
        "[] []",
        "[{'id': 1}]",
        '[{"id": 1,}]',
    ]
    parsed = evaluate(
        spark,
        lambda text: parse_json(text, "array<struct<id: int>>"),
        "string",
        valid + invalid,
    )
    assert [document is not None for document in parsed] == [True] * len(valid) + [
        False
    ] * len(invalid)


@pytest.mark.parametrize(
    "schema", ["struct<items: array<int>>", "array<struct<id: string>>"]
)
def test_parse_json_rejects_injection_into_wrapper_object(spark, schema):
    # Synthetic payloads that try to extend or close the wrapper object.
    payloads = [
        '{"kind":"List"},"items":[]',
        '{},"closed":true} junk',
        '[{"id":"a"}],"x":1',
        '{},"x":{}',
        '[],"x":[]',
    ]
    payloads += [
        '{},"x":null}}',
        '[],"x":null}}',
        '{}},"sealed":{"x":{}',
        '[]},"other":{"x":[]',
        "{}}}",
        "[]}}",
    ]
    assert evaluate(
        spark, lambda text: parse_json(text, schema), "string", payloads
    ) == [None] * len(payloads)


def test_format_bytes_uses_largest_unit_and_rounds_half_up(spark):
    expected = {
        None: None,
        0: "0 B",
        1023: "1023.0 B",
        1024: "1.0 KB",
        1279: "1.2 KB",
        1280: "1.3 KB",
        (1 << 20) - 1: "1024.0 KB",
        1 << 40: "1.0 TB",
        1 << 62: "4096.0 PB",
    }
    assert evaluate(spark, format_bytes, "long", expected) == list(expected.values())


def test_memory_settings_are_converted_to_mebibytes(spark):
    expected = {
        "512m": 512,
        "2G": 2048,
        "1gb": 1024,
        "300": 300,
        "2048k": 2,
        "1t": 1 << 20,
        "lots": None,
        None: None,
    }
    assert evaluate(spark, memory_setting_mib, "string", expected) == list(
        expected.values()
    )


def test_dates_and_times_use_utc_and_truncate_fractional_seconds(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
        for year in (1969, 2024)
    ]
    actual = evaluate(
        spark,
        lambda ts: F.struct(utc_date(ts), format_utc_time(ts)),
        "timestamp",
        timestamps,
    )
    assert actual == [
        (date(1969, 12, 31), "23:59:59"),
        (date(2024, 12, 31), "23:59:59"),
    ]


def test_full_outer_join_arrays_keeps_matched_and_unmatched_elements(spark):
    array_type = "array<struct<k: string, v: int>>"
    cases = [([("b", 1), ("a", 2)], [("c", 3), ("b", 4)]), (None, [("a", 1)]), ([], [])]
    actual = evaluate(
        spark,
        lambda s: full_outer_join_arrays(s["x"], s["y"], ["k"]),
        f"struct<x: {array_type}, y: {array_type}>",
        cases,
    )
    assert actual == [
        [(("a", 2), None), (("b", 1), ("b", 4)), (None, ("c", 3))],
        [(None, ("a", 1))],
        [],
    ]
