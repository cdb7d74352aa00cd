"""Edge case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from fieldtally.functions import geo, json_text, points, text, times
from tests.support import at, collect_ordered


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    """Apply a column function to each key of `cases` and return the results keyed by input."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    results = collect_ordered(df.select(column_fn(col("value")).alias("result")))
    return {value: result for value, (result,) in zip(cases, results)}


def test_parse_instant_accepts_only_iso_8601(spark):
    cases = {
        "2025-11-09T20:30:00-06:00": at("2025-11-10 02:30"),
        "2025-11-09T20:30:00.250Z": at("2025-11-09 20:30:00.250"),
        "2025-11-09T20:30:00+0530": at("2025-11-09 15:00"),
        "2025-11-09T20:30:00": at("2025-11-09 20:30"),
        "2025-11-09 20:30:00+02": at("2025-11-09 18:30"),
        "2025-11-09T20:30Z": at("2025-11-09 20:30"),
        "2025-11-09": at("2025-11-09 00:00"),
        **dict.fromkeys(
            ["", None, "2025", "T10:00:00", "now", "2025-02-30T00:00:00Z", "soon"]
        ),
    }
    assert evaluate(spark, times.parse_instant, cases) == cases


def test_parse_date_requires_complete_date(spark):
    cases = {
        "2025-11-09": date(2025, 11, 9),
        **dict.fromkeys(["", None, "2025-11", "2025-13-01", "2025-11-09 or so"]),
    }
    assert evaluate(spark, times.parse_date, cases) == cases


def test_day_and_hour_truncation_uses_utc(spark):
    day_cases = {
        at("2025-11-09 23:59:59.999999"): date(2025, 11, 9),
        at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    hour_cases = {at("2025-11-09 10:59:59"): at("2025-11-09 10:00")}
    assert evaluate(spark, times.utc_day, day_cases, "timestamp") == day_cases
    assert evaluate(spark, times.utc_hour, hour_cases, "timestamp") == hour_cases


def test_leading_number_parses_numeric_prefix(spark):
    cases = {
        "9.9N": 9.9,
        " \t-84.25 ": -84.25,
        ".5": 0.5,
        "+7.": 7.0,
        "1e2x": 100.0,
        "1e": 1.0,
        "0x1F": 0.0,
        **dict.fromkeys(["hidden", "", "-", "NaN", "Infinity", None]),
    }
    assert evaluate(spark, geo.leading_number, cases) == cases


@pytest.mark.parametrize(
    ("a", "b", "meters"),
    [
        ((0, 0), (0, 1), 111_194.93),
        ((0, 179.9999), (0, -179.9999), 22.24),
        ((90, 0), (90, 120), 0),
        ((10, 20), (-10, -160), 20_015_086.80),
    ],
)
def test_euclidean_distance_matches_great_circle_chord(spark, a, b, meters):
    endpoints = (
        array(*geo.cartesian_meters(geo.Coordinates(*map(lit, point))))
        for point in (a, b)
    )
    distance = math.dist(*spark.range(1).select(*endpoints).first())
    assert distance == pytest.approx(geo.chord_meters(meters), rel=1e-7, abs=0.01)


def test_whole_points_rounds_half_away_from_zero(spark):
    cases = {Decimal("2.5"): 3, Decimal("-2.5"): -3, Decimal("2.499999"): 2, None: None}
    assert evaluate(spark, points.whole_points, cases, "decimal(18,6)") == cases


def test_only_blank_emails_are_replaced(spark):
    # The addresses are synthetic test data.
    clean_cases = {
        " Ana@x.example ": " Ana@x.example ",
        "\t": "\t",
        **dict.fromkeys([None, "", "   "], text.PLACEHOLDER_EMAIL),
    }
    key_cases = {
        "ÉVA@x.example": "éva@x.example",
        text.PLACEHOLDER_EMAIL.upper(): None,
        " ": None,
    }
    assert evaluate(spark, text.clean_email, clean_cases) == clean_cases
    assert evaluate(spark, text.email_key, key_cases) == key_cases


def test_format_note_renders_nulls_as_empty_strings(spark):
    df = spark.createDataFrame(
        [("Ana", 3), (None, -1), ("Bo", None)], "name string, n bigint"
    )
    notes = collect_ordered(df.select(text.format_note(col("name"), col("n"))))
    assert notes == [("Ana — 3 pts",), (" — -1 pts",), ("Bo —  pts",)]


def test_extract_text_fields_returns_null_unless_valid_json_object(spark):
    # The malformed JSON strings are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1,"b":',
        '{"a":1,}',
        '{"a":1,"b":NaN}',
        '{"a":"\\q"}',
        "{'a':1}",
    ]
    cases = {
        ' {\n"a" : 1 } ': {"a": "1"},
        '{"a":"x","flaw":1,"complete":false}': {"a": "x"},
        '{"A":1,"b":{"a":2}}': {"a": None},
        '{"a":1,"a":2}': {"a": "2"},
        **dict.fromkeys([*malformed, '[{"a":1}]', "[]", "null", "3", '"a"', "", None]),
    }
    assert (
        evaluate(spark, lambda value: json_text.extract_text_fields(value, "a"), cases)
        == cases
    )
