"""Test column expressions on hand-computed cases. Malformed strings are synthetic."""

import uuid
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketframe.functions import arrays, clock, ids, numeric, payloads, urls
from marketframe.market import DIRECTIONS, NEW_YORK
from tests.building import table
from tests.comparing import values

NAN, INFINITY = float("nan"), float("inf")


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, data_type="string"):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = table(spark, f"n int, given {data_type}", enumerate(inputs))
        assert values(
            df.withColumn("found", function(col("given"))), "found", by="n"
        ) == list(expected)

    return assert_cases


def test_exchange_local_time_handles_dst(check):
    winter = utc(2024, 3, 8, 14, 30)
    summer = utc(2024, 3, 11, 13, 30)
    evening = utc(2024, 3, 9, 0, 59, 59, 999999)
    check(
        lambda ts: clock.seconds_since_midnight(ts, NEW_YORK.zone),
        {winter: 34200, summer: 34200, evening: 71999},
        "timestamp",
    )
    cases = {evening: date(2024, 3, 8), utc(1970, 1, 1, 1): date(1969, 12, 31)}
    check(lambda ts: clock.local_date(ts, NEW_YORK.zone), cases, "timestamp")


def test_day_start_is_midnight_in_exchange_timezone(check):
    cases = {
        date(2024, 3, 10): utc(2024, 3, 10, 5),
        date(2024, 3, 11): utc(2024, 3, 11, 4),
    }
    check(lambda day: clock.day_start(day, NEW_YORK.zone), cases, "date")


def test_minutes_since_open_cover_regular_hours_only(check):
    cases = {33900: None, 34200: 0, 34259: 0, 57600: 390, 57601: None}
    check(lambda seconds: clock.minutes_since_open(seconds, NEW_YORK), cases, "int")


def test_formats_and_parses_time_strings(check):
    check(
        clock.clock_text,
        {0: "00:00:00", 34205: "09:30:05", 86399: "23:59:59", None: None},
        "int",
    )
    check(
        clock.parse_clock,
        {"09:30:05": 34205, "24:00:00": None, "9:30": None, "noon": None},
    )
    check(
        clock.utc_text,
        {utc(2025, 1, 31, 14, 30, 0, 999999): "2025-01-31T14:30:00Z"},
        "timestamp",
    )


def test_parse_utc_instant_accepts_only_valid_utc_timestamps(check):
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-03T24:00:00Z",
        "2025-03-03T23:59:60Z",
        "2025-03-03T14:30:01.Z",
        "",
    ]
    unsupported = [
        "2025-03-03 14:30:01Z",
        "2025-03-03T14:30:01",
        "2025-03-03T14:30:01+00:00",
        "2025-03-03T14:30:01Z\n",
    ]
    truncated = {"2025-03-03T14:30:01.123456999Z": utc(2025, 3, 3, 14, 30, 1, 123456)}
    check(
        clock.parse_utc_instant,
        truncated
        | dict.fromkeys([*invalid, *unsupported, "2025-03-03T14:30:01.1234567891Z"]),
    )


def test_epoch_nanos_preserves_variable_length_fractional_seconds(check):
    def parse_nanos(text):
        return clock.epoch_nanos(
            clock.parse_utc_instant(text), clock.sub_microsecond_nanos(text)
        )

    fractions = {
        "": 0,
        ".5": 500_000_000,
        ".1234567": 123_456_700,
        ".12345678": 123_456_780,
        ".000000001": 1,
    }
    cases = {
        f"1970-01-01T00:00:01{fraction}Z": 10**9 + value
        for fraction, value in fractions.items()
    }
    check(
        parse_nanos,
        cases | {"1969-12-31T23:59:59.999999999Z": -1, "9999-01-01T00:00:00Z": None},
    )


def test_parse_zoned_instant_requires_utc_offset(check):
    equivalent = [
        "2025-03-03T14:30:00Z",
        "2025-03-03T09:30:00-05:00",
        "2025-03-03T15:30:00+0100",
        "2025-03-03T14:30Z",
    ]
    no_offset = ["2025-03-03T14:30:00", "2025-03-03", "now", "2025-03-03T14:30:00 EST"]
    check(
        clock.parse_zoned_instant,
        dict.fromkeys(equivalent, utc(2025, 3, 3, 14, 30)) | dict.fromkeys(no_offset),
    )


def test_json_is_valid_only_as_single_complete_document(check):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "[1,2]]",
        "[1],[2]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "",
        " ",
        "01",
    ]
    valid = {
        " [1] ": "array",
        "\n{}": "object",
        '"[]"': "scalar",
        "null": "scalar",
        '{"a":1,"a":2}': "object",
    }
    check(
        payloads.document_type, valid | dict.fromkeys(malformed, "text") | {None: None}
    )
    check(
        payloads.array_length,
        {
            "[]": 0,
            '[null,[1,2],{"a":1},"x"]': 4,
            "{}": None,
            '"[1]"': None,
            "[1],": None,
        },
    )


def test_invalid_array_element_does_not_affect_other_elements(check):
    document = '[{"a":1},7,{"A":2},{"a":"x"}]'
    check(
        lambda text: payloads.read_json(text, "array<struct<a:string>>"),
        [(document, [{"a": "1"}, None, {"a": None}, {"a": "x"}])],
    )


def test_parses_numeric_strings(check):
    invalid = ["n/a", "", "true", "NaN", "Infinity", "1d", "0x10", "1e999"]
    check(payloads.to_double, {"1.5": 1.5, "-2e2": -200.0} | dict.fromkeys(invalid))
    check(
        payloads.to_price,
        {"1.5": Decimal("1.5"), "1e12": None} | dict.fromkeys(invalid),
    )
    integers = {
        "300": 300,
        "300.0": 300,
        "3e2": 300,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    check(payloads.to_whole, integers | dict.fromkeys(["1.5", *invalid]))


def test_url_components_are_extracted_verbatim(check):
    endpoints = {
        f"{urls.VENDOR_URL}bars?x": "bars",
        f"{urls.VENDOR_URL.upper()}BARS?x": "BARS",
        f"{urls.VENDOR_URL}bars": None,
        f"{urls.VENDOR_URL}?x": None,
        "https://dataxfeed.example/v2/stocks/bars?x": None,
    }
    check(lambda url: urls.extract_endpoint(url, urls.VENDOR_URL), endpoints)
    symbols = {
        "u?symbols=A%2EB&symbols=C": "A%2EB",
        "u?symbols=&symbols=C": None,
        "u?xsymbols=A": None,
        "u?a&symbols=x=y": "x=y",
    }
    check(lambda url: urls.extract_query_param(url, "symbols"), symbols)


def test_nan_and_infinity_count_as_missing(check):
    check(
        numeric.finite_or_null,
        [(1.0, 1.0), (NAN, None), (-INFINITY, None), (None, None)],
        "double",
    )
    check(
        lambda value: numeric.clip(value, 2.0),
        [(1.0, 1.0), (NAN, 0.0), (-INFINITY, -2.0), (None, 0.0)],
        "double",
    )


def test_argmax_class_returns_first_class_on_tie(check):
    cases = [
        ([0.2, 0.4, 0.4], "UNCHANGED"),
        ([0.0, 0.0, 0.0], "DOWN"),
        ([0.1, 0.2, 0.7], "UP"),
        (None, None),
    ]
    check(
        lambda probabilities: arrays.argmax_class(probabilities, DIRECTIONS),
        cases,
        "array<double>",
    )


def test_stable_uuid_is_valid_and_distinguishes_composite_keys(spark):
    df = table(
        spark,
        "a string, b string",
        [("1", "23"), ("12", "3"), ("123", None), (None, "123"), ("1", "23")],
    )
    actual = values(
        df.select(ids.stable_uuid("test", col("a"), col("b")).alias("id")), "id"
    )
    assert len(set(actual)) == 4
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 8 for text in actual
    )
