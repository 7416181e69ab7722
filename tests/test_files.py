"""Test round trips through CSV, JSON and a database. Corrupt files and edge-case symbols are synthetic."""

import json
from pathlib import Path

import pytest

from marketframe.functions.clock import utc_text
from marketframe.operators.trades import normalize_trade_columns
from marketframe.plans import daily, ingest, intraday
from marketframe.schemas import SECOND_VENDOR_BARS, TRADES
from marketframe.sources import csv_files, json_files
from tests.building import (
    START,
    bar,
    daily_bars,
    day,
    new_york_time,
    raw_bar,
    request_log,
    response,
    table,
)
from tests.comparing import values

EDGE_CASE_SYMBOLS = [
    "A.B",
    "a.b",
    "007",
    "NA",
    "null",
    " padded ",
    'say "x", y',
    "back\\slash",
    "Ü/%=",
    "#",
]


def test_feature_csv_round_trip_preserves_precision(spark, output):
    bars = [
        raw_bar(0, "09:30", 0.1, t="2025-03-03T14:30:00.000001Z"),
        raw_bar(6, "03:05", 1 / 3, h=None, v=2**40),
    ]
    responses = [
        response(f"{symbol},\nsecond line\r%0A", bars, symbol=symbol)
        for symbol in EDGE_CASE_SYMBOLS
    ]
    log_df = request_log(spark, [*responses, response("", bars)])
    cleaned_df = intraday.cleaned_log_features(log_df)
    assert values(
        intraday.export_features(cleaned_df, output), *cleaned_df.columns
    ) == values(cleaned_df, *cleaned_df.columns)


def test_feature_csv_is_sorted_by_time_and_invalid_time_reads_as_null(spark, tmp_path):
    log_df = request_log(
        spark, [response("a", [raw_bar(0, "09:35", 2), raw_bar(0, "09:30", 1)])]
    )
    csv_files.write_features(
        intraday.cleaned_log_features(log_df).coalesce(1), f"{tmp_path}/written"
    )
    text = next((tmp_path / "written").glob("*.csv")).read_text()
    assert [line.split(",")[10] for line in text.splitlines()] == [
        "trade_time",
        "09:30:00",
        "09:35:00",
    ]

    (tmp_path / "damaged.csv").write_text(text.replace(",09:35:00,", ",9h35,"))
    assert values(
        csv_files.read_features(spark, f"{tmp_path}/damaged.csv"), "close", "trade_time"
    ) == [(1, 34200), (2, None)]
    cases = [
        ("open,high", "high,open", "FAILED_READ"),
        ("2.000000", "2.0x", "FAILED_READ"),
        ("vwap", "x", "missing"),
    ]
    for index, (original, replacement, error_pattern) in enumerate(cases):
        (tmp_path / f"{index}.csv").write_text(text.replace(original, replacement))
        with pytest.raises(Exception, match=error_pattern):
            csv_files.read_features(spark, f"{tmp_path}/{index}.csv").collect()


def test_daily_history_writes_one_partition_per_symbol_with_bars(spark, output):
    expected_rows = [
        bar(1, "00:00", 1 / 3, symbol, low=None, volume=2**40)
        for symbol in [*EDGE_CASE_SYMBOLS, ""]
    ]
    bars_df = daily_bars(
        spark,
        [
            *expected_rows,
            bar(0, "23:59", 1.0, "EARLY"),
            bar(3, "00:00", 1.0, "LATE"),
            bar(1, "00:00", 1.0, "NO"),
        ],
    )
    result_df = daily.export_history(
        bars_df, day(1), day(2), output, [*EDGE_CASE_SYMBOLS, "", "EARLY", "LATE"]
    )
    assert values(result_df, *result_df.columns) == values(
        daily_bars(spark, expected_rows), *result_df.columns
    )
    assert len(
        list(Path(output).glob("daily_2025-03-04_to_2025-03-05/symbol=*"))
    ) == len(expected_rows)


def test_trades_round_trip_through_multiline_json_and_corrupt_files_are_reported(
    spark, tmp_path
):
    rows = [
        (
            symbol,
            "2025-03-03T14:30:00.123456789Z",
            2**62 + 1,
            1 / 3,
            0,
            "",
            "A",
            [" ", None],
            START,
        )
        for symbol in EDGE_CASE_SYMBOLS
    ]
    rows += [("", "", None, float("nan"), None, "\n", None, [], START)] * 2 + [
        ("A.B", *[None] * 7, START)
    ]
    trades_df = table(spark, TRADES, rows)
    json_files.write_trade_arrays(trades_df, f"{tmp_path}/files")
    text = next(tmp_path.glob("files/symbol=007/part-*")).read_text()
    assert list(json.loads(text)[0]) == list("cipstxz") and text.count("\n") > 7

    (tmp_path / "files/symbol=007/cut.json").write_text(text[:40])
    result_df = ingest.import_trades(spark, f"{tmp_path}/files", f"{tmp_path}/imported")
    assert values(result_df, *result_df.columns) == values(
        normalize_trade_columns(trades_df), *result_df.columns
    )
    [(symbol, file)] = values(
        spark.read.parquet(f"{tmp_path}/imported/unreadable_files"), "symbol", "file"
    )
    assert symbol == "007" and file.endswith("cut.json")


def vendor_rows(spark, *bars):
    """Build a second-vendor DataFrame from (day offset, close) tuples or raw payload strings."""

    def make_payload(day_offset, close):
        return json.dumps(
            {
                "TimeStamp": new_york_time(day_offset, "20:00").isoformat(),
                "Close": close,
                "open": 1,
                "Volume": "7",
            }
        )

    payloads = [bar if isinstance(bar, str) else make_payload(*bar) for bar in bars]
    return table(
        spark,
        SECOND_VENDOR_BARS,
        [(n, "AAA", payload, START) for n, payload in enumerate(payloads)],
    )


def test_second_vendor_rejects_only_rows_without_parseable_timestamp(spark, output):
    vendor_df = vendor_rows(
        spark,
        (0, 1),
        (0, "n/a"),
        (1, "2.5"),
        '{"TimeStamp":"2025-03-04"}',
        '{"TimeStamp":',
    )
    result_df = daily.normalize_second_vendor(vendor_df, output)
    assert values(result_df, "trade_date", "open", "close", "volume") == [
        (day(0), None, None, 7),
        (day(1), None, 2.5, 7),
    ]
    rejected_df = spark.read.parquet(f"{output}/vendor_rows/outcome=rejected")
    assert values(rejected_df, "row_id", "reason") == [
        (3, "unreadable time"),
        (4, "not a JSON object"),
    ]


def test_empty_second_vendor_input_is_logged(spark, output, caplog):
    assert daily.normalize_second_vendor(vendor_rows(spark), output).isEmpty()
    assert "no rows" in caplog.text


def test_merge_fills_gaps_from_second_vendor_and_is_idempotent(spark, tmp_path):
    first_vendor_df = daily_bars(
        spark,
        [
            bar(n, "00:00", close)
            for n, close in enumerate([100.0, float("nan"), 0.0, 4.0])
        ],
    )
    second_vendor_df = vendor_rows(spark, (0, 101), (1, 2), (2, 3), (3, None), (4, 5))
    for load_id in ("once", "again"):
        merged_df = daily.merge_vendors(
            first_vendor_df,
            second_vendor_df,
            f"{tmp_path}/bars",
            load_id,
            f"{tmp_path}/rejects",
        )
        assert values(
            merged_df, "source", "close", "close_gap_bps", by="trade_date"
        ) == [
            ("first", 100, 100),
            ("second", 2, None),
            ("first", 0, None),
            ("first", 4, None),
            ("second", 5, None),
        ]
