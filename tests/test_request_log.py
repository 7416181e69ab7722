"""Tests for reading and updating the request log. The malformed payloads are synthetic."""

import random

import pytest

from marketframe.operators import log_reads
from marketframe.plans.request_log import RequestLog
from marketframe.schemas import DATA_POINTS
from tests.building import (
    START,
    after_start,
    log_calls,
    request_log,
    response,
    stopped_at,
    table,
)
from tests.comparing import values

LOG_COLUMNS = "id", "request_time", "response_time", "url", "http_response"


def make_data_points(spark, *points):
    """Build data points from (request ID, payload) tuples, each with an optional type and seconds after ``START``."""
    with_defaults = [(*point, *("trade", 0)[len(point) - 2 :]) for point in points]
    rows = [
        (f"p{n:03}", request_id, point_type, payload, after_start(seconds))
        for n, (request_id, payload, point_type, seconds) in enumerate(with_defaults)
    ]
    return table(spark, DATA_POINTS, rows)


def random_calls(count: int) -> list[tuple]:
    rng = random.Random(2)
    call_types = ["start", "complete", "point", "Start"]
    return [
        (
            rng.choice(call_types),
            f"r{rng.randrange(60)}",
            rng.choice([f"text {n}"] * 4 + [None]),
        )
        for n in range(count)
    ]


def apply_calls_sequentially(
    existing_rows: list[dict], calls: list[tuple]
) -> tuple[list, list, list]:
    """Apply calls in order and return the log rows, rejected start/complete call IDs and data point outcomes."""
    log = {row["id"]: [row[name] for name in LOG_COLUMNS] for row in existing_rows}
    rejected_ids = []
    outcomes = []
    for call_id, (call_type, request_id, payload) in enumerate(calls):
        if call_type == "start" and payload is not None and request_id not in log:
            log[request_id] = [
                request_id,
                after_start(1000 - call_id),
                None,
                payload,
                None,
            ]
        elif call_type == "complete" and request_id in log:
            log[request_id][2], log[request_id][4] = (
                after_start(1000 - call_id),
                payload,
            )
        elif call_type == "point":
            outcomes.append(
                "orphan"
                if request_id not in log
                else "incomplete" if payload is None else "stored"
            )
        elif call_type in ("start", "complete"):
            rejected_ids.append(call_id)
    return sorted(map(tuple, log.values())), rejected_ids, outcomes


@pytest.mark.parametrize(
    "stopping_table", ["http_request_log", "refused_calls", "data_points"]
)
def test_calls_apply_in_order_exactly_once_after_retry(spark, output, stopping_table):
    existing_rows = [response(f"r{n}", "[]") for n in range(12)]
    calls = random_calls(300)
    log = RequestLog(spark, output)
    calls_df = log_calls(spark, calls)
    log.take_over(request_log(spark, existing_rows))

    def run_load():
        log.apply_calls(calls_df, "calls")
        return log.append_points(calls_df, "calls")

    with stopped_at(f"/{stopping_table}/"):
        run_load()
    outcomes = run_load()

    expected_log, expected_rejected_ids, expected_outcomes = apply_calls_sequentially(
        existing_rows, calls
    )
    assert values(log.requests.read(), *LOG_COLUMNS) == expected_log
    assert values(log.refused_calls.read(), "call_id") == expected_rejected_ids
    assert values(outcomes, "outcome", by="call_id") == expected_outcomes
    assert log.points.read().count() == expected_outcomes.count("stored")
    assert log.refused_points.read().count() == len(
        expected_outcomes
    ) - expected_outcomes.count("stored")


def test_overlapping_load_skips_already_processed_calls(spark, output):
    log = RequestLog(spark, output)
    calls_before_start = [("complete", "a", "[]"), ("point", "a", "{}")]
    calls = [
        *calls_before_start,
        ("start", "a", "url"),
        ("point", "a", "{}"),
        ("start", "b", "url"),
    ]
    for load, count in (("first", 4), ("overlapping", 5)):
        log.apply_calls(log_calls(spark, calls[:count]), load)
        log.append_points(log_calls(spark, calls[:count]), load)
    assert values(log.requests.read(), "id", "http_response") == [
        ("a", None),
        ("b", None),
    ]
    assert (
        values(log.refused_calls.read(), "call_id") == [0]
        and log.points.read().count() == 1
    )


def test_interrupted_purge_leaves_no_orphaned_points(spark, output):
    log = RequestLog(spark, output)
    requests = [
        response("old", None, request_time=after_start(-1)),
        response("new", None),
    ]
    log.take_over(
        request_log(spark, requests),
        make_data_points(spark, ("old", "{}"), ("new", "{}", "trade", -99)),
    )
    with stopped_at("/http_request_log/"):
        log.purge(START, "purge")
    assert values(log.points.read(), "id_request") == ["new"]
    for load in ("purge", "purge again"):
        log.purge(START, load)
        assert (
            values(log.requests.read(), "id")
            == values(log.points.read(), "id_request")
            == ["new"]
        )


def test_lookup_decodes_all_response_body_types(spark):
    bodies = {"a": "[1,2]", "b": "{}", "c": "3", "d": "[1,", "e": None, "f": "[]"}
    log = request_log(
        spark, [response(request_id, body) for request_id, body in bodies.items()]
    )
    actual = values(
        log_reads.look_up_requests(log, [*"abcdea", "unknown"]),
        "body_type",
        "record_count",
        by="id",
    )
    assert actual == [
        ("array", 2),
        ("object", None),
        ("scalar", None),
        ("text", None),
        (None, None),
    ]


def test_latest_requests_break_ties_by_ascending_id(spark):
    offsets = {"b": 5, "a": 5, "B": 5, "z": 9, "old": 0}
    log = request_log(
        spark,
        [
            response(request_id, None, request_time=after_start(seconds))
            for request_id, seconds in offsets.items()
        ],
    )
    assert values(log_reads.get_latest_requests(log, 3), "recency", "id") == [
        (1, "z"),
        (2, "B"),
        (3, "a"),
    ]


def test_list_points_filters_by_type_and_request(spark):
    points = make_data_points(
        spark,
        ("a", "late", "trade", 9),
        ("a", "quote", "quote", 1),
        ("a", "early", "trade", 1),
        ("b", "b"),
    )
    assert values(
        log_reads.list_points(points, "trade", ["a"]), "position", "data_point"
    ) == [
        (1, "early"),
        (2, "late"),
    ]
    filtered_by_table = log_reads.list_points(
        points, requests=table(spark, "wanted string", [("a",), ("a",)])
    )
    assert values(filtered_by_table, "data_point", by="position") == [
        "quote",
        "early",
        "late",
    ]


def test_point_parts_concatenate_to_full_nested_list(spark):
    log = request_log(spark, [response("busy", "[]"), response("idle", "[]")])
    points = make_data_points(
        spark, *(("busy", str(n), "trade", n % 3) for n in range(25)), ("unknown", "{}")
    )
    points_by_request = dict(
        values(log_reads.nest_points(log, points), "id", "points", by="id")
    )
    assert points_by_request["idle"] == [] and [
        int(p["data_point"]) for p in points_by_request["busy"]
    ] == sorted(range(25), key=lambda n: n % 3)
    assert values(
        log_reads.nest_points_in_parts(log, points, 10),
        "id",
        "part",
        "http_response",
        "points",
    ) == [
        ("busy", 1, "[]", points_by_request["busy"][:10]),
        ("busy", 2, None, points_by_request["busy"][10:20]),
        ("busy", 3, None, points_by_request["busy"][20:]),
        ("idle", 1, "[]", []),
    ]


def test_nest_points_filters_by_request_id(spark):
    log = request_log(
        spark, [response(request_id, "[]") for request_id in ("ab", "a", "b")]
    )
    points = make_data_points(
        spark,
        ("ab", "late", "quote", 9),
        ("ab", "early"),
        ("a", "other"),
        ("gone", "orphan"),
    )
    assert values(
        log_reads.nest_points(log, points, "ab"), "id", "points.data_point"
    ) == [("ab", ["early", "late"])]
    assert values(
        log_reads.nest_points(log, points, ["b", "b", "gone"]), "id", "point_count"
    ) == [("b", 0)]


def test_decoding_falls_back_only_for_missing_json_keys(spark):
    payloads = [
        '{"i":123456789012345678901,"p":null,"price":2,"volume":3,"timestamp":"x","note":"\\u00dc\\t"}',
        '{"I":1,"p":"n/a","price":2,"s":1.5,"volume":3}',
        "[1]",
        '{"p":',
    ]
    decoded = log_reads.decode_points(
        make_data_points(spark, *(("a", payload) for payload in payloads))
    )
    assert values(
        decoded, "record_id", "price", "size", "time_text", "note", "undecoded", by="id"
    ) == [
        ("123456789012345678901", 2.0, 3, "x", "Ü\t", None),
        ("unknown", None, None, None, None, None),
        ("unknown", None, None, None, None, "[1]"),
        ("unknown", None, None, None, None, '{"p":'),
    ]


def test_trades_and_points_are_reconciled_as_multisets(spark):
    log = [
        response("a", [{"i": 1}, {"i": 1}, {"i": 2}, None]),
        response("b", "{}"),
        response("no points", [{"i": 1}]),
    ]
    points = [
        ("a", '{"i":1,"x":null,"p":9}'),
        ("a", '{"i":"2"}'),
        ("a", "broken"),
        ("b", "{}"),
        ("unknown", "{}"),
    ]
    result = log_reads.reconcile_trades(
        request_log(spark, log),
        make_data_points(spark, *points, ("no points", "{}", "Trade")),
    )
    assert values(result, *result.columns) == [("a", 4, 3, 2, 1), ("b", 0, 1, 0, 1)]
