"""Streams give their batch result whatever the order of arrival and wherever they stop."""

from pathlib import Path

import pytest

from marketframe.queries import ingest_sql, streams_sql
from marketframe.queries.ingest import logged_pages
from marketframe.schemas import MINUTE_BARS, TABLES
from marketframe.sources.tables import read_table, table_path
from marketframe.streaming import feeds
from marketframe.streaming.landing import read_landing, replay
from tests.building import (
    START,
    bar,
    after_start,
    minute_bars,
    page,
    stopped_at,
    table,
    task,
    vendor_pages,
)
from tests.comparing import assert_same_table, run_sql, values

JOBS = {
    feeds.log_pages: ("vendor_pages", ingest_sql.LOGGED_PAGES),
    feeds.keep_trade_bars: ("trades", streams_sql.MINUTE_TRADE_BARS),
    feeds.keep_request_status: ("log_calls", streams_sql.REQUEST_STATUS),
    feeds.keep_session_totals: ("minute_bars", streams_sql.SESSION_TOTALS),
    feeds.keep_daily_bars: ("daily_bars", streams_sql.DAILY_BAR_VERSIONS),
    feeds.keep_forecast_errors: ("forecasts", streams_sql.ERRORS_BY_CALENDAR_MONTH),
}


def write_landing_file(rows, folder) -> None:
    rows.coalesce(1).write.mode("append").parquet(str(folder))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_commit_change_nothing(
    spark, tables, tmp_path, output, job
):
    name, statement = JOBS[job]
    for part in read_table(spark, tables, name).randomSplit([1.0, 1.0, 1.0], seed=1):
        write_landing_file(part, tmp_path / "landing")
    static = (
        [read_table(spark, tables, "fetch_tasks")] if job is feeds.log_pages else []
    )

    def run():
        return job(
            read_landing(spark, f"{tmp_path}/landing", TABLES[name], 1), *static, output
        ).caught_up()

    with stopped_at("batch%201"):
        run()
    with stopped_at("batch%201", after_commit=True):
        run()
    kept = logged_pages(run()) if static else run()
    assert_same_table(kept.toArrow(), run_sql(statement, tables))


def test_resent_pages_add_no_trade_after_a_restart(spark, tables, tmp_path, output):
    pages = read_table(spark, tables, "vendor_pages")
    for arriving in (pages.sample(0.5, seed=1), pages):
        write_landing_file(arriving, tmp_path / "landing")
        kept = feeds.collect_trades(
            read_landing(spark, f"{tmp_path}/landing", TABLES["vendor_pages"]), output
        ).caught_up()
    assert_same_table(kept.toArrow(), run_sql(streams_sql.TRADE_RECORDS, tables))


def test_a_page_that_lands_twice_is_logged_once(spark, tmp_path, output):
    pages = [page(1, None, "a"), page(1, "a", None, requested_at=after_start(9))]
    for arriving in (pages[:1], [page(2, None, None)], pages):
        write_landing_file(vendor_pages(spark, arriving), tmp_path / "landing")
    landing = read_landing(
        spark, f"{tmp_path}/landing", TABLES["vendor_pages"], batch_bytes=1
    )
    kept = feeds.log_pages(
        landing, table(spark, TABLES["fetch_tasks"], [task(1)]), output
    ).caught_up()
    assert values(kept, "page_id") == [1, 2]


def test_a_revision_lowers_a_high_and_an_older_version_does_not_raise_it(
    spark, tmp_path, output
):
    highs = []
    for bar_id, high in ((2, 9), (3, 5), (1, 7)):
        write_landing_file(
            minute_bars(spark, [bar(0, "10:00", 1, high=high, bar_id=bar_id)]),
            tmp_path / "landing",
        )
        kept = feeds.keep_session_totals(
            read_landing(spark, f"{tmp_path}/landing", MINUTE_BARS), output
        ).caught_up()
        highs += values(kept, "high_since_open")
    assert highs == [9, 5, 5]


def test_a_replay_has_several_batches_and_leaves_the_session_as_it_was(
    spark, tables, output
):
    settings = spark.conf.getAll
    feed = feeds.keep_request_status(
        replay(spark, table_path(tables, "log_calls"), TABLES["log_calls"], 3), output
    )
    assert_same_table(
        feed.caught_up().toArrow(), run_sql(streams_sql.REQUEST_STATUS, tables)
    )
    assert len(feed.query.recentProgress) == 3
    assert any(Path(output).rglob("*.changelog"))
    assert spark.conf.getAll == settings


def test_batches_are_bounded_in_bytes_and_trades_stay_out_of_stream_state(
    spark, tmp_path, output
):
    def trade(time_text: str, price: float) -> tuple:
        return "AAA", time_text, 1, price, 10, None, None, None, START

    first = trade("2025-03-03T14:30:05Z", 2.0)
    late = trade("2025-03-03T14:30:01Z", 1.0)
    for arriving in ([first], [trade("2026-03-03T14:30:00Z", 9.0)], [first], [late]):
        write_landing_file(
            table(spark, TABLES["trades"], arriving), tmp_path / "landing"
        )
    feed = feeds.keep_trade_bars(
        replay(spark, f"{tmp_path}/landing", TABLES["trades"], 2, batch_bytes=1), output
    )
    assert values(feed.caught_up(), "open", "close", "volume") == [
        (1, 2, 20),
        (9, 9, 10),
    ]
    assert [progress["stateOperators"] for progress in feed.query.recentProgress] == [
        []
    ] * 4
