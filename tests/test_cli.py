"""Test running CLI jobs in sequence, with each job reading the files written by an earlier one."""

from unittest import mock

import pytest

from marketframe import cli
from marketframe.plans.request_log import RequestLog
from marketframe.sources import csv_files
from marketframe.sources.tables import read_table, table_path
from tests.comparing import values


def run_cli(job: str, **options) -> None:
    cli.main(
        [
            job,
            *(
                f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
                for name, value in options.items()
            ),
        ]
    )


def test_ingest_build_features_and_purge_end_to_end(spark, tables, tmp_path):
    tasks = table_path(tables, "fetch_tasks")
    pages = table_path(tables, "vendor_pages")
    log = f"{tmp_path}/log"
    run_cli(
        "ingest-to-log",
        tasks=tasks,
        recorded=pages,
        log=log,
        load="first",
        output=tmp_path / "report",
    )
    assert (
        RequestLog(spark, log).requests.read().count()
        == read_table(spark, tables, "vendor_pages").count()
    )
    run_cli("build-features", log=log, output=tmp_path / "features", clean_csv=True)
    assert not csv_files.read_features(spark, f"{tmp_path}/features/features").isEmpty()
    run_cli("purge-log", log=log, before="2100-01-01T00:00:00Z")
    assert RequestLog(spark, log).requests.read().isEmpty()


def test_ingest_accepts_planned_backfill_tasks(spark, tables, tmp_path):
    log = table_path(tables, "http_request_log")
    bars = table_path(tables, "daily_bars")
    run_cli(
        "plan-backfill",
        log=log,
        daily_bars=bars,
        first="2025-03-01",
        last="2025-03-21",
        output=tmp_path,
    )
    with mock.patch.object(
        cli, "HttpTransport", lambda headers: lambda url: (200, '{"bars": {}}')
    ):
        run_cli(
            "ingest-to-log",
            tasks=tmp_path / "tasks",
            log=tmp_path / "log",
            load="gaps",
            output=tmp_path,
        )
    requests_df = RequestLog(spark, f"{tmp_path}/log").requests.read()
    assert (
        values(requests_df, "url")
        == values(spark.read.parquet(f"{tmp_path}/tasks"), "url")
        != []
    )


def test_rejects_table_with_wrong_schema(spark, tables, output):
    with pytest.raises(ValueError, match="missing columns"):
        run_cli("build-features", log=table_path(tables, "trades"), output=output)


def test_rejects_timestamp_without_timezone(capsys):
    with pytest.raises(SystemExit):
        run_cli("purge-log", log="unused", before="2025-03-01")
    assert "needs Z or an offset" in capsys.readouterr().err
