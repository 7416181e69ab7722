"""Tests for keyed tables, output writers and the shared scratch directory."""

import os
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from marketframe.storage import folders
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.load_log import APPEND, Load, LoadLog
from marketframe.storage.outputs import quarantine_rejected, write_table
from marketframe.storage.scratch import scratch_folder, shared_folder
from tests.building import day, stopped_at, table
from tests.comparing import values

SCHEMA = "key string, value int"


@pytest.fixture
def stored(spark, output):
    return KeyedTable(spark, output, SCHEMA, ["key"])


def rows(keyed_table, **pairs):
    return table(keyed_table.spark, SCHEMA, pairs.items())


def collect_as_dict(df) -> dict:
    return dict(values(df, "key", "value"))


def test_loads_apply_in_order_and_are_idempotent(stored):
    assert collect_as_dict(stored.read()) == {}
    stored.append(rows(stored, a=1, b=1), "first")
    stored.upsert(rows(stored, b=None, c=2), "second / with.odd name")
    stored.append(rows(stored, d=3), "third")
    stored.upsert(rows(stored, a=9), "second / with.odd name")
    assert (
        (stored.version(), stored.last_load()) == (3, "third")
        and stored.has("first")
        and not stored.has("second")
    )
    assert collect_as_dict(stored.read()) == {"a": 1, "b": None, "c": 2, "d": 3}
    assert collect_as_dict(stored.read(before="third")) == {"a": 1, "b": None, "c": 2}
    assert collect_as_dict(stored.read_load("third")) == {"d": 3}


def test_uncommitted_load_is_not_visible_and_can_be_retried(stored):
    stored.append(rows(stored, a=1), "first")
    with stopped_at("second"):
        stored.upsert(rows(stored, a=2), "second")
    assert collect_as_dict(stored.read()) == {"a": 1}
    stored.upsert(rows(stored, a=2), "second")
    assert collect_as_dict(stored.read()) == {"a": 2}
    assert len(stored.unused_folders()) == 1


def test_compaction_preserves_rows_and_load_history(stored):
    for number in range(3):
        stored.upsert(rows(stored, a=number), str(number))
    stored.compact()
    stored.upsert(rows(stored, a=0), "0")
    assert collect_as_dict(stored.read()) == {"a": 2}
    assert len(stored.unused_folders()) == 3


def test_recent_loads_are_compacted_in_tiers(stored):
    active_folder_counts = []
    for number in range(6):
        stored.upsert(
            rows(stored, latest=number, **{f"key {number}": number}), str(number)
        )
        stored.fold_recent(count=2)
        active_folder_counts.append(stored.version() - len(stored.unused_folders()))
    assert active_folder_counts == [1, 1, 2, 1, 2, 2]
    reopened = KeyedTable(stored.spark, stored.path, SCHEMA, ["key"])
    assert collect_as_dict(reopened.read()) == {
        "latest": 5,
        **{f"key {number}": number for number in range(6)},
    }


def test_check_unique_detects_duplicate_keys(stored):
    stored.append(rows(stored, a=1), "first")
    stored.append(rows(stored, a=2), "second")
    stored.append(rows(stored, b=3), "third")
    stored.check_unique("third")
    for load_name in (None, "second"):
        with pytest.raises(ValueError, match="more than once"):
            stored.check_unique(load_name)


def test_compaction_preserves_deletes_and_reinserts(stored):
    for load_name, pairs in (("first", {"a": 1, "b": 1}), ("second", {"c": 1})):
        stored.append(rows(stored, **pairs), load_name)
    stored.compact()
    stored.delete(rows(stored, a=1, b=1), "removal")
    stored.append(rows(stored, b=2), "return")
    assert collect_as_dict(stored.read_changes(after=3, through=5)) == {"b": 2}
    for run_compaction in (
        lambda: None,
        lambda: stored.fold_recent(count=2),
        stored.compact,
    ):
        run_compaction()
        assert collect_as_dict(stored.read()) == {"b": 2, "c": 1}
    assert stored.version() == 7 and stored.last_load() == "return"


def test_large_load_log_needs_few_directory_listings(spark, output):
    log = LoadLog(spark, output)
    for number in range(1, 101):
        log.commit(Load(number, APPEND, 0, 0, "attempt", f"load {number}"))
    with mock.patch.object(
        folders, "list_names", wraps=folders.list_names
    ) as list_names_spy:
        reopened = LoadLog(spark, output)
        assert (
            reopened.latest(),
            reopened.named("load 7").number,
            reopened.named("load 0"),
        ) == (100, 7, None)
    assert list_names_spy.call_count < 20


def test_read_matching_prunes_month_partitions(spark, output):
    schema = "trade_date date, value int"
    partitioned_table = KeyedTable(
        spark, output, schema, ["trade_date"], by_time="trade_date"
    )
    partitioned_table.append(
        table(spark, schema, [(day(0), 1), (day(1), 2), (day(40), 3)]), "first"
    )
    matched_df = partitioned_table.read_matching(
        table(spark, "trade_date date", [(day(1),)])
    )
    assert values(matched_df, "value") == [2]
    assert (
        "= 202503)], PushedFilters"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_table_fails_if_output_exists(spark, output):
    write_table(spark.range(1), output)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), output)


def test_rows_with_rejection_reason_are_quarantined(spark, output):
    result = quarantine_rejected(
        table(spark, "n int, reason string", [(1, None), (2, "odd")]), output
    )
    assert result.accepted.columns == ["n"] and values(result.accepted, "n") == [1]
    assert values(result.rejected, "n", "reason") == [(2, "odd")]


def session_without_setting(master: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_folder_uses_configured_checkpoint_dir():
    cluster_session = session_without_setting("yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_folder(cluster_session, "bars").startswith(
        "hdfs:///shared/marketframe/bars-"
    )


def test_local_mode_creates_and_reuses_shared_folder():
    local_session = session_without_setting("local[2]")
    assert os.path.isdir(shared_folder(local_session)) and shared_folder(
        local_session
    ) == shared_folder(local_session)
