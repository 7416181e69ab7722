"""Helpers for starting streaming queries with exactly-once semantics, including across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketframe.operators.partitioning import (
    SHUFFLE_PARTITIONS,
    get_target_parallelism,
)
from marketframe.storage.keyed_table import KeyedTable

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk, and changelogs keep checkpoints small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"1 minute"``, or with ``availableNow`` if None.

    The checkpoint is stored in the output ``folder``, since the output's batch IDs are specific to that checkpoint.
    ``STATE_SETTINGS`` apply unless the session overrides them. A query copies its configuration at startup, so the
    defaults are unset afterwards.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        **STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_target_parallelism(spark)),
    }
    temporary_conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in temporary_conf.items():
        spark.conf.set(name, value)
    try:
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for name in temporary_conf:
            spark.conf.unset(name)


def upsert_changes(
    changes: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation's updated rows into ``table`` on each micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"batch {batch_id}"
        if table.has(load_name):
            # The load is already committed, but Spark commits the state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, load_name)
        table.fold_recent()

    return start(
        table.spark,
        changes.writeStream.outputMode("update").foreachBatch(write_batch),
        table.path,
        every,
    )
