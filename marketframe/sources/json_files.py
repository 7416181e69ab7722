"""JSON I/O for trades and quotes: JSON Lines for exports, and pretty-printed arrays for human-readable output."""

from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from marketframe.functions.numeric import nan_to_null

_EXPORT_SCHEMA = "task_id bigint, symbol string, kind string, page_number int, position int, record variant"
_TRADE_FIELDS = ("c", "i", "p", "s", "t", "x", "z")
_TRADE_FILE_SCHEMA = """c array<string>, i bigint, p double, s bigint, t string, x string, z string,
    unread string, symbol string"""


def run_folder_path(output_folder: str, prefix: str, run_time: datetime) -> str:
    """Return a run's output folder path, timestamped so that earlier runs are not overwritten."""
    return f"{output_folder}/{prefix}_{run_time:%Y-%m-%d_%H-%M-%S}"


def write_records(records: DataFrame, folder: str) -> None:
    """Write full variant records as JSON Lines partitioned by ``kind``, with their task, page number and position."""
    export_df = records.select(
        "task_id", "symbol", "kind", "page_number", "position", "record"
    )
    export_df.write.partitionBy("kind").json(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_records`. A malformed line fails the read instead of being silently lost."""
    return spark.read.schema(_EXPORT_SCHEMA).option("mode", "FAILFAST").json(folder)


def write_trade_arrays(trades: DataFrame, folder: str) -> None:
    """Write raw trades as pretty-printed JSON arrays partitioned by ``symbol``, which appears only in the path.

    Each file holds at most one Arrow batch, so a high-volume symbol is split across many tasks and files.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["symbol"].to_pylist(), batch["element"].to_pylist())
            for symbol, symbol_rows in groupby(rows, key=itemgetter(0)):
                body = ",\n".join(element for _, element in symbol_rows).replace(
                    "\n", "\n  "
                )
                yield pa.record_batch(
                    {"symbol": [symbol], "document": [f"[\n  {body}\n]"]}
                )

    trade_json = to_json(
        struct(*_TRADE_FIELDS), {"pretty": "true", "ignoreNullFields": "false"}
    )
    (
        trades.select("symbol", *_TRADE_FIELDS)
        .withColumn("p", nan_to_null(col("p")))
        .hint("rebalance", "symbol")
        .sortWithinPartitions("symbol")
        .select("symbol", trade_json.alias("element"))
        .mapInArrow(to_json_arrays, "symbol string, document string")
        .write.partitionBy("symbol")
        .option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_trade_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON arrays under ``folder/symbol=SYMBOL`` as one row per trade, taking ``symbol`` from the path.

    Corrupt records are returned as rows with a ``reason`` and their source ``file``.
    """
    options = {
        "multiLine": "true",
        "columnNameOfCorruptRecord": "unread",
        "allowSingleQuotes": "false",
    }
    is_corrupt = col("unread").isNotNull()
    return (
        spark.read.schema(_TRADE_FILE_SCHEMA)
        .options(**options)
        .json(folder)
        .select(
            coalesce("symbol", lit("")).alias("symbol"),
            *_TRADE_FIELDS,
            when(is_corrupt, col("_metadata.file_path")).alias("file"),
            when(is_corrupt, "not a JSON array of trades").alias("reason"),
        )
    )
