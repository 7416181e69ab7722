"""Streaming Parquet sources that read from a landing folder or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.partitioning import get_input_size
from marketframe.sources.tables import read_parquet
from marketframe.storage.folders import is_folder
from marketframe.storage.scratch import scratch_folder

# Maximum total file size per micro-batch. A micro-batch always includes at least one file.
BATCH_BYTES = 64 * 1024**3


def read_landing(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    num_batches: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job's output.

    Produces about ``num_batches`` micro-batches, or more if ``batch_bytes`` requires it. A folder with enough files is
    streamed in place. Otherwise the table is first split into smaller files in a scratch folder.
    """
    source_df = read_parquet(spark, path, schema)
    if get_input_size(source_df).files < num_batches or not is_folder(spark, path):
        path = scratch_folder(spark, "landing")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    return read_landing(
        spark,
        path,
        schema,
        min(batch_bytes, get_input_size(source_df).bytes // num_batches + 1),
    )
