"""Checkpointing and staging of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import is_local_mode
from marketframe.storage.outputs import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured, except in local mode, which uses a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="marketframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/marketframe/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage, preserving partitions and the row order within them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(
    rows: DataFrame, prefix: str, large_rows: bool = False
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads benefit from column pruning."""
    return write_table(rows, scratch_folder(rows.sparkSession, prefix), large_rows)
