"""Writers for job outputs. They never overwrite: writing to an existing path raises an error."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

logger = logging.getLogger(__name__)

# Spark decodes thousands of rows per batch, but a batch never spans row groups, so small ones bound reader memory.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 * 1024 * 1024)}


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def write_table(rows: DataFrame, path: str, large_rows: bool = False) -> DataFrame:
    """Write rows to Parquet and read them back. Set ``large_rows`` if a row holds thousands of values."""
    rows.write.options(**(SMALL_ROW_GROUPS if large_rows else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_findings(rows: DataFrame, path: str, description: str) -> int:
    """Write rows that need review, log a warning if there are any, and return the row count."""
    count = write_table(rows, path).count()
    if count:
        logger.warning("%d %s; see %s", count, description, path)
    return count


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to ``folder/NAME`` concurrently and return the written tables by name."""
    spark = next(iter(reports.values())).sparkSession
    write_jobs = [
        partial(write_table, df, f"{folder}/{name}") for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *write_jobs)))


def quarantine_rejected(validated_df: DataFrame, folder: str) -> ValidationResult:
    """Split rows into rejected (non-null ``reason``) and accepted, in a single pass over the input.

    They are written to the ``folder/outcome=rejected`` and ``folder/outcome=accepted`` partitions.
    """
    tagged_df = validated_df.withColumn(
        "outcome", when(col("reason").isNull(), "accepted").otherwise("rejected")
    )
    tagged_df.write.partitionBy("outcome").parquet(folder)
    stored_df = validated_df.sparkSession.read.schema(tagged_df.schema).parquet(folder)
    return ValidationResult(
        accepted=stored_df.filter(col("outcome") == "accepted").drop(
            "outcome", "reason"
        ),
        rejected=stored_df.filter(col("outcome") == "rejected").drop("outcome"),
    )
