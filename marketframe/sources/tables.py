"""Readers that load the standard Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import TABLES, require_columns


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table under ``folder``. It may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema. Missing columns raise an error instead of being read as null."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table by name."""
    return read_parquet(spark, table_path(folder, name), TABLES[name])
