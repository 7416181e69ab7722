"""CSV import and export for features and daily bars. Round trips are lossless in any time zone."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StringType, StructField, StructType

from marketframe.functions.clock import clock_text, parse_clock
from marketframe.market import OHLCV
from marketframe.schemas import CLEAN_FEATURES, require_columns

# Cleaned features plus the label column required by the price and direction job.
LABELLED_FEATURES = f"{CLEAN_FEATURES}, direction string"

_DAILY_BARS = "bar_ts timestamp, open double, high double, low double, close double, volume bigint, symbol string"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "mode": "FAILFAST",
    # Validate the header against the schema. Otherwise different or reordered columns are read by position.
    "enforceSchema": "false",
    # Unquoted empty fields are always null. The default nullValue would also turn a quoted "" into null.
    "nullValue": "\0",
}

# Percent-encode line breaks in strings so that each row is a single line and large files stay splittable.
_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _replace_in_string_columns(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    def apply_replacements(name: str) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, col(name)
        )

    return df.withColumns(
        {
            name: apply_replacements(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def write_features(
    features: DataFrame, folder: str, schema: str = CLEAN_FEATURES
) -> None:
    """Write features as CSV with a header and ``trade_time`` as ``HH:mm:ss``, sorting each file by symbol and time."""
    columns = StructType.fromDDL(schema).names
    require_columns(features, columns, "the features")
    df = _replace_in_string_columns(
        features.select(columns).sortWithinPartitions("symbol", "bar_ts"), _ESCAPES
    )
    df.withColumn("trade_time", clock_text(col("trade_time"))).write.options(
        **_WRITE_OPTIONS
    ).csv(folder)


def read_features(
    spark: SparkSession, folder: str, schema: str = CLEAN_FEATURES
) -> DataFrame:
    """Read features from CSV, parsing ``trade_time`` back to seconds (null if unparseable).

    A missing column raises immediately. Any other malformed value fails the Spark job that reads it.
    """
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name == "trade_time" else f
            for f in StructType.fromDDL(schema)
        ]
    )
    require_columns(
        spark.read.options(**_CSV_OPTIONS).csv(folder), csv_schema.names, folder
    )
    raw_df = spark.read.schema(csv_schema).options(**_READ_OPTIONS).csv(folder)
    unescaped_df = _replace_in_string_columns(
        raw_df, [(escape, char) for char, escape in reversed(_ESCAPES)]
    )
    return unescaped_df.withColumn("trade_time", parse_clock(col("trade_time")))


def write_daily_history(
    bars: DataFrame, start_date: date, end_date: date, output_folder: str
) -> str:
    """Write time-sorted bars to ``daily_START_to_END/symbol=SYMBOL`` and return the date range's folder."""
    folder = f"{output_folder}/daily_{start_date.isoformat()}_to_{end_date.isoformat()}"
    df = (
        bars.select("bar_ts", *OHLCV, "symbol")
        .hint("rebalance", "symbol")
        .sortWithinPartitions("symbol", "bar_ts")
    )
    df.write.partitionBy("symbol").options(**_WRITE_OPTIONS).csv(folder)
    return folder


def read_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily bars from a date range's folder, taking ``symbol`` from the partition path."""
    df = spark.read.schema(_DAILY_BARS).options(**_READ_OPTIONS).csv(folder)
    return df.select("symbol", "bar_ts", *OHLCV).fillna("", ["symbol"])
