"""Standard corpus table schemas and helpers for preparing operator input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from marketframe.operators.partitioning import repartition_if_small
from marketframe.schemas import require_columns
from marketframe.sources.tables import read_parquet, table_path

CORPUS_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard corpus table by name."""
    return read_parquet(spark, table_path(folder, name), CORPUS_TABLE_SCHEMAS[name])


def sanitize_text(text: Column | str) -> Column:
    """Sanitize operator input by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column collisions, repartitioning if needed to use all cores."""
    require_columns(docs, ("doc_id", "text"), "documents")
    return repartition_if_small(docs.select("doc_id", "text"), "doc_id")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, so the result is independent of partitioning.

    The input is prefiltered to a few times that size; otherwise every task would send its own top ``max_rows`` rows.
    """
    unit_hash = shiftrightunsigned(xxhash64(key), 11) / float(2**53)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(unit_hash < fraction).orderBy(unit_hash, *df.columns).limit(max_rows)
    )
