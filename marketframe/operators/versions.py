"""Choosing one of several versions of a row.

Both choices are aggregates, so each task reduces its own copies before the shuffle and a row that was sent a
billion times costs no more than any other. They work on streams as well.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], version: str, **totals: Column
) -> DataFrame:
    """Per key, the row with the highest ``version``, which must not tie, plus ``totals`` over all versions.

    Columns are chosen one by one, so those that no later step uses are never read.
    """
    chosen = [
        max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(
        *chosen, *(total.alias(name) for name, total in totals.items())
    )


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], *rank: Column | str
) -> DataFrame:
    """Per key, the whole row that ranks highest by several columns. Null ranks lowest."""
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(values, struct(*rank)).alias("row"))
        .select(*keys, "row.*")
    )
