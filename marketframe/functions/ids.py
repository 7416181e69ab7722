"""Deterministic identifiers that are stable across task retries and job restarts."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_replace, sha2, to_json


def stable_uuid(namespace: str, *key_cols: Column) -> Column:
    """Generate a name-based UUID (version 8, SHA-256) from a row's key columns."""
    name = to_json(array(lit(namespace), *(col.cast("string") for col in key_cols)))
    return regexp_replace(
        sha2(name, 256), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
