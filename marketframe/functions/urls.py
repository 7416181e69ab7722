"""Build and parse vendor request URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    instr,
    lit,
    nullif,
    regexp_extract,
    substr,
)

VENDOR_URL = "https://data.feed.example/v2/stocks/"


def build_request_url(
    base_url: str, endpoint: Column, params: dict[str, Column]
) -> Column:
    """Build an endpoint URL. Query parameters are added in order without URL encoding; nulls are omitted."""
    pairs = [
        concat(lit(f"{name}="), value.cast("string")) for name, value in params.items()
    ]
    return concat(lit(base_url), endpoint, lit("?"), concat_ws("&", *pairs))


def extract_endpoint(url: Column, base_url: str) -> Column:
    """Extract the path between ``base_url`` (case-insensitive) and ``?``, or null if the URL does not match."""
    return nullif(
        regexp_extract(url, rf"^(?i:{re.escape(base_url)})([^?]+)\?", 1), lit("")
    )


def extract_query_param(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without URL decoding, or null if missing or empty."""
    query = substr(url, instr(url, "?") + 1)
    return nullif(
        regexp_extract(query, rf"(?:^|&){re.escape(name)}=([^&]*)", 1), lit("")
    )
