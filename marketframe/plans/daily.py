"""Jobs that export daily bars and merge the data from both vendors."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketframe.market import NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.operators.bars import get_latest_bars, filter_bars
from marketframe.operators.second_vendor import (
    to_merged_schema,
    get_latest_per_date,
    parse_vendor_rows,
    build_second_vendor_upserts,
)
from marketframe.sources import csv_files
from marketframe.storage.folders import find_unused_path
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.outputs import quarantine_rejected, run_concurrently

logger = logging.getLogger(__name__)

FIRST_VENDOR, SECOND_VENDOR = VENDORS = ("first", "second")

_MERGED_SCHEMA = """symbol string, trade_date date, source string, open double, high double, low double, close double,
    volume bigint, close_gap_bps double"""


def export_history(
    daily_bars: DataFrame,
    start_date: date,
    end_date: date,
    output_dir: str,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Write the latest bar versions in a date range as CSV per symbol, then read them back and return them."""
    bars = get_latest_bars(filter_bars(daily_bars, start_date, end_date, symbols))
    export_dir = csv_files.write_daily_history(bars, start_date, end_date, output_dir)
    return csv_files.read_daily_history(daily_bars.sparkSession, export_dir)


def normalize_second_vendor(
    rows: DataFrame, output_dir: str, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Return the second vendor's latest bars in the common schema, quarantining invalid rows in ``output_dir``."""
    if rows.isEmpty():
        logger.warning("the second vendor sent no rows")
    validated = quarantine_rejected(
        parse_vendor_rows(rows),
        find_unused_path(rows.sparkSession, f"{output_dir}/vendor_rows"),
    )
    return get_latest_per_date(validated.accepted, "row_id", hours)


def normalize_vendor_bars(rows: DataFrame, vendor: str, output_dir: str) -> DataFrame:
    """Convert either vendor's raw rows to the daily bar schema that the indicators expect."""
    if vendor not in VENDORS:
        raise ValueError(
            f"the vendor must be one of {', '.join(VENDORS)}, not {vendor!r}"
        )
    return rows if vendor == FIRST_VENDOR else normalize_second_vendor(rows, output_dir)


def merge_vendors(
    first_vendor_rows: DataFrame,
    second_vendor_rows: DataFrame,
    table_dir: str,
    load_id: str,
    output_dir: str,
) -> DataFrame:
    """Write the first vendor's bars to a table, then upsert the second's to fill gaps and record close differences."""
    table = KeyedTable(
        first_vendor_rows.sparkSession, table_dir, _MERGED_SCHEMA, SESSION_KEYS
    )
    first_vendor_bars = to_merged_schema(
        get_latest_per_date(first_vendor_rows, "bar_id"), FIRST_VENDOR
    )
    _, second_vendor_bars = run_concurrently(
        table.spark,
        lambda: table.replace(first_vendor_bars, f"{load_id} from the first vendor"),
        lambda: normalize_second_vendor(second_vendor_rows, output_dir),
    )
    table.upsert(
        build_second_vendor_upserts(table.read(), second_vendor_bars),
        f"{load_id} from the second vendor",
    )
    return table.read()
