"""SQL expression builders shared by the DuckDB reference queries."""


def to_exchange_time(timestamp: str) -> str:
    """Convert a timestamp to New York local time."""
    return f"timezone('America/New_York', {timestamp})"


def trade_date_and_time(timestamp: str) -> str:
    """Derive the ``trade_date`` and ``trade_time`` columns from a timestamp."""
    local_ts = to_exchange_time(timestamp)
    seconds = f"hour({local_ts}) * 3600 + minute({local_ts}) * 60 + second({local_ts})"
    return f"{local_ts}::DATE AS trade_date, ({seconds})::INT AS trade_time"


def json_or_null(expr: str) -> str:
    """Parse a string as JSON, returning null if it is malformed."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def json_array_elements(expr: str) -> str:
    """Extract the elements of a JSON array as a list, returning an empty list for any other value."""
    return f"CASE WHEN json_type({expr}) = 'ARRAY' THEN json_extract({expr}, '$[*]') ELSE [] END"


def parse_utc_timestamp(expr: str) -> str:
    """A time like 2025-03-03T14:30:01.25Z, cut to microseconds; null for anything else."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def parse_zoned_timestamp(expr: str) -> str:
    """Parse an ISO 8601 timestamp with a Z suffix or UTC offset. Other formats return null."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def nan_to_null(expr: str) -> str:
    """Replace NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def finite_or_null(expr: str) -> str:
    """Cast a number or numeric string to a double, returning null unless it is finite."""
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def bigint_or_null(expr: str) -> str:
    """Cast a string to a bigint, returning null unless it is a whole number."""
    return f"CASE WHEN TRY_CAST({expr} AS DOUBLE) % 1 = 0 THEN TRY_CAST({expr} AS BIGINT) END"


def stable_uuid(namespace: str, *key_parts: str) -> str:
    """Derive a deterministic UUID from a row's key, matching the one the library generates."""
    hash_input = ", ".join(
        [f"'{namespace}'", *(f"({part})::VARCHAR" for part in key_parts)]
    )
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    replacement = r"\1-\2-8\3-a\4-\5"
    return f"regexp_replace(sha256(to_json([{hash_input}])::VARCHAR), '{pattern}', '{replacement}')"
