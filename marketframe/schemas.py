"""Schema definitions for the standard tables, and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

PRICE = "decimal(18,6)"
MATRIX = "array<array<double>>"

TRADES = """symbol string, t string, i bigint, p double, s bigint, x string, z string, c array<string>,
    received_at timestamp"""

UNLABELLED_BARS = f"""bar_id bigint, symbol string, bar_ts timestamp, open {PRICE}, high {PRICE}, low {PRICE},
    close {PRICE}, volume bigint, number_of_trades bigint"""

MINUTE_BARS = f"{UNLABELLED_BARS}, direction string, loaded_at timestamp"

DAILY_BARS = """bar_id bigint, symbol string, bar_ts timestamp, open double, high double, low double,
    close double, volume bigint, fetched_at timestamp"""

SECOND_VENDOR_BARS = (
    "row_id bigint, symbol string, bar_json string, fetched_at timestamp"
)

FETCH_TASKS = """task_id bigint, symbol string, kind string, timeframe string, start_ts timestamp,
    end_ts timestamp, page_limit int"""

VENDOR_PAGES = """page_id bigint, task_id bigint, page_token string, url string, requested_at timestamp,
    received_at timestamp, http_status int, body string"""

REQUEST_LOG = "id string, request_time timestamp, response_time timestamp, url string, http_response string"

DATA_POINTS = "id string, id_request string, data_point_type string, data_point string, created_at timestamp"

LOG_CALLS = """call_id bigint, called_at timestamp, call_type string, request_id string, url string,
    data_point_type string, payload string"""

FORECASTS = """run_id bigint, symbol string, target_date date, reference_price double,
    predicted_change double, actual_change double, true_direction string, probabilities array<double>,
    scored_at timestamp"""

FIT_HISTORY = """run_id bigint, symbol string, epoch int, loss double, val_loss double, mae double,
    val_mae double"""

SAVED_MODELS = f"""run_id bigint, symbol string, saved_at timestamp, feature_mean array<double>,
    feature_scale array<double>, price_mean double, price_scale double, input_kernel {MATRIX},
    recurrent_kernel {MATRIX}, gate_bias array<double>, dense_kernel {MATRIX}, dense_bias array<double>,
    head_kernel {MATRIX}, head_bias array<double>"""

TABLES = {
    "trades": TRADES,
    "minute_bars": MINUTE_BARS,
    "daily_bars": DAILY_BARS,
    "second_vendor_bars": SECOND_VENDOR_BARS,
    "fetch_tasks": FETCH_TASKS,
    "vendor_pages": VENDOR_PAGES,
    "http_request_log": REQUEST_LOG,
    "data_points": DATA_POINTS,
    "log_calls": LOG_CALLS,
    "forecasts": FORECASTS,
    "fit_history": FIT_HISTORY,
    "saved_models": SAVED_MODELS,
}

_BACKWARD_FEATURES = f"""symbol string, id string, open {PRICE}, high {PRICE}, low {PRICE}, close {PRICE},
    volume bigint, number_of_trades bigint, bar_ts timestamp, trade_date date, trade_time int, vwap double,
    momentum_5 double, momentum_10 double, stddev_10 double, relative_volume_30 double,
    minutes_since_open int, bar_num int, high_since_open double, low_since_open double,
    cumulative_volume bigint"""

INTRADAY_FEATURES = f"""{_BACKWARD_FEATURES}, next_close double, next_bar_return double,
    open_at_930am double, close_at_4pm double, next_day_close_at_4pm double"""

CLEAN_FEATURES = f"{_BACKWARD_FEATURES}, open_at_930am double, close_at_4pm double"


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise ValueError(f"missing columns in {input_name}: {', '.join(missing)}")
