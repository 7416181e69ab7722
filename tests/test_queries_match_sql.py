"""Tests that each query with a SQL equivalent returns the same schema and rows as DuckDB."""

import pytest

from marketframe.operators import partitioning
from marketframe.queries import (
    daily,
    daily_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    request_log,
    request_log_sql,
    samples,
    samples_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    trades,
    trades_sql,
)
from tests.comparing import assert_same_table, run_sql

STATEMENTS = {
    ingest.request_plan: ingest_sql.REQUEST_PLAN,
    ingest.paged_scan: ingest_sql.PAGED_SCAN,
    ingest.resume_stopped_fetches: ingest_sql.RESUME_STOPPED_FETCHES,
    ingest.ingest_pages_to_log: ingest_sql.LOGGED_PAGES,
    ingest.ingest_record_points: ingest_sql.RECORD_POINTS,
    ingest.export_trades_quotes_json: ingest_sql.EXPORT_TRADES_QUOTES_JSON,
    ingest.page_records: ingest_sql.PAGE_RECORDS,
    ingest.record_hooks: ingest_sql.RECORD_HOOKS,
    request_log.merge_log_calls: request_log_sql.MERGE_LOG_CALLS,
    request_log.refused_log_calls: request_log_sql.REFUSED_LOG_CALLS,
    request_log.append_data_points: request_log_sql.APPEND_DATA_POINTS,
    request_log.cascade_purge: request_log_sql.CASCADE_PURGE,
    request_log.request_kinds: request_log_sql.REQUEST_KINDS,
    request_log.log_entry_lookup: request_log_sql.LOG_ENTRY_LOOKUP,
    request_log.recent_requests: request_log_sql.RECENT_REQUESTS,
    request_log.request_trade_points: request_log_sql.REQUEST_TRADE_POINTS,
    request_log.request_with_points: request_log_sql.REQUEST_WITH_POINTS,
    request_log.request_points_lookup: request_log_sql.CALLED_REQUESTS_WITH_POINTS,
    request_log.request_point_parts: request_log_sql.REQUEST_POINT_PARTS,
    request_log.decode_data_points: request_log_sql.DECODE_DATA_POINTS,
    request_log.log_audit: request_log_sql.LOG_AUDIT,
    request_log.reconcile_points: request_log_sql.RECONCILE_POINTS,
    features.typed_bars: features_sql.TYPED_BARS,
    features.plan_bar_backfill: features_sql.BAR_GAPS,
    features.intraday_features: features_sql.INTRADAY_FEATURES,
    features.clean_features_csv: features_sql.CLEAN_FEATURES,
    features.refresh_intraday_features: features_sql.INTRADAY_FEATURES,
    trades.typed_trades: trades_sql.TYPED_TRADES,
    trades.trades_to_bars: trades_sql.TRADES_TO_BARS,
    trades.trades_to_features: trades_sql.TRADES_TO_FEATURES,
    trades.tick_indicators: trades_sql.TICK_INDICATORS,
    sessions.rollup_minute_bars: sessions_sql.ROLLUP_MINUTE_BARS,
    sessions.minute_indicators: sessions_sql.MINUTE_INDICATORS,
    sessions.session_prices: sessions_sql.SESSION_PRICES,
    sessions.first_bar_per_session: sessions_sql.FIRST_BAR_PER_SESSION,
    sessions.reference_prices: sessions_sql.REFERENCE_PRICES,
    sessions.lookback_bars: sessions_sql.LOOKBACK_BARS,
    sessions.session_filter: sessions_sql.BARS_OF_FETCHED_SESSIONS,
    sessions.session_fill: sessions_sql.SESSION_FILL,
    sessions.coverage_profile: sessions_sql.COVERAGE_PROFILE,
    sessions.session_completeness: sessions_sql.SESSION_COMPLETENESS,
    sessions.persistence_backtest: sessions_sql.PERSISTENCE_BACKTEST,
    daily.daily_history_csv: daily_sql.DAILY_HISTORY,
    daily.describe_daily_bars: daily_sql.DESCRIBE_DAILY_BARS,
    daily.head_tail_bars: daily_sql.HEAD_TAIL_BARS,
    daily.trading_calendar: daily_sql.TRADING_CALENDAR,
    daily.daily_indicators: daily_sql.DAILY_INDICATORS,
    daily.weekly_indicators: daily_sql.WEEKLY_INDICATORS,
    daily.daily_trend_indicators: daily_sql.DAILY_TREND_INDICATORS,
    daily.refresh_daily_macd: daily_sql.DAILY_MACD,
    daily.second_vendor_normalize: daily_sql.SECOND_VENDOR_BARS,
    daily.merge_vendor_daily_bars: daily_sql.MERGED_VENDOR_BARS,
    samples.sequences_close: samples_sql.SEQUENCES_CLOSE,
    samples.sequences_change: samples_sql.SEQUENCES_CHANGE,
    samples.sequences_direction: samples_sql.SEQUENCES_DIRECTION,
    samples.change_training_set: samples_sql.CHANGE_TRAINING_SET,
    samples.daily_training_set: samples_sql.DAILY_TRAINING_SET,
    evaluation.align_forecasts: evaluation_sql.ALIGN_FORECASTS,
    evaluation.forecast_basis_points: evaluation_sql.FORECAST_BASIS_POINTS,
    evaluation.forecast_metrics: evaluation_sql.FORECAST_METRICS,
    evaluation.bps_error_summary: evaluation_sql.BPS_ERROR_SUMMARY,
    evaluation.large_errors: evaluation_sql.LARGE_ERRORS,
    evaluation.monthly_errors: evaluation_sql.MONTHLY_ERRORS,
    evaluation.up_down_errors: evaluation_sql.UP_DOWN_ERRORS,
    evaluation.error_histogram: evaluation_sql.ERROR_HISTOGRAM,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.multitask_metrics: evaluation_sql.MULTITASK_METRICS,
    evaluation.early_stopping: evaluation_sql.EARLY_STOPPING,
    evaluation.best_run_per_symbol: evaluation_sql.BEST_RUN_PER_SYMBOL,
    streams.stream_page_log: ingest_sql.LOGGED_PAGES,
    streams.stream_trade_records: streams_sql.TRADE_RECORDS,
    streams.stream_trade_bars: streams_sql.MINUTE_TRADE_BARS,
    streams.stream_request_status: streams_sql.REQUEST_STATUS,
    streams.stream_session_features: streams_sql.SESSION_TOTALS,
    streams.stream_daily_upsert: streams_sql.DAILY_BAR_VERSIONS,
    streams.stream_forecast_errors: streams_sql.ERRORS_BY_CALENDAR_MONTH,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    expected = run_sql(STATEMENTS[query], tables)
    assert len(expected)
    assert_same_table(query(spark, tables).toArrow(), expected)


# Per-query row count thresholds at which some or all keys in the sample tables are treated as hot keys.
HOT_KEY_THRESHOLDS = {
    daily.daily_indicators: 0,
    daily.daily_trend_indicators: 0,
    daily.describe_daily_bars: 0,
    daily.refresh_daily_macd: 0,
    daily.weekly_indicators: 0,
    request_log.request_trade_points: 0,
    sessions.lookback_bars: 0,
    features.intraday_features: 60,
    trades.tick_indicators: 1500,
    trades.trades_to_bars: 3,
}


@pytest.mark.parametrize("query", HOT_KEY_THRESHOLDS, ids=lambda query: query.__name__)
def test_query_matches_sql_with_hot_keys(spark, tables, monkeypatch, query):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", HOT_KEY_THRESHOLDS[query])
    assert_same_table(
        query(spark, tables).toArrow(), run_sql(STATEMENTS[query], tables)
    )
