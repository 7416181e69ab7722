"""Structured Streaming jobs that incrementally update tables as pages, trades, bars and forecasts arrive."""
