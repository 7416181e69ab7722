"""Exchange time zone, trading hours, and shared column names and labels."""

from dataclasses import dataclass
from datetime import time

SESSION_KEYS = ["symbol", "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV = [*PRICE_COLUMNS, "volume"]

# Direction labels, in the same order as the class probabilities.
DIRECTIONS = ("DOWN", "UNCHANGED", "UP")

NOON = time(12, 0)


@dataclass(frozen=True)
class MarketHours:
    """An exchange's time zone and regular trading hours.

    Bars are timestamped at their start, so the closing price comes from the last bar at or before ``last_bar``.
    """

    zone: str = "America/New_York"
    open: time = time(9, 30)
    last_bar: time = time(15, 55)
    close: time = time(16, 0)


NEW_YORK = MarketHours()


def time_to_seconds(time_of_day: time) -> int:
    """Convert a time of day to seconds since midnight, the unit of every ``trade_time`` column."""
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second
