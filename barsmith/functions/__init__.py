"""Column expressions shared by the operators (all built-in Spark functions)."""

from barsmith.functions.columns import (
    calendar_keys,
    daily_range,
    direction,
    intraday_change_pct,
    is_missing,
    month_day_label,
    nanos_to_timestamp,
    stringify_timestamps,
    strip_exchange_suffix,
    trading_day,
)

__all__ = [
    "calendar_keys", "daily_range", "direction", "intraday_change_pct", "is_missing",
    "month_day_label", "nanos_to_timestamp", "stringify_timestamps", "strip_exchange_suffix",
    "trading_day",
]
