"""Scalar column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The exchange suffix the feed appends to every symbol.
EXCHANGE_SUFFIX = ".SA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trading_day(date_text: str | Column) -> Column:
    """Trading day from the first ten characters of a date text.

    The feed prints ``yyyy-MM-dd``, sometimes followed by a time and an offset.
    Anything whose first ten characters are not a valid calendar date
    (``NaT``, empty, ``2021-02-30``) gives NULL instead of failing the job.
    """
    head = F.substring(_col(date_text).cast("string"), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def is_missing(c: str | Column) -> Column:
    """NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def intraday_change_pct(close: str | Column = "close", open_: str | Column = "open",
                        scale: int = 4) -> Column:
    """Open-to-close change in percent, rounded half-up; NULL for a NULL or zero open."""
    close, open_ = _col(close), _col(open_)
    return F.when(open_ != 0, F.round(F.try_divide(close - open_, open_) * 100, scale))


def daily_range(high: str | Column = "high", low: str | Column = "low", scale: int = 4) -> Column:
    """High minus low, rounded half-up."""
    return F.round(_col(high) - _col(low), scale)


def calendar_keys(day: str | Column = "data_pregao") -> dict[str, Column]:
    """The month key ``yyyy-MM`` and the day partition key ``yyyy-MM-dd``."""
    day = _col(day)
    return {"ano_mes": F.date_format(day, "yyyy-MM"),
            "data_particao": F.date_format(day, "yyyy-MM-dd")}


def month_day_label(day: str | Column = "data_pregao") -> Column:
    """``MM-dd`` label of a date, as the range chart prints it."""
    return F.date_format(_col(day), "MM-dd")


def strip_exchange_suffix(symbol: str | Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Remove every literal occurrence of the suffix (not a regex, not anchored, no trim)."""
    return F.replace(_col(symbol), F.lit(suffix), F.lit(""))


def direction(value: str | Column) -> Column:
    """'up' for values >= 0, 'down' below 0, NULL for NULL or NaN."""
    value = _col(value)
    return (F.when(is_missing(value), F.lit(None).cast("string"))
            .when(value >= 0, F.lit("up"))
            .otherwise(F.lit("down")))


def nanos_to_timestamp(c: str | Column) -> Column:
    """A nanosecond count since the epoch (a timestamp read as long) as a timestamp."""
    c = _col(c)
    return F.timestamp_micros(F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000)))


def stringify_timestamps(df: DataFrame) -> DataFrame:
    """Cast every timestamp column, with or without zone, to string."""
    casts = {f.name: F.col(f.name).cast("string") for f in df.schema.fields
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    return df.withColumns(casts) if casts else df
