"""Validation and version selection of landed raw bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import is_missing, trading_day
from barsmith.schemas import LATEST_BAR_COLUMNS

# Ranking of competing versions of one ticker-day, most significant first:
# the latest extraction wins; ties go to the greatest volume, then close, high,
# low and open. Struct comparison ranks NULL lowest and NaN highest.
VERSION_ORDER = ("data_extracao", "volume", "close", "high", "low", "open")

# Reasons a landed row is set aside, in the order they are tested.
NO_TICKER, BAD_DATE, NO_CLOSE = "no_ticker", "bad_date", "no_close"


# Feed column names to refined column names.
REFINED_NAMES = {"open": "preco_abertura", "close": "preco_fechamento", "high": "preco_maximo",
                 "low": "preco_minimo", "volume": "volume_negociado", "date": "data_pregao"}


def rename_bars(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename feed columns to refined names; a column the frame lacks is skipped."""
    mapping = mapping or REFINED_NAMES
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_bars(df: DataFrame) -> DataFrame:
    """Type renamed raw bars leniently: a bad value becomes NULL instead of failing.

    The date goes through text to its trading day; prices become double and
    volume long, a fractional volume text through a decimal first.
    """
    casts = {"data_pregao": trading_day("data_pregao")}
    for c in ("preco_abertura", "preco_fechamento", "preco_maximo", "preco_minimo"):
        casts[c] = F.col(c).cast("string").try_cast("double")
    volume = F.col("volume_negociado").cast("string")
    casts["volume_negociado"] = F.coalesce(volume.try_cast("long"),
                                           volume.try_cast("decimal(38,6)").try_cast("long"))
    return df.withColumns({k: v for k, v in casts.items() if k in df.columns})


def cast_landed(df: DataFrame) -> DataFrame:
    """Numbers that a feed wrote as text, typed leniently: what cannot be read becomes NULL.

    A volume loses its decimal part. Columns that are numbers already stay as they are.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    casts = {c: F.col(c).try_cast("double") for c in ("open", "high", "low", "close", "adj_close")}
    casts["volume"] = F.col("volume").try_cast("decimal(38,6)").try_cast("long")
    return df.withColumns({k: v for k, v in casts.items() if k in text})


def with_trading_day(bars: DataFrame, column: str = "data_pregao") -> DataFrame:
    return bars.withColumn(column, trading_day("date"))


def rejection_reason(bars_with_day: DataFrame) -> Column:
    """The first failing check of a row, NULL when the row is valid."""
    return (F.when(F.col("ticker").isNull(), F.lit(NO_TICKER))
             .when(F.col("data_pregao").isNull(), F.lit(BAD_DATE))
             .when(is_missing("close"), F.lit(NO_CLOSE)))


def valid_bars(bars: DataFrame) -> DataFrame:
    """Rows with a ticker, a trading day and a usable close; duplicates kept."""
    return (with_trading_day(bars)
            .where(F.col("ticker").isNotNull() & F.col("data_pregao").isNotNull()
                   & ~is_missing("close")))


def quarantine_invalid_bars(bars: DataFrame) -> DataFrame:
    """Landed rows that refinement drops, with the reason; other columns unchanged."""
    checked = with_trading_day(bars).withColumn("reason", rejection_reason(bars))
    return checked.where(F.col("reason").isNotNull()).select(*bars.columns, "reason")


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Rows with a ticker and a trading day, the day in ``data_pregao``."""
    return with_trading_day(bars).where(
        F.col("ticker").isNotNull() & F.col("data_pregao").isNotNull())


def pick_latest(keyed: DataFrame, priority: Column | None = None,
                keep_priority: bool = False) -> DataFrame:
    """Reduce keyed bars to the best-ranked version per (ticker, trading day)."""
    rank = [F.col(c) for c in VERSION_ORDER]
    if priority is not None:
        rank = [priority.alias("_priority")] + rank
    best = keyed.groupBy("ticker", "data_pregao").agg(F.max(F.struct(*rank)).alias("_best"))
    extra = ["_priority"] if priority is not None and keep_priority else []
    return best.select("ticker", "data_pregao",
                       *[F.col(f"_best.{c}").alias(c) for c in LATEST_BAR_COLUMNS[2:] + extra])


def latest_bar_per_day(bars: DataFrame, priority: Column | None = None) -> DataFrame:
    """One row per (ticker, trading day): the latest extracted version.

    Written as a grouped ``max`` over a struct of the ranking columns, so the
    reduction runs partially before the shuffle and a ticker polled many times
    a day (a hot key) collapses on the map side. Rows without a trading day or
    ticker are ignored. With ``priority`` (an integer column), rows of a higher
    priority win over any row of a lower one, whatever their extraction time.
    """
    return pick_latest(keyed_bars(bars), priority)
