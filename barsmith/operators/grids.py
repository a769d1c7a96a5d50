"""Date-by-ticker grids for the charts: values aligned on a common axis, NULL in gaps.

The axis (distinct dates or months) is bounded by the calendar, not by the data
volume: about 250 trading dates or 12 months per year. It is computed once as a
scalar subquery holding a sorted array, and every ticker row explodes it, so
the grid is built without a join between the axis and the tickers; the values
are then attached with an equi-join on (ticker, axis value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import month_day_label


def _axis_array(values: DataFrame, column: str):
    return values.select(F.sort_array(F.collect_set(column))).scalar()


def aligned_grid(refined: DataFrame, axis: str, value: str,
                 axis_values: DataFrame | None = None) -> DataFrame:
    """One row per (axis value, ticker) with ``value`` of that ticker, NULL when absent."""
    axis_values = axis_values if axis_values is not None else refined.select(axis)
    tickers = refined.select("ticker").distinct()
    grid = tickers.select("ticker", F.explode(_axis_array(axis_values, axis)).alias(axis))
    values = refined.groupBy("ticker", axis).agg(F.max(value).alias(value))
    return grid.join(values, on=["ticker", axis], how="left").select(axis, "ticker", value)


def price_series(refined: DataFrame) -> DataFrame:
    """Closes of every ticker on every observed trading date."""
    return aligned_grid(refined, "data_pregao", "preco_fechamento")


def monthly_close_series(refined: DataFrame) -> DataFrame:
    """Stored monthly mean close of every ticker in every observed month."""
    return aligned_grid(refined, "ano_mes", "media_fechamento_mes")


def recent_range_series(refined: DataFrame, n: int = 20) -> DataFrame:
    """Daily range of every ticker on the newest ``n`` distinct dates, labelled ``MM-dd``."""
    newest = refined.select("data_pregao").distinct().orderBy(F.desc("data_pregao")).limit(n)
    grid = aligned_grid(refined, "data_pregao", "amplitude_diaria", axis_values=newest)
    return grid.select("data_pregao", "ticker", month_day_label("data_pregao").alias("label"),
                       "amplitude_diaria")


def price_series_one_ticker(refined: DataFrame, ticker: str) -> DataFrame:
    """Close and moving average of one ticker over its own dates."""
    return (refined.where(F.col("ticker") == F.lit(ticker))
            .select("data_pregao", "preco_fechamento", "media_movel_5d")
            .orderBy("data_pregao"))


def session_gaps(refined: DataFrame) -> DataFrame:
    """Trading dates inside each ticker's listed span on which it has no bar.

    The span runs from the ticker's first to its last refined date; the dates
    are those on which any ticker traded. The calendar-bounded date axis is
    exploded per ticker and filtered to its span, then its own dates are
    removed with an anti join.
    """
    span = refined.groupBy("ticker").agg(F.min("data_pregao").alias("_first"),
                                         F.max("data_pregao").alias("_last"))
    axis = _axis_array(refined.select("data_pregao"), "data_pregao")
    expected = (span.select("ticker", "_first", "_last", F.explode(axis).alias("data_pregao"))
                .where((F.col("data_pregao") > F.col("_first"))
                       & (F.col("data_pregao") < F.col("_last")))
                .select("ticker", "data_pregao"))
    return expected.join(refined.select("ticker", "data_pregao"), ["ticker", "data_pregao"],
                         "left_anti")
