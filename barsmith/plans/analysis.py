"""Analyses of daily returns over refined rows, from the landed history or a registered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import returns
from barsmith.plans.defaults import DEFAULT_TICKER
from barsmith.plans.refinement import refined_rows
from barsmith.session import run_dir
from barsmith.sources import tables


def ticker_risk_report(spark: SparkSession, root: str, benchmark: str = DEFAULT_TICKER, table: str | None = None) -> DataFrame:
    return returns.risk_report(refined_rows(spark, root, table), benchmark)


def moving_average_backtest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return returns.moving_average_backtest(refined_rows(spark, root, table))


def watchlist_entry_prices(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return returns.watchlist_entry_prices(tables.watchlist(spark, root), refined_rows(spark, root, table))


def similar_tickers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return returns.similar_tickers(refined_rows(spark, root, table))


def active_tickers_any_period(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store one summary of active tickers per month, then answer every span of months from those."""
    path = f"{run_dir(spark, 'monthly_activity')}/summaries"
    returns.monthly_activity(refined_rows(spark, root, table)).write.parquet(path)
    return returns.active_tickers(spark.read.parquet(path))
