"""Report tables over refined bars: the SQL queries and the dashboard's numbers.

Each report is one grouped aggregation (partial aggregation before the
shuffle) or one sort; first and last values are taken with ``min_by`` /
``max_by`` on the trading date, so input order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import direction
from barsmith.schemas import DAILY_VIEW_COLUMNS, MONTHLY_COLUMNS

ALL_TICKERS = "ALL"
MILLION = 1_000_000.0


def filter_ticker(refined: DataFrame, ticker: str = ALL_TICKERS) -> DataFrame:
    """Rows of one ticker (exact text), or every row for ``ALL``."""
    return refined if ticker == ALL_TICKERS else refined.where(F.col("ticker") == F.lit(ticker))


def ticker_summary(refined: DataFrame) -> DataFrame:
    """Mean intraday change (4 dp), highest and lowest price (2 dp), ranked by mean change."""
    return (refined.groupBy("ticker")
            .agg(F.round(F.avg("variacao_diaria_pct"), 4).alias("media_variacao"),
                 F.round(F.max("preco_maximo"), 2).alias("maior_preco"),
                 F.round(F.min("preco_minimo"), 2).alias("menor_preco"))
            .orderBy(F.desc_nulls_last("media_variacao"), F.asc("ticker")))


def monthly_comparison(refined: DataFrame) -> DataFrame:
    """Distinct monthly values stored on the refined rows, by ticker and month."""
    return refined.select(*MONTHLY_COLUMNS).distinct().orderBy("ticker", "ano_mes")


def daily_view(refined: DataFrame) -> DataFrame:
    """The 13 export columns, sorted by ticker and date."""
    return refined.select(*DAILY_VIEW_COLUMNS).orderBy("ticker", "data_pregao")


def latest_for_ticker(refined: DataFrame, ticker: str, n: int = 10) -> DataFrame:
    """The newest ``n`` sessions of one ticker with close and moving average."""
    return (refined.where(F.col("ticker") == F.lit(ticker))
            .select("ticker", "data_pregao", "preco_fechamento", "media_movel_5d")
            .orderBy(F.desc("data_pregao")).limit(n))


def latest_rows(refined: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` rows across tickers in the dashboard table's nine columns."""
    return (refined.select("ticker", "data_pregao", "preco_fechamento", "preco_abertura",
                           "preco_maximo", "preco_minimo", "variacao_diaria_pct",
                           "media_movel_5d", "volume_negociado")
            .orderBy(F.desc("data_pregao"), F.asc("ticker")).limit(n))


def date_coverage(refined: DataFrame) -> DataFrame:
    """First and last trading date of the data."""
    return refined.agg(F.min("data_pregao").alias("first_date"),
                       F.max("data_pregao").alias("last_date"))


def distinct_axis(refined: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of one column: the ticker, date or month axis."""
    return refined.select(column).distinct().orderBy(column)


def period_performance(refined: DataFrame) -> DataFrame:
    """Last close and the first-to-last change in percent (2 dp) with its direction."""
    per = refined.groupBy("ticker").agg(
        F.min("data_pregao").alias("first_date"),
        F.max("data_pregao").alias("last_date"),
        F.min_by("preco_fechamento", "data_pregao").alias("_first_close"),
        F.max_by("preco_fechamento", "data_pregao").alias("last_close"))
    pct = F.round(F.try_divide(F.col("last_close") - F.col("_first_close"),
                               F.col("_first_close")) * 100, 2)
    per = per.withColumn("performance_pct",
                         F.when(F.col("_first_close") != 0, pct))
    return per.select("ticker", "first_date", "last_date", "last_close", "performance_pct",
                      direction("performance_pct").alias("direction"))


def report_measures(refined: DataFrame) -> DataFrame:
    """Typed display measures per refined row."""
    change = F.col("variacao_diaria_pct")
    return refined.select(
        "ticker", "data_pregao",
        direction(change).alias("direction"),
        F.abs(change).alias("abs_change_pct"),
        F.round("preco_fechamento", 2).alias("close_2dp"),
        F.round("preco_abertura", 2).alias("open_2dp"),
        F.round("preco_maximo", 2).alias("high_2dp"),
        F.round("preco_minimo", 2).alias("low_2dp"),
        F.round("media_movel_5d", 4).alias("moving_avg_4dp"),
        F.round(F.col("volume_negociado") / MILLION, 2).alias("volume_millions"))


def ticker_kpis(refined: DataFrame, ticker: str) -> DataFrame:
    """Headline indicators of one ticker: one grouped aggregation."""
    return (refined.where(F.col("ticker") == F.lit(ticker)).groupBy("ticker").agg(
        F.max("data_pregao").alias("last_date"),
        F.max_by("preco_fechamento", "data_pregao").alias("last_close"),
        F.round(F.max_by("media_movel_5d", "data_pregao"), 4).alias("last_moving_avg"),
        F.round(F.max("preco_maximo"), 2).alias("max_high"),
        F.round(F.min("preco_minimo"), 2).alias("min_low"),
        F.round(F.avg("volume_negociado") / MILLION, 1).alias("avg_volume_millions"),
        F.round(F.avg("variacao_diaria_pct"), 4).alias("avg_change_pct")))


def mean_variation(refined: DataFrame) -> DataFrame:
    """Unrounded mean intraday change per ticker."""
    return refined.groupBy("ticker").agg(F.avg("variacao_diaria_pct").alias("mean_variation"))


def volume_totals(refined: DataFrame) -> DataFrame:
    """Total volume per ticker in millions, unrounded."""
    return refined.groupBy("ticker").agg(
        (F.sum("volume_negociado") / MILLION).alias("volume_millions"))


def partition_row_counts(refined: DataFrame) -> DataFrame:
    """Refined rows per (day, ticker) partition; above 1 means duplicates slipped through."""
    return refined.groupBy("data_particao", "ticker").agg(F.count(F.lit(1)).alias("rows"))


def approx_active_tickers_by_month(refined: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per month (default 1% standard error)."""
    return refined.groupBy("ano_mes").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("active_tickers"))

