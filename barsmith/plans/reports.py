"""Report and dashboard jobs over refined rows.

With ``table`` a job reads that registered refined table; without it, it refines the landed
history below ``root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import enrich, grids, reports
from barsmith.plans.defaults import DEFAULT_TICKER
from barsmith.plans.refinement import refined_rows
from barsmith.sources import tables


def filter_ticker(spark: SparkSession, root: str, ticker: str = DEFAULT_TICKER, table: str | None = None) -> DataFrame:
    return reports.filter_ticker(refined_rows(spark, root, table), ticker)


def ticker_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.ticker_summary(refined_rows(spark, root, table))


def ticker_summary_named(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    summary = reports.ticker_summary(refined_rows(spark, root, table))
    named = enrich.attach_company_names(summary, tables.companies(spark, root), ("company_name",))
    return named.select("ticker", "company_name", "media_variacao", "maior_preco",
                        "menor_preco").orderBy(F.desc_nulls_last("media_variacao"), "ticker")


def monthly_comparison(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.monthly_comparison(refined_rows(spark, root, table))


def daily_view(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.daily_view(refined_rows(spark, root, table))


def attach_company_names(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    view = refined_rows(spark, root, table).select(*reports.DAILY_VIEW_COLUMNS)
    return enrich.attach_company_names(view, tables.companies(spark, root))


def latest_for_ticker(spark: SparkSession, root: str, ticker: str = DEFAULT_TICKER,
                      n: int = 10, table: str | None = None) -> DataFrame:
    return reports.latest_for_ticker(refined_rows(spark, root, table), ticker, n)


def latest_rows(spark: SparkSession, root: str, n: int = 30, table: str | None = None) -> DataFrame:
    return reports.latest_rows(refined_rows(spark, root, table), n)


def date_coverage(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.date_coverage(refined_rows(spark, root, table))


def distinct_tickers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.distinct_axis(refined_rows(spark, root, table), "ticker")


def distinct_trading_dates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.distinct_axis(refined_rows(spark, root, table), "data_pregao")


def distinct_months(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.distinct_axis(refined_rows(spark, root, table), "ano_mes")


def period_performance(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.period_performance(refined_rows(spark, root, table))


def period_performance_named(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    perf = reports.period_performance(refined_rows(spark, root, table))
    named = enrich.attach_company_names(perf, tables.companies(spark, root), ("company_name",))
    return named.select("ticker", "company_name", "last_close", "performance_pct",
                        F.abs("performance_pct").alias("abs_performance_pct"), "direction")


def report_measures(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.report_measures(refined_rows(spark, root, table))


def ticker_kpis(spark: SparkSession, root: str, ticker: str = DEFAULT_TICKER, table: str | None = None) -> DataFrame:
    return reports.ticker_kpis(refined_rows(spark, root, table), ticker)


def mean_variation(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.mean_variation(refined_rows(spark, root, table))


def volume_totals(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.volume_totals(refined_rows(spark, root, table))


def partition_row_counts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.partition_row_counts(refined_rows(spark, root, table))


def approx_active_tickers_by_month(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return reports.approx_active_tickers_by_month(refined_rows(spark, root, table))


def watchlist_coverage(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return enrich.watchlist_coverage(tables.watchlist(spark, root), refined_rows(spark, root, table))


def price_series(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return grids.price_series(refined_rows(spark, root, table))


def price_series_one_ticker(spark: SparkSession, root: str,
                            ticker: str = DEFAULT_TICKER, table: str | None = None) -> DataFrame:
    return grids.price_series_one_ticker(refined_rows(spark, root, table), ticker)


def monthly_close_series(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return grids.monthly_close_series(refined_rows(spark, root, table))


def recent_range_series(spark: SparkSession, root: str, n: int = 20, table: str | None = None) -> DataFrame:
    return grids.recent_range_series(refined_rows(spark, root, table), n)


# Long format shared by every dashboard view: one metric value per row.
_VIEW_COLUMNS = ("view", "ticker", "data_pregao", "label", "metric", "value")


def _long(df: DataFrame, view: str, metrics: list[str], date: str | None = None,
          label: str | None = None) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                           F.col(m).cast("double").alias("value"))
                                  for m in metrics])).alias("m")
    return df.select(
        F.lit(view).alias("view"),
        (F.col("ticker") if "ticker" in df.columns else F.lit(None)).cast("string").alias("ticker"),
        (F.col(date) if date else F.lit(None)).cast("date").alias("data_pregao"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        stacked).select(*_VIEW_COLUMNS[:4], "m.metric", "m.value")


def dashboard_all_views(spark: SparkSession, root: str, ticker: str = reports.ALL_TICKERS, table: str | None = None) -> DataFrame:
    """Every dashboard view for one ticker filter, stacked in one long table.

    Columns: view, ticker, data_pregao, label, metric, value. With ``ALL`` the
    headline view holds per-ticker period cards; with one ticker its KPIs.
    The filtered refined rows are computed once and checkpointed, so the seven
    views read them instead of each re-deriving them from the landing.
    """
    refined = reports.filter_ticker(refined_rows(spark, root, table), ticker).checkpoint(eager=True)
    companies = tables.companies(spark, root)
    if ticker == reports.ALL_TICKERS:
        cards = enrich.attach_company_names(reports.period_performance(refined), companies,
                                            ("company_name",))
        headline = _long(cards.withColumn("abs_performance_pct", F.abs("performance_pct")),
                         "performance_cards",
                         ["last_close", "performance_pct", "abs_performance_pct"],
                         label="company_name")
        price = _long(grids.price_series(refined), "price", ["preco_fechamento"], "data_pregao")
    else:
        kpis = reports.ticker_kpis(refined, ticker)
        headline = _long(kpis, "kpis", ["last_close", "last_moving_avg", "max_high", "min_low",
                                        "avg_volume_millions", "avg_change_pct"], "last_date")
        price = _long(grids.price_series_one_ticker(refined, ticker).withColumn(
            "ticker", F.lit(ticker)), "price", ["preco_fechamento", "media_movel_5d"],
            "data_pregao")
    views = [
        headline,
        price,
        _long(reports.mean_variation(refined), "variation", ["mean_variation"]),
        _long(reports.volume_totals(refined), "volume", ["volume_millions"]),
        _long(grids.recent_range_series(refined), "range", ["amplitude_diaria"],
              "data_pregao", "label"),
        _long(grids.monthly_close_series(refined), "monthly", ["media_fechamento_mes"],
              label="ano_mes"),
        _long(reports.latest_rows(refined), "latest_rows",
              ["preco_fechamento", "preco_abertura", "preco_maximo", "preco_minimo",
               "variacao_diaria_pct", "media_movel_5d", "volume_negociado"], "data_pregao"),
    ]
    return reduce(DataFrame.unionByName, views)


def session_gaps(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Sessions each ticker skipped between its first and last trading date."""
    return grids.session_gaps(refined_rows(spark, root, table))


def watchlist_index(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each watchlist as an equal-weight index of its members' daily returns."""
    return enrich.watchlist_index(tables.watchlist(spark, root), refined_rows(spark, root, table))
