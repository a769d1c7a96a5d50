"""DuckDB SQL stating what several jobs return, used to test them.

Each ``.sql`` file in ``sql/`` is named for what it computes. Files may refer
to the shared refined rows as ``refined`` (defined in ``refined_rows.sql``,
itself built on ``latest_bars.sql``); ``reference_sql`` prepends the needed
common table expressions so every statement runs on the landed tables alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_BASES = ("latest_bars", "refined_rows")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    body = _read(name)
    if name in _BASES[:1]:
        return body
    if name == "rows_outside_faulty_runs":  # refined as the whole history is
        return reference_sql("refined_rows").replace("FROM landed_bars", f"FROM ({_read(name)}) AS landed_bars")
    if name == "refined_rows":
        return f"WITH latest AS ({_read('latest_bars')})\n{body}"
    ctes = f"WITH latest AS ({_read('latest_bars')}),\nrefined AS ({_read('refined_rows')})"
    if "\nWITH " in body:  # it has common table expressions of its own
        body = f"SELECT * FROM (\n{body}\n)"
    return f"{ctes}\n{body}"


# Which query each statement checks (file names say what they compute).
QUERY_FOR_FILE = {
    "latest_bars": "latest_bar_per_day",
    "refined_rows": "refine_bars",
    "mean_close_by_ticker_month": "monthly_summary",
    "moving_average_of_close": "moving_average_5d",
    "summary_by_ticker": "ticker_summary",
    "summary_by_ticker_named": "ticker_summary_named",
    "monthly_values_by_ticker": "monthly_comparison",
    "daily_export_columns": "daily_view",
    "daily_export_with_names": "attach_company_names",
    "newest_sessions_of_index_fund": "latest_for_ticker",
    "rows_of_index_fund": "filter_ticker",
    "newest_rows_all_tickers": "latest_rows",
    "first_and_last_date": "date_coverage",
    "ticker_axis": "distinct_tickers",
    "date_axis": "distinct_trading_dates",
    "month_axis": "distinct_months",
    "performance_by_ticker": "period_performance",
    "performance_by_ticker_named": "period_performance_named",
    "display_measures": "report_measures",
    "index_fund_kpis": "ticker_kpis",
    "mean_change_by_ticker": "mean_variation",
    "volume_millions_by_ticker": "volume_totals",
    "rows_per_partition": "partition_row_counts",
    "close_grid": "price_series",
    "monthly_mean_grid": "monthly_close_series",
    "recent_range_grid": "recent_range_series",
    "index_fund_close_series": "price_series_one_ticker",
    "watchlist_history": "watchlist_coverage",
    "rejected_landed_rows": "quarantine_invalid_bars",
    "landing_quality_by_ticker": "quality_counts_by_ticker",
    "repeated_ticker_days": "duplicate_bar_report",
    "listed_quotes_in_window": "lookback_scan",
    "listed_symbols_without_quotes": "symbols_without_data",
    "landed_and_revised_rows": "combine_batches",
    "stamped_listed_quotes": "ingest_quotes",
    "missing_sessions_by_ticker": "session_gaps",
    "bar_versions": "bar_version_history",
    "watchlist_levels": "watchlist_index",
    "adjusted_rows": "adjust_history",
    "strong_moves_of_members": "stream_watchlist_alerts",
    "risk_by_ticker": "ticker_risk_report",
    "moving_average_rule": "moving_average_backtest",
    "gains_since_joining": "watchlist_entry_prices",
    "closest_returns": "similar_tickers",
    "rows_outside_faulty_runs": "withdraw_faulty_runs",
    "announced_and_landed": "reconcile_announced_partitions",
}
# Queries whose output equals another statement's: the refined table read back.
SAME_AS = {
    "register_refined_table": "refined_rows",
    "export_daily_csv": "daily_export_columns",
}


def reference_sql_by_query() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    out = {query: reference_sql(name) for name, query in QUERY_FOR_FILE.items()}
    out.update({query: reference_sql(name) for query, name in SAME_AS.items()})
    return out
