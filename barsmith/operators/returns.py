"""Analyses of daily returns: risk, a trading rule, watchlist gains, activity and look-alikes.

A ticker's refined rows are one per trading day, so whatever is held per ticker is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import strip_exchange_suffix

SESSIONS_A_YEAR = 252
# Estimates of distinct counts from sketches of 2^14 registers are off by 0.8 % (standard error).
SKETCH_SIZE = 14
BLOCK = 2048


def _by_day() -> Window:
    return Window.partitionBy("ticker").orderBy("data_pregao")


def daily_returns(refined: DataFrame) -> DataFrame:
    """Refined rows with ``change``, the close over the previous row's close minus 1.

    It is NULL on a ticker's first row and after a close of 0.
    """
    before = F.lag("preco_fechamento").over(_by_day())
    return refined.withColumn("change", F.try_divide("preco_fechamento", before) - 1)


def watchlist_members(watchlist: DataFrame) -> DataFrame:
    """(list_id, ticker, joined_at) of each list's distinct tickers, at their earliest entry."""
    return (watchlist.groupBy("list_id", strip_exchange_suffix("symbol").alias("ticker"))
            .agg(F.min("added_at").alias("joined_at")))


def risk_report(refined: DataFrame, benchmark: str) -> DataFrame:
    """Per ticker: number of returns, yearly volatility, deepest fall from a peak, and beta.

    Beta relates the ticker's returns to the benchmark's on the days that both have one.
    """
    returns = daily_returns(refined)
    # One row per trading day: bounded by the calendar.
    market = returns.where((F.col("ticker") == benchmark) & F.col("change").isNotNull()).select(
        "data_pregao", F.col("change").alias("market"))
    peak = F.max("preco_fechamento").over(_by_day().rowsBetween(Window.unboundedPreceding, 0))
    fall = F.when(F.col("peak") > 0, (F.col("peak") - F.col("preco_fechamento")) / F.col("peak") * 100)
    spread = F.var_pop(F.when(F.col("change").isNotNull(), F.col("market")))
    slope = F.when(F.col("ticker") == benchmark, 1.0).otherwise(F.try_divide(F.covar_pop("change", "market"), spread))
    return (returns.withColumn("peak", peak).join(F.broadcast(market), "data_pregao", "left").groupBy("ticker").agg(
        F.count("change").alias("returns"),
        (F.stddev_samp("change") * SESSIONS_A_YEAR ** 0.5 * 100).alias("volatility_pct"),
        F.coalesce(F.max(fall), F.lit(0.0)).alias("max_drawdown_pct"),
        F.when((F.count(F.col("change") + F.col("market")) > 1) & (spread > 0), slope).alias("beta")))


def moving_average_backtest(refined: DataFrame) -> DataFrame:
    """What holding each ticker only while it closed above its full moving average would have earned.

    The decision to hold until the next row uses a row's own values alone.
    """
    full = F.row_number().over(_by_day()) >= 5
    above = full & (F.col("preco_fechamento") > F.col("media_movel_5d"))
    rows = daily_returns(refined).withColumns({"above": above, "is_last": F.lead("data_pregao").over(_by_day()).isNull()})
    rows = rows.withColumn("held", F.coalesce(F.lag("above").over(_by_day()), F.lit(False)))

    def earned(returns: Column) -> Column:
        return F.coalesce((F.product(1 + returns) - 1) * 100, F.lit(0.0))

    return rows.groupBy("ticker").agg(
        F.count(F.when(F.col("held"), F.col("change"))).alias("sessions_held"),
        F.count_if(F.col("above") & ~F.col("held") & ~F.col("is_last")).alias("trades"),
        earned(F.when(F.col("held"), F.col("change"))).alias("strategy_return_pct"),
        earned(F.col("change")).alias("hold_return_pct"))


def watchlist_entry_prices(watchlist: DataFrame, refined: DataFrame) -> DataFrame:
    """Each member's last close on or before the day it joined its list, and its gain since.

    An as-of join without comparing dates across tables: members and bars of a ticker are put in order
    of day, bars first, and every member takes the last bar before it.
    """
    bar = F.struct(F.col("data_pregao").alias("day"), F.col("preco_fechamento").alias("close"))
    bars = refined.select("ticker", F.col("data_pregao").alias("at"), bar.alias("bar"))
    members = watchlist_members(watchlist).withColumn("at", F.col("joined_at").cast("date"))
    so_far = Window.partitionBy("ticker").orderBy("at", F.col("list_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = bars.unionByName(members, allowMissingColumns=True).withColumns({
        "entry": F.last("bar", ignorenulls=True).over(so_far), "latest": F.max("bar").over(Window.partitionBy("ticker"))})
    gain = F.try_divide(F.col("latest.close") - F.col("entry.close"), F.col("entry.close")) * 100
    return placed.where("list_id IS NOT NULL").select(
        "list_id", "ticker", "joined_at", F.col("entry.day").alias("entry_date"), F.col("entry.close").alias("entry_close"),
        F.col("latest.day").alias("last_date"), F.col("latest.close").alias("last_close"), gain.alias("gain_pct"))


def monthly_activity(refined: DataFrame) -> DataFrame:
    """(ano_mes, tickers): a sketch of the distinct tickers of each month, to be stored and merged."""
    # Sketches skip empty strings, and an empty ticker counts.
    return refined.groupBy("ano_mes").agg(F.hll_sketch_agg(F.concat(F.lit("="), "ticker"), SKETCH_SIZE).alias("tickers"))


def active_tickers(activity: DataFrame) -> DataFrame:
    """Estimated distinct tickers of every span of months, from monthly sketches alone."""
    months = activity.select(F.sort_array(F.collect_set("ano_mes"))).scalar()
    spans = activity.withColumn("from_month", F.explode(months)).where("from_month <= ano_mes")
    so_far = Window.partitionBy("from_month").orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("tickers").over(so_far)
    return spans.select("from_month", F.col("ano_mes").alias("to_month"),
                        F.hll_sketch_estimate(merged).cast("double").alias("active_tickers"))


def similar_tickers(refined: DataFrame, partners: int = 10, min_shared: int = 60, block: int = BLOCK) -> DataFrame:
    """For each ticker the ``partners`` others whose returns correlate most with its own, exactly.

    Series are dealt into blocks of about ``block`` tickers. A task compares two blocks by matrix products,
    once for both, and keeps only the best partners of each ticker, so no pair of tickers is a row of its own
    and a series is copied once per block. Pairs with
    fewer than ``min_shared`` common days or with constant returns on them do not count.
    """
    returns = daily_returns(refined).where("change IS NOT NULL AND NOT isnan(change)")
    series = returns.groupBy("ticker").agg(F.collect_list(F.unix_date("data_pregao")).alias("days"),
                                           F.collect_list("change").alias("changes")).checkpoint()
    blocks = max(1, -(-series.count() // block))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = series.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")).withColumn("other", F.explode(others))
    pairs = dealt.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        return _best_partners(table, partners, min_shared)

    best = pairs.select("a", "b", "own", "ticker", "days", "changes").groupBy("a", "b").applyInArrow(
        compare, "ticker string, similar_ticker string, correlation double, shared_returns bigint")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "similar_ticker")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
    return ranked.select("ticker", "similar_ticker", "rank", "correlation", "shared_returns")


def _matrices(rows: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns less their mean, and where there are any, by ticker and day."""
    values, present = np.zeros((rows.num_rows, len(days))), np.zeros((rows.num_rows, len(days)))
    for i, (own_days, changes) in enumerate(zip(rows["days"], rows["changes"], strict=True)):
        changes, at = changes.values.to_numpy(), np.searchsorted(days, own_days.values.to_numpy())
        values[i, at], present[i, at] = changes - changes.mean(), 1
    return values, present


def _best_partners(table: pa.Table, partners: int, min_shared: int) -> pa.Table:
    """The best partners that the tickers of two blocks, or of one, have among each other."""
    one, two = table["a"][0].as_py(), table["b"][0].as_py()
    sides = [table.filter(pc.equal(table["own"], block)).combine_chunks() for block in (one, two)]
    if not all(side.num_rows for side in sides):
        return _partner_rows([])
    days = np.unique(table["days"].combine_chunks().flatten().to_numpy())
    (x, in_x), (y, in_y) = (_matrices(side, days) for side in sides)
    shared, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    n = np.maximum(shared, 1)
    squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    usable = (shared >= min_shared) & (spread_x > 1e-12 * squares_x) & (spread_y > 1e-12 * squares_y)
    with np.errstate(all="ignore"):
        correlation = np.where(usable, (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -np.inf)
    left, right = (np.array(side["ticker"].to_pylist(), object) for side in sides)
    correlation[left[:, None] == right[None, :]] = -np.inf
    found = _top_partners(left, right, correlation, shared, partners)
    if one != two:
        found += _top_partners(right, left, correlation.T, shared.T, partners)
    return _partner_rows(found)


def _top_partners(names: np.ndarray, others: np.ndarray, correlation: np.ndarray, shared: np.ndarray, partners: int) -> list[tuple]:
    """The ``partners`` others of greatest correlation for each name, ties to the lesser one."""
    by_name = np.argsort(others)
    found = []
    for i, name in enumerate(names):
        for j in by_name[np.argsort(-correlation[i, by_name], kind="stable")][:partners]:
            if correlation[i, j] > -np.inf:
                found.append((name, others[j], float(correlation[i, j]), int(shared[i, j])))
    return found


def _partner_rows(found: list[tuple]) -> pa.Table:
    types = [pa.string(), pa.string(), pa.float64(), pa.int64()]
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                                names=["ticker", "similar_ticker", "correlation", "shared_returns"])
