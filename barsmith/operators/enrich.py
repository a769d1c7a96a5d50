"""Joins of refined reports with the company and watchlist dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import intraday_change_pct, strip_exchange_suffix
from barsmith.operators.bars import keyed_bars
from barsmith.operators.returns import daily_returns, watchlist_members


def attach_company_names(df: DataFrame, companies: DataFrame,
                         columns: tuple[str, ...] = ("company_name", "sector")) -> DataFrame:
    """Left join on the exact ticker; unknown tickers keep NULL names.

    ``companies`` holds one row per ticker, so the row count never changes.
    The dimension is left to the planner: it is broadcast when its measured
    size is under the broadcast threshold and shuffled otherwise.
    """
    names = companies.select("ticker", *columns)
    return df.join(names, on="ticker", how="left")


def watchlist_coverage(watchlist: DataFrame, refined: DataFrame) -> DataFrame:
    """Sessions and first/last refined date of every watchlist symbol's ticker."""
    entries = (watchlist.select("list_id", "symbol").distinct()
               .withColumn("ticker", strip_exchange_suffix("symbol")))
    history = refined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("data_pregao").alias("first_date"),
        F.max("data_pregao").alias("last_date"))
    return (entries.join(history, on="ticker", how="left")
            .select("list_id", "symbol", "ticker",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    "first_date", "last_date"))


def watchlist_index(watchlist: DataFrame, refined: DataFrame) -> DataFrame:
    """Equal-weight index of each watchlist's daily returns, from 100.

    A return is the change from the ticker's previous close. It counts on days after the ticker
    joined the list, at its earliest entry if listed repeatedly.
    """
    members = watchlist_members(watchlist).withColumn("joined", F.col("joined_at").cast("date"))
    returns = daily_returns(refined).select("ticker", "data_pregao", "change")
    daily = (returns.where("change IS NOT NULL").join(members, "ticker").where("data_pregao > joined")
             .groupBy("list_id", "data_pregao")
             .agg(F.count("*").alias("members"), (F.avg("change") * 100).alias("mean_return_pct")))
    so_far = Window.partitionBy("list_id").orderBy("data_pregao").rowsBetween(Window.unboundedPreceding, 0)
    level = F.product(1 + F.col("mean_return_pct") / 100).over(so_far) * 100
    return daily.withColumn("index_level", level)


def watchlist_moves(bars: DataFrame, watchlist: DataFrame, threshold: float) -> DataFrame:
    """Landed bars, also streamed ones, in which a member moved by ``threshold`` percent or more within a session.

    A bar counts on trading days after the ticker joined the list. ``alert`` puts a member's alerts of one
    day in order: the earliest extraction first, of those the change farthest from 0, then the positive one.
    """
    change = intraday_change_pct("close", "open")
    moves = keyed_bars(bars).withColumn("change", change).where((F.abs("change") >= threshold) & ~F.isnan("change"))
    members = watchlist_members(watchlist).select("list_id", "ticker", F.col("joined_at").cast("date").alias("joined"))
    alert = F.struct("data_extracao", (-F.abs("change")).alias("size"), (-F.col("change")).alias("opposite"))
    return moves.join(members, "ticker").where("data_pregao > joined").select(
        "list_id", "ticker", "data_pregao", alert.alias("alert"))


def first_alerts(moves: DataFrame) -> DataFrame:
    """The first alert of each member and day."""
    return moves.groupBy("list_id", "ticker", "data_pregao").agg(F.min("alert").alias("alert"))
