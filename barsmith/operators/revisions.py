"""Late data: applying revised bars to a history and measuring what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.bars import VERSION_ORDER, keyed_bars, latest_bar_per_day
from barsmith.operators.indicators import refine
from barsmith.schemas import REFINED_COLUMNS

HISTORY, REVISION = 0, 1
BEFORE, AFTER = "before", "after"


def _tagged(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """All rows of both with a ``_priority`` that ranks revisions higher."""
    cols = [c for c in history.columns if c in revisions.columns]
    return (history.select(*cols).withColumn("_priority", F.lit(HISTORY))
            .unionByName(revisions.select(*cols).withColumn("_priority", F.lit(REVISION))))


def restated_latest(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Latest bars where a revised ticker-day replaces the history's version.

    Both sides are reduced in one grouped aggregation: a revision outranks any
    history row of its ticker-day whatever the extraction times, and among
    revisions the usual latest-version rule decides. No lateness limit applies.
    """
    return latest_bar_per_day(_tagged(history, revisions), priority=F.col("_priority"))


def restate_bars(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Refined bars of the history with revisions applied; every indicator recomputed."""
    return refine(restated_latest(history, revisions))


def _compared_sides(rows: DataFrame) -> DataFrame:
    """Refined rows added, removed or changed between the sides ``BEFORE`` and ``AFTER`` of a table."""
    values = F.struct(*[c for c in REFINED_COLUMNS if c not in ("ticker", "data_pregao", "data_extracao")])
    both = rows.groupBy("ticker", "data_pregao").agg(
        *[F.max(F.when(F.col("side") == side, values)).alias(side) for side in (BEFORE, AFTER)])
    change = (F.when(F.col(BEFORE).isNull(), F.lit("added"))
               .when(F.col(AFTER).isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return both.where(~F.col(BEFORE).eqNullSafe(F.col(AFTER))).select(
        "ticker", "data_pregao", change.alias("change"),
        F.col(f"{BEFORE}.preco_fechamento").alias("close_before"),
        F.col(f"{AFTER}.preco_fechamento").alias("close_after"),
        F.col(f"{BEFORE}.media_movel_5d").alias("ma_before"),
        F.col(f"{AFTER}.media_movel_5d").alias("ma_after"))


def revision_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Refined rows added, removed or changed between two versions of the table.

    Rows match on (ticker, trading day); a row changed when any refined column
    other than the extraction stamp differs, NULL equal to NULL and NaN to NaN.
    """
    return _compared_sides(before.withColumn("side", F.lit(BEFORE)).unionByName(after.withColumn("side", F.lit(AFTER))))


def impact_of_revisions(history: DataFrame, revisions: DataFrame, partitions: int | None = None) -> DataFrame:
    """What a batch of revisions changes in the refined table, from one reading of both.

    One aggregation picks each ticker-day's version without and with the revisions. Only tickers with
    a revised row can differ; the others go before their indicators are computed. One exchange by
    ticker serves both histories' windows and the comparison. With ``partitions`` it gets that many, which
    are not coalesced at run time, so a task sorts no more than its share.
    """
    tagged = keyed_bars(_tagged(history, revisions))
    rank = F.struct(*VERSION_ORDER)
    of_history = F.max(F.when(F.col("_priority") == HISTORY, rank))
    latest = F.max(F.struct("_priority", rank.alias("best")))
    best = tagged.groupBy("ticker", "data_pregao").agg(of_history.alias(BEFORE), latest.alias("latest"))
    revised = F.max(F.col("latest._priority")).over(Window.partitionBy("ticker")) == REVISION
    by_ticker = best.repartition(partitions, "ticker") if partitions else best.repartition("ticker")
    touched = by_ticker.withColumn("revised", revised).where("revised")
    sides = F.array(F.struct(F.lit(BEFORE).alias("side"), F.col(BEFORE).alias("best")),
                    F.struct(F.lit(AFTER).alias("side"), F.col("latest.best").alias("best")))
    rows = touched.select("ticker", "data_pregao", F.explode(sides).alias("one")).select("ticker", "data_pregao", "one.*")
    return _compared_sides(refine(rows.select("side", "ticker", "data_pregao", "best.*"), apart=("side",)))


def version_history(bars: DataFrame) -> DataFrame:
    """Each ticker-day's versions with the time from and until which they were the latest known.

    Copies of one extraction are reduced to the best-ranked one before the shuffle. An extraction
    starts a version when a price or the volume differs from the extraction before it.
    """
    prices = ["open", "high", "low", "close", "volume"]
    best = (keyed_bars(bars).groupBy("ticker", "data_pregao", "data_extracao")
            .agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("best")))
    values = F.struct(*[F.col(f"best.{c}").alias(c) for c in prices])
    by_time = Window.partitionBy("ticker", "data_pregao").orderBy("data_extracao")
    rows = best.select("ticker", "data_pregao", "data_extracao", values.alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(by_time))
    return rows.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "ticker", "data_pregao", F.row_number().over(by_time).cast("bigint").alias("version"), "now.*",
        F.col("data_extracao").alias("valid_from"), F.lead("data_extracao").over(by_time).alias("valid_to"))
