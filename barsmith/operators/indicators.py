"""Daily and monthly indicators of refined bars.

``refine`` computes everything with windows over one hash partitioning by
ticker: the 5-row moving average orders by (month, day), which is the same row
order as by day, so the monthly window over (ticker, month) reuses both the
partitioning and the sort. The plan has a single exchange and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import calendar_keys, daily_range, intraday_change_pct, is_missing
from barsmith.operators.bars import VERSION_ORDER, keyed_bars
from barsmith.schemas import MONTHLY_COLUMNS, REFINED_COLUMNS

MOVING_AVERAGE_ROWS = 5
SCALE = 4


def _renamed(latest: DataFrame, *apart: str) -> DataFrame:
    return latest.select(
        *apart,
        "ticker", "data_pregao",
        F.col("open").alias("preco_abertura"), F.col("close").alias("preco_fechamento"),
        F.col("high").alias("preco_maximo"), F.col("low").alias("preco_minimo"),
        F.col("volume").alias("volume_negociado"), "data_extracao")


def _month_window(*apart: str) -> Window:
    return Window.partitionBy("ticker", *apart, "ano_mes")


def _moving_average_window(rows: int, *apart: str) -> Window:
    return (Window.partitionBy("ticker", *apart).orderBy("ano_mes", "data_pregao")
            .rowsBetween(1 - rows, Window.currentRow))


def monthly_columns(window: Window | None = None, close: str = "preco_fechamento",
                    high: str = "preco_maximo", low: str = "preco_minimo",
                    volume: str = "volume_negociado") -> dict:
    """Monthly summary expressions, as window expressions when ``window`` is given."""
    def agg(c):
        return c.over(window) if window is not None else c
    return {
        "media_fechamento_mes": F.round(agg(F.avg(close)), SCALE),
        "maximo_mes": F.round(agg(F.max(high)), SCALE),
        "minimo_mes": F.round(agg(F.min(low)), SCALE),
        "volume_total_mes": agg(F.sum(volume)),
        "qtd_pregoes_mes": agg(F.count(F.lit(1))),
    }


def refine(latest: DataFrame, rows: int = MOVING_AVERAGE_ROWS,
           partitions: int | None = None, apart: tuple[str, ...] = (),
           carried: tuple[str, ...] = ()) -> DataFrame:
    """Refined bars from one-version-per-day bars (``latest_bar_per_day`` output).

    Rows with a NULL or NaN close are dropped first. Monthly values cover every
    row of the ticker and month, later days included. With ``partitions`` the
    ticker exchange the windows need gets that many partitions and is not
    coalesced at run time, so a partitioned write of the result keeps that many
    writer tasks; without it adaptive execution sizes the exchange. Columns named in ``apart``
    tell several histories of a ticker apart and come first in the result; those in ``carried``
    pass through and come last.
    """
    kept = latest.where(~is_missing("close"))
    if partitions:
        kept = kept.repartition(partitions, "ticker")
    bars = _renamed(kept, *apart, *carried)
    bars = bars.withColumns(calendar_keys())
    ma = _moving_average_window(rows, *apart)
    month = _month_window(*apart)
    derived = bars.withColumns({
        "media_movel_5d": F.round(F.avg("preco_fechamento").over(ma), SCALE),
        "variacao_diaria_pct": intraday_change_pct("preco_fechamento", "preco_abertura", SCALE),
        "amplitude_diaria": daily_range("preco_maximo", "preco_minimo", SCALE),
    })
    derived = derived.withColumns(monthly_columns(month))
    return derived.select(*apart, *REFINED_COLUMNS, *carried)


def refine_adjusted(bars: DataFrame) -> DataFrame:
    """Refined bars on prices adjusted for splits and dividends, with the factor in ``fator_ajuste``.

    The factor is the adjusted close over the close. A bar without one takes that of the ticker's next
    later bar that has it, since an event changes all earlier prices, or 1. Volumes and the change
    within the session stay as they are.
    """
    usable = F.when(~F.isnan("adj_close"), F.col("adj_close"))
    best = keyed_bars(bars).groupBy("ticker", "data_pregao").agg(
        F.max(F.struct(*VERSION_ORDER, usable.alias("adjusted"))).alias("best"))
    latest = best.select("ticker", "data_pregao", "best.*").where(~is_missing("close"))
    later = Window.partitionBy("ticker").orderBy("data_pregao").rowsBetween(0, Window.unboundedFollowing)
    factor = F.first(F.try_divide("adjusted", "close"), ignorenulls=True).over(later)
    rows = latest.withColumns({"fator_ajuste": F.coalesce(factor, F.lit(1.0)), "change": intraday_change_pct("close", "open", SCALE)})
    prices = {c: F.col(c) * F.col("fator_ajuste") for c in ("open", "high", "low")}
    prices["close"] = F.coalesce("adjusted", F.col("close") * F.col("fator_ajuste"))
    refined = refine(rows.withColumns(prices), carried=("fator_ajuste", "change"))
    return refined.withColumn("variacao_diaria_pct", F.col("change")).drop("change")


def attach_monthly(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left join of a monthly summary onto daily rows by (ticker, month).

    The join form of the monthly columns ``refine`` computes as windows; it
    keeps the row count and suits a summary computed or stored apart.
    """
    return daily.join(monthly, on=["ticker", "ano_mes"], how="left")


def refine_with_join(latest: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """``refine`` written as a grouped summary joined back: same rows, one more shuffle."""
    bars = _renamed(latest.where(~is_missing("close"))).withColumns(calendar_keys())
    daily = bars.withColumns({
        "media_movel_5d": F.round(F.avg("preco_fechamento").over(_moving_average_window(rows)),
                                  SCALE),
        "variacao_diaria_pct": intraday_change_pct("preco_fechamento", "preco_abertura", SCALE),
        "amplitude_diaria": daily_range("preco_maximo", "preco_minimo", SCALE),
    })
    monthly = daily.groupBy("ticker", "ano_mes").agg(
        *[v.alias(k) for k, v in monthly_columns().items()])
    return attach_monthly(daily, monthly).select(*REFINED_COLUMNS)


def moving_average(latest: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Close and its moving average over this row and the rows - 1 before it."""
    bars = _renamed(latest.where(~is_missing("close"))).withColumns(calendar_keys())
    return bars.select(
        "ticker", "data_pregao", "preco_fechamento",
        F.round(F.avg("preco_fechamento").over(_moving_average_window(rows)), SCALE)
         .alias("media_movel_5d"))


def monthly_summary(latest: DataFrame) -> DataFrame:
    """Per ticker and month: mean close, max high, min low, volume, session count."""
    bars = _renamed(latest.where(~is_missing("close"))).withColumns(calendar_keys())
    return (bars.groupBy("ticker", "ano_mes")
                .agg(*[v.alias(k) for k, v in monthly_columns().items()])
                .select(*MONTHLY_COLUMNS))


def refine_all_versions(valid: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Refinement over every valid landed row, repeated and revised copies kept.

    The output is a multiset: a day landed three times counts three times in
    the monthly count and volume. Rows of one ticker-day have no defined order;
    they are taken by extraction stamp, then the version ranking. No group is
    gathered into one task, however many copies one ticker-day holds.

    Rows are range-partitioned and sorted by (ticker, day, version order), so
    even one ticker-day holding a large share of the rows is split over many
    tasks, then checkpointed so the order is fixed. Each range then receives
    copies of the ``rows - 1`` rows before it, which is all that its moving
    averages lack, and a window over (range, ticker) computes them in one
    shuffle. The monthly summary is a partial aggregation joined back.
    """
    bars = _renamed(valid).withColumns(calendar_keys())
    order = ["ticker", "data_pregao", "data_extracao", "volume_negociado", "preco_fechamento",
             "preco_maximo", "preco_minimo", "preco_abertura"]
    ranked = (bars.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    with_context = ranked.withColumn("_copy", F.lit(False)).unionByName(_rows_before_ranges(ranked, rows - 1))
    frame = Window.partitionBy("_part", "ticker").orderBy("_id").rowsBetween(1 - rows, Window.currentRow)
    daily = with_context.withColumns({
        "media_movel_5d": F.round(F.avg("preco_fechamento").over(frame), SCALE),
        "variacao_diaria_pct": intraday_change_pct("preco_fechamento", "preco_abertura", SCALE),
        "amplitude_diaria": daily_range("preco_maximo", "preco_minimo", SCALE),
    }).where(~F.col("_copy"))
    monthly = ranked.groupBy("ticker", "ano_mes").agg(
        *[v.alias(k) for k, v in monthly_columns().items()])
    return attach_monthly(daily, monthly).select(*REFINED_COLUMNS)


def _rows_before_ranges(ranked: DataFrame, count: int) -> DataFrame:
    """Copies of the ``count`` rows before each range, with that range's ``_part``.

    Only the last ``count`` rows of each range can be among them. A row at position p precedes the
    ranges that start at p + 1 to p + count, which may be several when ranges are short.
    """
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.max("_id").alias("_last"))
    end = F.sum("_n").over(Window.orderBy("_part"))
    # One row per range: a proven size bound, joined without a shuffle of the rows.
    ranges = sizes.select("_part", "_last", (end - F.col("_n")).alias("_start"), end.alias("_end")).checkpoint()
    last = ranked.join(F.broadcast(ranges), "_part").where(F.col("_id") > F.col("_last") - count)
    position = F.col("_end") - 1 - (F.col("_last") - F.col("_id"))
    sent = last.withColumn("_target", F.explode(F.sequence(position + 1, position + count)))
    starts = ranges.select(F.col("_part").alias("_next"), F.col("_start").alias("_target"))
    return (sent.join(F.broadcast(starts), "_target")
            .select(*[c for c in ranked.columns if c != "_part"], F.col("_next").alias("_part"), F.lit(True).alias("_copy")))
