"""Data-quality reports of the raw landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.bars import BAD_DATE, NO_CLOSE, rejection_reason, with_trading_day


def quality_counts_by_ticker(bars: DataFrame) -> DataFrame:
    """Per ticker (NULL ticker is one group): row counts by check and distinct valid days."""
    checked = with_trading_day(bars).withColumn("reason", rejection_reason(bars))
    valid = F.col("reason").isNull()
    return checked.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(valid).alias("rows_valid"),
        F.count_if(F.col("reason") == BAD_DATE).alias("rows_bad_date"),
        F.count_if(F.col("reason") == NO_CLOSE).alias("rows_no_close"),
        F.count_if(valid & (F.col("open").isNull() | (F.col("open") == 0))).alias("rows_no_change"),
        F.count_distinct(F.when(valid, F.col("data_pregao"))).alias("trading_days"),
    )


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Ticker-days landed more than once: copies, distinct versions, extraction span.

    Versions compare the (open, high, low, close, volume) tuple as a struct, so
    NULL equals NULL and NaN equals NaN.
    """
    keyed = with_trading_day(bars).where(
        F.col("ticker").isNotNull() & F.col("data_pregao").isNotNull())
    version = F.struct("open", "high", "low", "close", "volume")
    return (keyed.groupBy("ticker", "data_pregao").agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(version).alias("versions"),
                F.min("data_extracao").alias("first_extraction"),
                F.max("data_extracao").alias("last_extraction"))
            .where(F.col("copies") > 1))
