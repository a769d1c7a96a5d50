"""Latest bars over all batches, the state behind the streaming refresh jobs.

Each batch is reduced to its best-ranked version per (ticker, trading day) and appended to a log. The
state of a bucket is the best-ranked version over all batches, whatever order they came in. A version
with an unusable close stays in the log, so that it still hides an older good one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import is_missing
from barsmith.operators.bars import keyed_bars, pick_latest
from barsmith.schemas import LATEST_BAR_COLUMNS
from barsmith.sources.batches import BatchLog

KEYED_STATE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("data_pregao", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("data_extracao", T.StringType()),
    T.StructField("_priority", T.IntegerType()),
])


def open_state(spark: SparkSession, out: str) -> BatchLog:
    """The log below the output folder of a job, created if absent and merged if long."""
    log = BatchLog(spark, f"{out}/latest_bars", KEYED_STATE)
    log.clear("start")
    log.merge(latest_of)
    return log


def latest_of(rows: DataFrame) -> DataFrame:
    """The best-ranked version per (ticker, trading day) of reduced batches."""
    return pick_latest(rows, priority=F.col("_priority"), keep_priority=True)


@dataclass(frozen=True)
class Touched:
    """Latest bars of the buckets that a batch touched, and which of those may have lost bars."""

    latest: DataFrame
    may_be_empty: list[int]


def upsert_latest(log: BatchLog, bars: DataFrame, batch: str, priority: int = 0) -> Touched:
    """Add a batch of raw bars to the log and return the state of the buckets it touched."""
    log.put(latest_of(keyed_bars(bars).withColumn("_priority", F.lit(priority))), batch)
    added = log.read().where(F.col("batch") == batch)
    lost = F.bool_or(is_missing("close"))
    touched = {bucket: hides for bucket, hides in added.groupBy("bucket").agg(lost).collect()}
    latest = latest_of(log.read(list(touched))).select(*LATEST_BAR_COLUMNS)
    return Touched(latest, [bucket for bucket, hides in touched.items() if hides])
