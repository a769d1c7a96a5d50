"""Jobs over storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import arrivals as arrival_ops
from barsmith.sources import tables


def arrival_raw_keys(spark: SparkSession, root: str) -> DataFrame:
    return arrival_ops.arrival_raw_keys(tables.arrivals(spark, root))


def changed_partitions_from_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrival_ops.changed_partitions(arrival_ops.arrival_raw_keys(tables.arrivals(spark, root)))


def reconcile_announced_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Raw partitions that were announced but never landed, landed unannounced, or both."""
    return arrival_ops.reconcile_partitions(changed_partitions_from_arrivals(spark, root), tables.landed_bars(spark, root))
