"""Data-quality jobs over the raw landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import quality
from barsmith.sources import tables


def quality_counts_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_counts_by_ticker(tables.landed_bars(spark, root))


def duplicate_bar_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_bar_report(tables.landed_bars(spark, root))
