"""Readers for the landed tables kept as ``<root>/<name>.parquet``.

Each reader projects the declared columns so that only they are scanned, and
casts them to the declared types; filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and project ``schema``; columns a file lacks come back NULL."""
    df = spark.read.parquet(path)
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "landed_bars"), schemas.LANDED_BARS)


def revised_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "revised_bars"), schemas.REVISED_BARS)


def feed_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "feed_quotes"), schemas.FEED_QUOTES)


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "watchlist"), schemas.WATCHLIST)


def companies(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "companies"), schemas.COMPANIES)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "arrivals"), schemas.ARRIVALS)
