"""Tables that are kept current batch by batch, as plain Parquet partitions by hash bucket of ticker.

``BatchLog`` appends: each batch is a partition of its own, ``batch=<name>/bucket=<b>``, so storage grows
with what arrives and a repeated batch replaces only itself. ``BucketTable`` holds what is computed from a
log: the buckets that a batch touched are replaced and all others stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from barsmith.session import write_parallelism
from barsmith.sources.refined import refresh_table, register_table

BUCKETS = 64
BUCKET = T.StructField("bucket", T.IntegerType())
# A log with more batches than this is merged into one when a job opens it.
MERGE_AFTER = 100


def bucket_of(ticker: str = "ticker") -> Column:
    """The bucket of a ticker; the number of buckets must not change between runs."""
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def _write(rows: DataFrame, schema: T.StructType, path: str, mode: str) -> None:
    (rows.select(*schema.fieldNames(), bucket_of().alias("bucket"))
     .repartition(min(write_parallelism(rows.sparkSession), BUCKETS), "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("bucket").parquet(path))


class BatchLog:
    """Rows of ``schema``, among them a ticker, as they came in named batches below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def put(self, rows: DataFrame, batch: str) -> None:
        """Store a batch, in place of an earlier attempt at it."""
        _write(rows, self.schema, f"{self.path}/batch={batch}", "static")

    def clear(self, batch: str) -> None:
        """Store a batch without rows; also creates a log that does not exist yet."""
        self.put(self.spark.createDataFrame([], self.schema), batch)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of all batches with their ``bucket`` and ``batch``; only the given buckets are read."""
        keys = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType()), BUCKET])
        rows = self.spark.read.schema(keys).parquet(self.path)
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    def merge(self, reduced: Callable[[DataFrame], DataFrame], limit: int = MERGE_AFTER) -> None:
        """Put what ``reduced`` leaves of all batches into one, if there are more than ``limit``.

        The merged batch is complete before any other is cleared, and reducing rows that are there twice
        changes nothing, so a merge may stop at any point. No other job may write to the log meanwhile.
        """
        names = [name for name, in self.read().select("batch").distinct().collect()]
        if len(names) > limit:
            self.put(reduced(self.read()), f"merged-{uuid.uuid4().hex[:12]}")
            for name in names:
                self.clear(name)


class BucketTable:
    """A table of ``schema`` below ``path`` whose buckets are replaced one by one.

    While a bucket is being replaced a reader may miss its rows, as with any partition overwrite.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def replace(self, rows: DataFrame, may_be_empty: list[int]) -> None:
        """Replace the buckets of ``rows``, and empty those of ``may_be_empty`` that have none left."""
        emptied = set(may_be_empty)
        if emptied:
            buckets = rows.select(bucket_of().alias("bucket")).where(F.col("bucket").isin(may_be_empty)).distinct()
            emptied -= {bucket for bucket, in buckets.collect()}
        _write(rows, self.schema, self.path, "dynamic")
        for bucket in emptied:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/bucket={bucket}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(self.schema.fieldNames())

    def register(self, database: str, table: str, database_location: str) -> str:
        """Create the folder if absent and register it in the catalog; returns the table's name."""
        self.replace(self.spark.createDataFrame([], self.schema), [])
        keyed = T.StructType([*self.schema.fields, BUCKET])
        return register_table(self.spark, database, table, self.path, ("bucket",), keyed, database_location)

    def refresh(self, qualified: str) -> None:
        refresh_table(self.spark, qualified)
