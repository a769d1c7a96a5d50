"""Refinement jobs: landed bars to the refined layer and its catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars as bar_ops
from barsmith.operators import indicators
from barsmith.plans.defaults import DATABASE, REFINED_TABLE
from barsmith.schemas import ADJUSTED_BARS
from barsmith.session import apply_job_settings, run_dir, shared_dir
from barsmith.sources import refined as refined_io
from barsmith.sources import tables
from barsmith.sources.raw import read_feed_files


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.latest_bar_per_day(tables.landed_bars(spark, root))


def refined_bars(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The refined rows of the landed history, computed lazily (nothing written)."""
    return indicators.refine(latest_bars(spark, root), partitions=partitions)


def refined_rows(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The rows of a registered refined table, or of the landed history without one."""
    return refined_io.read_table(spark, table) if table else refined_bars(spark, root)


def publish_refined(spark: SparkSession, refined: DataFrame, job: str,
                    keys: tuple[str, ...] = refined_io.REFINED_PARTITION_KEYS,
                    database: str = DATABASE, table: str | None = None, folder: str | None = None) -> str:
    """Write refined rows, register them as a table and return its name.

    The table is named after the job unless ``table`` is given, so tables of
    different jobs never replace each other. Each has one folder, ``folder`` or its own below the
    shared one, whose earlier content is replaced.
    """
    table = table or job
    out = folder or f"{shared_dir(spark).rstrip('/')}/tables/{table}"
    path = f"{out}/refined"
    refined_io.write_refined(refined, path, keys)
    return refined_io.register_table(spark, database, table, path, keys,
                                     database_location=f"{out}/catalog")


def latest_bar_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Latest extracted version of each ticker's trading day."""
    return latest_bars(spark, root)


def moving_average_5d(spark: SparkSession, root: str) -> DataFrame:
    return indicators.moving_average(latest_bars(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return indicators.monthly_summary(latest_bars(spark, root))


def refine_bars(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: refine the landed history, write it by day and ticker, register it.

    Returns the registered table read back by its qualified name.
    """
    apply_job_settings(spark)
    qualified = publish_refined(spark, refined_bars(spark, root), "refine_bars",
                                table=REFINED_TABLE)
    return refined_io.read_table(spark, qualified, whole=True)


def refine_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Refine raw files as feeds wrote them below ``path``, then write and register the result."""
    bars = bar_ops.latest_bar_per_day(read_feed_files(spark, path))
    return refined_io.read_table(spark, publish_refined(spark, indicators.refine(bars), "refine_feed_files"), whole=True)


def adjust_history(spark: SparkSession, root: str) -> DataFrame:
    """Refine the landed history on adjusted prices; written and registered beside the refined table."""
    apply_job_settings(spark)
    out = f"{shared_dir(spark).rstrip('/')}/tables/adjusted_bars"
    adjusted = indicators.refine_adjusted(tables.landed_bars(spark, root))
    refined_io.write_refined(adjusted, f"{out}/refined", refined_io.MONTHLY_KEYS)
    table = refined_io.register_table(spark, DATABASE, "adjusted_bars", f"{out}/refined", refined_io.MONTHLY_KEYS,
                                      ADJUSTED_BARS, f"{out}/catalog")
    return spark.table(table).select(ADJUSTED_BARS.fieldNames())


def register_refined_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the refined folder, then register it twice: the second run replaces the first."""
    apply_job_settings(spark)
    out = run_dir(spark, "register_refined_table")
    path = f"{out}/refined"
    refined_io.write_refined(refined_bars(spark, root), path)
    for _ in range(2):
        qualified = refined_io.register_table(spark, DATABASE, "registered_bars", path,
                                              database_location=f"{out}/catalog")
    return refined_io.read_table(spark, qualified, whole=True)


def refine_raw_as_is(spark: SparkSession, root: str) -> DataFrame:
    """Refinement over every valid landed row, repeated versions kept; written by day and ticker."""
    apply_job_settings(spark)
    out = run_dir(spark, "refine_raw_as_is")
    path = f"{out}/refined"
    valid = bar_ops.valid_bars(tables.landed_bars(spark, root))
    rows = indicators.refine_all_versions(valid)
    refined_io.write_refined(rows, path)
    return refined_io.read_refined(spark, path, whole=True)


def quarantine_invalid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the landed rows refinement drops, written to their own table."""
    out = run_dir(spark, "quarantine_invalid_bars")
    path = f"{out}/quarantine"
    bar_ops.quarantine_invalid_bars(tables.landed_bars(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def query_refined_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register the refined table, then ask it for each month's market breadth by bare name."""
    table = "queried_bars"
    qualified = publish_refined(spark, refined_bars(spark, root), "query_refined_sql", refined_io.MONTHLY_KEYS, table=table)
    refined_io.refresh_table(spark, qualified)
    return refined_io.query_refined(spark, MARKET_BREADTH_BY_MONTH.format(table=table),
                                    database=DATABASE)


# Ad hoc SQL over a registered refined table by its bare name: how broad and how calm each month was.
MARKET_BREADTH_BY_MONTH = """
SELECT ano_mes, count(DISTINCT ticker) AS tickers, count(DISTINCT data_pregao) AS sessions,
       count_if(variacao_diaria_pct > 0) / count(variacao_diaria_pct) AS share_rising,
       max_by(ticker, amplitude_diaria) AS widest_ticker
FROM {table} GROUP BY ano_mes ORDER BY ano_mes
"""
