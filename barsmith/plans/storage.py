"""Export, revision and catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import reports, revisions
from barsmith.plans.defaults import DATABASE
from barsmith.plans import reports as report_jobs
from barsmith.plans.refinement import publish_refined, refined_bars
from barsmith.schemas import REFINED_COLUMNS
from barsmith.session import apply_job_settings, run_dir
from barsmith.sources import csv_export, refined as refined_io, tables
from barsmith.sources.raw import combine_batches
from barsmith.streaming.jobs import RefinedRefresh, start_refined_table

COMPARING_TASKS = 8  # per task that reads bars


def export_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily view as a quoted CSV export and return it read back by header."""
    path = f"{run_dir(spark, 'export_daily_csv')}/export"
    csv_export.export_csv(reports.daily_view(refined_bars(spark, root)), path)
    return csv_export.read_export_csv(spark, path)


def publish_sql_reports(spark: SparkSession, root: str) -> DataFrame:
    """Register the refined table once, answer the four SQL reports from it and export each as CSV.

    Returns the rows of all reports, with the report's name; columns a report lacks are NULL.
    """
    apply_job_settings(spark)
    out = run_dir(spark, "publish_sql_reports")
    table = publish_refined(spark, refined_bars(spark, root), "publish_sql_reports", refined_io.MONTHLY_KEYS)
    answers = {job.__name__: job(spark, root, table=table) for job in (
        report_jobs.ticker_summary, report_jobs.monthly_comparison, report_jobs.daily_view, report_jobs.latest_for_ticker)}
    for name, rows in answers.items():
        csv_export.export_csv(rows, f"{out}/exports/{name}")
    combined = combine_batches(*[rows.withColumn("report", F.lit(name)) for name, rows in answers.items()])
    first = ["report", *[c for c in REFINED_COLUMNS if c in combined.columns]]
    return combined.select(*first, *[c for c in combined.columns if c not in first])


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every bar, landed or revised, with its validity times."""
    bars = combine_batches(tables.landed_bars(spark, root), tables.revised_bars(spark, root))
    return revisions.version_history(bars)


def restate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Build the refined table from the history, then apply the revised bars to it.

    The latest bars of the history are stored beside the table, so the revisions are merged
    into them and only the buckets of revised tickers are refined again.
    """
    apply_job_settings(spark)
    out = run_dir(spark, "restate_bars")
    qualified = start_refined_table(spark, out, DATABASE, "restated_bars", tables.landed_bars(spark, root))
    RefinedRefresh(spark, out, qualified, priority=1)(tables.revised_bars(spark, root), 0)
    return refined_io.read_table(spark, qualified)


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows that the revised bars add, remove or change.

    Comparing takes several times the memory of reading, so there are more tasks by ticker than tasks that read.
    """
    landed, revised = tables.landed_bars(spark, root), tables.revised_bars(spark, root)
    reading = landed.rdd.getNumPartitions() + revised.rdd.getNumPartitions()
    return revisions.impact_of_revisions(landed, revised, COMPARING_TASKS * reading)
