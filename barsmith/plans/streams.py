"""Streaming jobs over the landed tables, each run to completion and then resumed once.

The landed table files serve as the landing folder: the stream consumes them
in one micro-batch, and the second run resumes from the checkpoint and
finds nothing new, as a restart after a stop would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.ingest import LOOKBACK_DAYS
from barsmith.plans.defaults import AS_OF, DATABASE, EXTRACTED_AT
from barsmith.schemas import INGESTED_BARS
from barsmith.session import apply_job_settings, run_dir
from barsmith.sources import raw, tables
from barsmith.sources.refined import read_table
from barsmith.streaming import jobs

RUNS = 2


def _landing(root: str, *names: str) -> str:
    """A glob over table files; the file source watches a folder or pattern, not one file."""
    return f"{root.rstrip('/')}/{{{','.join(f'{n}.parquet' for n in names)}}}"


def refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars then revised bars stream in; the refined table tracks a full rebuild."""
    apply_job_settings(spark)
    out = run_dir(spark, "refresh_on_arrival")
    for _ in range(RUNS):
        qualified = jobs.refresh_on_arrival(spark, _landing(root, "landed_bars", "revised_bars"),
                                            out, DATABASE, "refreshed_bars")
    return read_table(spark, qualified)


def refresh_from_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications stream in; the refined table covers the raw partitions they announce."""
    apply_job_settings(spark)
    out = run_dir(spark, "refresh_from_notifications")
    for _ in range(RUNS):
        qualified = jobs.refresh_from_notifications(
            spark, _landing(root, "arrivals"), tables.landed_bars(spark, root), out, DATABASE, "announced_bars")
    return read_table(spark, qualified)


def stream_apply_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Refined table built from the history, then revised bars applied as a stream."""
    apply_job_settings(spark)
    out = run_dir(spark, "stream_apply_revisions")
    qualified = jobs.start_refined_table(spark, out, DATABASE, "streamed_revisions",
                                         history=tables.landed_bars(spark, root))
    for _ in range(RUNS):
        jobs.apply_revisions(spark, _landing(root, "revised_bars"), out, qualified)
    return read_table(spark, qualified)


def stream_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    out = run_dir(spark, "stream_latest_bars")
    for _ in range(RUNS):
        latest = jobs.maintain_latest_bars(spark, _landing(root, "landed_bars"), out)
    return latest


def stream_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    out = run_dir(spark, "stream_monthly_summary")
    for _ in range(RUNS):
        summary = jobs.maintain_monthly_summary(spark, _landing(root, "landed_bars"), out)
    return summary


def stream_ingest_quotes(spark: SparkSession, root: str, as_of: str = AS_OF,
                         extracted_at: str = EXTRACTED_AT, days: int = LOOKBACK_DAYS) -> DataFrame:
    apply_job_settings(spark)
    out = run_dir(spark, "stream_ingest_quotes")
    for _ in range(RUNS):
        jobs.ingest_feed(spark, _landing(root, "feed_quotes"), tables.watchlist(spark, root),
                         f"{out}/raw", f"{out}/checkpoint", as_of, extracted_at, days)
    return raw.read_raw(spark, f"{out}/raw", schema=INGESTED_BARS, whole=True)


def stream_arrival_keys(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_arrival_keys")
    for _ in range(RUNS):
        jobs.arrival_keys(spark, _landing(root, "arrivals"), f"{out}/keys", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/keys").select(
        "message_id", "received_at", "record_index", "bucket", "object_key", "status")


def stream_dedupe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The earliest copy of every notification, kept as keyed state."""
    apply_job_settings(spark)
    out = run_dir(spark, "stream_dedupe_arrivals")
    for _ in range(RUNS):
        unique = jobs.dedupe_arrivals(spark, _landing(root, "arrivals"), f"{out}/copies",
                                      f"{out}/checkpoint")
    return unique.select("message_id", "received_at", "body")


def stream_watchlist_alerts(spark: SparkSession, root: str, threshold: float = 5) -> DataFrame:
    """Members of watchlists that moved by five percent or more within a session."""
    apply_job_settings(spark)
    out = run_dir(spark, "stream_watchlist_alerts")
    for _ in range(RUNS):
        alerts = jobs.watchlist_alerts(spark, _landing(root, "landed_bars"), tables.watchlist(spark, root),
                                       f"{out}/alerts", f"{out}/checkpoint", threshold)
    return alerts
