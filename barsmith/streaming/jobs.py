"""Streaming jobs over file-stream sources.

Every job reads Parquet files as they land with a declared schema, keeps its
progress in a checkpoint folder (a restart resumes without re-reading consumed
files) and writes through an idempotent batch body or the exactly-once file
sink. ``run_until_caught_up`` drives a query with the available-now trigger:
it consumes what has landed, in as many micro-batches as the file limit says,
then stops; a scheduler (or a continuous trigger) runs it again later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import arrivals as arrival_ops
from barsmith.operators import enrich, indicators, ingest
from barsmith.schemas import (ARRIVALS, FEED_QUOTES, LATEST_BAR_COLUMNS, MONTHLY_SUMMARY, REFINED_BARS,
                              REVISED_BARS)
from barsmith.session import write_parallelism
from barsmith.sources import raw
from barsmith.sources.batches import BucketTable
from barsmith.sources.partitions import add_to_small_partitions
from barsmith.streaming.upsert import latest_of, open_state, upsert_latest


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        batch_body: Callable[[DataFrame, int], None] | None = None,
                        sink_path: str | None = None, partition_by: tuple[str, ...] = (),
                        output_mode: str = "append") -> None:
    """Consume everything available, then stop; progress is kept in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.outputMode(output_mode)
    if batch_body is not None:
        writer = writer.foreachBatch(batch_body)
    else:
        writer = writer.format("parquet").option("path", sink_path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class RefinedRefresh:
    """Keeps a refined table equal to a full rebuild of its inputs.

    Each micro-batch is added to the log of latest bars, then every indicator of the buckets of
    tickers it touched is recomputed from their whole history. ``priority`` ranks the stream's
    rows against rows already stored (revisions use 1 to replace history whatever the extraction
    times). A batch that stops half-way can be repeated.
    """

    def __init__(self, spark: SparkSession, out: str, qualified_table: str, priority: int = 0):
        self.state, self.refined = open_state(spark, out), refined_table(spark, out)
        self.qualified_table, self.priority = qualified_table, priority

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = upsert_latest(self.state, batch, f"{self.priority}-{batch_id}", self.priority)
        self.refined.replace(indicators.refine(touched.latest), touched.may_be_empty)
        self.refined.refresh(self.qualified_table)


def refined_table(spark: SparkSession, out: str) -> BucketTable:
    """The refined rows below the output folder of a job."""
    return BucketTable(spark, f"{out}/refined", REFINED_BARS)


def start_refined_table(spark: SparkSession, out: str, database: str, table: str,
                        history: DataFrame | None = None) -> str:
    """Register the refined table below ``out``, first built from ``history`` when given."""
    refined = refined_table(spark, out)
    if history is not None:
        refined.replace(indicators.refine(upsert_latest(open_state(spark, out), history, "history").latest), [])
    return refined.register(database, table, f"{out}/catalog")


def refresh_on_arrival(spark: SparkSession, landing: str, out: str, database: str, table: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Stream raw bar files from ``landing`` into a refined table; returns its name.

    Safe to call again with the same ``out``: the checkpoint resumes after the
    files already consumed.
    """
    qualified = start_refined_table(spark, out, database, table)
    stream = file_stream(spark, landing, REVISED_BARS, max_files_per_trigger)
    run_until_caught_up(stream, f"{out}/checkpoint", RefinedRefresh(spark, out, qualified))
    return qualified


def refresh_from_notifications(spark: SparkSession, notifications: str, raw_layer: DataFrame,
                               out: str, database: str, table: str,
                               max_files_per_trigger: int | None = None) -> str:
    """Stream storage notifications; load the raw partitions they announce into a refined table.

    ``raw_layer`` holds the raw bars with their partition keys. Notifications and records that
    cannot be read are kept below ``<out>/malformed``, one folder per micro-batch.
    """
    qualified = start_refined_table(spark, out, database, table)
    refresh = RefinedRefresh(spark, out, qualified)

    def body(batch: DataFrame, batch_id: int) -> None:
        keys = arrival_ops.arrival_raw_keys(batch).checkpoint(eager=True)
        (keys.where(F.col("status") == arrival_ops.MALFORMED)
         .write.mode("overwrite").parquet(f"{out}/malformed/batch={batch_id}"))
        announced = arrival_ops.changed_partitions(keys).select(*raw.RAW_PARTITION_KEYS)
        refresh(raw_layer.join(announced, list(raw.RAW_PARTITION_KEYS), "left_semi"), batch_id)

    run_until_caught_up(file_stream(spark, notifications, ARRIVALS, max_files_per_trigger),
                        f"{out}/checkpoint", body)
    return qualified


def apply_revisions(spark: SparkSession, revisions: str, out: str, qualified: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Stream revised bar files into a refined table started from a history."""
    stream = file_stream(spark, revisions, REVISED_BARS, max_files_per_trigger)
    run_until_caught_up(stream, f"{out}/checkpoint",
                        RefinedRefresh(spark, out, qualified, priority=1))


def maintain_latest_bars(spark: SparkSession, landing: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest version of every ticker-day of streamed raw bars; returns those rows."""
    state = open_state(spark, out)
    stream = file_stream(spark, landing, REVISED_BARS, max_files_per_trigger)
    run_until_caught_up(stream, f"{out}/checkpoint",
                        lambda batch, batch_id: upsert_latest(state, batch, str(batch_id)))
    return latest_of(state.read()).select(*LATEST_BAR_COLUMNS)


def maintain_monthly_summary(spark: SparkSession, landing: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly summary of streamed raw bars current; returns its rows.

    Each batch recomputes the months of the tickers in the buckets it touched from their
    latest versions, so a revision replaces the older version's contribution.
    """
    state, summary = open_state(spark, out), BucketTable(spark, f"{out}/monthly", MONTHLY_SUMMARY)
    summary.replace(spark.createDataFrame([], MONTHLY_SUMMARY), [])

    def body(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_latest(state, batch, str(batch_id))
        summary.replace(indicators.monthly_summary(touched.latest), touched.may_be_empty)

    run_until_caught_up(file_stream(spark, landing, REVISED_BARS, max_files_per_trigger),
                        f"{out}/checkpoint", body)
    return summary.read()


def ingest_feed(spark: SparkSession, feed: str, watchlist: DataFrame, raw_path: str,
                checkpoint: str, as_of: str, extracted_at: str, days: int,
                max_files_per_trigger: int | None = None) -> None:
    """Stream feed quote files through the look-back filter into the raw folder.

    Each batch adds a file of its own to every partition it brings rows for, so they join the rows of
    earlier batches, and a batch repeated after a stop replaces its own files alone. Storage that is
    not a mounted file system gets Spark's file sink, which does the same more slowly.
    """
    quotes = file_stream(spark, feed, FEED_QUOTES, max_files_per_trigger)
    bars = ingest.ingest(quotes, watchlist, as_of, extracted_at, days)
    bars = bars.withColumns({k: raw.folder_key(k) for k in raw.RAW_PARTITION_KEYS})
    if raw_path.startswith("file:"):
        run_until_caught_up(bars, checkpoint, lambda batch, batch_id: add_to_small_partitions(
            batch, raw_path, raw.RAW_PARTITION_KEYS, f"lote-{batch_id}"))
        return
    # One task writes each folder, so a batch adds one file to it.
    bars = bars.repartition(write_parallelism(spark), *raw.RAW_PARTITION_KEYS)
    run_until_caught_up(bars, checkpoint, sink_path=raw_path,
                        partition_by=raw.RAW_PARTITION_KEYS)


def arrival_keys(spark: SparkSession, notifications: str, sink_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Stream notification files into raw-key rows, appended exactly once."""
    stream = file_stream(spark, notifications, ARRIVALS, max_files_per_trigger)
    run_until_caught_up(arrival_ops.arrival_raw_keys(stream), checkpoint, sink_path=sink_path)


def dedupe_arrivals(spark: SparkSession, notifications: str, sink_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the earliest copy of each streamed notification; returns one row per message id.

    The earliest copy so far of each message is keyed state on disk. A batch writes only messages
    that are new or whose earliest copy it changed, into a folder of its own below ``sink_path``,
    and the earliest of what was written is the answer. No message is dropped for being late.
    """
    stream = file_stream(spark, notifications, ARRIVALS, max_files_per_trigger)
    append_changes(arrival_ops.dedupe_arrivals(stream), sink_path, checkpoint)
    return arrival_ops.dedupe_arrivals(spark.read.schema(ARRIVALS).parquet(sink_path))


def append_changes(kept: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Run a streamed aggregation; each batch writes the groups it changed to a folder of its own."""
    run_until_caught_up(kept, checkpoint, lambda changed, batch_id: changed.write.mode("overwrite").parquet(
        f"{sink_path}/batch={batch_id}"), output_mode="update")


def watchlist_alerts(spark: SparkSession, landing: str, watchlist: DataFrame, sink_path: str, checkpoint: str,
                     threshold: float, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert each watchlist of strong moves of its members as raw bars land; returns all alerts so far.

    The first alert of each member and day is keyed state on disk. A batch writes the alerts that are new
    or that an earlier extraction, landed late, has changed.
    """
    moves = enrich.watchlist_moves(file_stream(spark, landing, REVISED_BARS, max_files_per_trigger), watchlist, threshold)
    kept = enrich.first_alerts(moves)
    append_changes(kept, sink_path, checkpoint)
    alerts = enrich.first_alerts(spark.read.schema(kept.schema).parquet(sink_path))
    return alerts.select("list_id", "ticker", "data_pregao", F.col("alert.data_extracao").alias("first_alert_at"),
                         (-F.col("alert.opposite")).alias("change_pct"))
