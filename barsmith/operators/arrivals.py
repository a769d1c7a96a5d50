"""Storage notifications: raw-key extraction, changed partitions, redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import ARRIVAL_RECORD

RAW_PREFIX = "raw/"
OK, MALFORMED = "ok", "malformed"
# A raw object key: raw/data_particao=<yyyy-MM-dd>/ticker=<code>/<file name>.
RAW_KEY_PATTERN = r"^raw/data_particao=([0-9]{4}-[0-9]{2}-[0-9]{2})/ticker=([^/]+)/[^/]+$"


def arrival_records(arrivals: DataFrame) -> DataFrame:
    """One row per notification record, malformed notifications flagged.

    Every record is used, not only the first. A body that is not JSON, has no
    ``Records`` array or an empty one gives one row with NULL index and keys; a
    record without bucket name or key gives a row with its index and NULL keys.
    Records are parsed one by one, so a bad one does not hide the others; the
    body must be the only element of an array, which makes text after it an error.
    """
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    bodies = F.from_json(wrapped, "array<struct<Records: array<string>>>", {"allowSingleQuotes": "false"})
    records = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0))["Records"])
    usable = F.when(F.size(records) > 0, records)
    exploded = arrivals.select("message_id", "received_at",
                               F.posexplode_outer(usable).alias("record_index", "text"))
    exploded = exploded.withColumn("record", F.from_json("text", ARRIVAL_RECORD))
    bucket = F.col("record.s3.bucket.name")
    key = F.col("record.s3.object.key")
    complete = bucket.isNotNull() & key.isNotNull()
    return exploded.select(
        "message_id", "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.when(complete, bucket).alias("bucket"),
        F.when(complete, key).alias("object_key"),
        F.when(complete, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"))


def arrival_raw_keys(arrivals: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Records whose key lies under ``prefix`` (case-sensitive), plus every malformed row."""
    rows = arrival_records(arrivals)
    return rows.where((F.col("status") == MALFORMED) | F.col("object_key").startswith(prefix))


def changed_partitions(raw_keys: DataFrame) -> DataFrame:
    """Raw (day, ticker) partitions that received files, with record counts and times."""
    decoded = F.try_url_decode(F.col("object_key"))
    keyed = (raw_keys.where(F.col("status") == OK)
             .select("received_at", decoded.alias("key"))
             .where(F.col("key").rlike(RAW_KEY_PATTERN))
             .select("received_at",
                     F.regexp_extract("key", RAW_KEY_PATTERN, 1).alias("data_particao"),
                     F.regexp_extract("key", RAW_KEY_PATTERN, 2).alias("ticker")))
    return keyed.groupBy("data_particao", "ticker").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"))


def reconcile_partitions(announced: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare announced raw partitions with those that hold landed bars.

    A partition is ``missing`` if only announced, ``unannounced`` if only landed, else ``matched``.
    Keys are compared as text; bars without a day or ticker belong to no partition.
    """
    keys = ["data_particao", "ticker"]
    landed = bars.where("data_particao IS NOT NULL AND ticker IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("data_extracao").alias("last_extraction"))
    status = (F.when(F.col("landed_rows").isNull(), F.lit("missing"))
               .when(F.col("files").isNull(), F.lit("unannounced")).otherwise(F.lit("matched")))
    return announced.join(landed, keys, "full_outer").select(
        *keys, status.alias("status"), F.coalesce("files", F.lit(0)).alias("files"), "last_seen",
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), "last_extraction")


def dedupe_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per message id, the copy with the earliest receive time; of those, the least body."""
    return (arrivals.groupBy("message_id")
            .agg(F.min(F.struct("received_at", "body")).alias("first"))
            .select("message_id", "first.received_at", "first.body"))
