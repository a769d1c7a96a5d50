"""The refined layer and its catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import REFINED_BARS
from barsmith.sources.partitions import read_small_partitions, replace_large_partitions, replace_small_partitions

# Default layout of the refined folder: one folder per trading day, then ticker.
REFINED_PARTITION_KEYS = ("data_particao", "ticker")
# Layout of tables that are read as a whole or by SQL alone: few folders, however many tickers there are.
MONTHLY_KEYS = ("ano_mes",)


def write_refined(df: DataFrame, path: str,
                  keys: tuple[str, ...] = REFINED_PARTITION_KEYS) -> None:
    """Replace the whole refined dataset at ``path``, one file per partition folder."""
    replace = replace_small_partitions if "ticker" in keys else replace_large_partitions
    replace(df, path, keys, "static")


def read_refined(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Read a refined folder with partition keys as strings, in refined column order.

    Set ``whole`` to read all folders of the default layout rather than filter on day or ticker.
    """
    rows = (read_small_partitions(spark, path, REFINED_PARTITION_KEYS, REFINED_BARS) if whole
            else spark.read.schema(REFINED_BARS).parquet(path))
    return _with_empty_ticker(rows).select(
        *REFINED_BARS.fieldNames())


def _with_empty_ticker(df: DataFrame) -> DataFrame:
    """Refined rows always have a ticker; an empty one comes back from its folder as NULL."""
    return df.withColumn("ticker", F.coalesce("ticker", F.lit("")))


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   keys: tuple[str, ...] = REFINED_PARTITION_KEYS,
                   schema: T.StructType = REFINED_BARS,
                   database_location: str | None = None) -> str:
    """Create the database if absent, then drop and recreate an external table.

    The schema is declared so partition keys stay strings rather than being
    inferred as dates. With the ticker among the keys, an empty one shares its
    folder name with NULL; the table then takes the name ``<table>_files``, and
    ``<table>`` is a view of it in which SQL finds every ticker as written.
    Returns the qualified name, with all partitions visible.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    qualified = f"`{database}`.`{table}`"
    drop_table(spark, qualified)
    stored = f"`{database}`.`{table}_files`" if "ticker" in keys else qualified
    partitioned = ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE {stored} ({_ddl_columns(schema)}) USING PARQUET "
              f"PARTITIONED BY ({partitioned}) LOCATION '{path}'")
    if stored != qualified:
        columns = ", ".join("coalesce(`ticker`, '') AS `ticker`" if c == "ticker" else f"`{c}`" for c in schema.fieldNames())
        spark.sql(f"CREATE VIEW {qualified} AS SELECT {columns} FROM {stored}")
    recover_partitions(spark, qualified)
    return qualified


def _is_view(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "VIEW"


def _stored(spark: SparkSession, qualified: str) -> str:
    """The table that holds the partitions of a registered name."""
    return f"{qualified[:-1]}_files`" if _is_view(spark, qualified) else qualified


def drop_table(spark: SparkSession, qualified: str) -> None:
    """Take a registered table out of the catalog, if it is there; its files stay."""
    stored = _stored(spark, qualified)
    if stored != qualified:
        spark.sql(f"DROP VIEW {qualified}")
    spark.sql(f"DROP TABLE IF EXISTS {stored}")


def recover_partitions(spark: SparkSession, qualified: str) -> None:
    """Make every partition folder under the table location visible to queries."""
    spark.sql(f"ALTER TABLE {_stored(spark, qualified)} RECOVER PARTITIONS")


def refresh_table(spark: SparkSession, qualified: str) -> None:
    """Pick up partitions and files written after the table was registered."""
    recover_partitions(spark, qualified)
    spark.catalog.refreshTable(_stored(spark, qualified))


def read_table(spark: SparkSession, qualified: str, whole: bool = False) -> DataFrame:
    """The registered table, in refined column order.

    Set ``whole`` to read all of a table of the default layout rather than filter on day or ticker: the
    catalog then gives the table's location, and tasks list and read the partitions below it.
    """
    if whole:
        described = spark.sql(f"DESCRIBE FORMATTED {_stored(spark, qualified)}").where("col_name = 'Location'")
        return read_refined(spark, described.first()["data_type"], whole=True)
    df = spark.table(qualified)
    return df.select(*[F.col(f"`{c}`") for c in REFINED_BARS.fieldNames() if c in df.columns])


def query_refined(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Run SQL over the registered table; with ``database`` the bare name resolves too."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or before)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
