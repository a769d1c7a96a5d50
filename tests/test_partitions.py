"""Tables of many small partitions, and tables that need few folders."""

import os

from barsmith.plans import refinement, storage
from barsmith.session import run_dir
from barsmith.sources.partitions import add_to_small_partitions, read_small_partitions, replace_small_partitions
from tests.support import data_dir


def _folders(table_folder: str) -> list[str]:
    return [f for f in os.listdir(table_folder.removeprefix("file:")) if "=" in f]


def _location(spark, table: str) -> str:
    return next(r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect() if r.col_name == "Location")


def test_tables_without_a_fixed_layout_have_a_folder_per_month(spark):
    refinement.adjust_history(spark, data_dir("odd"))
    refinement.query_refined_sql(spark, data_dir("odd"))
    storage.publish_sql_reports(spark, data_dir("odd"))
    for table in ("adjusted_bars", "queried_bars", "publish_sql_reports"):
        folders = _folders(_location(spark, f"barsmith.{table}"))
        assert folders and all(f.startswith("ano_mes=") for f in folders)


def test_small_partitions_are_replaced_whoever_wrote_them(spark):
    path, keys = f"{run_dir(spark, 'small_partitions')}/rows", ("day", "code")
    # Keys made up for the test: characters that folder names escape, letters beyond ASCII, and NULL.
    codes = ["a/b=c%", "A 1", "\u00e7", None]
    old = spark.createDataFrame([("d1", c, 1) for c in codes] + [("d2", "A 1", 1)], "day string, code string, n int")
    old.write.partitionBy(*keys).parquet(path)
    for n in (2, 3):
        new = spark.createDataFrame([("d1", c, n) for c in codes for _ in range(2)] + [("d3", "x:y", n)], old.schema)
        replace_small_partitions(new, path, keys, "dynamic")
        got = [tuple(r) for r in spark.read.schema("n int, day string, code string").parquet(path).select("day", "code", "n").collect()]
        assert sorted(got, key=str) == sorted([*map(tuple, new.collect()), ("d2", "A 1", 1)], key=str)
    replace_small_partitions(new, path, keys, "static")
    assert spark.read.parquet(path).count() == new.count()


def _sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_whole_reads_find_every_row_whatever_its_keys_and_columns(spark):
    path, keys = f"{run_dir(spark, 'whole_reads')}/rows", ("day", "code")
    # Keys made up for the test: characters that folder names escape, and NULL.
    codes = ["a/b=c%", "A 1", "%41", None]
    old = spark.createDataFrame([(i, "d1", c) for i, c in enumerate(codes)] + [(9, None, "A 1")], "n int, day string, code string")
    new = spark.createDataFrame([(2.5, 7, "d2", c) for c in codes], "x double, n long, day string, code string")
    replace_small_partitions(old, path, keys, "dynamic")
    replace_small_partitions(new, path, keys, "dynamic")
    expected = _sorted(old.selectExpr("NULL", "n", "day", "code").union(new))
    assert _sorted(read_small_partitions(spark, path, keys, new.schema)) == expected
    assert _sorted(read_small_partitions(spark, path, keys).select("x", "n", "day", "code")) == expected


def test_a_repeated_batch_replaces_only_its_own_files(spark):
    path, keys = f"{run_dir(spark, 'added')}/rows", ("day", "code")
    first = spark.createDataFrame([(1, "d1", "A"), (2, "d1", "\u00e7")], "n int, day string, code string")
    second = spark.createDataFrame([(3, "d1", "A"), (4, "d2", None)], first.schema)
    for rows, batch in ((first, "0"), (second, "1"), (second, "1")):
        add_to_small_partitions(rows, path, keys, batch)
    assert _sorted(read_small_partitions(spark, path, keys, first.schema)) == _sorted(first.union(second))
