"""Writes and reads tables of very many small partitions, such as one per trading day and ticker.

Spark's own writer spends far longer on creating and committing such a file than on its few rows. Here
Spark shuffles and sorts the rows by partition, and each task writes the files of its partitions itself.
Spark's own reader lists every file on the driver. Where a table is read whole, tasks list and open the
files instead, and the driver sees the folders of the first key alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.session import write_parallelism

FILE = "dados.parquet"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in the folder names of partitions.
ESCAPED = {c: f"%{c:02X}" for c in [*range(0x20), 0x7F, *b"\"#%'*/:=?\\{[]^"]}

# Rows, or files of few rows, that a reading task puts together at once.
BATCH = 4096
SHARES = 4  # of the work of reading, per task


def _local(path: str) -> str:
    return "/" + path.removeprefix("file:").lstrip("/")


def folder_name(keys: tuple[str, ...], values: tuple[str | None, ...]) -> str:
    """The folder of a partition below its table, named as Spark names it."""
    return "/".join(f"{k}={v.translate(ESCAPED) if v else NO_VALUE}" for k, v in zip(keys, values, strict=True))


def replace_small_partitions(df: DataFrame, path: str, keys: tuple[str, ...], mode: str) -> None:
    """Write ``df`` below ``path``, one file per partition of the string columns ``keys``.

    With ``mode`` 'dynamic' only the partitions of ``df`` are replaced, with 'static' the whole table.
    A write that fails half-way leaves some partitions replaced; writing again completes it. Folders
    that hold files of another writer, and storage that is not a mounted file system, are left to
    Spark's writer, which replaces them whole.
    """
    if not path.startswith("file:"):
        replace_large_partitions(df, path, keys, mode)
        return
    replace_large_partitions(df.sparkSession.createDataFrame([], df.schema), path, keys, mode)
    root = _local(path)
    rows = df.repartition(write_parallelism(df.sparkSession), *keys).sortWithinPartitions(*keys)
    left = rows.mapInArrow(_file_writer(root, keys), df.schema).checkpoint()
    if not left.isEmpty():
        replace_large_partitions(left, path, keys, "dynamic")


def add_to_small_partitions(df: DataFrame, path: str, keys: tuple[str, ...], batch: str) -> None:
    """Add the rows of ``df`` to their partitions, in one file each that is named after ``batch``.

    Adding a batch again replaces its files, so a repeated one leaves no row twice. ``path`` must be on
    a mounted file system.
    """
    os.makedirs(_local(path), exist_ok=True)
    rows = df.repartition(write_parallelism(df.sparkSession), *keys).sortWithinPartitions(*keys)
    rows.mapInArrow(_file_writer(_local(path), keys, f"{batch}.parquet", shared=True), df.schema).count()


def replace_large_partitions(df: DataFrame, path: str, keys: tuple[str, ...], mode: str) -> None:
    """The same by Spark's own writer, for partitions of many rows."""
    (df.repartition(write_parallelism(df.sparkSession), *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(*keys).parquet(path))


def runs(batch: pa.RecordBatch, keys: tuple[str, ...]) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal keys."""
    starts = np.zeros(batch.num_rows, bool)
    starts[:1] = True
    for key in keys:
        codes = pc.dictionary_encode(batch[key], null_encoding="encode").indices.to_numpy()
        starts[1:] |= codes[1:] != codes[:-1]
    bounds = [*np.flatnonzero(starts).tolist(), batch.num_rows]
    return zip(bounds, bounds[1:], strict=False)


def _file_writer(root: str, keys: tuple[str, ...], name: str = FILE,
                 shared: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows sorted by ``keys`` and returns those of partitions that it must leave alone.

    With ``shared`` the other files of a partition stay beside the new one, and none is left alone.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = f".{name}-{TaskContext.get().taskAttemptId()}"
        folder, file, sink = None, None, None

        def finish() -> None:
            if file is not None:
                file.close()
                sink.close()
                os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")

        for batch in batches:
            columns = batch.select([c for c in batch.schema.names if c not in keys])
            for start, end in runs(batch, keys):
                target = f"{root}/{folder_name(keys, tuple(batch[k][start].as_py() for k in keys))}"
                if target != folder:
                    finish()
                    folder, file = target, None
                    os.makedirs(folder, exist_ok=True)
                    others = [] if shared else [f for f in os.listdir(folder) if f != name and not f.startswith(f".{name}-")]
                    if shared or folder.isascii() and not others:
                        sink = pa.output_stream(f"{folder}/{unfinished}", compression=None, buffer_size=1 << 16)
                        file = pq.ParquetWriter(sink, columns.schema, use_dictionary=False, store_schema=False)
                if file is None:
                    yield batch.slice(start, end - start)
                else:
                    file.write_batch(columns.slice(start, end - start))
        finish()

    return write


def read_small_partitions(spark: SparkSession, path: str, keys: tuple[str, str], schema: T.StructType | None = None) -> DataFrame:
    """All rows below ``path``, whose folders are named after two string columns, ``keys``.

    Columns that a file lacks are NULL in its rows; without ``schema`` there are those of all files. For
    reads that filter on the keys Spark's own reader is better, since it skips folders. Storage that is
    not a mounted file system is left to it as well.
    """
    if not path.startswith("file:"):
        inferred = schema or spark.read.option("mergeSchema", "true").parquet(path).schema
        return spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) if f.name in keys else f for f in inferred])).parquet(path)
    root, tasks = _local(path), write_parallelism(spark)
    folders = [name for name in os.listdir(root) if name.startswith(f"{keys[0]}=")]
    shares = -(-SHARES * tasks // max(len(folders), 1))
    work = spark.createDataFrame([(f"{root}/{name}", i) for name in folders for i in range(shares)],
                                 "folder string, share int").repartition(tasks)
    if schema is None:
        found = work.mapInArrow(_layouts(shares), "layout binary").distinct().collect()
        files = pa.unify_schemas([pa.ipc.read_schema(pa.py_buffer(row.layout)) for row in found], promote_options="permissive")
        columns = pa.schema([f for f in files if f.name not in keys] + [(k, pa.string()) for k in keys])
        schema = spark.createDataFrame(columns.empty_table()).schema
    return work.mapInArrow(_file_reader(keys, shares, spark.createDataFrame([], schema).toArrow().schema), schema)


def _files(work: Iterator[pa.RecordBatch], shares: int) -> Iterator[tuple[str, str, str]]:
    """The folder names by both keys, and the path, of each file in the shares of first folders."""
    for batch in work:
        for folder, share in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for inner in sorted(os.listdir(folder))[share::shares]:
                if "=" in inner:
                    for name in os.listdir(f"{folder}/{inner}"):
                        if not name.startswith((".", "_")):
                            yield os.path.basename(folder), inner, f"{folder}/{inner}/{name}"


def _layouts(shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different file schemas that a task meets."""

    def read(work: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {pq.read_schema(path).remove_metadata().serialize().to_pybytes() for _, _, path in _files(work, shares)}
        yield pa.RecordBatch.from_pydict({"layout": pa.array(sorted(found), pa.binary())})

    return read


def _file_reader(keys: tuple[str, str], shares: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads files and puts the rows of many together."""
    columns = [name for name in schema.names if name not in keys]

    def key_values(names: list[str], sizes: list[int]) -> pa.Array:
        values = [unquote(name.partition("=")[2]) for name in names]
        each = pa.array([None if v == NO_VALUE else v for v in values], pa.string())
        return each.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))

    def together(parts: list[tuple[str, str, pa.Table]]) -> Iterator[pa.RecordBatch]:
        outer, inner, tables = zip(*parts, strict=True)
        rows = pa.concat_tables([pa.schema([schema.field(c) for c in columns]).empty_table(), *tables], promote_options="permissive")
        sizes = [t.num_rows for t in tables]
        values = dict(zip(keys, (key_values(outer, sizes), key_values(inner, sizes)), strict=True))
        full = pa.table({f.name: values[f.name] if f.name in values else rows[f.name].cast(f.type, safe=False) for f in schema})
        yield from full.combine_chunks().to_batches()

    def read(work: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for outer, inner, path in _files(work, shares):
            with pq.ParquetFile(path) as file:
                present = [c for c in file.schema_arrow.names if c in columns]
                for batch in file.iter_batches(columns=present, use_threads=False):
                    parts.append((outer, inner, pa.Table.from_batches([batch])))
                    size += batch.num_rows
                    if size >= BATCH:
                        yield from together(parts)
                        parts, size = [], 0
        if parts:
            yield from together(parts)

    return read
