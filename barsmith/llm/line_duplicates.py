"""Removing lines that many documents share.

Long lines are reduced to hashes, range-partitioned and sorted by hash, document and position. One
pass over each range then sees the documents of a line one after another, keeps the first and drops
the line in the others. Because ranges are cut by document too, a line of a third of all documents
spreads over many tasks; two counts per range tell each task what its neighbours hold of the line
at its edge. What comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from barsmith.llm.text_arrays import text_slices

LOWEST_ID = -(1 << 63)
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_key() -> Column:
    """Tells apart texts whose rows repeat a doc_id."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, and no difference between A and a."""
    return line.strip(WHITE_SPACE).lower()


def hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for node, text_key, text in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True):
                    for position, line in enumerate((text or "").encode().split(b"\n")):
                        if len(line) < min_chars:
                            continue
                        key = line_key(line)
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            rows.append((*struct.unpack("<qq", xxhash.xxh3_128_digest(key)), node, text_key, position))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                                     names=["key_a", "key_b", "node", "text_key", "position"])

    source = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST_ID)).alias("node"), text_key(), "text")
    return source.mapInArrow(split, "key_a bigint, key_b bigint, node bigint, text_key bigint, position bigint")


Row = tuple[int, int, int, int, int]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)


@dataclass(frozen=True)
class Edge:
    """Documents outside a range that hold its first line (before it) and its last line (after it)."""

    before: int = 0
    after: int = 0


def find_edges(counts: list[tuple[int, tuple[int, int], tuple[int, int], int, int]]) -> dict[int, Edge]:
    """Edges per range from (range, first key, last key, documents of each), in any order."""
    counts = sorted(counts)
    before, after = {}, {}
    for order, near, far, found in ((counts, 1, 2, before), (counts[::-1], 2, 1, after)):
        key, held = None, 0
        for row in order:
            found[row[0]] = held if row[near] == key else 0
            whole = row[near] == row[far]
            held = row[far + 2] + (found[row[0]] if whole else 0)
            key = row[far]
    return {row[0]: Edge(before[row[0]], after[row[0]]) for row in counts}


def dropped_rows(rows: Iterator[Row], edge: Edge, min_documents: int) -> Iterator[Row]:
    """Rows of lines in enough documents, except those of the line's first document.

    Holds back the rows of less than ``min_documents`` documents at a time.
    """
    before, waiting, seen = edge.before, [], 0
    for _, line in groupby(rows, key=lambda row: row[:2]):
        waiting, seen = [], before
        for _, document in groupby(line, key=lambda row: row[2]):
            seen += 1
            if seen > 1:
                if seen >= min_documents:
                    yield from waiting
                    waiting = []
                    yield from document
                else:
                    waiting.extend(document)
        before = 0
    if seen + edge.after >= min_documents:
        yield from waiting


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """(node, text_key, keep) for documents that lose lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line up to the byte with the last one
    dropped. Lines after that stay, and so do all lines of documents that have no row here.
    """
    lines = hashed_lines(documents, min_chars).checkpoint()
    keys = ["key_a", "key_b", F.desc("node")]
    ranged = lines.repartitionByRange(*keys).sortWithinPartitions(*keys, "text_key", "position").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = last = None
        for key, line in groupby(_rows(batches), key=lambda row: row[:2]):
            last = (key, sum(1 for _ in groupby(line, key=lambda row: row[2])))
            first = first or last
        if first:
            row = [TaskContext.get().partitionId(), *first[0], *last[0], first[1], last[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], names=list("abcdefg"))

    counts = ranged.mapInArrow(count, ", ".join(f"{x} bigint" for x in "abcdefg")).collect()
    edges = find_edges([(r.a, (r.b, r.c), (r.d, r.e), r.f, r.g) for r in counts])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        edge, found = edges.get(TaskContext.get().partitionId(), Edge()), []
        for row in dropped_rows(_rows(batches), edge, min_documents):
            found.append(row[2:])
            if len(found) == 10_000:
                yield _positions(found)
                found = []
        if found:
            yield _positions(found)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch.column("positions"):
                gone = positions.values.to_numpy()
                keep = np.ones(int(gone.max()) // 8 * 8 + 8, np.uint8)
                keep[gone] = 0
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("text_key"), pa.array(maps, pa.binary())],
                                             names=["node", "text_key", "keep"])

    dropped = ranged.mapInArrow(drop, "node bigint, text_key bigint, position bigint")
    return (dropped.groupBy("node", "text_key").agg(F.collect_set("position").alias("positions"))
            .mapInArrow(pack, "node bigint, text_key bigint, keep binary"))


def _positions(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["node", "text_key", "position"])


def kept_lines(lines: list[str], keep: bytes | None) -> list[str]:
    """The lines whose bit is set, and all lines beyond the bitmap."""
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """The columns of ``documents`` with shared lines removed from text, and n_lines and n_dropped.

    Lines end at line feeds. A line whose key has ``min_chars`` code points and occurs in
    ``min_documents`` documents stays only in the one with the largest doc_id (NULL: the smallest).
    NULL and empty texts are one empty line. Rows that repeat a doc_id count as one document.
    """
    maps = keep_bitmaps(documents, min_chars, min_documents)
    columns = [x for x in documents.columns if x not in ("text", "n_lines", "n_dropped")]
    own = documents.select(F.struct(*columns).alias("row"), "text",
                           F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST_ID)).alias("node"), text_key())
    joined = own.join(maps, ["node", "text_key"], "left").select("row", "text", "keep")
    schema = joined.select("row", "text", F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, before, after = [], [], []
                for text, keep in zip(part.column("text").to_pylist(), part.column("keep").to_pylist(), strict=True):
                    lines = (text or "").split("\n")
                    left = kept_lines(lines, keep)
                    texts.append(text if keep is None else "\n".join(left))
                    before.append(len(lines))
                    after.append(len(lines) - len(left))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                                  pa.array(after, pa.int64())], names=schema.names)

    return joined.mapInArrow(apply, schema).select("row.*", "text", "n_lines", "n_dropped")
