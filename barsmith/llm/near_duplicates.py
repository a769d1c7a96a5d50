"""Near-duplicate documents by MinHash.

A document's set holds its distinct runs of five words. Many universal hash functions each keep
their minimum over the set; bands of minima propose candidates, whole signatures rule most wrong
ones out, and full sets confirm the rest. Confirmed links are joined into components.

Documents with equal sets are linked by the set's identity first, so a large group of copies counts
as one document in all that follows. In each band, documents are then compared with the least one
of their bucket; only in buckets that hold several components after that are the remaining pairs of
different components compared too, so no pair that a band proposes is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.text_arrays import hash_words, mix, shingles, text_slices

LOWEST_ID = -(1 << 63)
MARKS = 1 << 20
CELLS = 1 << 18
MEMBERS_AT_ONCE = 1024
QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class MinHasher:
    """``bands`` bands of ``rows`` minima each over runs of ``words`` words.

    A pair of similarity 0.8 is missed by all 30 bands of 5 with a probability of 0.00001.
    """

    words: int = 5
    bands: int = 30
    rows: int = 5
    seed: int = 11

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(0, 1 << 32, (2, self.bands * self.rows), dtype=np.uint32) | np.uint32(1)

    def minima(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Minimum of every hash function over each set; sets without members keep the maximum."""
        points = (hashes >> np.uint64(32)).astype(np.uint32)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        least = np.full((len(first) - 1, self.bands * self.rows), np.uint32(0xFFFFFFFF))
        step = CELLS // least.shape[1]
        for i in range(0, len(points), step):
            drawn = points[i : i + step, None] * self._factors[0]
            drawn += self._factors[1]
            own = owner[i : i + step]
            begins = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            least[own[begins]] = np.minimum(least[own[begins]], np.minimum.reduceat(drawn, begins, axis=0))
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key per set and band."""
        parts = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), parts.shape[:2])
        for k in range(self.rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
        return keys.view(np.int64)


def distinct_members(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of words."""
    hashes, first = shingles(hash_words(texts), words)
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)])


SIGNATURE_SCHEMA = "node bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"


def signatures(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    """Per document: size and identity of its set, band keys and 16 bits of every minimum."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                members, first = _flat(distinct_members(part.column("text"), hasher.words))
                minima = hasher.minima(members, first)
                keys = hasher.band_keys(minima)
                short = (minima >> np.uint32(16)).astype(np.uint16)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(members ^ np.uint64(salt)))]) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), pa.array(np.diff(first)),
                    *(pa.array((x[first[1:]] - x[first[:-1]]).view(np.int64)) for x in sums),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, hasher.bands, dtype=np.int32), keys.ravel()),
                    pa.array([x.tobytes() for x in short], pa.binary()),
                ], names=["node", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return _nodes(documents).mapInArrow(sign, SIGNATURE_SCHEMA)


def _nodes(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST_ID)).alias("node"), "text")


def _keep_pairs(pairs: DataFrame, left: str, right: str, alike: Callable[[bytes, bytes], bool]) -> DataFrame:
    """Pairs (node, target) whose two binary columns satisfy ``alike``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(left), batch.column(right), strict=True)
            kept = pa.array([alike(a.as_buffer(), b.as_buffer()) for a, b in both], pa.bool_())
            yield batch.select(["node", "target"]).filter(kept)

    return pairs.select("node", "target", left, right).mapInArrow(judge, "node bigint, target bigint")


def member_sets(documents: DataFrame, nodes: DataFrame, hasher: MinHasher) -> DataFrame:
    """(node, members): the full sets of the given nodes."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                sets = distinct_members(part.column("text"), hasher.words)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([x.tobytes() for x in sets], pa.binary())],
                                                 names=["node", "members"])

    # At most MARKS rows whatever the input: enough to skip most texts that are not asked for.
    mark = F.pmod(F.xxhash64("node"), F.lit(MARKS)).alias("mark")
    marks = nodes.select(mark).distinct()
    texts = _nodes(documents).withColumn("mark", mark).join(F.broadcast(marks), "mark", "left_semi").select("node", "text")
    return texts.mapInArrow(members, "node bigint, members binary").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def confirmed_links(pairs: DataFrame, signed: DataFrame, documents: DataFrame, hasher: MinHasher, percent: int) -> DataFrame:
    """The candidate pairs (node, target) whose full sets have at least that similarity."""
    likely = percent / 100 - 0.17  # over four standard errors of the estimate from 150 minima

    def close(a: pa.Buffer, b: pa.Buffer) -> bool:
        return (np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)).mean() >= likely

    def confirm(a: pa.Buffer, b: pa.Buffer) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([a, b]))
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= percent * (len(both) - shared)

    prints = signed.select("node", "signature").dropDuplicates(["node"])
    signed_pairs = (pairs.join(prints.withColumnRenamed("signature", "left"), "node")
                    .join(prints.toDF("target", "right"), "target"))
    close_pairs = _keep_pairs(signed_pairs, "left", "right", close).checkpoint()
    ends = close_pairs.select("node").union(close_pairs.select("target")).distinct()
    sets = member_sets(documents, ends, hasher)
    full = (close_pairs.join(sets.withColumnRenamed("members", "left"), "node")
            .join(sets.toDF("target", "right"), "target"))
    return _keep_pairs(full, "left", "right", confirm)


def near_duplicate_components(documents: DataFrame, percent: int = 85, hasher: MinHasher = MinHasher()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Documents are linked when 100 * intersection >= percent * union of their sets; component_id is
    the least doc_id reachable, and the document that has it is kept. Texts without words (also
    NULL and empty ones) are linked with nothing. A NULL doc_id counts as the least id, and rows
    that repeat a doc_id are one document. Columns other than doc_id and text are ignored.
    """
    signed = signatures(documents, hasher).checkpoint()
    identity = ["set_a", "set_b", "n_shingles"]
    groups = signed.where("n_shingles > 0").groupBy(identity).agg(F.min("node").alias("first"))
    copies = signed.where("n_shingles > 0").join(groups, identity).select("node", F.col("first").alias("target")).checkpoint()
    firsts = copies.where("node = target").select("node").distinct()
    banded = (signed.join(firsts, "node", "left_semi").dropDuplicates(["node"])
              .select("node", F.explode("bands").alias("band")))
    least = banded.groupBy("band").agg(F.min("node").alias("target"), F.count("*").alias("size")).where("size > 1")
    crowded = banded.join(least, "band").select("band", "node", "target").checkpoint()
    direct = crowded.where("node != target").select("node", "target").distinct()
    links = confirmed_links(direct, signed, documents, hasher, percent).checkpoint()
    found = connected_components(links)
    remaining = remaining_links(crowded, found, documents, hasher, percent)
    components = connected_components(found.union(remaining).union(copies).toDF("node", "target"))
    own = F.coalesce("component", "node")
    return (signed.select("node", "n_shingles").join(components, "node", "left")
            .select(_id(F.col("node")).alias("doc_id"), "n_shingles", _id(own).alias("component_id"), (own == F.col("node")).alias("kept")))


def _id(node: F.Column) -> F.Column:
    return F.when(node != F.lit(LOWEST_ID), node)


def remaining_links(crowded: DataFrame, components: DataFrame, documents: DataFrame, hasher: MinHasher, percent: int) -> DataFrame:
    """Links between different components of one bucket, enough of them to join what belongs together.

    Documents outside a bucket's largest component are compared with all of the bucket, in blocks of
    a fixed size on either side, so a large bucket spreads over many tasks.
    """
    placed = (crowded.join(components, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    parts = placed.groupBy("band", "component").count()
    mixed = (parts.groupBy("band").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("size"), F.count("*").alias("parts"))
             .where("parts > 1 and size > 2")
             .select("band", F.col("main.component").alias("main"), F.ceil(F.col("size") / MEMBERS_AT_ONCE).cast("int").alias("member_blocks"),
                     F.ceil((F.col("size") - F.col("main.count")) / QUERIES_AT_ONCE).cast("int").alias("query_blocks")))
    opened = placed.join(mixed, "band").checkpoint()
    rows = opened.join(member_sets(documents, opened.select("node").distinct(), hasher), "node")
    turn = F.xxhash64("node")
    spots = {
        False: F.expr("transform(sequence(0, query_blocks - 1), x -> struct(x as query_block, mine as member_block))"),
        True: F.expr("transform(sequence(0, member_blocks - 1), x -> struct(mine as query_block, x as member_block))"),
    }
    members = rows.withColumn("mine", F.pmod(turn, F.col("member_blocks")).cast("int"))
    queries = rows.where("component != main").withColumn("mine", F.pmod(turn, F.col("query_blocks")).cast("int"))
    key = ["band", "query_block", "member_block"]
    sides = [side.select("band", F.explode(spots[asks]).alias("spot"), F.lit(asks).alias("asks"), "node", "component", "members")
             .select("band", "spot.*", "asks", "node", "component", "members") for asks, side in ((False, members), (True, queries))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            found = spanning_links([row[3:] for row in group], percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["node", "target"])

    return (sides[0].union(sides[1]).repartition(*key).sortWithinPartitions(*key, "asks", "node")
            .mapInArrow(link, "node bigint, target bigint"))


def spanning_links(rows: list[tuple[bool, int, int, bytes]], percent: int) -> list[tuple[int, int]]:
    """Links that join the components of a block, from (asks, node, component, members) rows.

    Asking rows are compared with all others; a link within what is already joined is left out.
    """
    members, queries = ([row for row in rows if row[0] == asks] for asks in (False, True))
    if not members or not queries:
        return []
    sets = [np.frombuffer(row[3], np.uint64) for row in members + queries]
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    count = len(members)
    label = np.array([row[2] for row in members + queries])
    flat, flags, found = codes[: starts[count]], np.zeros(codes.max() + 1, np.int32), []
    for i in range(count, len(sets)):
        own = codes[starts[i] : starts[i + 1]]
        flags[own] = 1
        shared = np.add.reduceat(flags[flat], starts[:count])
        flags[own] = 0
        linked = 100 * shared >= percent * (sizes[:count] + sizes[i] - shared)
        while len(others := np.flatnonzero(linked & (label[:count] != label[i]))):
            found.append((queries[i - count][1], members[others[0]][1]))
            label[label == label[others[0]]] = label[i]
    return found

