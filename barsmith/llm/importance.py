"""Drawing documents whose words are distributed as in a target collection.

Runs of one to three words are hashed to a fixed number of buckets. How much more frequent a bucket is in
the target than in the documents is its gain, and the gains of all its runs are a document's weight. With
Gumbel noise added to the weights, the greatest scores are a sample without replacement in proportion to
importance. The cut between drawn and other documents is found by selection, not by a global sort: each
task names the median of its keys that are still in question, the median of those, weighted by how many
keys each stands for, splits the keys, and at least a quarter of them is settled per round. Only the drawn
documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from barsmith.llm.text_arrays import text_slices

BUCKETS = 10_000
LONGEST_RUN = 3
LONG_WORD = 64  # bytes; longer words are hashed one by one
FEW_KEYS = 10_000  # this many are sorted at once
LAST_ID = (1 << 63) - 1

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((LOWER >= 48) & (LOWER <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (LOWER >= 128)
CRC_TABLE = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)


def _hash_on(state: np.ndarray, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 states after one more word each, byte by byte for all words at once."""
    state = state.copy()
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = raw[starts[i] : starts[i] + lengths[i]]
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    active, at = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD)), 0
    while len(active):
        now = state[active]
        state[active] = CRC_TABLE[(now ^ raw[starts[active] + at]) & 255] ^ (now >> 8)
        at += 1
        active = active[lengths[active] > at]
    return state


def word_runs(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the runs of one, two and three words, and where the words of each text begin.

    Each array has an entry per word, the run that it begins; -1 where its text has too few words left.
    """
    encoded = [(text or "").encode() for text in texts]
    raw = LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)]
    offsets = np.cumsum([0, *[len(text) + 1 for text in encoded]])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], IN_WORD[raw], [False]]).astype(np.int8)))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    first = np.searchsorted(starts, offsets)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))  # words from here to the text's end
    state, runs = np.full(len(starts), 0xFFFFFFFF, np.uint32), []
    for size in range(LONGEST_RUN):
        inside = np.flatnonzero(left > size)
        now = state[inside]
        if size:
            now = CRC_TABLE[(now ^ 32) & 255] ^ (now >> 8)  # the space between two words
        state[inside] = _hash_on(now, raw, starts[inside + size], lengths[inside + size])
        buckets = np.full(len(starts), -1, np.int64)
        buckets[inside] = (state[inside] ^ np.uint32(0xFFFFFFFF)) % BUCKETS
        runs.append(buckets)
    return runs, first


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for buckets in word_runs(part.column(0).to_pylist())[0]:
                    total += np.bincount(buckets + 1, minlength=BUCKETS + 1)
        found = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[1:][found]})

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    gains = np.concatenate([gains, [0]])  # the last one is found by -1

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                runs, first = word_runs(part.column(1).to_pylist())
                per_word = np.stack([sum((buckets >= 0).astype(np.int64) for buckets in runs), sum(gains[buckets] for buckets in runs)])
                sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(per_word, axis=1)], axis=1)
                features, weight = np.diff(sums[:, first], axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (np.diff(first), features, weight))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(weights, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"))


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn by the digest of seed and doc_id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


Key = tuple[int, int]


def _split(keys: DataFrame, low: Key | None, high: Key | None, pivot: Key | None) -> list[tuple]:
    """Per task and side of the pivot (-1 less, 0 equal, 1 greater): number of keys between low and high, and their median."""

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((0, 2), np.int64)]
        for batch in batches:
            pairs = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
            keep = np.ones(len(pairs), bool)
            for bound, side in ((low, 1), (high, -1)):
                keep &= bound is None or _compare(pairs, bound) == side
            held.append(pairs[keep])
        pairs = np.concatenate(held)
        sides = np.ones(len(pairs), np.int64) if pivot is None else _compare(pairs, pivot)
        rows = []
        for side in (-1, 0, 1):
            part = pairs[sides == side]
            if len(part):
                middle = part[np.lexsort((part[:, 1], part[:, 0]))[(len(part) - 1) // 2]]
                rows.append((side, len(part), int(middle[0]), int(middle[1])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["side", "n", "a", "b"])

    return [tuple(row) for row in keys.mapInArrow(medians, "side bigint, n bigint, a bigint, b bigint").collect()]


def _key(key: Key) -> Column:
    return F.struct(*[F.lit(x).cast("bigint").alias(name) for name, x in zip("ab", key, strict=True)])


def _compare(pairs: np.ndarray, key: Key) -> np.ndarray:
    return np.where(pairs[:, 0] != key[0], np.sign(pairs[:, 0] - key[0]), np.where(pairs[:, 1] == key[1], 0, np.where(pairs[:, 1] < key[1], -1, 1)))


def weighted_median(medians: list[tuple[int, int, int]]) -> Key:
    """The key that splits the sum of the counts, from (count, key)."""
    ordered = sorted((a, b, n) for n, a, b in medians)
    half, passed = sum(n for *_, n in ordered) / 2, 0
    for a, b, n in ordered:
        passed += n
        if passed >= half:
            break
    return a, b


def key_at(keys: DataFrame, rank: int, few: int = FEW_KEYS) -> Key:
    """The ``rank``-th least (a, b) of two bigint columns, from 1."""
    low = high = pivot = None
    while True:
        found = _split(keys, low, high, pivot)
        sizes = {side: sum(n for s, n, *_ in found if s == side) for side in (-1, 0, 1)}
        if sizes[-1] < rank <= sizes[-1] + sizes[0]:
            return pivot
        side = -1 if rank <= sizes[-1] else 1
        if side == 1:
            rank, low = rank - sizes[-1] - sizes[0], pivot
        else:
            high = pivot
        if sizes[side] <= few:
            rest = keys.where(F.struct("a", "b") > _key(low)) if low else keys
            rest = rest.where(F.struct("a", "b") < _key(high)) if high else rest
            return sorted(map(tuple, rest.collect()))[rank - 1]
        pivot = weighted_median([x for s, *x in found if s == side])


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): how like the target each document is, and which are drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, those of the greatest scores,
    ties to the smaller doc_id; the others have no rank. Words are runs of ASCII letters and digits and of
    all other characters beyond ASCII, with A-Z lower-cased. NULL texts have no words, a NULL doc_id comes
    last in ties, repeated rows are documents of their own, and an empty table gives no rows. Only doc_id
    and text of ``documents`` and text of ``target`` are read.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = weigh(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).checkpoint()
    columns = ["doc_id", "n_features", "weight", "score"]
    rank_key = F.struct((-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("b"))
    eligible = F.col("n_words") >= min_words
    drawn = percent * scored.where(eligible).count() // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    cut = key_at(scored.where(eligible).select(rank_key.alias("key")).select("key.*"), drawn)
    is_drawn = eligible & (rank_key <= _key(cut))
    winners = _ranked(scored.where(is_drawn).select(*columns, rank_key.alias("key")))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))  # copies of the last one may be too many
    return winners.select(*columns, rank.alias("rank")).unionByName(scored.where(~is_drawn).select(columns), allowMissingColumns=True)


def _ranked(rows: DataFrame) -> DataFrame:
    """Number rows from 1 in order of ``key``, by ranges: the driver and the join see one row per range."""
    placed = (rows.repartitionByRange("key").sortWithinPartitions("key")
              .withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint())
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    starts = sizes.select("range", (before - F.col("first") + 1).alias("shift"))
    return placed.join(F.broadcast(starts), "range").withColumn("rank", F.col("place") + F.col("shift"))
