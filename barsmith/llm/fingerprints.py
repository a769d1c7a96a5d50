"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: each distinct word weighs its number of occurrences times its length in
bytes, so that short, frequent words count little. For each sample, a word draws gamma variates
from its own hash; the word with the least draw, together with the step its weight falls on, is the
sample. Two texts share a sample with a probability that equals the generalised Jaccard similarity
of their weights, so the share of equal samples estimates that similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from barsmith.llm.text_arrays import hash_words, mix, text_slices

ROWS_AT_ONCE = 8192
CELLS = 1 << 16
LOWEST_ID = -(1 << 63)

EDIT_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double")


@dataclass(frozen=True)
class WeightedSampler:
    """Draws ``samples`` consistent weighted samples of 16 bits each from every text."""

    samples: int = 64
    seed: int = 7

    def sign(self, texts: pa.Array) -> np.ndarray:
        """One row of samples per text; a text without words gets a row of its own kind."""
        return np.concatenate([self._sign(texts.slice(i, ROWS_AT_ONCE)) for i in range(0, len(texts), ROWS_AT_ONCE)]
                              or [np.zeros((0, self.samples), np.uint16)])

    def _sign(self, texts: pa.Array) -> np.ndarray:
        words = hash_words(texts)
        text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
        size = np.minimum(words.lengths, 63).astype(np.uint64)
        keys = np.sort((text << np.uint64(50)) | (words.hashes >> np.uint64(20) << np.uint64(6)) | size)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        repeats = np.diff(np.concatenate([starts, [len(keys)]]))
        keys = keys[starts]
        log_weight = np.log(repeats * (keys & np.uint64(63))).astype(np.float32)
        text = (keys >> np.uint64(50)).astype(np.int64)
        term = mix(keys << np.uint64(14))
        least = np.full((len(texts), self.samples), np.uint64(0xFFFFFFFFFFFFFFFF))
        step = CELLS // self.samples
        for i in range(0, len(keys), step):
            draws = self._draws(term[i : i + step], log_weight[i : i + step])
            owner = text[i : i + step]
            begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            owners = owner[begins]
            least[owners] = np.minimum(least[owners], np.minimum.reduceat(draws, begins, axis=0))
        return (mix(least & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype(np.uint16)

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(0, 1 << 32, (10, self.samples), dtype=np.uint32) | np.uint32(1)

    def _draws(self, term: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """For each term and sample: the draw in the upper 32 bits, the term and its step below."""
        high, low = (term >> np.uint64(32)).astype(np.uint32)[:, None], term.astype(np.uint32)[:, None]

        def uniform(k: int) -> np.ndarray:
            bits = (low if k % 2 else high) * self._factors[2 * k]
            bits += self._factors[2 * k + 1]
            bits >>= np.uint32(9)
            value = bits.view(np.int32).astype(np.float32)
            value += np.float32(0.5)
            value *= np.float32(2.0**-23)
            return value

        def negative_gamma(k: int) -> np.ndarray:
            value = uniform(k)
            value *= uniform(k + 1)
            return np.log(value, out=value)

        rate, shift = negative_gamma(0), uniform(2)
        step = log_weight[:, None] / rate
        np.subtract(shift, step, out=step)
        np.floor(step, out=step)
        shift -= step
        shift -= np.float32(1)
        rate *= np.negative(shift, out=shift)
        draw = negative_gamma(3)
        np.log(np.negative(draw, out=draw), out=draw)
        draw += rate
        bits = draw.view(np.int32)
        ordered = (bits ^ ((bits >> 31) | np.int32(-(1 << 31)))).view(np.uint32)
        drawn = np.empty((*ordered.shape, 2), np.uint32)
        drawn[..., 1] = ordered
        np.multiply(step.astype(np.int32).view(np.uint32), np.uint32(0x9E3779B1), out=drawn[..., 0])
        drawn[..., 0] += low
        return drawn.view(np.uint64)[..., 0]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of texts, row by row."""
    return (left == right).mean(axis=1)


def fingerprint_texts(documents: DataFrame, sampler: WeightedSampler = WeightedSampler()) -> DataFrame:
    """(doc_id, fingerprint): hexadecimal samples of each whole text, NULL as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                prints = [row.tobytes().hex() for row in sampler.sign(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.string())],
                                                 names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, fingerprint string")


def with_successor_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Deal documents into ranges of doc_id such that each one's successor is in its range.

    The successor is the next smaller doc_id, and the greatest one for the smallest. The greatest
    document of each range is copied to the range above with ``is_copy`` set. What the driver sees
    is two numbers per range. NULL ids count as the smallest.
    """
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST_ID)).alias("order_id"), "doc_id", "text")
    ids = keyed.select(F.col("order_id").cast("double").alias("order_value"))
    cuts = ids.approxQuantile("order_value", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="order_value", outputCol="range_id")
    ranged = bucketizer.transform(keyed.withColumn("order_value", F.col("order_id").cast("double"))).drop("order_value")
    tops = sorted((r.range_id, r.top) for r in ranged.groupBy("range_id").agg(F.max("order_id").alias("top")).collect())
    own = F.struct("range_id", F.lit(False).alias("is_copy"))
    if not tops:
        return ranged.withColumn("is_copy", F.lit(False))
    above = F.create_map(*[F.lit(x) for i, (_, top) in enumerate(tops) for x in (top, tops[(i + 1) % len(tops)][0])])
    target = F.element_at(above, F.col("order_id"))
    copy = F.struct(target.alias("range_id"), F.lit(True).alias("is_copy"))
    places = F.when(F.col("order_id").isin([top for _, top in tops]), F.array(own, copy)).otherwise(F.array(own))
    return ranged.select("order_id", "doc_id", "text", F.explode(places).alias("place")).select("order_id", "doc_id", "text", "place.*")


def compare_edits(documents: DataFrame, sampler: WeightedSampler = WeightedSampler()) -> DataFrame:
    """Fingerprint each text and an edited form of it, and say how alike they look.

    The edited text has its last half replaced by as much of the next document's beginning, in
    descending order of doc_id; the last document is followed by the first. NULL texts count as
    empty, rows that repeat a doc_id follow each other in order of their text, and two texts
    without words are fully alike. Columns other than doc_id and text are ignored.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (with_successor_ranges(documents, ranges).repartition("range_id")
             .sortWithinPartitions("range_id", "is_copy", F.desc("order_id"), "text")
             .select("range_id", "is_copy", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                prints = sampler.sign(part.column("text"))
                rows = held + list(zip(*(part.column(i).to_pylist() for i in range(4)), prints, strict=True))
                held = rows[-1:]
                pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[1]]
                if pairs:
                    yield _compared(pairs, sampler)

    return dealt.mapInArrow(compare, EDIT_SCHEMA)


def edit(text: str, successor: str) -> str:
    """The text with its last half replaced by the beginning of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + successor[:half]


def _compared(pairs: list[tuple[tuple, tuple]], sampler: WeightedSampler) -> pa.RecordBatch:
    texts = [(a[3] or "", b[3] or "") for a, b in pairs]
    edited = [edit(*x) for x in texts]
    own, following = (np.stack([pair[i][4] for pair in pairs]) for i in (0, 1))
    changed = sampler.sign(pa.array(edited, pa.large_string()))
    columns = {
        "doc_id": pa.array([a[2] for a, _ in pairs], pa.int64()),
        "n_chars": pa.array([len(a) for a, _ in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
        "fingerprint": pa.array([x.tobytes().hex() for x in own]),
        "edited_fingerprint": pa.array([x.tobytes().hex() for x in changed]),
        "near_edited": likeness(own, changed), "near_next": likeness(own, following),
    }
    return pa.RecordBatch.from_pydict(columns)
