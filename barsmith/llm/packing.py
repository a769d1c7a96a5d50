"""Packing tokenised documents into sequences of a fixed length.

The number of sequences is a cutting-stock problem. Only the histogram of piece lengths enters it,
which has at most ``capacity`` entries however many documents there are. Its configuration linear
program (how often to use each combination of lengths that fits) is solved by multiplicative
weights: prices of lengths grow while they lag behind their demand, and a knapsack dynamic program
finds the most valuable combination at those prices. The solution is rounded down, and what is left
over is placed where it fits best. Pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # the vocabulary's one special token, also where a text spells it out
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 256


class ByteTokenizer:
    """Token ids of whole texts under a byte-level vocabulary, as little-endian 32-bit integers.

    A word between single spaces or line feeds has the same ids in every text, so the ids of
    frequent words are remembered. A text with other white space is encoded as a whole.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if not text:
            return b""
        if END_OF_TEXT in text:
            return self._ids(text)
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        known = self._words
        try:
            return b"".join(map(known.__getitem__, words))[4:]  # without the first line feed
        except KeyError:
            pass
        found = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                line_start = word[:1] == "\n"
                if word[line_start:].split() != [word[line_start:]]:
                    return self._ids(text)
                ids = self._ids(word if line_start else " " + word)
                if len(known) < CACHED_WORDS:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)[4:]


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Cut a document of ``total`` tokens: all pieces are full but the first."""
    rest = total % capacity
    return [rest] * (rest > 0) + [capacity] * (total // capacity)


PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, writer int, writer_rank bigint"


def tokenized_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of every tokenised document, numbered within each task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, end = ByteTokenizer(tokenizer_dir), array("I", [end_id]).tobytes()
        writer, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids, start = tokenizer.encode(text or "") + end, 0
                    for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((doc_id, piece, start, length, crc, writer, seen[length]))
                        seen[length] += 1
                        start += length
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "writer", "writer_rank"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each length to put into one sequence for the greatest total price."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        totals = value[room - lengths[: fitting[room]]] + prices[: fitting[room]]
        choice[room] = totals.argmax()
        value[room] = totals[choice[room]]
    counts, room = np.zeros(len(lengths), np.int64), capacity
    while room >= lengths[0]:
        counts[choice[room]] += 1
        room -= int(lengths[choice[room]])
    return counts


def solve_configurations(lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 160,
                         sharpness: float = 0.5) -> list[tuple[np.ndarray, float]]:
    """Fractional solution of the configuration program as (counts per length, uses).

    A length's weight falls by a factor for each share of its demand that is covered, so lengths
    that lag behind are worth more to the knapsack. Long pieces start with more weight, since they
    are harder to place later. No round covers more than is still in demand.
    """
    left, solution = demand.astype(float), []
    share = float(lengths @ demand) / capacity / rounds
    for _ in range(rounds):
        open_lengths = np.flatnonzero(left >= 1)
        if not len(open_lengths):
            break
        size = lengths[open_lengths]
        weight = (1 + 2 * size / capacity) * np.exp(sharpness * (left[open_lengths] / demand[open_lengths] - 1))
        counts = np.zeros(len(lengths), np.int64)
        counts[open_lengths] = np.minimum(best_configuration(size, size * weight, capacity), left[open_lengths])
        held = counts > 0
        uses = min(max(share, 1.0), float((left[held] / counts[held]).min()))
        left -= uses * counts
        solution.append((counts, uses))
    return solution


def best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Place what is left: longest first, then always the longest piece that still fits."""
    left = left.copy()
    while left.any():
        counts, room = np.zeros(len(lengths), np.int64), capacity
        at = len(lengths) - 1
        while True:
            fits = np.flatnonzero(left[: min(at, int(np.searchsorted(lengths, room, side="right")) - 1) + 1])
            if not len(fits):
                break
            at = int(fits[-1])
            counts[at] = min(left[at], room // lengths[at])
            room -= int(counts[at] * lengths[at])
            at -= 1
        held = counts > 0
        uses = int((left[held] // counts[held]).min())
        left -= uses * counts
        yield counts, uses


@dataclass(frozen=True)
class Places:
    """Places in order of length and rank.

    The pieces of ``length`` whose ranks start at ``rank`` go to the sequences that start at
    ``sequence``, one each, at ``offset``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        keys = (self.length << 48) | self.rank
        at = np.searchsorted(keys, (length << 48) | rank, side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def plan_places(histogram: dict[int, int], capacity: int) -> Places:
    """Places for all pieces, given how many there are of each length.

    With few pieces, rounding can cost more than the program gains; then all are placed by best fit.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    chosen = [(counts, int(uses)) for counts, uses in solve_configurations(lengths, demand, capacity) if uses >= 1]
    left = demand - sum((counts * uses for counts, uses in chosen), np.zeros(len(lengths), np.int64))
    plans = [[*chosen, *best_fit(lengths, left, capacity)], list(best_fit(lengths, demand, capacity))]
    used, sequence, rows = np.zeros(len(lengths), np.int64), 0, []
    for counts, uses in min(plans, key=lambda plan: sum(uses for _, uses in plan)):
        offset = 0
        for at in np.flatnonzero(counts):
            for _ in range(counts[at]):
                rows.append((lengths[at], used[at], sequence, offset))
                used[at] += uses
                offset += int(lengths[at])
        sequence += uses
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids and a closing id 0; NULL and empty texts are the closing id alone.
    Returns one row per piece: doc_id, piece, start (tokens of its document before it), length,
    ids_crc32, sequence_id and offset. Rows that repeat a doc_id are packed one by one. What the
    driver plans with is the histogram of lengths, with at most ``capacity`` entries.
    """
    pieces = tokenized_pieces(documents, tokenizer_dir, capacity).checkpoint()
    written = pieces.groupBy("length", "writer").agg((F.max("writer_rank") + 1).alias("pieces"))
    histogram = {r.length: r.pieces for r in written.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = plan_places(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.select("length", "writer", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "writer"]).withColumn("rank", F.col("base") + F.col("writer_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(sequence), pa.array(offset)],
                                             names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
