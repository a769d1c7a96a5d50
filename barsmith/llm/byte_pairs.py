"""Byte-level tokens of whole texts, and texts of tokens.

A word is a match of the vocabulary's split pattern. Its bytes become the ids of single bytes, and the
neighbours whose joint piece has the least rank are merged until none can be. Tasks do that for all words
of an Arrow batch at once, a step at a time.

Words repeat, so the most frequent ones, ``KNOWN_WORDS`` at most, are encoded once and joined to the texts
as a broadcast table of bounded size. All others are encoded where they stand. The words of a text follow
each other in one task, so its ids are a run of an Arrow buffer, and no text is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barsmith.llm.text_arrays import utf8_bytes

# The vocabularies' split pattern; (?U) gives white space its Unicode meaning.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 1 << 20
KNOWN_WORD_CHARS = 64  # longer words stay out of the broadcast table, which bounds its size
NO_MERGE = 1 << 40  # above all ranks


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed (or its literal stored) only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Merges:
    """Which neighbouring ids make which piece, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = []
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank))
        self._keys, self._ranks = np.array([*sorted(found), (1 << 62, NO_MERGE)], np.int64).T.copy()
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that pairs of ids make."""
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_MERGE)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where those of each word begin and end.

        Each step merges, in every word, all neighbours that make its piece of least rank. Doing so one
        place at a time gives the same, since what a merged piece makes with its neighbours ranks higher.
        """
        raw, offsets = utf8_bytes(words)
        ids = self._bytes[raw]
        at = np.arange(len(ids))  # places of the ids in words that are not done
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        joint = np.full(len(ids), NO_MERGE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        joint[inner] = self._joint(ids[inner], ids[inner + 1])
        while len(at):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(joint, first), np.diff(first, append=len(at)))
            keep = least < NO_MERGE
            hits = np.flatnonzero(keep & (joint == least))
            order = np.arange(len(hits))
            begins = np.diff(hits, prepend=-2) > 1  # of equal ids in a row, every other one is a left neighbour
            hits = hits[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
            ids[at[hits]] = joint[hits]
            ids[at[hits + 1]] = -1
            keep[hits + 1] = False
            merged = (np.cumsum(keep) - 1)[hits]
            at, word, joint = at[keep], word[keep], joint[keep]
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            joint[changed] = NO_MERGE
            changed = changed[changed + 1 < len(at)]
            changed = changed[word[changed] == word[changed + 1]]
            joint[changed] = self._joint(ids[at[changed]], ids[at[changed + 1]])
        left = ids >= 0
        return ids[left].astype(np.int32), np.concatenate([[0], np.cumsum(left)])[offsets]


class Vocabulary:
    """A rank file: the merges of neighbouring ids, and the bytes of each id as a literal.

    Every piece of more than one byte must come from merges of rising ranks, as in vocabularies that were trained.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        pieces = [""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece.decode("latin-1")
        self.merges = Merges(ranks)
        self._pieces = F.from_json(F.lit(json.dumps(pieces)), "array<string>")

    def encode(self, word: Column) -> Column:
        """Token ids of one word."""
        merges = self.merges

        @F.arrow_udf("array<int>")
        def encoded(words: pa.Array) -> pa.Array:
            ids, offsets = merges.encode(words)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=words.is_null())

        return encoded(word)

    def decode(self, ids: Column) -> Column:
        """The bytes of a list of token ids: their pieces one after another."""
        return _bound(self._pieces, lambda pieces: F.encode(
            F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1"))


def split_words(text: str = "text") -> Column:
    """The matches of the split pattern in a text, NULL as empty."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def known_words(documents: DataFrame, vocabulary: Vocabulary, limit: int = KNOWN_WORDS) -> DataFrame:
    """(word, ids) of the most frequent words: all that occur often enough for at most ``limit`` to do so."""
    words = documents.select(F.explode(split_words()).alias("word")).where(F.length("word") <= KNOWN_WORD_CHARS)
    counts = words.groupBy("word").count().where("count > 1").checkpoint()
    least, total = 1 << 62, 0
    for level, size in sorted(counts.groupBy(F.floor(8 * F.log2("count")).alias("level")).count().collect(), reverse=True):
        total += size
        if total > limit:
            break
        least = level
    return counts.where(F.floor(8 * F.log2("count")) >= least).select("word", vocabulary.encode(F.col("word")).alias("ids"))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, limit: int = KNOWN_WORDS) -> DataFrame:
    """(doc_id, ids, ids_sha256): the token ids of every whole text, without special tokens.

    ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers. NULL and empty texts have
    no ids, repeated rows each give their own, and columns other than doc_id and text are ignored.
    """
    known = F.broadcast(known_words(documents, vocabulary, limit).withColumnRenamed("ids", "known_ids"))
    words = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode_outer(split_words()).alias("place", "word"))
    rare = F.when(F.col("known_ids").isNull(), F.col("word"))
    coded = words.join(known, "word", "left").select("doc_id", (F.coalesce("place", F.lit(0)) == 0).alias("is_first"), "known_ids", rare.alias("rare"))
    return coded.mapInArrow(partial(_assembled, vocabulary.merges), "doc_id bigint, ids array<int>, ids_sha256 string")


def _word_ids(merges: Merges, known: pa.ListArray, rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch's words one after another, and where those of each word begin and end."""
    values, offsets = known.values.to_numpy(zero_copy_only=False), known.offsets.to_numpy()
    places = np.flatnonzero(rare.is_valid().to_numpy(zero_copy_only=False))
    if not len(places):
        return values, offsets
    ids, ends = merges.encode(rare.take(pa.array(places)))
    added = np.zeros(len(offsets), np.int64)
    added[places + 1] = np.diff(ends)
    return np.insert(values, np.repeat(offsets[places], np.diff(ends)), ids), offsets + np.cumsum(added)


def _assembled(merges: Merges, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of each text's words together; a text begins where ``is_first`` is set."""
    doc_id, held = None, None
    for batch in batches:
        values, offsets = _word_ids(merges, batch.column(2), batch.column(3))
        firsts = np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False))
        edges = [int(offsets[0]), *offsets[firsts].tolist(), int(offsets[-1])]
        starts = batch.column(0).take(pa.array(firsts)).to_pylist()
        done = []
        for i, (begin, end) in enumerate(zip(edges, edges[1:], strict=False)):
            if i:
                if held is not None:
                    done.append((doc_id, held))
                doc_id, held = starts[i - 1], []
            if end > begin:
                held.append(values[begin:end])
        if done:
            yield _id_batch(done)
    if held is not None:
        yield _id_batch([(doc_id, held)])


def _id_batch(texts: list[tuple[int | None, list[np.ndarray]]]) -> pa.RecordBatch:
    ids = [np.concatenate(parts).astype("<i4") if parts else np.zeros(0, "<i4") for _, parts in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    digests = [hashlib.sha256(x.tobytes()).hexdigest() for x in ids]
    return pa.RecordBatch.from_arrays([pa.array([doc_id for doc_id, _ in texts], pa.int64()),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                                       pa.array(digests)], names=["doc_id", "ids", "ids_sha256"])
