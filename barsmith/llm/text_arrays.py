"""Array access to the words of Arrow text columns.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return. All of them are single bytes in UTF-8, so words can be found and hashed on the
raw bytes of a column without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WINDOW = 1 << 20

_ODD_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


_BYTE_CODES = _byte_codes()
_tables: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _ODD_BASE, pow(_ODD_BASE, -1, 1 << 64)
    if size > WINDOW:  # a very long word; its tables are not kept
        return _powers(bases[0], size), _powers(bases[1], size)
    if not _tables:
        _tables["up"], _tables["down"] = (_powers(base, WINDOW) for base in bases)
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (NULL as empty) and the offsets at which each begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Hashed words of several texts; those of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def _windows(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cover the bytes by windows that end between texts, or at white space inside a long text.

    Only a longer word makes a window longer than ``WINDOW``.
    """
    begin, total = 0, len(raw)
    while begin < total:
        end = min(begin + WINDOW, total)
        if end < total:
            edge = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            if edge > begin:
                end = edge
            else:
                spaces = np.flatnonzero(IS_SPACE[raw[begin:end]])
                if len(spaces):
                    end = begin + int(spaces[-1]) + 1
                else:  # the window lies inside one word, and grows to its end
                    edge = int(offsets[np.searchsorted(offsets, end, side="left")])
                    spaces = np.flatnonzero(IS_SPACE[raw[end:edge]])
                    end = end + int(spaces[0]) + 1 if len(spaces) else edge
        yield begin, end
        begin = end


def hash_words(texts: pa.Array, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Hash every white-space separated word, A-Z lower-cased, to 64 bits.

    ``prefix_bytes`` also asks for hashes of each word's first bytes, 0 where a word is shorter.
    """
    raw, offsets = utf8_bytes(texts)
    hashes, lengths, starts = [], [], []
    prefixes: list[list[np.ndarray]] = [[] for _ in prefix_bytes]
    for begin, end in _windows(raw, offsets):
        data = raw[begin:end]
        size = end - begin
        up, down = _power_tables(size)
        inside = np.zeros(size + 2, dtype=bool)
        np.logical_not(IS_SPACE[data], out=inside[1:-1])
        edges = inside[1:] != inside[:-1]
        cuts = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        split = cuts[inside[cuts] & inside[cuts + 1]]  # two texts meet without white space
        points = np.flatnonzero(edges)
        if len(split):
            points = np.sort(np.concatenate([points, np.unique(split).repeat(2)]))
        first, last = points[0::2], points[1::2]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:size], out=sums[1:])
        back = down[first]
        hashes.append(mix((sums[last] - sums[first]) * back))
        lengths.append(last - first)
        starts.append(first + begin)
        for size_of, found in zip(prefix_bytes, prefixes, strict=True):
            stop = np.minimum(first + size_of, size)
            head = mix((sums[stop] - sums[first]) * back + np.uint64(size_of))
            found.append(np.where(last - first >= size_of, head, np.uint64(0)))
    if not hashes:
        nothing = np.zeros(0, np.uint64)
        return Words(nothing, np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), [nothing] * len(prefix_bytes))
    return Words(np.concatenate(hashes), np.concatenate(lengths), np.searchsorted(np.concatenate(starts), offsets),
                 [np.concatenate(x) for x in prefixes])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and where those of each text begin.

    A text with fewer words has its whole sequence as one run; a text without words has none.
    Repeated runs are repeated here.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    position = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = total * np.uint64(_ODD_BASE) + np.where(k < length, padded[position + k], np.uint64(0))
    return mix(total), first
