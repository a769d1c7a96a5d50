"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are counts of characters and words in the line
and in its neighbours, and the label of the line before. Forward and backward passes give each
line's probability of being good, and their mean, weighted by length, is the document's quality.

Training documents have one label each. Lines of a good document count as good. In a bad document
the lines start as bad; after each fit, lines that the model finds good are relabelled, except for
the worst one, since a bad document has something bad in it. Groups of documents are fitted apart, and
the next fit starts from the mean of their weights, so features never leave the tasks that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barsmith.llm.labelled import held_out, labelled_sample, rising_curve
from barsmith.llm.text_arrays import IS_SPACE, hash_words, text_slices, utf8_bytes

MOST_EXAMPLES = 6000
#: Documents of a group that is fitted by itself, about.
EXAMPLES_AT_ONCE = 500
#: Kinds of characters.
KINDS = 9


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 7, np.int64)  # other punctuation
    for kind, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?",
                                    b"|/\\<>{}[]", b"!", b"#$%&*@^~_=+"]):
        kinds[list(members)] = kind
    kinds[128:] = 0  # letters beyond ASCII, mostly
    kinds[IS_SPACE] = 8
    return kinds


BYTE_KIND = _byte_kinds()


@dataclass
class Lines:
    """Features and byte lengths of the lines of several texts; text i has ``first[i]:first[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Describe each line by its own characters and words and those of the lines around it."""
    raw, offsets = utf8_bytes(texts)
    feeds = np.flatnonzero(raw == 10)
    first = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    begins = np.sort(np.concatenate([feeds + 1, offsets[:-1]]), kind="stable")
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    lengths = ends - begins
    line_of_byte = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(raw))))
    counts = np.bincount(line_of_byte * KINDS + BYTE_KIND[raw], minlength=len(begins) * KINDS).reshape(-1, KINDS)
    shares = counts / np.maximum(lengths, 1)[:, None]

    joined = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(raw)).astype(np.int64)), pa.py_buffer(raw))
    words = hash_words(joined)
    owner = np.repeat(np.arange(len(begins)), np.diff(words.first))
    number = np.maximum(np.diff(words.first), 1)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner, again, len(begins)) / number
    own = np.column_stack([shares, np.sqrt(shares[:, 1:8]), repeats, np.log1p(lengths) / 8, np.log1p(lengths / number) / 3, lengths == 0])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts, stops = first[:-1], first[1:] - 1
    before[starts], after[stops] = 0, 0
    edge = np.zeros((len(own), 2))
    edge[starts, 0], edge[stops, 1] = 1, 1
    return Lines(np.column_stack([own, before, after, edge, np.ones(len(own))]), lengths, first)


@dataclass
class LineField:
    """A chain field with labels bad (0) and good (1)."""

    weights: np.ndarray
    bonds: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and expected label pairs of neighbouring lines.

        Texts are handled together, one line of each at a time, longest texts first.
        """
        score = np.clip(features @ self.weights, -30, 30)
        pull = np.column_stack([np.exp(-score / 2), np.exp(score / 2)])
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        starts, counts = first[:-1][order], counts[order]
        active = [int(np.searchsorted(-counts, -step, side="left")) for step in range(int(counts[0]) if len(counts) else 0)]
        bond = np.exp(self.bonds)
        ahead, behind = np.empty_like(pull), np.ones_like(pull)
        for step, rows in enumerate(active):
            at = starts[:rows] + step
            reached = pull[at] * (ahead[at - 1] @ bond if step else 1)
            ahead[at] = reached / reached.sum(axis=1, keepdims=True)
        for step in range(len(active) - 1, 0, -1):
            at = starts[: active[step]] + step
            reached = (behind[at] * pull[at]) @ bond.T
            behind[at - 1] = reached / reached.sum(axis=1, keepdims=True)
        both = ahead * behind
        inner = np.ones(len(score), bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] * bond * (pull[at] * behind[at])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_field(features: np.ndarray, first: np.ndarray, good: np.ndarray, start: LineField | None = None, steps: int = 120,
              penalty: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient steps of adaptive size (Adam)."""
    width = features.shape[1]
    values = np.concatenate([start.weights, start.bonds.ravel()]) if start else np.zeros(width + 4)
    inner = np.ones(len(good), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(good[at - 1] * 2 + good[at], minlength=4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        likely, pairs = LineField(values[:width], values[width:].reshape(2, 2)).marginals(features, first)
        slope = np.concatenate([features.T @ (good - likely), seen - pairs.ravel()]) / len(good) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:width], values[width:].reshape(2, 2))


def document_quality(field: LineField, lines: Lines) -> np.ndarray:
    """Mean probability of good lines by length; an empty text has that of its empty line."""
    likely, _ = field.marginals(lines.features, lines.first)
    weight = lines.lengths + 1e-6
    return np.add.reduceat(likely * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])


def label_lines(lines: Lines, labels: np.ndarray, field: LineField | None) -> np.ndarray:
    """Labels of lines from those of documents, relabelling good-looking lines of bad documents."""
    document = np.repeat(np.arange(len(labels)), np.diff(lines.first))
    known = labels[document].astype(np.int64)
    if field is None:
        return known
    likely, _ = field.marginals(lines.features, lines.first)
    worst = np.minimum.reduceat(likely, lines.first[:-1])[document]
    return np.where(known == 1, 1, ((likely > 0.5) & (likely > worst)).astype(np.int64))


def train_field(examples: DataFrame, rounds: int = 3) -> LineField | None:
    """Fit the field to (doc_id, text, label) rows; only the weights of each group go to the driver."""
    number = examples.count()
    if not number:
        return None
    groups = examples.repartition(-(-number // EXAMPLES_AT_ONCE), "doc_id").sortWithinPartitions("doc_id", "text", "label").checkpoint()
    field = None
    for _ in range(rounds):

        def fit(batches: Iterator[pa.RecordBatch], start: LineField | None = field) -> Iterator[pa.RecordBatch]:
            found, labels = [], []
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found.append(line_features(part.column("text")))
                    labels.append(part.column("label").to_numpy())
            if found:
                ends = np.cumsum([0, *(x.first[-1] for x in found)])
                lines = Lines(np.concatenate([x.features.astype(np.float32) for x in found]), np.concatenate([x.lengths for x in found]),
                              np.concatenate([[0], *(x.first[1:] + end for x, end in zip(found, ends, strict=False))]))
                fitted = fit_field(lines.features, lines.first, label_lines(lines, np.concatenate(labels), start), start)
                yield pa.RecordBatch.from_arrays([pa.array([len(lines.lengths)]), pa.array([[*fitted.weights, *fitted.bonds.ravel()]])],
                                                 names=["lines", "values"])

        fits = groups.mapInArrow(fit, "lines bigint, values array<double>").collect()
        fits.sort(key=lambda x: (x["lines"], x["values"]))
        values = np.average([x["values"] for x in fits], axis=0, weights=[x["lines"] for x in fits])
        field = LineField(values[:-4], values[-4:].reshape(2, 2))
    return field


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, text, score, predicted): how likely each whole text has good quality.

    Learns from at most ``MOST_EXAMPLES`` labelled documents, none of them held out. The score is the
    share of good documents among examples with such a quality. NULL and empty texts are one empty
    line; without examples every score is 0.5. Rows that repeat a doc_id are scored one by one.
    """
    sample = labelled_sample(documents, labels, "quality", ~held_out(5, 0), MOST_EXAMPLES).select("doc_id", "text", "label").checkpoint()
    field, curve = train_field(sample), (np.array([0.0]), np.array([0.5]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                found = document_quality(field, line_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(found.round(3)), part.column("label")], names=["quality", "label"])

    if field:
        judged = sorted(sample.mapInArrow(judge, "quality double, label int").collect())
        curve = rising_curve(*(np.array(x, float) for x in zip(*judged, strict=True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                raw = document_quality(field, line_features(part.column("text"))) if field else np.zeros(part.num_rows)
                scores = np.interp(raw, *curve)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                                 names=[*part.schema.names, "score", "predicted"])

    return (documents.select("doc_id", held_out(5, 0).alias("held_out"), "text")
            .mapInArrow(score, "doc_id bigint, held_out boolean, text string, score double, predicted int"))
