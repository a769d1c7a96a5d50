"""Toxicity by the nearest labelled examples.

Documents are compared with the examples twice, and neighbours vote by distance each time. The
higher of the two calibrated votes is the score.

Whole texts are compared by exact TF-IDF cosine over all their words, with document frequencies of
the whole corpus. That finds the nearest example, and toxic texts of any wording that examples share.

A few insults hardly move the cosine of a long text. Texts are therefore also compared over the terms
that tell the labels apart: words, and beginnings of words, so that inflected forms meet. One more
term stands for all other text. Here the examples lie in an inverted index in blocks, with the
greatest weight of each term in each block. Blocks are visited in order of the best similarity they
can hold, until no block can beat the neighbours found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barsmith.llm.labelled import held_out, labelled_sample, rising_curve
from barsmith.llm.text_arrays import Words, hash_words, mix, shingles, text_slices

PREFIXES = (4, 5, 6, 7, 8)
MOST_EXAMPLES = {1: 3000, 0: 9000}
BLOCK = 64
NEIGHBOURS = 9
VISIT = 8
REMEMBERED = 100_000
TEXT_NEIGHBOURS = 31
TEXTS_AT_ONCE = 64
SLICE_BYTES = 1 << 20  # text hashed at once, beside the examples that each worker holds
#: Words in more than this share of the examples are compared by matrix product, others by postings.
COMMON = 0.07


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term) of every word and word beginning, repeats included."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    terms = np.concatenate([words.hashes, *words.prefixes])
    text = np.tile(text, 1 + len(PREFIXES))
    return text[terms != 0], terms[terms != 0]


@dataclass
class Vocabulary:
    """Chosen terms in order of their hashes, with their weights; the last weight is of other text."""

    terms: np.ndarray
    weights: np.ndarray
    _door: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self._door = np.zeros(1 << 18, dtype=bool)
        self._door[(self.terms >> np.uint64(46)).astype(np.int64)] = True

    def vectors(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Unit TF-IDF vector of each text as term numbers and weights."""
        text, terms = text_terms(words)
        near = self._door[(terms >> np.uint64(46)).astype(np.int64)]
        text, terms = text[near], terms[near]
        at = np.searchsorted(self.terms, terms)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == terms[found]
        keys, counts = np.unique(text[found] * (len(self.terms) + 1) + at[found], return_counts=True)
        owner, term = np.divmod(keys, len(self.terms) + 1)
        weight = (1 + np.log(counts)) * self.weights[term]
        cuts = np.searchsorted(owner, np.arange(len(words.first)))
        result = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            values = np.append(weight[a:b], self.weights[-1])
            result.append((np.append(term[a:b], len(self.terms)), values / np.sqrt((values**2).sum())))
        return result


class BlockMaxIndex:
    """Inverted index over example vectors with the greatest weight per term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, terms: int) -> None:
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0].tobytes(), ids[i]))  # alike ones share blocks
        self.labels, self.ids = labels[order], ids[order]
        self.blocks = -(-len(order) // BLOCK)
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        term = np.concatenate([vectors[i][0] for i in order])
        weight = np.concatenate([vectors[i][1] for i in order])
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term], weight[by_term]
        keys = term[by_term] * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(keys, np.arange(terms * self.blocks + 1))
        self.greatest = np.zeros(terms * self.blocks)
        np.maximum.at(self.greatest, keys, self.weight)
        self.greatest = self.greatest.reshape(terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and similarities of the ``count`` most similar examples."""
        bounds = weights @ self.greatest[terms]
        order = np.argsort(-bounds, kind="stable")
        examples, similar = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), VISIT):
            visited = order[at : at + VISIT]
            if len(similar) == count and bounds[visited[0]] <= similar[-1]:
                break
            scores = np.zeros((len(visited), BLOCK))
            for row, block in enumerate(visited):
                for term, weight in zip(terms * self.blocks + block, weights, strict=True):
                    a, b = self.starts[term], self.starts[term + 1]
                    if a < b:
                        scores[row, self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            number = (visited[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            real = (number < len(self.labels)) & (number != leave_out)
            examples, similar = np.append(examples, number[real]), np.append(similar, scores.ravel()[real])
            best = np.lexsort((examples, -similar))[:count]
            examples, similar = examples[best], similar[best]
        return examples, similar

    def vote(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[float, int, float]:
        """Share of toxic votes, and the nearest example with its similarity."""
        examples, similar = self.nearest(terms, weights, NEIGHBOURS, leave_out)
        if not len(examples):
            return 0.0, -1, 0.0
        votes = 1 / (1.05 - np.minimum(similar, 1))
        return float((votes * self.labels[examples]).sum() / votes.sum()), int(self.ids[examples[0]]), float(min(similar[0], 1))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word, count) of the different words of each text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    _, at, counts = np.unique(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return text[at], words.hashes[at], counts


def find_words(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``known``, or their number where it is missing."""
    at = np.searchsorted(known, words)
    held = at < len(known)
    held[held] = known[at[held]] == words[held]
    return np.where(held, at, len(known))


@dataclass
class ExampleTexts:
    """Whole texts of the examples as unit TF-IDF vectors, in order of word and example.

    ``idf`` has one more weight than there are words, for words that no example holds. They match
    nothing, but make a text's vector longer.
    """

    ids: np.ndarray
    labels: np.ndarray
    words: np.ndarray
    idf: np.ndarray
    word: np.ndarray
    example: np.ndarray
    weight: np.ndarray

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, word number, weight) of the words that examples hold, in order of texts."""
        text, hashes, counts = distinct_words(words)
        word = find_words(self.words, hashes)
        weight = (1 + np.log(counts)) * self.idf[word]
        length = np.sqrt(np.bincount(text, weight**2, len(words.first) - 1))
        order = np.argsort(text, kind="stable")
        order = order[word[order] < len(self.words)]
        return text[order], word[order], weight[order] / length[text[order]]


class TextSearch:
    """Finds the examples whose whole texts are most similar, by comparing with all of them."""

    def __init__(self, examples: ExampleTexts) -> None:
        self.examples, self.count = examples, len(examples.ids)
        self.starts = np.searchsorted(examples.word, np.arange(len(examples.words) + 1))
        common = np.diff(self.starts) > COMMON * self.count
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((int(common.sum()), self.count), np.float32)
        dense = common[examples.word]
        self.common[self.column[examples.word[dense]], examples.example[dense]] = examples.weight[dense]

    def similarities(self, text: np.ndarray, word: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
        """Cosine of each text with each example."""
        column = self.column[word]
        dense = column >= 0
        given = np.zeros((texts, len(self.common)), np.float32)
        given[text[dense], column[dense]] = weight[dense]
        text, word, weight = text[~dense], word[~dense], weight[~dense]
        start, sizes = self.starts[word], self.starts[word + 1] - self.starts[word]
        posting = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        cell = np.repeat(text * self.count, sizes) + self.examples.example[posting]
        rare = np.bincount(cell, np.repeat(weight, sizes) * self.examples.weight[posting], texts * self.count)
        return rare.reshape(texts, self.count) + given @ self.common

    def vote(self, words: Words, leave_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the share of toxic votes, and the nearest example (-1 if none shares a word) with its similarity."""
        total = len(words.first) - 1
        share, nearest, best = np.zeros(total), np.full(total, -1), np.zeros(total)
        text, word, weight = self.examples.vectors(words)
        for begin in range(0, total, TEXTS_AT_ONCE):
            end = min(begin + TEXTS_AT_ONCE, total)
            a, b = np.searchsorted(text, [begin, end])
            similar = self.similarities(text[a:b] - begin, word[a:b], weight[a:b], end - begin)
            if leave_out is not None:
                similar[np.arange(end - begin), leave_out[begin:end]] = 0
            found = np.argpartition(-similar, min(TEXT_NEIGHBOURS, self.count) - 1, axis=1)[:, :TEXT_NEIGHBOURS]
            similar = np.minimum(np.take_along_axis(similar, found, 1), 1)
            votes = np.where(similar > 0, 1 / (1.05 - similar), 0)
            share[begin:end] = (votes * self.examples.labels[found]).sum(1) / np.maximum(votes.sum(1), 1e-9)
            first = similar.argmax(1)[:, None]
            best[begin:end] = np.take_along_axis(similar, first, 1)[:, 0]
            nearest[begin:end] = np.where(best[begin:end] > 0, self.examples.ids[np.take_along_axis(found, first, 1)[:, 0]], -1)
        return share, nearest, best


def weigh_examples(documents: DataFrame, examples: DataFrame) -> ExampleTexts:
    """Vectors of the examples, with document frequencies over all documents."""

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                text, words, counts = distinct_words(hash_words(part.column("text")))
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(1, part.num_rows))
                lists = [pa.array([x.tobytes() for x in np.split(values[order], cuts)], pa.binary()) for values in (words, counts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), *lists], names=["doc_id", "label", "words", "counts"])

    rows = examples.mapInArrow(list_words, "doc_id bigint, label int, words binary, counts binary").toArrow().sort_by("doc_id")
    held = [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()]
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32)
    example = np.repeat(np.arange(len(held), dtype=np.int32), [len(x) for x in held])
    words, word = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros(len(words) + 1, np.int64)  # the last is the number of documents
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found = find_words(words, distinct_words(hash_words(part.column("text")))[1])
                spread[:-1] += np.bincount(found, minlength=len(words) + 1)[:-1]
                spread[-1] += part.num_rows
        at = np.flatnonzero(spread)
        for begin in range(0, len(at), 100_000):
            some = at[begin : begin + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(spread[some])], names=["word", "documents"])

    counted = documents.select("text").mapInArrow(count, "word int, documents bigint").groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    spread = np.ones(len(words) + 2)
    spread[counted["word"].to_numpy()] = counted["documents"].to_numpy()
    idf = np.log((spread[-2] + 1) / (np.append(spread[:-2], 1) + 0.5))
    weight = (1 + np.log(counts)) * idf[word]
    weight /= np.sqrt(np.bincount(example, weight**2, len(held)))[example]
    order = np.lexsort((example, word))
    return ExampleTexts(rows["doc_id"].to_numpy(), rows["label"].to_numpy(), words, idf, word[order].astype(np.int32), example[order], weight[order].astype(np.float32))


def choose_terms(examples: DataFrame, totals: dict[int, int]) -> Vocabulary:
    """The terms that are at least ten times as frequent in toxic examples as in clean ones.

    A term must occur in one of 200 toxic examples, so few terms of a text can be chosen by chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                text, terms = text_terms(hash_words(part.column("text"), PREFIXES))
                order = np.lexsort((text, terms))
                text, terms = text[order], terms[order]
                new = np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[: len(terms)]
                toxic = part.column("label").to_numpy()[text[new]]
                values, at = np.unique(terms[new], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), *(pa.array(np.bincount(at, toxic == x, len(values)).astype(np.int64)) for x in (1, 0))],
                    names=["term", "toxic", "clean"])

    toxic_all, clean_all = totals.get(1, 0), totals.get(0, 0)
    rate = (F.col("toxic") / max(1, toxic_all)) / ((F.col("clean") + 0.5) / (clean_all + 1))
    counts = (examples.mapInArrow(count, "term bigint, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= max(2, toxic_all // 200)) & (rate >= 10)).collect())
    counts = sorted(counts, key=lambda r: r.term % (1 << 64))
    terms = np.array([r.term for r in counts], np.int64).view(np.uint64)
    spread = np.array([r.toxic + r.clean for r in counts], float)
    weights = np.log((toxic_all + clean_all + 1) / (spread + 0.5))
    return Vocabulary(terms, np.append(weights, weights.mean() if len(weights) else 1.0))


def distinct_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled sample without near copies, which would pass for independent evidence."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                runs, first = shingles(hash_words(part.column("text")), 5)
                cuts = list(zip(first, first[1:], strict=False))
                least = [[int((mix(runs[a:b] ^ np.uint64(salt)) >> np.uint64(1)).min()) if b > a else 0 for a, b in cuts] for salt in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x, pa.int64()) for x in least)], names=[*part.schema.names, "a", "b", "c"])

    taught = ~held_out(3, 1)
    sample = labelled_sample(documents, labels, "toxic", taught, MOST_EXAMPLES).select("doc_id", "text", "label")
    sketched = sample.mapInArrow(sketch, "doc_id bigint, text string, label int, a bigint, b bigint, c bigint").checkpoint()
    kept = sketched.select("doc_id", "label", "a", "b", "c")
    for key in "abc":
        firsts = kept.groupBy(key, "label").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
        kept = kept.join(firsts, "doc_id", "left_semi")
    return sketched.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text", "label").checkpoint()


def leave_one_out(examples: DataFrame, texts: ExampleTexts) -> np.ndarray:
    """Share of toxic votes for each example among the others, in the order of ``texts``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TextSearch(texts)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                own = np.searchsorted(texts.ids, part.column("doc_id").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(search.vote(hash_words(part.column("text")), own)[0])], names=["doc_id", "vote"])

    return examples.mapInArrow(vote, "doc_id bigint, vote double").toArrow().sort_by("doc_id")["vote"].to_numpy()


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add held_out, score, predicted, nearest_id and similarity to the documents.

    Learns from at most ``MOST_EXAMPLES`` documents per label, none of them held out. The score is
    the share of toxic documents among examples with such votes. NULL, empty and wordless texts are
    scored like any other text without telling terms and have no nearest example; without examples
    every score is 0.5. Words that no example holds count as words of a single document in
    ``similarity``. Rows that repeat a doc_id are scored one by one. Columns of ``documents`` that have the name of an added one are replaced.
    """
    examples = distinct_examples(documents, labels)
    totals = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    vocabulary = choose_terms(examples, totals)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                vectors = vocabulary.vectors(hash_words(part.column("text"), PREFIXES))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([x.tolist() for x, _ in vectors], pa.list_(pa.int64())),
                     pa.array([x.tolist() for _, x in vectors], pa.list_(pa.float64()))], names=["doc_id", "label", "terms", "weights"])

    rows = examples.mapInArrow(describe, "doc_id bigint, label int, terms array<bigint>, weights array<double>").collect()
    index, texts = None, None
    curve = text_curve = (np.array([0.0]), np.array([0.5]))
    if rows:
        vectors = [(np.array(r.terms), np.array(r.weights)) for r in rows]
        index = BlockMaxIndex(vectors, np.array([r.label for r in rows]), np.array([r.doc_id for r in rows]), len(vocabulary.terms) + 1)
        place = {doc_id: i for i, doc_id in enumerate(index.ids.tolist())}
        plain: dict[int, float] = {}
        votes = []
        for r, (terms, weights) in zip(rows, vectors, strict=True):
            if len(terms) > 1:
                votes.append(index.vote(terms, weights, place[r.doc_id])[0])
            else:  # all examples without telling terms are alike
                votes.append(plain.setdefault(r.label, index.vote(terms, weights, place[r.doc_id])[0] if r.label not in plain else 0.0))
        curve = rising_curve(np.array(votes), np.array([r.label for r in rows], float))
        texts = weigh_examples(documents, examples)
        text_curve = rising_curve(leave_one_out(examples, texts), texts.labels.astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        search = TextSearch(texts) if texts else None
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found = []
                words = hash_words(part.column("text"), PREFIXES)
                for terms, weights in vocabulary.vectors(words):
                    key = terms.tobytes() + weights.tobytes()
                    if key not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[key] = index.vote(terms, weights)[0] if index else 0.0
                    found.append(known[key])
                nothing = np.zeros(part.num_rows)
                votes, nearest, similar = search.vote(words) if search else (nothing, nothing.astype(int) - 1, nothing)
                scores = np.maximum(np.interp(found, *curve), np.interp(votes, *text_curve))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                                                  pa.array(nearest, pa.int64(), mask=nearest < 0), pa.array(similar)],
                                                 names=[*part.schema.names, "score", "predicted", "nearest_id", "similarity"])

    added = {"held_out": held_out(3, 1), "score": F.lit(0.0), "predicted": F.lit(0), "nearest_id": F.lit(None).cast("bigint"), "similarity": F.lit(0.0)}
    rows = documents.drop(*added).withColumn("held_out", added.pop("held_out"))
    return rows.mapInArrow(score, rows.withColumns(added).schema)
