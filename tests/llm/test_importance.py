"""Importance resampling against a plain computation, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from barsmith.llm.importance import draw_like, key_at

SCHEMA = "doc_id bigint, text string, weight string, rank string"


def buckets(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def plain_draw(documents, target, percent):
    held, wanted = Counter(), Counter()
    for _, text in documents:
        held.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    all_held, all_wanted = held.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in documents:
        n_words, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_held / ((held[b] + 1) * all_wanted))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n_words, (doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))))
    eligible = sorted((-r[3], math.inf if r[0] is None else r[0], r) for n, r in rows if n >= 20)
    drawn = eligible[: percent * len(eligible) // 100]
    ranks = Counter()
    result = [(*r, i) for i, (*_, r) in enumerate(drawn, 1)]
    ranks.update(r[:4] for r in result)
    for _, row in rows:
        if ranks[row]:
            ranks[row] -= 1
        else:
            result.append((*row, None))
    return result


def made_up_documents():
    draw = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "naïve", "Ünder", "x1", "漢字", "don't", "a-b", "y" * 90, "delta", "eps"]
    texts = [draw.choice([" ", "\n", "--"]).join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (400, None), (401, ""), (402, "?!"), (403, "z" * 300_000 + " word" * 30), (None, texts[0] + " end" * 20)]
    return rows + [(7, "same text " * 30)] * 9


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_draw_equals_a_plain_computation(spark, percent):
    documents, target = made_up_documents(), ["alpha beta gamma", None, "same text 漢字 naïve"]
    found = draw_like(spark.createDataFrame([(*r, "clash", "clash") for r in documents], SCHEMA),
                      spark.createDataFrame([(t,) for t in target], "text string"), percent)
    rows = [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(rows, key=str) == sorted(plain_draw(documents, target, percent), key=str)


def test_selection_finds_every_rank(spark):
    draw = random.Random(8)
    keys = [(draw.randint(-9, 9), draw.randint(0, 9)) for _ in range(700)]
    frame = spark.createDataFrame(keys, "a bigint, b bigint").repartition(5).cache()
    for rank in (1, 2, 349, 350, 699, 700):
        assert key_at(frame, rank, few=3) == sorted(keys)[rank - 1]


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert draw_like(empty, empty).count() == 0
