"""Byte-pair encoding against the tokenizer library, and back to the text."""

import base64
import hashlib
import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from barsmith.llm.byte_pairs import SPLIT_PATTERN, Vocabulary, encode_documents

SCHEMA = "doc_id bigint, text string, ids string, word string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    draw = random.Random(5)
    letters = "aàbcdeéß  \n\t  '0123٣.,-—!漢字かなжщ🎉‍\x00\x85"
    noise = ["".join(draw.choices(letters, k=draw.randint(1, 300))) for _ in range(150)]
    words = [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(1, 14))) for _ in range(200)) for _ in range(20)]
    return [None, "", " ", "\n\n  x", "I'll we've DON'T don't", "a" * 200_000, "=" * 5_001, "".join(draw.choices("etaoinshrdlu", k=700)),
            "<|endoftext|>", *noise, *words, words[0]]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_ids_equal_the_library_and_decode_to_the_text(spark, library, limit):
    texts = odd_texts()
    documents = spark.createDataFrame([(i // 2, x, "clash", "clash") for i, x in enumerate(texts)], SCHEMA)
    vocabulary = Vocabulary(PATH)
    rows = encode_documents(documents, vocabulary, limit).withColumn("decoded", vocabulary.decode(F.col("ids"))).collect()
    got = sorted((r.doc_id, bytes(r.decoded), r.ids, r.ids_sha256) for r in rows)
    want = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want.append((i // 2, (text or "").encode(), ids, hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()))
    assert got == sorted(want)


def test_every_piece_of_the_vocabulary_is_reached_by_merges(spark, library):
    pieces = {i: library.decode_single_token_bytes(i) for i in range(library.n_vocab)}
    words = [(i, p.decode()) for i, p in pieces.items() if p.isascii()]
    frame = spark.createDataFrame(words, "rank int, word string").select("rank", Vocabulary(PATH).encode(F.col("word")).alias("ids"))
    assert frame.where(F.col("ids") != F.array("rank")).count() == 0


def test_empty_table_gives_no_rows(spark):
    assert encode_documents(spark.createDataFrame([], SCHEMA), Vocabulary(PATH)).count() == 0


def test_different_words_are_merged_together_in_little_time(spark, library):
    draw = random.Random(7)
    words = [None, "", *("".join(draw.choices("etaoinshr漢ж", k=draw.randint(1, 12))) for _ in range(20_000))]
    merges = Vocabulary(PATH).merges
    began = time.process_time()
    ids, ends = merges.encode(pa.array(words))
    assert time.process_time() - began < 1.5  # seconds
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [library.encode_ordinary(w or "") for w in words]
