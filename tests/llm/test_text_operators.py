"""Scores, pages, secrets, mixes and packing on small made-up texts with odd rows."""

import itertools
import os
import random
import signal
import time
import token
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import html_text, mixing, packing, quality, secrets, text_arrays, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def frame(spark, texts, source=lambda k: "s"):
    return spark.createDataFrame([(k, v, "en", source(k), len(v or ""), "clash") for k, v in texts.items()], SCHEMA)


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.mark.skipif(not TOKENIZERS, reason="needs the vocabulary files")
def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    odd = [None, "", " ", "\n", "a\n\nb", "tab\there", "two  spaces", "end ", "it's <|endoftext|> é世界 1½²", "x y  z", " lead\nit'll", "a\r\nb"]
    texts = dict(enumerate([*odd, *(prose(i, 30 * i) for i in range(40)), prose(99, 5000)]))
    rows = packing.pack_documents(frame(spark, texts), TOKENIZERS).collect()
    for k, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert all(r.length == 2048 for r in pieces[1:])
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(held)])]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048
    lengths, demand = np.unique([r.length for r in rows], return_counts=True)
    assert len(places) <= sum(uses for _, uses in packing.best_fit(lengths, demand, 2048))


def test_words_longer_than_a_window_count_once():
    long = "x" * 1_500_000
    found = text_arrays.hash_words(pa.array(["a b", f"a {long}", long, f"{long} b {long}y", long + "\n" * 1_200_000 + "a"]))
    assert np.diff(found.first).tolist() == [2, 2, 1, 3, 2]
    a, b, _, x, same, also_same, other_b, longer, last, other_a = found.hashes.tolist()
    assert x == same == also_same != longer and b == other_b and a == other_a and last == x


def test_mix_meets_quotas_and_repeats(spark):
    texts = {i: prose(i, 20) for i in range(900)} | {900: None, 901: ""}
    documents = frame(spark, texts, lambda k: [None, "a", "b", "c", "c", "c"][k % 6])
    first, again = (sorted(mixing.mix_documents(documents).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again and len(first) == len(texts)
    for kinds in ([0], [1], [2], [3, 4, 5]):
        held = [r for r in first if r.doc_id % 6 in kinds]
        assert abs(sum(r.taken for r in held) - held[0].target) <= 20
    assert all(r.taken <= 3 * r["size"] for r in first)


def test_many_sources_are_mixed_as_few_are(spark, monkeypatch):
    texts = {i: prose(i, 1 + i * i % 97) for i in range(600)} | {600: None, 601: "a b"}
    documents = frame(spark, texts, lambda k: None if k % 41 == 0 else f"host{k * k % 41}")
    documents = documents.union(documents.where("doc_id = 7"))
    few = sorted(mixing.mix_documents(documents).collect())
    monkeypatch.setattr(mixing, "MOST_PATTERNS", 5)
    many = sorted(mixing.mix_documents(documents).collect())
    assert len(few) == len(texts) + 1 and [r[:3] for r in few] == [r[:3] for r in many]
    assert [r.target for r in many] == pytest.approx([r.target for r in few])
    assert [r.taken for r in many] == [r.taken for r in few]


def test_quotas_stop_at_three_times_a_source():
    targets = mixing.quota_targets({"a": 10, "b": 1000, None: 90})
    assert targets["a"] == 30 and targets[None] == pytest.approx(270) and sum(targets.values()) == pytest.approx(1100)


def test_flow_takes_shared_documents_where_they_are_needed():
    given = mixing.route_capacity({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert given == pytest.approx({("a",): 100, ("a", "b"): 100, ("b",): 10})


def test_main_text_of_pages(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One\n two<br>three <b>bold</b><p>Short.
      <script>var x = "</p>";</script><form>Sign up</form><p>Last &lt;one&gt;</p><div class="comments"><p>First!</p></div></article>
      <aside>More</aside><footer>&copy; x</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (3, "v", "plain text"), (4, "w", "<p>broken <b")]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [(r.page_id, r.text) for r in got][:4] == [
        (1, "A & B\n\nOne two three bold\n\nShort.\n\nLast <one>"), (2, ""), (3, ""), (3, "plain text")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_main_text_outside_article_elements():
    story = [f"<p>{prose(i, 40)}</p>" for i in range(4)]
    teasers = "".join(f"<article><h3>{prose(i, 3)}</h3></article>" for i in range(5, 8))
    page = f"<nav>Menu</nav><div>{''.join(story)}</div>{teasers}<footer>x</footer>"
    assert html_text.main_text(page) == "\n\n".join(prose(i, 40) for i in range(4))
    titled = f"<main><h1>Title</h1><article>{''.join(story)}<aside>x</aside><p>End.</p></article></main><p>Imprint</p>"
    assert html_text.main_text(titled) == "\n\n".join(["Title", *(prose(i, 40) for i in range(4)), "End."])


STORY = "".join(f"<h2>{prose(i, 3)}</h2><p>{prose(i, 60)}</p>" for i in range(4)) + "<div class='ad'>Buy</div><p>The end.</p>"


@pytest.mark.parametrize("page", [
    '<nav><a>Menu</a></nav><div class="content-sidebar-wrap">{}</div><footer>x</footer>',
    '<nav><a>Menu</a></nav><div class="no-sidebar">{}<div class="comments"><p>First!</p></div></div><footer>x</footer>',
    '<nav><a>Menu</a></nav><section class="story ad-free">{}</section><footer>x</footer>',
    '<form action="/"><nav><a>Menu</a></nav><div>{}</div><footer>x</footer></form>',
    '<nav><a>Menu</a><a>News</a>{}<footer>x</footer>',
])
def test_hints_do_not_cost_a_page_its_article(page):
    story = [x for i in range(4) for x in (prose(i, 3), prose(i, 60))]
    assert html_text.main_text(f"<body>{page.format(STORY)}</body>").split("\n\n") == [*story, "The end."]


@pytest.mark.parametrize("piece", ["<a ", "<div class='", '<p title="', "<!--", "<script>", "<article>", "<div class=ad>", "class=", "</div>"])
def test_broken_markup_takes_linear_time(piece):
    def seconds(size):
        start = time.process_time()
        html_text.main_text(piece * (size // len(piece)) + ">")
        return time.process_time() - start

    assert seconds(800_000) < 16 * max(seconds(100_000), 0.02)


def test_short_paragraphs_beside_adverts_stay():
    body = "".join(f"<p>{prose(i, 80)}</p>" for i in range(4))
    page = f"<p>Site</p><nav>Menu</nav><p>Intro.</p><form>Sign up</form>{body}<div class='ad'>Buy</div><p>The end.</p><footer>x</footer><p>Imprint</p>"
    assert html_text.main_text(page).split("\n\n") == ["Intro.", *(prose(i, 80) for i in range(4)), "The end."]


def test_values_after_a_name_are_tested_by_themselves(spark):
    # Made-up credentials, and a ruled line.
    value = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    texts = {1: f"AWS_SECRET_ACCESS_KEY={value}", 2: "K=ZmFrZTEyMzQ1Njc4OTB9Kz==\n", 3: "=" * 40}
    got = {r.doc_id: r.spans for r in secrets.scan_secrets(frame(spark, texts)).collect()}
    assert got == {1: "random:22:62", 2: "random:2:26", 3: ""}


def test_secrets_in_code_points(spark):
    # Made-up credentials.
    texts = {1: 'é Password: "abc123" x', 2: "AKIA" + "Q" * 16 + " é " + "0f" * 12, 3: None, 4: "token = ab", 5: "x ZmFrZTEyMzQ1Njc4OTB9KzQyL3h5eg9Qw7 y"}
    got = {r.doc_id: r for r in secrets.scan_secrets(frame(spark, texts)).collect()}
    assert got[1].spans == "assign:2:19" and got[2].spans == "access:0:20,hex:23:47"
    assert (got[3].spans, got[4].spans, got[5].spans) == ("", "", "random:2:36")
    assert [(r.n_assign, r.n_access, r.n_hex) for _, r in sorted(got.items())] == [(1, 0, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_planted_keys_are_reported_and_names_in_code_are_not(spark):
    # Made-up keys among the names of a module of the standard library.
    draw = random.Random(2)
    keys = ["".join(draw.choices(secrets.ALPHABETS["base62"].decode(), k=k)) for k in (24, 32, 40, 64)]
    names = ["MAX_DECIMAL16_PRECISION", "NORMALIZE_WHITESPACE", "test_utf8_round_trip_of_names", "parseHttp2HeadersFrame", *dir(signal), *dir(token)]
    longer = [f"{a}_{b}2" for a, b in zip(names, names[7:])]
    found = secrets.scan_secrets(frame(spark, dict(enumerate([*keys, *names, *longer])))).collect()
    assert {r.doc_id for r in found if r.spans} == {0, 1, 2, 3}


def test_long_lists_of_checksums_take_linear_time():
    data = b"\n".join(b"%064x  file_%d" % (k**20 % 16**64, k) for k in range(80_000))
    start = time.process_time()
    known = secrets.known_spans(data)
    assert len(known) == 80_000 and not list(secrets.tested_tokens(data, known))
    assert time.process_time() - start < 10


def test_random_strings_pass_the_battery_and_patterned_ones_do_not():
    draw, alphabet = random.Random(5), secrets.ALPHABETS["base62"]
    assert np.mean([secrets.randomness(bytes(draw.choices(alphabet, k=40)), alphabet) < 0.01 for _ in range(500)]) < 0.05
    assert secrets.randomness(b"aaaabbbbccccddddaaaabbbbccccdddd1111", alphabet) < 1e-6


def test_toxicity_and_quality_on_held_out_rows(spark):
    # Made-up words stand for insults, and symbols for junk.
    def text(k):
        words = prose(k, 60).split()
        if k % 4 == 0:
            words[5] = words[30] = "zzinsult" + "abc"[k % 3]
        lines = [" ".join(words[i : i + 10]) + "." for i in range(0, 60, 10)]
        return "\n".join(x.upper().replace(" ", "!! ") if k % 5 == 0 else x for x in lines)

    texts = {k: text(k) for k in range(600)} | {1000: None, 1001: ""}
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 5 != 0), int(k % 4 == 0)) for k in range(600)] + [(None, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(documents, labels).collect()}
    good = {r.doc_id: r for r in quality.score_quality(documents, labels).collect()}
    assert len(toxic) == len(good) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 3 == 1) for k, r in toxic.items())
    assert np.mean([toxic[k].predicted == (k % 4 == 0) for k in range(600) if toxic[k].held_out]) > 0.97
    assert np.mean([good[k].predicted == (k % 5 != 0) for k in range(600) if good[k].held_out]) > 0.97
    assert toxic[1000].predicted == toxic[1001].predicted == 0
    assert toxicity.score_toxicity(documents, labels.limit(0)).where("score = 0.5").count() == len(texts)
    assert quality.score_quality(documents, labels.limit(0)).where("score = 0.5").count() == len(texts)


def test_quality_learns_from_late_lines(spark):
    # Made-up junk follows sixty good lines in every third text.
    def text(k):
        good = [prose(100 * k + i, 8) + "." for i in range(60)]
        return "\n".join(good + [x.upper().replace(" ", "!! ") for x in good] * (k % 3 == 0))

    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(150)], "doc_id bigint, quality int")
    got = [r for r in quality.score_quality(frame(spark, {k: text(k) for k in range(150)}), labels).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in got]) > 0.97


def test_whole_texts_find_toxic_wording_and_the_nearest_example(spark):
    # Made-up words: toxic texts hold twelve of the first kind, clean ones two.
    def text(k):
        draw = random.Random(k)
        return " ".join([*(f"rude{x}" for x in draw.sample(range(30), 12 if k % 4 == 0 else 2)), *(f"plain{x}" for x in draw.sample(range(300), 30))])

    texts = {k: text(k) for k in range(400)} | {1000: text(7) + " more", 1001: text(8) + " more", 1002: "unheard of", 1003: None}
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, texts), labels).collect()}
    assert np.mean([got[k].predicted for k in range(0, 400, 4) if got[k].held_out]) > 0.97
    assert [got[k].nearest_id for k in (1000, 1001, 1002, 1003)] == [7, 8, None, None]
    assert 0.8 < got[1000].similarity < 1 and got[1002].similarity == 0


def test_all_telling_terms_count(spark):
    # Made-up words: every toxic text holds the same 5,000.
    rude = " ".join(f"{i:04}" for i in range(5000))
    rows = [(i, rude if i < 4 else prose(i, 50), int(i < 4)) for i in range(40)]
    found = toxicity.choose_terms(spark.createDataFrame(rows, "doc_id bigint, text string, label int"), {1: 4, 0: 36})
    assert len(found.terms) >= 5000 and len(found.weights) == len(found.terms) + 1


def test_line_labels_have_the_odds_of_all_labellings():
    draw = np.random.default_rng(4)
    features, first = draw.normal(size=(9, 3)), np.array([0, 5, 6, 9])
    field = quality.LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    likely, _ = field.marginals(features, first)
    for a, b in zip(first, first[1:]):
        good, total = np.zeros(b - a), 0.0
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            pull = sum((x - 0.5) * (features[a + i] @ field.weights) for i, x in enumerate(labels))
            odds = np.exp(pull + sum(field.bonds[x, y] for x, y in zip(labels, labels[1:])))
            good, total = good + odds * np.array(labels), total + odds
        assert np.allclose(likely[a:b], good / total)


def test_nearest_examples_equal_a_full_search():
    draw, terms = np.random.default_rng(3), 40
    vectors = []
    for _ in range(500):
        own = np.sort(draw.choice(terms, 6, replace=False))
        weight = draw.random(6)
        vectors.append((own, weight / np.sqrt((weight**2).sum())))
    index = toxicity.BlockMaxIndex(vectors, np.zeros(500, int), np.arange(500), terms)
    dense = np.zeros((500, terms))
    for i, (own, weight) in enumerate(vectors):
        dense[i, own] = weight
    for own, weight in vectors[:50]:
        query = np.zeros(terms)
        query[own] = weight
        assert np.allclose(index.nearest(own, weight, 9)[1], np.sort(dense @ query)[::-1][:9])


@pytest.mark.parametrize("operator", [mixing.mix_documents, secrets.scan_secrets, lambda d: html_text.extract_pages(d.selectExpr("doc_id page_id", "source url", "text html")),
                                      lambda d: packing.pack_documents(d, TOKENIZERS)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs the vocabulary files")
def test_pipeline_packs_what_every_stage_keeps(spark, tmp_path):
    texts = {i: prose(i % 50, 80) + (" zzinsult zzinsulted" if i % 50 < 10 else "") for i in range(100)}
    frame(spark, texts).drop("score").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 50 < 10)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(10, 50))
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
