"""Operators over documents against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from barsmith.llm import exact_duplicates, fingerprints, line_duplicates, near_duplicates

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, source string, keep string"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def changed(text, every):
    return " ".join(w if i % every else "x" + w for i, w in enumerate(text.split(), 1))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a long one, and rows without text or words."""
    base = prose(1, 200)
    return {1: base, 2: base.upper(), 3: changed(base, 150), 4: changed(base, 20), 5: None, 6: "", 7: " \n\t ", 8: "One two",
            9: "one  two", 10: prose(2, 9000), 11: prose(2, 9000) + " end", 12: base.replace(" ", "\n"), 13: "é" * 50, 14: base + " ",
            **{i: changed(base, 60 + i) for i in range(20, 50)}}


def frame(spark, texts):
    return spark.createDataFrame([(k, v, "s", "clash") for k, v in texts.items()], SCHEMA)


def brute_components(texts, percent):
    sets = {}
    for k, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {k: (len(sets[k]), component[k], component[k] == k) for k in texts}


def test_near_duplicates_equal_brute_force(spark, texts):
    rows = near_duplicates.near_duplicate_components(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_components(texts, 85)


def test_exact_duplicates_equal_brute_force(spark, texts):
    rows = exact_duplicates.exact_duplicate_groups(frame(spark, texts)).collect()
    groups = {}
    for k, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    want = {k: (min(m)[1], len(m), k == min(m)[1], hashlib.sha256(text.encode()).hexdigest()) for text, m in groups.items() for _, k in m}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b", "s", None)] * 3 + [(None, "ab", "s", None)], SCHEMA)
    found = exact_duplicates.exact_duplicate_groups(rows).collect()
    assert sorted(r.kept for r in found) == [False, False, False, True]
    assert {r.keep_id for r in found} == {1} and {r.group_size for r in found} == {4}


def test_shared_lines_stay_in_the_largest_document_only(spark):
    shared, short = "Shared line of more than forty characters", "short line"
    texts = {i: f"own line {i} {'x' * 40}\n \t{shared.upper() if i % 2 else shared}\r\n{short}" for i in range(7)} | {50: None, 51: "", 52: "\n\n"}
    texts[6] += "\n" + shared
    four = "This line occurs in four documents and so it stays everywhere"
    texts |= {i: f"{four}\n{texts[i]}" for i in range(4)}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in line_duplicates.drop_repeated_lines(frame(spark, texts)).collect()}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if k == 6 or x.strip(SPACE).lower() != shared.lower()]
        assert got[k] == (len(lines), len(lines) - len(left), "\n".join(left))


def test_lines_of_ranges_are_counted_across_their_edges():
    rows = [(1, 0, node, 0, 0) for node in range(9, 0, -1)] + [(2, 0, node, 0, 0) for node in range(4, 0, -1)]
    for cuts in ([], [3], [1, 2, 8], [9], [4, 10, 12]):
        ranges = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)]
        counts = [(i, r[0][:2], r[-1][:2], sum(x[:2] == r[0][:2] for x in r), sum(x[:2] == r[-1][:2] for x in r)) for i, r in enumerate(ranges)]
        edges = line_duplicates.find_edges(counts)
        gone = [x for i, r in enumerate(ranges) for x in line_duplicates.dropped_rows(iter(r), edges[i], 5)]
        assert gone == rows[1:9]


def test_fingerprints_estimate_the_similarity_of_edits(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_edits(frame(spark, texts)).collect()}
    order = sorted(texts, reverse=True)
    for k, after in zip(order, order[1:] + order[:1], strict=True):
        text, following = texts[k] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        words = [fingerprints.WeightedSampler(2048).sign(pa.array([x]))[0] for x in (text, edited)]
        assert abs(rows[k].near_edited - (words[0] == words[1]).mean()) < 0.3
    assert rows[1].fingerprint == rows[2].fingerprint == rows[12].fingerprint != rows[4].fingerprint


def test_fingerprint_collisions_follow_weighted_jaccard():
    left, right = "aa aa aa bb cc dd", "aa bb bb cc ee"  # least weights 2+2+2, greatest 6+4+2+2+2
    signs = fingerprints.WeightedSampler(20_000).sign(pa.array([left, right]))
    assert abs((signs[0] == signs[1]).mean() - 6 / 16) < 0.02


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicate_components, exact_duplicates.exact_duplicate_groups,
                                      line_duplicates.drop_repeated_lines, fingerprints.compare_edits])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
