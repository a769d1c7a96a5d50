"""Conversation repair against a search over all edits, on small made-up conversations."""

import hashlib
import itertools
import re

import pytest

from barsmith.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, mark string"


def all_repairs(marks):
    """(cost, letters) of every repair with at most two insertions at a place."""
    options = []
    for initial, fault in zip(marks[::2], marks[1::2], strict=True):
        extra = fault == "t"
        kept = [] if fault in "bd" else [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        options += [[("", 0, ""), *[("I" * len(x), 2 * len(x), x) for x in ("u", "a", "ua", "au")]], [("D", 3, ""), *kept]]
    options.append(options[0] if options else [("", 0, "")])
    for choice in itertools.product(*options):
        letters, costs, roles = zip(*choice, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(letters)


@pytest.mark.parametrize(("length", "initials", "faults"), [(1, "sua ", "-bt"), (2, "sua ", "-bt"), (3, "su", "-t")])
def test_edits_equal_a_search_over_all_repairs(length, initials, faults):
    for marks in itertools.product([a + b for a in initials for b in faults], repeat=length):
        marks = "".join(marks)
        assert "".join(cheapest_edits(marks)) == min(all_repairs(marks))[1], marks


def test_long_conversations_are_repaired():
    edits = cheapest_edits("s-" + "u-a-" * 40_000 + "u-")
    assert len(edits) == 80_002 and "".join(edits[-2:]) == "KKI"


@pytest.fixture(scope="module")
def report(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "system", "Be brief."), (2, 1, "user", "Why"), (2, 1, "user", "Why"), (2, 4, "assistant", " \t\n"),
        (3, None, None, None), (3, None, "assistant", "Yes. "),
        (4, 7, "user", "a" * 300_000 + "."), (None, 0, "user", "Odd?"), (None, 0, "", "Odd?")]
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,), (None,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    return turns, found


def test_report_of_odd_conversations(report):
    turns, found = report
    texts = {1: "user:Hello.\nassistant:Hi!", 2: "", 3: "user:\nassistant:Yes. ", 4: "", 5: "", None: "user:Odd?\nassistant:Odd?"}
    expected = {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 9, None), 3: (0, 1, 0, 0, 1, 5, "DIK"),
                4: (0, 0, 0, 0, 0, 2, "KI"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 1, 2, None)}
    assert set(found) == set(expected)
    for conv, row in expected.items():
        if row[-1] is not None:
            assert found[conv][:7] == row, conv
    for conv in (1, 3, 5):
        assert found[conv][7] == hashlib.sha256(texts[conv].encode()).hexdigest()
    repaired = {}
    for r in repaired_turns(turns).orderBy("position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, row in found.items():
        assert row[7] == hashlib.sha256("\n".join(repaired.get(conv, [])).encode()).hexdigest()


def test_empty_table_gives_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_report(turns).count() == repaired_turns(turns).count() == 0
