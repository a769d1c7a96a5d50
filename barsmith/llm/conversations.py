"""Repairing the turns of conversations at the least cost.

A well-formed conversation may open with a system turn and goes on in pairs of a user and an
assistant turn, or it is empty. Rows can be kept, given another role or deleted, and empty turns can
be inserted. Each way of doing so is a path through a lattice whose nodes are (rows read, role seen
last), and its cost is the length of the path. An auction finds the shortest ones: each node has a
price, and a path grows along the arc that is cheapest at current prices, or steps back and raises the
price of the node that it leaves. Once prices have converged, all arcs of cheapest repairs cost exactly
the difference of their nodes' prices, and following the least letter at each node gives the first of
the cheapest repairs in alphabetical order.

A row's mark is all that this needs, two letters without its text. Texts are shuffled once, to meet
the edits in order, and are never gathered: a conversation streams through its task however long it is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
SOUND, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The role seen last, as states of the lattice, and the state after each possible next role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FREE = {state: ASSISTANT if state == USER else USER for state in NEXT}  # after an inserted or changed role
END = -1


class Auction:
    """Node prices of one conversation's lattice; ``marks`` holds two letters per row."""

    def __init__(self, marks: str) -> None:
        self.marks, self.rows = marks, len(marks) // 2
        self.prices = array("q", bytes(8 * (4 * self.rows + 5)))  # the last one belongs to END
        self.settled = bytearray(4 * self.rows + 5)
        self.settled[END] = 1

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits possible at a node, each with its cost and the node it leads to."""
        row, state = divmod(node, 4)
        yield INSERT, COSTS[INSERT], 4 * row + FREE[state]
        if row == self.rows:
            if state in (START, ASSISTANT):
                yield "", 0, END
            return
        initial, fault = self.marks[2 * row : 2 * row + 2]
        yield DELETE, COSTS[DELETE], node + 4
        if fault in (BLANK, DUPLICATE):
            return
        extra = int(fault == TRUNCATED)
        yield REROLE, COSTS[REROLE] + extra, 4 * row + 4 + FREE[state]
        if initial in NEXT[state]:
            yield KEEP, COSTS[KEEP] + extra, 4 * row + 4 + NEXT[state][initial]

    def settle(self, origin: int) -> None:
        """Bid until a path of exact prices leads from ``origin`` to a node whose price is final."""
        path = [origin]
        while not self.settled[path[-1]]:
            node = path[-1]
            least, following = min((cost + self.prices[after], after) for _, cost, after in self.arcs(node))
            if self.prices[node] == least:
                path.append(following)
                continue
            self.prices[node] = least
            if len(path) > 1:
                path.pop()
        for node in path:
            self.settled[node] = 1

    def edits(self) -> Iterator[tuple[int, str]]:
        """The cheapest edits in order, each with its row; ties go to the least letter."""
        for node in range(4 * self.rows + 3, -1, -1):
            self.settle(node)
        node = 0
        while True:
            edit, after = min((edit, after) for edit, cost, after in self.arcs(node)
                              if self.prices[node] == cost + self.prices[after])
            if after == END:
                return
            yield min(node // 4, self.rows - 1), edit
            node = after


@lru_cache(1 << 14)
def cheapest_edits(marks: str) -> tuple[str, ...]:
    """Letters of the edits at each row: insertions before it, then what happens to it.

    Insertions after the last row follow that row's own letter.
    """
    return tuple("".join(edit for _, edit in group) for _, group in groupby(Auction(marks).edits(), key=lambda x: x[0]))


def _order() -> list[Column]:
    return [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), *[F.asc(c) for c in ("role", "opening", "content")]]


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; NULL roles and texts count as one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    return rows.withColumns({"opening": F.substring("text", 1, 64), "content": content})


def _marked(keyed: DataFrame) -> DataFrame:
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    repeats = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))) > 1
    checked = keyed.withColumn("last", last).drop("text")
    fault = (F.when(F.col("last") == "", BLANK).when(repeats, DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    return checked.withColumn("mark", F.concat(initial, fault)).drop("last")


def _planned(marked: DataFrame) -> DataFrame:
    """The edits at each row, with its place in the conversation."""
    columns = ["conv_id", "turn", "role", "opening", "content", "mark"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((conv, batch.slice(at, size)) for batch in batches for conv, at, size in _runs(batch.column(0).to_pylist()))
        for _, of_one in groupby(parts, key=lambda x: x[0]):
            held = [part for _, part in of_one]
            edits = cheapest_edits("".join(chain.from_iterable(part.column(5).to_pylist() for part in held)))
            at = 0
            for part in held:
                places = range(at, at + part.num_rows)
                yield part.append_column("place", pa.array(places, pa.int64())).append_column(
                    "edits", pa.array([edits[i] for i in places], pa.string()))
                at += part.num_rows

    ordered = marked.select(columns).repartition("conv_id").sortWithinPartitions(*_order(), F.col("mark").endswith(DUPLICATE))
    return ordered.mapInArrow(plan, "conv_id bigint, turn bigint, role string, opening string, content string, "
                                    "mark string, place bigint, edits string")


def _runs(values: list) -> Iterator[tuple]:
    at = 0
    for value, run in groupby(values):
        size = sum(1 for _ in run)
        yield value, at, size
        at += size


STREAM = ["conv_id", "turn", "role", "text", "mark", "edits"]


def _edited(turns: DataFrame) -> DataFrame:
    """In each conversation's order, the edits of the rows of one content and then those rows."""
    keyed = _keyed(turns)
    planned = _planned(_marked(keyed))
    both = keyed.unionByName(planned, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions(*_order(), F.asc_nulls_last("place")).select(STREAM))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, turn, role, mark, edits, repaired turns) of each row, in order."""
    waiting: deque = deque()
    last = conv = None
    for batch in batches:
        for conv_id, turn, role, text, mark, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits is not None:
                waiting.append((mark, edits))
                continue
            if last is None or conv_id != conv:
                conv, last = conv_id, ""
            mark, edits = waiting.popleft()
            repaired = []
            for edit in edits:
                if edit != DELETE:
                    name = role if edit == KEEP else "assistant" if last == "u" else "user"
                    repaired.append((name, "" if edit == INSERT else text))
                    last = name[:1]
            yield conv_id, turn, role, mark, edits, repaired


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): every conversation after its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by turn,
    NULL first, and rows of one turn by role and text (by digest where the first 64 characters
    agree), so copies are neighbours. NULL roles and texts count as one space; NULL ids form one
    conversation. Turns without text and repeated ones go. Conversations without a turn left, and
    empty tables, give no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), key=lambda x: x[0]):
            position, held, size = 0, [], 0
            for row in rows:
                for role, text in row[5]:
                    held.append((conv_id, position, role, text))
                    position, size = position + 1, size + len(text)
                if size > 1 << 20:
                    yield _batch(held, REPAIRED)
                    held, size = [], 0
            if held:
                yield _batch(held, REPAIRED)

    return _edited(turns).mapInArrow(repair, "conv_id bigint, position bigint, role string, text string")


REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    faults, illegal, cost, audit = dict.fromkeys((SOUND, BLANK, DUPLICATE, TRUNCATED), 0), 0, 0, []
    lowest = highest = before = None
    distinct, digest, separator = 0, hashlib.sha256(), b""
    for _, turn, role, (_, fault), edits, repaired in rows:
        if turn is not None and turn != highest:
            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        cost += sum(COSTS[edit] for edit in edits) + (fault == TRUNCATED and DELETE not in edits)
        audit.append(edits)
        for name, text in repaired:
            digest.update(separator + f"{name}:{text}".encode())
            separator = b"\n"
    gaps = 0 if lowest is None else highest - lowest + 1 - distinct
    return conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair as letters and as a digest.

    Turns are taken and repaired as in ``repaired_turns``. Each row counts for its first fault:
    without text, said before, or not ended by a full stop, exclamation or question mark.
    ``gaps`` are turn numbers missing between the least and the greatest, ``illegal`` neighbouring
    roles that may not follow each other. Ids in ``conversations`` that have no turns get a row
    of zeros.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv_id, rows in groupby(_rows(batches), key=lambda x: x[0]):
            held.append(_report(conv_id, rows))
            if len(held) == 4096:
                yield _batch(held, REPORT)
                held = []
        if held:
            yield _batch(held, REPORT)

    schema = ", ".join(["conv_id bigint", *[f"{c} bigint" for c in COUNTS], "audit string", "repaired_sha256 string"])
    found = _edited(turns).mapInArrow(report, schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("listed_id")).distinct()
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(found, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
            .withColumnRenamed("listed_id", "conv_id").fillna(nothing))
