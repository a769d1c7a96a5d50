"""Mixing overlapping sources to target weights.

Documents are aggregated by membership pattern (the set of sources they belong to), and a min-cost
flow routes the words of each pattern to the quotas of its sources. A pattern's first pass is free
of cost and every further repetition costs more, so repetition is spread as evenly as the quotas
allow. Documents are then selected by a seeded hash until each pattern's flow is used up.

With a great many sources, host names for instance, the flow would be too large for one machine. If no
document has several sources, each then simply gives its own quota, which is what the flow would find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from barsmith.llm.text_arrays import hash_words, text_slices

#: Combinations of sources up to which the flow is solved on the driver and plans are broadcast.
MOST_PATTERNS = 100_000
BUCKETS = 4096


def count_words(documents: DataFrame) -> DataFrame:
    """All columns but text, and ``size``: the number of words of the whole text (NULL: 0)."""
    kept = [F.col(x) for x in documents.columns if x not in ("text", "size")]
    rows = documents.select(*kept, "text")
    schema = rows.drop("text").withColumn("size", F.lit(0).cast("bigint")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes = pa.array(np.diff(hash_words(part.column("text")).first))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], sizes], names=schema.names)

    return rows.mapInArrow(count, schema)


def quota_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> dict[str | None, float]:
    """Share all words among the sources by weight, none above ``most`` times its own size.

    Weights repeat over the sources in order of code points, the NULL source last. What a source
    cannot take is shared among the others by weight until no target is too high.
    """
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets, open_names, rest = {}, set(order), float(sum(sizes.values()))
    while open_names:
        total = sum(weight[x] for x in open_names)
        full = {x for x in open_names if rest * weight[x] / total > most * sizes[x]}
        if not full:
            return targets | {x: rest * weight[x] / total for x in open_names}
        targets |= {x: float(most * sizes[x]) for x in full}
        rest -= sum(most * sizes[x] for x in full)
        open_names -= full
    return targets


def route_capacity(patterns: dict[tuple, int], quotas: dict, most: int = 3) -> dict[tuple, float]:
    """Words each pattern gives, by min-cost flow from patterns to the quotas of their sources.

    The k-th pass over a pattern's words costs k - 1 per word. Flow is sent along cheapest
    augmenting paths, which may take words back from one source to give them to another.
    """
    flow = {(p, s): 0.0 for p in patterns for s in p}
    given = dict.fromkeys(patterns, 0.0)
    members: dict = {}
    for p, s in flow:
        members.setdefault(s, []).append(p)
    slack = 1e-9 * max(1.0, *map(float, quotas.values())) if quotas else 0.0
    for source in quotas:
        need = quotas[source]
        while need > slack:
            # From the quota back to patterns: a pattern with room ends the path.
            best, came, queue, serial = {source: 0}, {}, [(0, 0, "source", source)], 1
            end = None
            while queue:
                cost, _, kind, node = heapq.heappop(queue)
                if kind == "end":
                    end = node
                    break
                if kind == "source":
                    for p in members.get(node, []):
                        if ("pattern", p) not in came and patterns[p] > 0:
                            came["pattern", p] = node
                            heapq.heappush(queue, (cost, serial, "pattern", p))
                            serial += 1
                else:
                    passes = int((given[node] + slack) // patterns[node])
                    if passes < most:
                        heapq.heappush(queue, (cost + passes, serial, "end", node))
                        serial += 1
                    for s in node:
                        if s not in best and flow[node, s] > slack:
                            best[s], came["source", s] = cost, node
                            heapq.heappush(queue, (cost, serial, "source", s))
                            serial += 1
            if end is None:
                break
            passes = int((given[end] + slack) // patterns[end])
            amount, steps, node = min(need, patterns[end] * (passes + 1) - given[end]), [], end
            while True:
                taker = came["pattern", node]
                steps.append((node, taker, 1))
                if taker == source:
                    break
                node = came["source", taker]
                steps.append((node, taker, -1))
                amount = min(amount, flow[node, taker])
            for p, s, sign in steps:
                flow[p, s] += sign * amount
            given[end] += amount
            need -= amount
    return given


def _drawn(documents: DataFrame, seed: int) -> DataFrame:
    """Add the document's pattern and two digits of its seeded hash."""
    draw = F.xxhash64(F.lit(seed), "doc_id")
    return documents.withColumns({"pattern": F.array_sort(F.array_distinct("sources")), "coarse": F.pmod(draw, F.lit(BUCKETS)),
                                  "fine": F.pmod(F.shiftright(draw, 20), F.lit(BUCKETS))})


def _small(plan: DataFrame) -> DataFrame:
    """Broadcast a plan unless it has more than ``MOST_PATTERNS`` rows."""
    return F.broadcast(plan) if plan.limit(MOST_PATTERNS + 1).count() <= MOST_PATTERNS else plan


def find_cuts(sized: DataFrame, passes: DataFrame, seed: int) -> DataFrame:
    """Add to each pattern where its last, partial pass ends in the order of the seeded hash.

    The place is found in two rounds of ``BUCKETS`` sums per pattern, so no task orders a pattern.
    """
    rows = _drawn(sized, seed)
    partial = _small(passes.where("part > 0").select("pattern", "part"))
    running = Window.partitionBy("pattern").orderBy("coarse")
    cuts = (rows.groupBy("pattern", "coarse").agg(F.sum("size").alias("words")).join(partial, "pattern")
            .withColumn("before", F.sum("words").over(running) - F.col("words"))
            .where("before <= part and part < before + words")
            .groupBy("pattern").agg(F.min("coarse").alias("cut"), F.min("before").alias("before"), F.first("part").alias("part")).checkpoint())
    running = Window.partitionBy("pattern").orderBy("fine")
    # Half a document more or less: the nearer side of the quota.
    middle = F.col("before") + F.sum("words").over(running) - F.col("words") / 2
    fine = (rows.join(_small(cuts), "pattern").where("coarse = cut")
            .groupBy("pattern", "fine").agg(F.sum("size").alias("words"), F.first("before").alias("before"), F.first("part").alias("part"))
            .withColumn("middle", middle).where("middle <= part").groupBy("pattern").agg(F.max("fine").alias("fine_cut")))
    return passes.join(cuts.select("pattern", "cut"), "pattern", "left").join(fine, "pattern", "left")


def separate_quotas(patterns: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The passes over each source where every pattern (pattern, size) has one source, of any number.

    Targets equal those of ``quota_targets``: a common level times the weight, or ``most`` times the
    source's size where that is less. The level rises until all words are shared out.
    """
    place = F.col("pattern")[0].asc_nulls_last()
    placed = (patterns.select("pattern", F.coalesce("size", F.lit(0)).alias("size")).repartitionByRange(place).sortWithinPartitions(place)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    # The upper bits of the place number the partition, the lower ones the row in it.
    part = F.shiftrightunsigned("place", 33)
    before, starts = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["count"]
    offsets = placed.sparkSession.createDataFrame(starts, "part bigint, before bigint")
    number = (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)) % len(weights)
    sources = (placed.withColumn("part", part).join(F.broadcast(offsets), "part")
               .select("pattern", "size", F.array(*map(F.lit, weights))[number.cast("int")].alias("weight")).checkpoint())
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > F.col("size") * most
        sums = sources.agg(F.sum("size").alias("total"), F.count_if(full).alias("full"),
                           F.sum(F.when(full, F.col("size") * most).otherwise(0)).alias("given"),
                           F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open")).first()
        if sums["full"] == capped or not sums["open"]:
            break
        level, capped = (sums["total"] - sums["given"]) / sums["open"], sums["full"]
    target = F.least(F.col("weight") * F.lit(level), (F.col("size") * most).cast("double"))
    whole = F.when(F.col("size") > 0, F.least(F.floor(target / F.col("size")), F.lit(most))).otherwise(0).cast("int")
    return (sources.withColumn("target", target).withColumn("whole", whole)
            .select("pattern", "whole", F.when(F.col("whole") < most, F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("size")))
                    .otherwise(0.0).alias("part"), "target", F.col("size").alias("source_size")).checkpoint())


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 23) -> DataFrame:
    """How each combination of sources is taken, one row each.

    ``sized`` has doc_id, size and ``sources`` (an array; a document without sources has one NULL
    member). A document of several sources can serve the quota of any. No document is taken more
    than ``most`` times. What goes to the driver is a sum per combination, for at most
    ``MOST_PATTERNS`` of them. More are planned on the cluster, provided that no document has several
    sources.
    """
    grouped = sized.groupBy(F.array_sort(F.array_distinct("sources")).alias("pattern")).agg(F.sum("size").alias("size"))
    found = grouped.limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        if not grouped.where(F.size("pattern") > 1).isEmpty():
            raise ValueError(f"more than {MOST_PATTERNS} combinations of overlapping sources; use fewer, broader sources")
        return find_cuts(sized, separate_quotas(grouped, weights, most), seed).checkpoint()
    patterns = {tuple(r.pattern): int(r["size"] or 0) for r in found}
    sizes: dict = {}
    for p, size in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + size
    total = sum(patterns.values())
    scale = total / max(1, sum(sizes.values()))  # overlapping words count once in the total
    targets = {s: t * scale for s, t in quota_targets(sizes, weights, most).items()}
    given = route_capacity(patterns, targets, most)
    rows = []
    for p, size in patterns.items():
        whole = min(most, int(given[p] // size)) if size else 0
        part = given[p] - whole * size if whole < most else 0.0
        rows.append((list(p), whole, max(0.0, part), float(targets[p[0]]), sizes[p[0]]))
    passes = sized.sparkSession.createDataFrame(
        rows, "pattern array<string>, whole int, part double, target double, source_size bigint")
    return find_cuts(sized, passes, seed).checkpoint()


def take_documents(documents: DataFrame, plan: DataFrame, seed: int = 23) -> DataFrame:
    """Add ``times`` (how often the mix takes a document), and target and source_size of its first source.

    ``documents`` has doc_id and ``sources``. Reruns with one seed agree.
    """
    before = (F.col("coarse") < F.col("cut")) | ((F.col("coarse") == F.col("cut")) & (F.col("fine") <= F.col("fine_cut")))
    partial = F.when((F.col("part") > 0) & (F.col("cut").isNull() | before), 1).otherwise(0)
    return (_drawn(documents, seed).join(_small(plan), "pattern").withColumn("times", F.col("whole") + partial)
            .drop("pattern", "coarse", "fine", "whole", "part", "cut", "fine_cut"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of each document in the mix by ``source``.

    NULL is a source of its own; texts that are NULL or without words have size 0 and give nothing.
    Rows that repeat a doc_id are taken equally often.
    Columns other than doc_id, text and source are ignored.
    """
    sized = count_words(documents.select("doc_id", "source", "text")).withColumn("sources", F.array("source")).checkpoint()
    return take_documents(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
