"""Exact duplicates by deterministic block naming, in DataFrame operations only.

A text, without its white space, is cut into fixed-size blocks. All distinct blocks are sorted and
get integer names; then adjacent pairs of names are sorted and named in turn, until one name is left
per document. Equal names mean equal texts, without any chance of a collision.

Only texts that share their length and opening with another can have an equal, so only those are
cut into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 1024
OPENING = 48
MARKS = 1 << 20


def normalized(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def name_items(items: DataFrame, columns: list[str]) -> DataFrame:
    """(document, position, name): equal values of ``columns`` get equal integers, others do not.

    The distinct values are range-partitioned and sorted, and named by their place in that order.
    """
    names = (items.select(columns).distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
             .withColumn("name", F.monotonically_increasing_id()))
    return items.join(names, columns).select("document", "position", "name").checkpoint()


def name_documents(blocks: DataFrame) -> DataFrame:
    """(document, name) from (document, position, block): one name for each whole sequence."""
    named = name_items(blocks, ["block"])
    while (named.agg(F.max("position")).first()[0] or 0) > 0:
        left, right = (F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (named.groupBy("document", F.shiftright("position", 1).alias("position"))
                 .agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")))
        named = name_items(pairs, ["left", "right"])
    return named.groupBy("document").agg(F.max("name").alias("name"))


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``documents``.

    Texts are equal when they are identical without white space; NULL counts as empty. Of equal
    texts, the row with the most code points stays, then the one with the smallest doc_id (NULL
    last); of rows that repeat both, one stays. Columns other than doc_id and text are ignored.
    """
    text = normalized(F.col("text"))
    described = documents.select(
        F.col("doc_id").cast("bigint"), F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"), text.alias("text"))
    described = described.withColumns({"size": F.char_length("text"), "opening": F.substring("text", 1, OPENING),
                                       "text_sha256": F.sha2("text", 256)})
    rows = described.drop("text").withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    shared = rows.groupBy("size", "opening").count().where("count > 1").select("size", "opening")
    open_rows = rows.join(shared, ["size", "opening"], "left_semi")
    owners = open_rows.groupBy("doc_id", "text_sha256").agg(F.min("row_id").alias("document")).checkpoint()

    # At most MARKS rows whatever the input: enough to skip most texts that have no equal.
    mark = F.pmod(F.xxhash64("size", "opening"), F.lit(MARKS))
    marks = shared.select(mark.alias("mark")).distinct()
    candidates = (documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
                  .withColumns({"size": F.char_length("text"), "opening": F.substring("text", 1, OPENING)})
                  .withColumn("mark", mark).join(F.broadcast(marks), "mark", "left_semi")
                  .select("doc_id", "text", F.sha2("text", 256).alias("text_sha256")))
    same = candidates["doc_id"].eqNullSafe(owners["doc_id"]) & (candidates["text_sha256"] == owners["text_sha256"])
    pieces = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    blocks = candidates.join(owners, same).select("document", F.posexplode(pieces).alias("position", "block"))
    names = name_documents(blocks)

    named = owners.join(names, "document").select(F.col("doc_id").alias("owner_id"), F.col("text_sha256").alias("owner_sha"), "name")
    matched = F.col("doc_id").eqNullSafe(F.col("owner_id")) & (F.col("text_sha256") == F.col("owner_sha"))
    # A row that shares its opening with none gets a number of its own, so such rows spread evenly.
    members = rows.join(named, matched, "left").select(
        "doc_id", "n_chars", "row_id", "text_sha256", F.coalesce("name", -1 - F.col("row_id")).alias("name"))
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    groups = members.where("name >= 0").groupBy("name").agg(F.min(order).alias("best"), F.count("*").alias("size"))
    return members.join(groups, "name", "left").select(
        "doc_id", F.when(F.col("size") > 1, F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce(F.col("best.row_id"), F.col("row_id")) == F.col("row_id")).alias("kept"), "text_sha256")
