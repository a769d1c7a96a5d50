"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. Its result is written as Parquet below
the session's shared folder and read again as the next stage's docs. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from barsmith.llm.jobs import read_table
from barsmith.llm.line_duplicates import drop_repeated_lines
from barsmith.llm.mixing import count_words, plan_mix, take_documents
from barsmith.llm.near_duplicates import near_duplicate_components
from barsmith.llm.packing import pack_documents
from barsmith.llm.toxicity import score_toxicity
from barsmith.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the nearest labelled examples do not find toxic."""
    scored = score_toxicity(docs.select(COLUMNS), read_table(spark, root, "labels"))
    return scored.where("predicted = 0").select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; no document goes."""
    cleaned = drop_repeated_lines(docs.select(COLUMNS))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, at a similarity of 0.8 or more."""
    kept = near_duplicate_components(docs, percent=80).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of sources: a document appears as often as the mix takes it, or not at all."""
    sources = F.array("source").alias("sources")
    sized = count_words(docs.select("doc_id", sources, "text")).checkpoint()
    taken = take_documents(docs.select(*COLUMNS, sources), plan_mix(sized))
    return taken.withColumn("copy", F.explode(F.expr("array_repeat(1, times)"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all pieces of documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed pieces."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
