"""Corpus jobs: each reads whole tables below a folder and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from barsmith.llm import fingerprints
from barsmith.llm.byte_pairs import Vocabulary, encode_documents
from barsmith.llm.exact_duplicates import exact_duplicate_groups
from barsmith.llm.html_text import extract_pages
from barsmith.llm.importance import draw_like
from barsmith.llm.line_duplicates import drop_repeated_lines
from barsmith.llm.mixing import mix_documents
from barsmith.llm.near_duplicates import near_duplicate_components
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality import score_quality
from barsmith.llm.secrets import scan_secrets
from barsmith.llm.toxicity import score_toxicity


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each."""
    return fingerprints.compare_edits(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of each document, at a similarity of 0.85."""
    return near_duplicate_components(read_table(spark, root, "documents"), percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"], capacity=2048)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix_documents(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicate_groups(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that five or more documents share."""
    cleaned = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, root, "pages"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled example as evidence."""
    return score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")).drop("text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).drop("text")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read_table(spark, root, "documents"), vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
                          F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution of words, and the 5 % drawn by it."""
    return draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
