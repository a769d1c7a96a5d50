"""Bounded samples of labelled documents, and calibration of scores on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether crc32 of the doc_id as text leaves the remainder ``fold``; such rows teach nothing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, taught: Column, most: dict[int, int] | int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` documents, per label value if that is a mapping.

    The rows come in order of a hash of doc_id, so reruns agree. Only ids and labels are sorted; the
    few chosen ones are then looked up in the documents. A document with several labels has the
    greatest one.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & taught)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    parts = most.items() if isinstance(most, dict) else [(None, most)]
    chosen = None
    for value, count in parts:
        part = (known if value is None else known.where(F.col("label") == value)).orderBy(*order).limit(count)
        chosen = part if chosen is None else chosen.union(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def rising_curve(scores: np.ndarray, labels: np.ndarray, prior: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: points of a rising curve from raw scores to shares of label 1.

    Equal scores are pooled, and each pool is drawn towards the overall share by ``prior`` rows.
    """
    values, group = np.unique(scores, return_inverse=True)
    mean = labels.mean() if len(labels) else 0.5
    pools: list[list[float]] = []
    for value, ones, rows in zip(values, np.bincount(group, labels), np.bincount(group), strict=True):
        pools.append([ones, rows, value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            ones, rows, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + rows, pools[-1][2], last]
    x = np.array([p for pool in pools for p in pool[2:]] or [0.0])
    y = np.array([(ones + prior * mean) / (rows + prior) for ones, rows, *_ in pools for _ in range(2)] or [0.5])
    return x, np.maximum.accumulate(y)
