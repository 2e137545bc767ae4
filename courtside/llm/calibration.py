"""Labelled documents for fitting, and turning scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text, the label as 0 or 1, and `aside` for about `most` documents of each label at most.

    `labels` has doc_id and the column `label`. A quarter of the documents is marked `aside`, for
    calibration. Documents are chosen by a hash of their id, so that each run takes the same.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, most / max(counts.get(1, 0), 1))).otherwise(min(1.0, most / max(counts.get(0, 0), 1)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(draw < share).withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4)) == 0)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "aside")


class Calibration:
    """A rising step function from scores to the share of label 1, by pooling adjacent violators."""

    def __init__(self, scores: np.ndarray, labels: np.ndarray, weights: dict[int, float] | None = None):
        order = np.argsort(scores, kind="stable")
        weights = weights or {0: 1.0, 1: 1.0}
        pools: list[list[float]] = []  # weighted ones, weight, lowest and highest score
        for s, y in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
            pools.append([weights[y] * y, weights[y], s, s])
            while len(pools) > 1 and (pools[-2][3] == pools[-1][2] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
                ones, weight, _, high = pools.pop()
                pools[-1] = [pools[-1][0] + ones, pools[-1][1] + weight, pools[-1][2], high]
        self.scores = np.array([x for p in pools for x in p[2:]] or [0.0])
        # Half a document of each label is added, so that no small pool is certain.
        self.values = np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools for _ in (0, 1)] or [0.0])
        self.values = np.maximum.accumulate(self.values)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.values)
