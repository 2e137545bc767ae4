"""A quality classifier on document statistics.

Random Fourier features stand in for a Gaussian kernel over a text's statistics. Each partition
adds up its part of the normal equations, whose sum gives the ridge scores; isotonic regression on
labelled documents kept apart turns scores into probabilities.

It is fitted on at most FIT_DOCUMENTS documents of each label, weighted so that the labels keep their
real shares, and scores all. A null or empty text has zero statistics. Null labels and labels without a document are left out; without any labels
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.calibration import Calibration, labelled_sample
from courtside.llm.quality_rules import text_counts
from courtside.llm.storage import stored
from courtside.llm.text import map_texts

FIT_DOCUMENTS = 20_000
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-2
#: Partial sums of the normal equations that reach the driver.
PARTS = 16
STATISTICS = 12


def statistics(text: bytes | None) -> list[float]:
    """Shares and logarithms that describe a text."""
    words, chars, symbols, dup_lines, repeated, distinct, echoes, upper, marks, plain, lines = text_counts(text)
    w, c, n = max(words, 1), max(chars, 1), max(lines, 1)
    counts = [np.log1p(words), np.log1p(words / n), chars / w, np.log1p(100 * symbols / c), np.log1p(20 * dup_lines / n), repeated / w]
    return [*counts, distinct / w, echoes / w, upper / c, np.log1p(10 * marks / w), plain / c, (text or b"").count(b"|") / w]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    calibration: Calibration | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Cosines of random projections; their products approximate the Gaussian kernel."""
        draw = np.random.default_rng(7)
        directions = draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.sqrt(2 / FEATURES) * np.cos((rows - self.mean) / self.scale @ directions + shifts)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.calibration(self.features(rows) @ self.weights)


def table(values: list) -> np.ndarray:
    return np.array(values, float).reshape(-1, STATISTICS)


def label_weights(labels: DataFrame) -> np.ndarray:
    """How many labelled documents one of the sample stands for, by label (0 and 1)."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    return np.array([max(1.0, counts.get(y, 0) / FIT_DOCUMENTS) for y in (0, 1)])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents (doc_id, text) that have a label (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", FIT_DOCUMENTS)
    rows = stored(map_texts(sample, ["label", "aside"], "statistics array<double>", lambda: lambda texts: [[statistics(t) for t in texts]]), "statistics")

    aside = rows.filter("aside").toPandas()
    known, drawn = table(aside["statistics"].tolist()), aside["label"].to_numpy(int)
    weights = label_weights(labels)
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    if len(known):
        weights /= weights[drawn].mean()
        model.mean = np.average(known, axis=0, weights=weights[drawn])
        model.scale = np.sqrt(np.average((known - model.mean) ** 2, axis=0, weights=weights[drawn])) + 1e-3

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(table(batch["statistics"].to_pylist()))
            y = batch["label"].to_numpy()
            total += (x * weights[y][:, None]).T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = rows.filter("not aside").coalesce(PARTS).mapInArrow(add_up, "sums binary").collect()
    total = sum((np.frombuffer(p["sums"]).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model.calibration = Calibration(model.features(known) @ model.weights, drawn, dict(enumerate(weights.tolist())))
    return model


def score_quality(docs: DataFrame, keep: list[str], model: QualityModel) -> DataFrame:
    """The columns `keep` and quality, the probability that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, "quality double", lambda: lambda texts: [shared.value.score(table([statistics(t) for t in texts]))])
