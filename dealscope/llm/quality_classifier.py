"""Quality scores of documents by a regularised quadratic discriminant over text statistics.

Each text becomes twelve transformed statistics (lengths, and shares of symbols, capitals, digits,
repeated words and the like); nothing else about a document is an input. Per label, the mean and
covariance of these are computed from sums over all labelled rows for training, and each covariance
is shrunk towards a multiple of the identity. A text's value is the difference of the two log
densities, from Mahalanobis distances with Cholesky factors that are computed once. A logistic
curve fitted to the training rows turns it into a probability of label 1.

A fifth of all documents, chosen by a checksum of doc_id, never takes part in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.text_statistics import text_counts
from dealscope.llm.words import slices
from dealscope.session import written

SHRINKAGE = 0.02
LEAST_SCORE = 0.3
#: Documents whose checksum leaves this remainder of 5 are held out.
HELD_OUT = 0
_BIN = 0.25
#: Log density differences are compressed to stay below this, so single odd texts can't bend the curve.
_MOST = 20.0


def transformed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of statistics per document, on scales where ordinary texts spread evenly."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / words),
            np.log1p(counts["squared_lengths"] / words),
            np.log1p(words / np.maximum(counts["n_line_words"], 1)),
            counts["n_distinct_words"] / words,
            np.sqrt(counts["n_dup_lines"] / counts["n_lines"]),
            np.sqrt(counts["n_repeat_words"] / words),
            np.sqrt(counts["n_alone"] / words),
            np.sqrt(counts["n_symbols"] / chars),
            np.sqrt(counts["n_upper"] / chars),
            np.sqrt(counts["n_digits"] / chars),
            np.sqrt(counts["n_marks"] / chars),
        ],
        axis=1,
    )


class Discriminant(NamedTuple):
    """Scale of the inputs; per label the mean, the inverse Cholesky factor and the constant; the logistic curve."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    whiten: list[np.ndarray]
    constants: list[float]
    slope: float
    shift: float

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density under label 1 less that under label 0, large differences compressed in order."""
        z = (rows - self.centre) / self.scale
        logs = [
            c - 0.5 * (((z - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants)
        ]
        apart = logs[1] - logs[0]
        return apart / (1 + np.abs(apart) / _MOST)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(rows) + self.shift, -500, 500)))


def _features(documents: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = pa.array(list(transformed(text_counts(part.column("text")))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows], ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, features array<double>")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Per label the sum over its rows of the outer product of (1, statistics) with itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x, y = np.insert(_rows(batch), 0, 1, axis=1), batch.column("quality").to_numpy()
            for label in (0, 1):
                total[label] = total.get(label, 0) + x[y == label].T @ x[y == label]
        for label, square in total.items():
            cells = pa.array(np.arange(square.size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(square.size, label, np.int32)), cells, pa.array(square.ravel())],
                ["quality", "cell", "value"],
            )

    parts = labelled.select("features", "quality").mapInArrow(add, "quality int, cell int, value double")
    found: dict[int, np.ndarray] = {}
    for row in parts.groupBy("quality", "cell").agg(F.sum("value").alias("value")).orderBy("quality", "cell").collect():
        found.setdefault(row.quality, []).append(row.value)
    return {k: np.array(v).reshape(int(len(v) ** 0.5), -1) for k, v in found.items()}


def _curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through weighted 0/1 labels, by damped Newton steps with a weak prior."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    prior, start = np.diag([1.0, 0.01]), np.array([1.0, 0.0])

    def loss(beta: np.ndarray) -> float:
        away = beta - start
        return float(weights @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ beta)) + away @ prior @ away / 2)

    beta = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        down = x.T @ (weights * (labels - p)) - prior @ (beta - start)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + prior, down)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 1e-3)), float(beta[1])


def fit(labelled: DataFrame) -> Discriminant | None:
    """The model of all rows (features, quality 0 or 1); None if a label has fewer than two rows."""
    sums = _sums(labelled)
    if any(k not in sums or sums[k][0, 0] < 2 for k in (0, 1)):
        return None
    both = sums[0] + sums[1]
    centre = both[0, 1:] / both[0, 0]
    spread = np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - centre**2, 0))
    scale = np.where(spread > 1e-6, spread, 1.0)
    means, whiten, constants = [], [], []
    for label in (0, 1):
        n, total = sums[label][0, 0], sums[label][0, 1:]
        mean = total / n
        covariance = (sums[label][1:, 1:] / n - np.outer(mean, mean)) / np.outer(scale, scale)
        size = max(np.trace(covariance) / len(mean), 1e-3)
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * size * np.eye(len(mean))
        factor = np.linalg.cholesky(covariance)
        means.append((mean - centre) / scale)
        whiten.append(np.linalg.inv(factor))
        constants.append(float(np.log(n) - np.log(np.diag(factor)).sum()))
    model = Discriminant(centre, scale, means, whiten, constants, 1.0, 0.0)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(model.difference(_rows(batch)) / _BIN).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("quality")], ["bin", "quality"])

    # At most one row for each bin and label comes back.
    binned = labelled.select("features", "quality").mapInArrow(differences, "bin int, quality int")
    counts = np.array([tuple(r) for r in binned.groupBy("bin", "quality").count().collect()], float)
    slope, shift = _curve(counts[:, 0] * _BIN, counts[:, 1], counts[:, 2])
    return model._replace(slope=slope, shift=shift)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score from 0 to 1 (label 1 likelier), predicted 0 or 1.

    Null and empty texts are scored like any other, from statistics that are all zero or one.
    Labels other than 0 and 1 are ignored, repeated ones count once. If training rows of a label
    are missing, every score is 0.5. A row without doc_id is scored and not held out.
    """
    features = written(_features(documents), "text-features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == HELD_OUT, F.lit(False))
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int")).distinct()
    model = fit(features.where(~held_out).join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_rows(batch)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
