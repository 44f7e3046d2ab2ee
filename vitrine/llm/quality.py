"""Text quality from pairwise preferences: a Bradley-Terry model.

A text's strength is a weighted sum of its features.  The chance that one text is preferred to
another is the logistic function of the difference of their strengths; the weights are fitted on
all pairs of a good and a bad text.  A quantile of the strengths, the share of bad texts, is the
threshold between the two.

The pairs are never listed.  Each Newton step adds up the features of good and of bad texts by
strength, in one distributed aggregation, and pairs these few sums.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import text_function

STEPS = 25
RIDGE = 1e-3
# Texts whose strengths round to the same quarter are added up, and those beyond the outermost.
CELLS_PER_UNIT, OUTERMOST = 4, 256
# The threshold is exact up to a millionth of all texts.
ACCURACY = 1_000_000

_UPPER = string.ascii_uppercase.encode()
_SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"
_DIGITS = string.digits.encode()
_STOPS = b"!?.,;:"


def features(text: bytes) -> list[float]:
    """What tells prose from shouting, markup, tables, lists and repetition; all about 0 to 1."""
    size, words = max(len(text), 1), text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    symbols, stops, upper = share(_SYMBOLS), share(_STOPS), share(_UPPER)
    repeats = sum(map(eq, words, words[1:])) / n
    return [
        upper, min(upper * 4, 1), symbols, min(symbols * 10, 1), share(_DIGITS), stops, min(stops * 10, 1),
        share(b"!"), share(b"|"), repeats, min(repeats * 10, 1),
        len(set(words)) / n ** 0.8, 1 - len(set(lines)) / max(len(lines), 1),
        min(size / n / 20, 1), min(size / max(len(lines), 1) / 1000, 1), min(np.log1p(n) / 12, 1),
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance that a text is preferred to one at the threshold."""
        strength = ((rows - self.mean) / self.spread) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - strength, -500, 500)))


def _added_up(described: DataFrame, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over good and over bad texts of about the same strength.

    Each text counts with the products of all pairs of (1, its scaled features), so a sum is a matrix
    that holds the number of texts, the totals of their features and those of their products.
    """
    n = len(weights) + 1
    upper = np.triu_indices(n)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            scaled = (batch["features"].flatten().to_numpy().reshape(len(batch), -1) - mean) / spread
            cell = np.clip(np.rint(scaled @ weights * CELLS_PER_UNIT), -OUTERMOST, OUTERMOST).astype(int)
            cell = cell * 2 + batch["good"].to_numpy()
            order = np.argsort(cell, kind="stable")
            cells, first = np.unique(cell[order], return_index=True)
            rows = np.insert(scaled[order], 0, 1.0, axis=1)
            for c, total in zip(cells.tolist(), np.add.reduceat(rows[:, upper[0]] * rows[:, upper[1]], first), strict=True):
                sums[c] = sums.get(c, 0.0) + total
        totals = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.record_batch({"cell": pa.array(list(sums), pa.int64()), "sums": totals})

    parts = described.select("good", "features").mapInArrow(add, "cell long, sums array<double>")
    cells = parts.groupBy("cell").agg(*(F.expr(f"sum(sums[{i}])") for i in range(len(upper[0])))).orderBy("cell").collect()
    matrices = np.zeros((len(cells), n, n))
    for matrix, row in zip(matrices, cells, strict=True):
        matrix[upper] = matrix.T[upper] = row[1:]
    good = np.array([row["cell"] % 2 == 1 for row in cells], bool)
    return matrices[good], matrices[~good]


def fit(described: DataFrame) -> QualityModel:
    """Newton's method on the logistic loss of feature differences, over all pairs of a good and a bad
    text.  ``described`` has a row per text: ``good`` (1 or 0) and ``features``; it is read once per
    step.  Without one of the two kinds, all texts score alike."""
    size = len(features(b""))
    mean, spread, weights = np.zeros(size), np.ones(size), np.zeros(size)
    better, worse = (sums.sum(axis=0) for sums in _added_up(described, mean, spread, weights))
    n_good, n_bad = (float(np.sum(total[0, 0])) if np.ndim(total) else 0.0 for total in (better, worse))
    if not n_good or not n_bad:
        return QualityModel(mean, spread, weights, -1.0 if n_good else 1.0)
    both = (better + worse) / (n_good + n_bad)
    mean = both[0, 1:]
    spread = np.sqrt(np.maximum(np.diag(both)[1:] - mean**2, 0)) + 1e-3
    for _ in range(STEPS):
        better, worse = _added_up(described, mean, spread, weights)
        (n_better, x_better), (n_worse, x_worse) = ((sums[:, 0, 0], sums[:, 0, 1:]) for sums in (better, worse))
        strengths = [(x @ weights) / n for n, x in ((n_better, x_better), (n_worse, x_worse))]
        wrong = 1 / (1 + np.exp(np.clip(strengths[0][:, None] - strengths[1], -500, 500)))
        bend = wrong * (1 - wrong)
        gradient = (wrong @ n_worse) @ x_better - (n_better @ wrong) @ x_worse
        across = x_better.T @ bend @ x_worse
        curve = np.tensordot(bend @ n_worse, better[:, 1:, 1:], 1) + np.tensordot(n_better @ bend, worse[:, 1:, 1:], 1) - across - across.T
        pairs = n_good * n_bad
        step = np.linalg.solve(curve / pairs + RIDGE * np.eye(size), gradient / pairs - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() <= 1e-3 * max(np.abs(weights).max(), 1):
            break
    strength = sum((F.col("features")[i] - float(mean[i])) / float(spread[i]) * float(weights[i]) for i in range(size))
    shares = [(n_bad + at) / (n_good + n_bad) for at in (-0.5, 0.5)]
    around = described.agg(F.percentile_approx(strength, shares, ACCURACY)).first()[0]
    return QualityModel(mean, spread, weights, sum(around) / 2)


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model from all labelled documents; ``label`` is 1 for good and 0 for bad texts, other values
    do not count.  Of documents with the same ``key`` one counts."""
    usable = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("long").alias("good"))
    described = text_function(lambda texts: [features(t) for t in texts], "array<double>", pa.list_(pa.float64()))
    # Texts are described where they are read: only their features move to the labels.
    found = documents.select(key, described(F.col(text)).alias("features")).groupBy(key).agg(F.min("features").alias("features"))
    return fit(found.join(usable, key).select("good", "features").checkpoint())


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", output: str = "quality") -> DataFrame:
    """``documents`` with a column ``output``: a score from 0 to 1, at least 0.5 for texts above the
    model's threshold.  Null and empty texts are scored like any other, by their features.  A
    column named ``output`` is replaced."""
    column = text_function(
        lambda texts: model.score(np.array([features(t) for t in texts])), "double", pa.float64()
    )
    return documents.withColumn(output, column(F.col(text)))
