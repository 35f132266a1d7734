"""Quality classifier: ridge regression on random Fourier features of document statistics, calibrated isotonically."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from geostar.llm.shingles import word_hashes

#: Byte classes whose shares of a text are statistics; what is left over is the last one.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"()-?", b"!", b"|", b"#$%&*@^~=+<>_/\\[]{}`", bytes(range(128, 256))]
_CLASS = np.full(256, len(CLASSES))
for _i, _c in enumerate(CLASSES):
    _CLASS[list(_c)] = _i
FEATURES = 256
RIDGE = 1e-3
#: Raw scores are calibrated on a grid, whatever the number of labels.
STEPS = 1000


def statistics(text: str | None) -> np.ndarray:
    """Shares of byte classes, size, word length, and how varied words and lines are; an empty text has zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros(len(CLASSES) + 7)
    if not len(data):
        return out
    out[: len(CLASSES) + 1] = sum(np.bincount(_CLASS[data[i : i + (1 << 20)]], minlength=len(CLASSES) + 1) for i in range(0, len(data), 1 << 20)) / len(data)
    words, lines = word_hashes(text), text.split("\n")
    n = max(len(words), 1)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    out[len(CLASSES) + 1 :] = (
        np.log1p(len(words)), np.log(len(data) / n), len(np.unique(words)) / n**0.8,
        len(np.unique(pairs)) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    )
    return out


SIZE = len(statistics(None))


def document_statistics(text: Column) -> Column:
    """:func:`statistics` of each text, as an array."""
    return F.pandas_udf(lambda t: t.map(statistics), ArrayType(DoubleType()))(text)


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  #: calibrated score at each step of the raw score's grid

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel; the last feature is constant."""
        random = np.random.default_rng(11)
        turn, start = random.normal(size=(SIZE, FEATURES)) / np.sqrt(SIZE), random.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(z @ turn + start), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Ridge score of each row as a place on the grid, which spans -0.5 to 1.5."""
        return np.clip((self.features(x) @ self.weights + 0.5) / 2 * (STEPS - 1), 0, STEPS - 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), np.arange(STEPS), self.steps)


def _rows(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(-1, SIZE)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def train(labelled: DataFrame) -> QualityModel:
    """Learns from ``stats`` and ``label`` (0 or 1) of all rows; ``calibrate`` marks those that calibrate instead of fitting.

    Every partition sums its own part of the normal equations, and the parts
    are added up by cell, so the driver sees as many numbers for any number of
    rows.  Without labels every score is 0.5.
    """
    fit = labelled.where("label IS NOT NULL AND NOT calibrate")
    moments = [f(F.col("stats")[i]) for i in range(SIZE) for f in (F.avg, F.stddev_pop)]
    found = np.array([x or 0.0 for x in fit.agg(*moments).first()]).reshape(-1, 2)
    model = QualityModel(found[:, 0], np.maximum(found[:, 1], 1e-3), np.zeros(FEATURES + 1), np.full(STEPS, 0.5))
    width = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for b in batches:
            z = model.features(_rows(b["stats"]))
            total += z.T @ np.column_stack([z, b["label"].to_numpy(float)])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = fit.select("stats", "label").mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value")).toPandas()
    total = np.zeros(width * (width + 1))
    total[cells.iloc[:, 0]] = cells.iloc[:, 1]
    total = total.reshape(width, width + 1)
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(width) / FEATURES, total[:, -1]))

    step = F.pandas_udf(lambda s: pd.Series(np.rint(model.raw(_rows(s)))), DoubleType())
    held = labelled.where("label IS NOT NULL AND calibrate").groupBy(step("stats").cast("int").alias("step"))
    seen = held.agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("step").toPandas()
    if len(seen):
        level = isotonic(seen["share"].to_numpy(float), seen["n"].to_numpy(float))
        model = model._replace(steps=np.interp(np.arange(STEPS), seen["step"], level))
    return model


def score(stats: Column, model: QualityModel) -> Column:
    """How likely label 1 is for a document with these statistics, 0 to 1."""
    return F.pandas_udf(lambda s: pd.Series(model.score(_rows(s))), DoubleType())(stats)
