"""A document-quality classifier on text statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each text.
Ridge regression on them needs only the sums of their products, which every partition adds
up on its own.  Isotonic regression on examples the ridge fit did not see turns its output
into the share of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored
from civicpulse.llm.words import LOWER

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_SHARE = 0.25
# The part of a score that orders texts within a calibration step.
ORDER_SHARE = 0.01

KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?'\"()-", b"#*$%&|<>{}[]=_~^\\/@+", bytes(range(128, 256)))
BYTE_KINDS = np.array([[b in kind for kind in KINDS] for b in range(256)], np.float64)
STATISTICS = 7 + len(KINDS)


def statistics(text: bytes | None) -> np.ndarray:
    """Length, word, line, repetition and character statistics of a text; zeros for an empty one."""
    out = np.zeros(STATISTICS)
    words = (text or b"").translate(LOWER).split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    out[:7] = (
        np.log1p(len(words)),
        np.log1p(len(text) / len(words)),
        len(set(words)) / len(words) ** 0.9,
        len(set(zip(words, words[1:], words[2:], strict=False))) / len(words),
        1 - len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        -(shares * np.log(shares)).sum(),
    )
    out[7:] = np.sqrt(counts @ BYTE_KINDS / len(text))
    return out


@dataclass
class QualityModel:
    """A fitted classifier; a few thousand numbers, whatever the size of the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.ridge(rows)
        share = np.interp(raw, self.steps, self.shares)
        return np.clip((1 - ORDER_SHARE) * share + ORDER_SHARE * np.clip(raw, 0, 1), 0, 1)


def _partition_sums(rows: DataFrame, parts) -> np.ndarray:
    """The sum over all rows of what `parts` makes of each batch's (statistics, label) arrays."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column("x").to_numpy(zero_copy_only=False))
                made = parts(x, batch.column("label").to_numpy())
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    sums = [np.frombuffer(r["total"]) for r in rows.mapInArrow(add, "total binary").collect()]
    return sum(sums)


def fit(examples: DataFrame) -> QualityModel:
    """Fit on a bounded table of ``text`` and ``label`` (0 to 1, 1 is good).

    Without examples every text scores 0.5; with one class only, its label.
    """
    measure = F.pandas_udf(lambda texts: texts.map(lambda t: statistics(t and t.encode())), "array<double>")
    held_back = F.pmod(F.xxhash64("text"), F.lit(1000)) < int(1000 * CALIBRATION_SHARE)
    rows = stored(examples.select(measure("text").alias("x"), "label", held_back.alias("held_back")), "examples")
    d = STATISTICS
    rng = np.random.default_rng(7)
    model = QualityModel(
        np.zeros(d), np.ones(d), rng.normal(size=(d, FOURIER_FEATURES)) / KERNEL_WIDTH,
        rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.full(1, 0.5),
    )
    moments = _partition_sums(rows, lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(0), (x * x).sum(0)]))
    if np.isscalar(moments):
        return model
    n, good = moments[:2]
    model.mean = moments[2 : 2 + d] / n
    model.scale = np.sqrt(np.maximum(moments[2 + d :] / n - model.mean**2, 1e-6))
    model.shares = np.full(1, good / n)

    def products(x, y):
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = _partition_sums(rows.where("not held_back"), products)
    if np.isscalar(sums):
        return model
    size = FOURIER_FEATURES + 1
    gram = sums[: size * size].reshape(size, size)
    weights = np.linalg.solve(gram + RIDGE * n * np.eye(size) / size, sums[size * size :])
    model.weights = weights
    ridge = F.pandas_udf(lambda x: pd.Series(model.ridge(np.stack(x.to_list()))), "double")
    unseen = rows.where("held_back").select(ridge("x").alias("raw"), "label")
    if not unseen.isEmpty():
        steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(unseen)
        model.steps, model.shares = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def score(text: Column, model: QualityModel) -> Column:
    """The chance, 0 to 1, that each text is good; NULL and blank texts are scored alike."""

    def rate(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([statistics(t and t.encode()) for t in texts])))

    return F.pandas_udf(rate, "double")(text)
