"""Toxic documents and the sentences that make them so, learnt from document labels.

Multiple-instance learning: each sentence has a logistic score from the words in it and their
beginnings, and a document is toxic unless all of its sentences are clean:
1 - product(1 - score), a noisy-or.  Only documents are labelled; the gradient of the
noisy-or finds the sentences to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
# Evidence: in at least so many toxic examples, and so many times as common there as in clean ones.
MIN_TOXIC = 4
MIN_RATIO = 5.0
MOST_TERMS = 50_000
PASSES = 400
STEP = 0.1
PENALTY = 1e-3
CACHED_WORDS = 200_000


def terms(word: str) -> list[str]:
    """What a sentence score can depend on: a lower-case word and its beginnings."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    """Weights of at most MOST_TERMS terms, and what a sentence with any of them starts from."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    _known: dict[str, float | None] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def weight(self, word: str) -> float | None:
        """The weight of a word, or None if no term of it is evidence."""
        if word not in self._known:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            found = [self.weights[t] for t in terms(word) if t in self.weights]
            self._known[word] = sum(found) if found else None
        return self._known[word]

    def sentences(self, text: str | None) -> list[dict]:
        """``start``, ``end`` (in characters) and ``score`` of each sentence with evidence."""
        words = set(WORD.findall((text or "").lower()))
        if all(self.weight(w) is None for w in words):
            return []
        out = []
        for m in SENTENCE.finditer(text):
            found = [x for w in set(WORD.findall(m[0].lower())) if (x := self.weight(w)) is not None]
            if found:
                score = 1 / (1 + np.exp(-np.clip(self.bias + sum(found), -30, 30)))
                out.append({"start": m.start(), "end": m.end(), "score": float(score)})
        return out


def _evidence(examples: DataFrame) -> list[str]:
    """The terms that toxic examples hold much more often than clean ones."""

    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                held = {t for w in set(WORD.findall((text or "").lower())) for t in terms(w)}
                (toxic if label >= 0.5 else clean).update(held)
        names = [*{**toxic, **clean}]
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(names, pa.string()), "toxic": pa.array([toxic[n] for n in names], pa.int64()),
            "clean": pa.array([clean[n] for n in names], pa.int64()),
        })

    toxic, n = examples.agg(F.sum((F.col("label") >= 0.5).cast("int")), F.count("*")).first()
    odds = (toxic or 0) / max(1, n - (toxic or 0))
    totals = examples.mapInArrow(count, "term string, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = F.col("toxic") / (F.col("clean") + 0.5)
    kept = totals.where((F.col("toxic") >= MIN_TOXIC) & (ratio >= MIN_RATIO * odds))
    return [r["term"] for r in kept.orderBy(ratio.desc(), F.col("toxic").desc(), "term").limit(MOST_TERMS).collect()]


def fit(examples: DataFrame) -> ToxicityModel:
    """Fit on a bounded table of ``text`` and ``label`` (0 to 1, 1 is toxic).

    Without toxic examples, no text is toxic.
    """
    examples = stored(examples, "examples")
    names = _evidence(examples)
    if not names:
        return ToxicityModel()
    place = {name: i for i, name in enumerate(names)}

    def bags(texts: pd.Series) -> pd.Series:
        """For each text, the evidence in its sentences; -1 ends a sentence."""
        out = []
        for text in texts:
            bag = []
            for m in SENTENCE.finditer((text or "").lower()):
                found = {place[t] for w in set(WORD.findall(m[0])) for t in terms(w) if t in place}
                bag += [*sorted(found), -1] if found else []
            out.append(bag)
        return pd.Series(out)

    bag = F.pandas_udf(bags, "array<int>")
    rows = examples.select(bag("text").alias("bag"), "label").where("size(bag) > 0").toPandas()
    return learn([np.asarray(b) for b in rows["bag"]], rows["label"].to_numpy(), names)


def learn(bags: list[np.ndarray], labels: np.ndarray, names: list[str]) -> ToxicityModel:
    """Noisy-or gradient descent over the evidence in the sentences of each example."""
    flat = np.concatenate(bags)
    document = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    sentence = np.cumsum(flat == -1) - (flat == -1)
    owner = document[flat == -1]
    term, at = flat[flat >= 0], sentence[flat >= 0]
    n = len(owner)
    theta = np.append(np.full(len(names), 0.5), -1.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    toxic = labels >= 0.5
    for step in range(1, PASSES + 1):
        z = theta[-1] + np.bincount(at, theta[term], n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)))
        blame = np.where(toxic[owner], -(clean / np.maximum(1 - clean, 1e-9))[owner] * p, p)
        slope = np.append(np.bincount(term, blame[at], len(names)), blame.sum()) / len(bags)
        slope[:-1] += PENALTY / len(names) * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(names, map(float, theta), strict=False)), float(theta[-1]))


def score(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) of each text and ``sentences``, its evidence with places and scores.

    A NULL or empty text has no sentences and scores 0.
    """

    def rate(texts: pd.Series) -> pd.DataFrame:
        found = [model.sentences(text) for text in texts]
        scores = [1 - float(np.prod([1 - s["score"] for s in f])) for f in found]
        return pd.DataFrame({"score": pd.Series(scores, dtype="float64"), "sentences": pd.Series(found, dtype="object")})

    shape = "score double, sentences array<struct<start: int, end: int, score: double>>"
    return F.pandas_udf(rate, shape)(text)
