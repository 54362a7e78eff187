"""Document quality from preference pairs, by a Bradley-Terry model.

Each labelled good document is preferred to each bad one. A document's strength is a
weighted sum of its features, and the probability that one is preferred to another is the
logistic function of the difference in strength. All pairs of a good and a bad document
count, without being listed: documents of about the same strength are summed up first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.labelled import with_labels
from aerovault.llm.repetition import profile
from aerovault.llm.words import steps
from aerovault.operators.ordinal import number_rows
from aerovault.session import cut_lineage

PENALTY = 1e-3
# Documents are summed up by strength in steps of 1 / FINE, those beyond LEVELS steps together.
FINE = 8
LEVELS = 256
KEEP_FROM = 0.3


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of repeated words and lines, marks, capitals and digits, and word length and number."""
    found = profile(texts)
    words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    shares = [found["n_repeat_words"] / words, found["covered_words"] / words, found["n_dup_lines"] / words,
              found["n_symbols"] / chars, count("[A-Z]") / chars, count("[0-9]") / chars, count("[!?]") / chars,
              found["n_symbols"] > 0.01 * chars, count("[!?]") > 0.01 * chars,
              np.minimum(found["word_chars"] / words / 20, 1), np.log1p(found["n_words"]) / 10]
    return np.stack([np.asarray(x, float) for x in shares], 1)


@dataclass
class Preference:
    """Weights of scaled features, and the strength at which a document is just good enough."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of being preferred to a document at the threshold, moved so that equals get KEEP_FROM."""
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.threshold + np.log(KEEP_FROM / (1 - KEEP_FROM)), -500, 500)))


def class_sums(model: Preference, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Sums over rows by class (bad, good) and step of strength: the products of all pairs of (1, *scaled features)."""
    scaled = np.c_[np.ones(len(rows)), (rows - model.centre) / model.scale]
    level = np.clip(np.rint(scaled[:, 1:] @ model.weights * FINE), -LEVELS, LEVELS).astype(int) + LEVELS
    group, place = np.unique(good * (2 * LEVELS + 1) + level, return_inverse=True)
    sums = np.zeros((2 * (2 * LEVELS + 1), scaled.shape[1] ** 2))
    order = np.argsort(place, kind="stable")
    for i, members in zip(group, np.split(scaled[order], np.cumsum(np.bincount(place))[:-1])):
        sums[i] = (members.T @ members).ravel()
    return sums


def _newton_step(weights: np.ndarray, sums: np.ndarray, penalty: float) -> np.ndarray:
    """The change of the weights that the slope and curvature over all pairs of a good and a bad row call for."""
    size = len(weights) + 1
    bad, good = (part[part[:, 0] > 0].reshape(-1, size, size) for part in np.split(sums, 2))
    (n_bad, x_bad), (n_good, x_good) = ((part[:, 0, 0], part[:, 0, 1:]) for part in (bad, good))
    gap = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
    sure = 1 / (1 + np.exp(-np.clip(gap, -30, 30)))
    unsure, bent, pairs = 1 - sure, sure * (1 - sure), n_good.sum() * n_bad.sum()
    slope = ((unsure @ n_bad) @ x_good - (n_good @ unsure) @ x_bad) / pairs - penalty * weights
    both = x_good.T @ bent @ x_bad
    bend = (np.tensordot(bent @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ bent, bad[:, 1:, 1:], 1) - both - both.T) / pairs
    step = np.linalg.solve(bend + penalty * np.eye(len(weights)), slope)
    return step * min(1, 5 / (np.abs(step).max() + 1e-12))


def _fit(sums_of: Callable[[Preference], np.ndarray], strengths_at: Callable[[Preference, int], list[float]],
         n_features: int, penalty: float) -> Preference:
    """Fit to rows that are only seen as their class sums and as the strengths at two neighbouring ranks."""
    model = Preference(np.zeros(n_features), np.ones(n_features), np.zeros(n_features), 0.0)
    sums = sums_of(model)
    n_bad, n_good = (int(part[:, 0].sum()) for part in np.split(sums, 2))
    if not n_bad or not n_good:
        model.threshold = -1.0 if n_good else 1.0
        return model
    moments = sums.sum(0).reshape(n_features + 1, -1) / (n_bad + n_good)
    model.centre = moments[0, 1:]
    model.scale = np.sqrt(np.maximum(np.diag(moments)[1:] - model.centre ** 2, 0)) + 1e-6
    for _ in range(30):
        step = _newton_step(model.weights, sums_of(model), penalty)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:
            break
    model.threshold = float(np.mean(strengths_at(model, n_bad)))
    return model


def fit(rows: np.ndarray, good: np.ndarray, penalty: float = PENALTY) -> Preference:
    """Fit the weights to all pairs of a good and a bad row; the threshold is the score quantile of the bad rows' share.

    Without both kinds of rows there are no pairs, and every document is as good as any other.
    """
    return _fit(lambda model: class_sums(model, rows, good),
                lambda model, rank: np.sort(model.strength(rows))[rank - 1:rank + 1], rows.shape[1], penalty)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          penalty: float = PENALTY) -> Preference:
    """Fit to all labelled documents, as :func:`fit` does; label is 1 for good and 0 for bad."""
    # Features are joined to the labels, not texts, so that no text is shuffled.
    found = cut_lineage(with_labels(docs.select(key, _features(text).alias("x")), labels, label, key).select(
        "x", (F.col("label") == 1).alias("good")))
    n_features = features(pa.array([""])).shape[1]
    matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)

    def sums_of(model: Preference) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(class_sums(model, matrix(b["x"]), b["good"].to_numpy(zero_copy_only=False)) for b in batches if len(b))
            if np.ndim(total):
                place = np.flatnonzero(total[:, 0])
                yield pa.record_batch([pa.array(place), *(pa.array(c) for c in total[place].T)], names)

        size = (n_features + 1) ** 2
        names = ["place", *(f"s{i}" for i in range(size))]
        parts = found.mapInArrow(add_up, ", ".join(["place bigint", *(f"{name} double" for name in names[1:])]))
        sums = np.zeros((2 * (2 * LEVELS + 1), size))
        for place, *values in parts.groupBy("place").agg(*[F.sum(name) for name in names[1:]]).collect():
            sums[place] = values
        return sums

    def strengths_at(model: Preference, rank: int) -> list[float]:
        @F.arrow_udf("double")
        def strength(x: pa.Array) -> pa.Array:
            return pa.array(model.strength(matrix(x)))

        ranked = number_rows(found.select(strength("x").alias("strength")), ["strength"], "rank")
        return [r.strength for r in ranked.where(F.col("rank").isin(rank, rank + 1)).collect()]

    return _fit(sums_of, strengths_at, n_features, penalty)


def _features(text: str):
    @F.arrow_udf("array<double>")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [row for step in steps(column) for row in features(step)]
            yield pa.array(rows, pa.list_(pa.float64()))

    return compute(F.col(text))


def add_scores(docs: DataFrame, model: Preference, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from KEEP_FROM on); columns of these names are replaced.

    A null text counts as empty.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([model.score(features(step)) for step in steps(column)] or [np.zeros(0)]))

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
