"""Mines hard negatives: vectors of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerovault.session import cut_lineage

# Anchors that are held in memory and searched at a time, and pairs of them with vectors.
ANCHORS_AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 20
# A vector is summed up in so many segments first, then in so many times more.
SEGMENTS_SPLIT = 4
LEAST_SEGMENT = 4
# From this share of pairs on, all products together cost less than those of single pairs.
MOST_PAIRS = 0.1


class Summaries:
    """Vectors as rows of whole numbers, with the mean and deviation of their segments at each level.

    A segment's product is the product of both sums divided by its length, plus or minus the
    product of both deviations (the root of the summed squares of what remains of the mean).
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(float)
        self.levels = []
        width, segments = vectors.shape[1], 1
        while width and (segments == 1 or width // segments >= LEAST_SEGMENT):
            starts = np.arange(segments) * width // segments
            length = np.diff(np.r_[starts, width])
            mean = np.add.reduceat(self.vectors, starts, 1) / length
            rest = self.vectors - np.repeat(mean, length, 1)
            self.levels.append((mean * np.sqrt(length), np.sqrt(np.add.reduceat(rest**2, starts, 1))))
            segments *= SEGMENTS_SPLIT


def close_pairs(anchors: Summaries, vectors: Summaries, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, vector, score) whose product lies between the anchor's low and high.

    The bounds of whole vectors come first. Pairs that they leave open are bounded by more and
    more segments, and only then multiplied. If too many are open, refining them one by one
    would cost more than their products, which are then computed at once.
    """
    def held(level: int, row: np.ndarray | slice, column: np.ndarray | slice, product: str) -> np.ndarray:
        (a, a_rest), (b, b_rest) = anchors.levels[level], vectors.levels[level]
        middle = np.einsum(product, a[row], b[column], optimize=True)
        reach = np.einsum(product, a_rest[row], b_rest[column], optimize=True)
        slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
        least, most = (low[:, None], high[:, None]) if isinstance(row, slice) else (low[row], high[row])
        return (middle + reach + slack >= least) & (middle - reach - slack <= most)

    every = slice(None)
    if not anchors.levels:
        open_ = np.ones((len(low), len(vectors.vectors)), bool)
    else:
        open_ = held(0, every, every, "is,js->ij")
    if open_.mean() > MOST_PAIRS:
        scores = anchors.vectors @ vectors.vectors.T
        row, column = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
        return row, column, scores[row, column]
    row, column = np.nonzero(open_)
    for level in range(1, len(anchors.levels)):
        near = held(level, row, column, "ps,ps->p")
        row, column = row[near], column[near]
    scores = np.einsum("ps,ps->p", anchors.vectors[row], vectors.vectors[column])
    near = (scores >= low[row]) & (scores <= high[row])
    return row[near], column[near], scores[near]


class Search:
    """The k best vectors so far for each question: an anchor, and the lowest and highest score allowed.

    Questions are in the order of their anchors, each of which has one at least.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, k: int,
                 anchor: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.labels, self.anchors, self.same_label, self.k = ids, labels, Summaries(vectors), same_label, k
        self.first = np.searchsorted(anchor, np.arange(len(ids)))
        self.questions = np.diff(np.r_[self.first, len(anchor)])
        self.least, self.high = low.astype(float), high.astype(float)
        # Columns question, vector id and score: the best ones, and others since they were chosen.
        self.best, self.more, self.waiting = np.zeros((3, 0), np.int64), [], 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        size = max(1, PAIRS_AT_ONCE // len(self.ids))
        for start in range(0, len(ids), size):
            tile = slice(start, start + size)
            row, column, score = close_pairs(self.anchors, Summaries(vectors[tile]), np.minimum.reduceat(self.least, self.first),
                                             np.maximum.reduceat(self.high, self.first))
            column += start
            fits = ((self.labels[row] == labels[column]) == self.same_label) & (self.ids[row] != ids[column])
            row, column, score = row[fits], column[fits], score[fits]
            times = self.questions[row]
            question = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
            column, score = np.repeat(column, times), np.repeat(score, times)
            fits = (score >= self.least[question]) & (score <= self.high[question])
            self.more.append(np.array([question[fits], ids[column[fits]], score[fits].astype(np.int64)]))
            self.waiting += int(fits.sum())
            if self.waiting > len(self.least) * self.k:
                self.choose()

    def choose(self) -> np.ndarray:
        """Keep the best of all found so far, by score and then smaller id, and ask for no less from now on."""
        found = np.concatenate([self.best, *self.more], 1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.best, self.more, self.waiting = found[:, rank < self.k], [], 0
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = last[2]
        return self.best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows of one width; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of another label within a range of scores.

    Both tables have columns vec_id, label and numbers (an array of whole numbers); rows with a
    null in any of them take no part, and other columns are left out. A score is the inner
    product with the anchor, exact below 2^53; ties go to the smaller vec_id. An anchor's positives
    are the best other vectors of its label. A negative's score is lowest to highest percent of
    the positive's, so a positive below zero has none. Vectors that share an anchor's id are
    no partners of it; of anchors that share an id, one is asked. Shorter vectors are filled up
    with zeros.

    Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Anchors are searched in blocks of about ANCHORS_AT_ONCE, each in one pass for positives and
    one for negatives. Every task keeps the best few of each question, so memory and results
    stay small whatever the number of vectors.
    """
    columns = ["vec_id", "label", "numbers"]
    vectors = vectors.select(*columns).dropna()
    anchors = cut_lineage(anchors.select(*columns).dropna().dropDuplicates(["vec_id"]))
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    width = max(t.agg(F.max(F.size("numbers"))).first()[0] or 0 for t in (vectors, anchors))

    def search(asked: pa.Table, same_label: bool, k: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> DataFrame:
        ids, labels = (asked[c].to_numpy().astype(np.int64) for c in ("vec_id", "label"))
        numbers = _matrix(asked["numbers"].combine_chunks(), width)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Search(ids, labels, numbers, same_label, k, anchor, low, high)
            for batch in batches:
                best.add(*(batch.column(i).to_numpy().astype(np.int64) for i in (0, 1)), _matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.choose()], ["question", "found_id", "score"])

        order = Window.partitionBy("question").orderBy(F.desc("score"), "found_id")
        return vectors.mapInArrow(find, "question bigint, found_id bigint, score bigint").withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def mine(block: int) -> DataFrame | None:
        asked = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        every = np.arange(len(asked))
        if not len(every):
            return None
        found = search(asked, True, positives, every, np.full(len(every), -np.inf), np.full(len(every), np.inf))
        found = found.orderBy("question", "rank").toArrow()
        anchor, score = found["question"].to_numpy(), found["score"].to_numpy()
        if not len(anchor):
            return None
        kept, anchor_of = np.unique(anchor, return_inverse=True)
        questions = spark.createDataFrame(pa.table({
            "question": np.arange(len(anchor)), "anchor_id": asked["vec_id"].take(pa.array(anchor)),
            "positive_id": found["found_id"], "positive_score": score}))
        near = search(asked.take(pa.array(kept)), False, negatives, anchor_of, -(-score * lowest // 100), score * highest // 100)
        return near.join(questions, "question").select(
            F.col("anchor_id").cast("bigint"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))

    spark = vectors.sparkSession
    mined = [cut_lineage(found) if blocks > 1 else found for b in range(blocks) if (found := mine(b)) is not None]
    nothing = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                        "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, mined) if mined else nothing
