"""Exact top-k search by inner product over vectors in buckets of similar length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerovault.session import cut_lineage

BUCKET = 1024
# Queries that are held in memory and searched at a time.
QUERIES_AT_ONCE = 4096
# From this local cosine threshold on, one coordinate excludes more vectors than their length.
COORDINATE_FROM = 0.7
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = F.col(vector)
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(usable, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of 64-bit integers; shorter ones end in zeros."""
    sizes = np.diff(np.asarray(vectors.offsets)) if len(vectors) else np.zeros(0, int)
    rows = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


class TopK:
    """The k best vectors so far of each query, by score and then smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.length = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.widest = np.abs(queries).argmax(1) if queries.size else np.zeros(len(ids), int)
        self.query = self.vector = self.score = np.zeros(0, np.int64)
        self.least = np.full(len(ids), -np.inf)

    def _verify(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Compute the products of some queries with some vectors and keep the best."""
        a, b = self.queries[queries], vectors
        exact = np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53
        scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T
        row, column = np.nonzero((scores >= self.least[queries][:, None]) & (ids != self.ids[queries][:, None]))
        query = np.r_[self.query, queries[row]]
        vector, score = np.r_[self.vector, ids[column]], np.r_[self.score, scores[row, column]]
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.vector, self.score = query[best], vector[best], score[best]
        last = rank[best] == self.k - 1
        self.least[self.query[last]] = self.score[last]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search vectors in buckets from the longest on.

        The k-th best score, divided by the lengths of the query and of the bucket's longest
        vector, is the cosine that a vector of the bucket must reach. If none can, the bucket
        is left out. If the cosine is high, the query's largest coordinate bounds that of the
        vectors; if it is low, only their length does.
        """
        length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        for start in range(0, len(order), BUCKET):
            bucket = order[start:start + BUCKET]
            most = length[bucket[0]]
            reach = self.length * most
            cosine = np.where(reach > 0, self.least / np.maximum(reach, 1e-300), np.where(self.least > 0, 2, -1))
            by_length = np.flatnonzero(cosine < COORDINATE_FROM)
            if len(by_length):
                needed = np.min(self.least[by_length] / np.maximum(self.length[by_length], 1e-300))
                near = bucket[length[bucket] >= needed * (1 - 1e-9)] if needed > 0 else bucket
                self._verify(by_length, vectors[near], ids[near])
            by_coordinate = np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1 + 1e-9))
            if len(by_coordinate):
                t = np.minimum(cosine[by_coordinate], 1) - 1e-9
                focus = self.widest[by_coordinate]
                q = self.queries[by_coordinate, focus] / self.length[by_coordinate]
                v = vectors[bucket][:, focus] / np.maximum(length[bucket], 1e-300)[:, None]
                slack = np.sqrt((1 - t**2) * np.maximum(1 - q**2, 0)) + 1e-9
                near = bucket[(np.abs(v - q * t) <= slack).any(1) | (v * np.sign(q) > np.abs(q * t)).any(1)]
                self._verify(by_coordinate, vectors[near], ids[near])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own.

    Both tables have columns vec_id and numbers (an array of whole numbers, null to leave
    the row out). Returns (query_id, rank from 1, vec_id, score), ties to the smaller
    vec_id. Vectors that share a query's id count as its own; of queries that share an id,
    one is asked. Shorter vectors are filled up with zeros. Rows with a null id take no part.

    Queries are searched in blocks of about QUERIES_AT_ONCE. Every task keeps k vectors for
    each query of the block, so memory and results stay small whatever the number of vectors.
    """
    usable = F.col("vec_id").isNotNull() & F.col("numbers").isNotNull()
    vectors = vectors.where(usable).select("vec_id", "numbers")
    queries = cut_lineage(queries.where(usable).select("vec_id", "numbers").dropDuplicates(["vec_id"]))
    blocks = -(-queries.count() // QUERIES_AT_ONCE) or 1

    def search(block: int) -> DataFrame:
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = asked["vec_id"].to_numpy().astype(np.int64)
        numbers = _matrix(asked["numbers"].combine_chunks() if len(ids) else pa.array([], pa.list_(pa.int64())))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = TopK(ids, numbers, k)
            for batch in batches:
                if batch.num_rows and len(ids):
                    rows = _matrix(batch.column(1), best.queries.shape[1])
                    if (more := rows.shape[1] - best.queries.shape[1]) > 0:
                        best.queries = np.pad(best.queries, ((0, 0), (0, more)))
                    best.add(batch.column(0).to_numpy().astype(np.int64), rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[best.query]), pa.array(best.vector), pa.array(best.score)], ["query_id", "vec_id", "score"])

        return vectors.mapInArrow(find, FOUND)

    found = reduce(DataFrame.unionByName, [cut_lineage(search(b)) if blocks > 1 else search(b) for b in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
