"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.components import connected_components
from aerovault.llm.hamming_trees import HammingForest
from aerovault.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles hashed at a time, so that a very long text takes bounded memory.
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _AT_ONCE):
        part = words[start:min(start + _AT_ONCE, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) > shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed long with the same bits."""

    @F.arrow_udf("bigint")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            codes = np.fromiter((simhash(x.as_py(), shingle_words) for x in column), np.uint64, len(column))
            yield pa.array(codes.view(np.int64))

    return compute(text)


def _blocks(max_bits: int) -> list[int]:
    """Bit masks of every pair of blocks, out of max_bits + 2 blocks that make up a code.

    Codes that differ in max_bits bits or fewer agree in two blocks at least.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(masks, 2)]


def _links_in_shards(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Searches the trees of all whole shards seen so far; rows come sorted by shard."""
    kept: list[np.ndarray] = [np.zeros((3, 0), np.int64)]

    def search(rows: np.ndarray) -> pa.RecordBatch:
        shard = np.cumsum(np.r_[False, (rows[:2, 1:] != rows[:2, :-1]).any(0)]) if rows.shape[1] else rows[0]
        found = HammingForest(rows[2].view(np.uint64), shard, max_bits).components()
        linked = np.flatnonzero(found != np.arange(len(found)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][found[linked]])], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        if not rows.shape[1]:
            continue
        last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))
        whole = last[-1] + 1 if len(last) else 0
        if whole or (kept[-1].shape[1] and (kept[-1][:2, -1] != rows[:2, 0]).any()):
            yield search(np.concatenate([*kept, rows[:, :whole]], axis=1))
            kept = []
        kept.append(np.ascontiguousarray(rows[:, whole:]))
    yield search(np.concatenate(kept, axis=1))


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct values of codes(code) within max_bits of each other.

    Codes are dealt to shards by each pair of blocks, so that close codes share a shard.
    Every shard is a BK-tree. Links join a code to one of its component in the shard, so
    there are fewer links than codes in the shard.
    """
    masks = _blocks(max_bits)
    shards = codes.select(F.posexplode(F.array(*[
        F.col("code").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)) for mask in masks
    ])).alias("block", "shard"), "code").select(F.col("block").cast("long"), "shard", "code")
    return shards.repartition("block", "shard").sortWithinPartitions("block", "shard", "code").mapInArrow(
        lambda batches: _links_in_shards(batches, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of docs: key, fingerprint (16 hex digits) and component_id.

    component_id is the smallest key that can be reached over links between fingerprints
    that differ in max_bits bits or fewer. Texts without words, nulls among them, have
    fingerprint zero and are linked like any other. Rows with a null key get the
    component of their fingerprint, null if all its rows have null keys. Repeated rows
    stay repeated.
    """
    marked = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("code")))
    codes = cut_lineage(marked.groupBy("code").agg(F.min("key").alias("least")))
    roots = connected_components(link_fingerprints(codes.select("code"), max_bits))
    linked = codes.join(roots, codes["code"] == roots["node"]).select("code", "root", "least")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    reached = linked.join(smallest, "root").select("code", "component_id")
    classes = cut_lineage(codes.join(reached, "code", "left").select(
        "code", F.coalesce("component_id", "least").alias("component_id")))
    return marked.join(classes, "code").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest key.

    If several rows have that key, the first by content stays. Rows with a null key stay.
    """
    found = near_duplicates(docs, key, **settings).where(F.col(key) == F.col("component_id"))
    kept = cut_lineage(found.groupBy(F.col(key).alias("_kept")).agg(F.count("*").alias("_copies")))
    rows = docs.join(kept, docs[key] == kept["_kept"])
    once = rows.where("_copies = 1").select(*[docs[c] for c in docs.columns])
    repeated = rows.where("_copies > 1").select(*[docs[c] for c in docs.columns]).dropDuplicates([key])
    return once.unionByName(repeated).unionByName(docs.where(docs[key].isNull()))
