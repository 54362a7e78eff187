"""Packs tokenised documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerovault.llm.words import split_words, steps
from aerovault.session import scratch_path

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a worker remembers. Beyond that it starts anew.
REMEMBERED_WORDS = 500_000


class WordTokenizer:
    """Token ids of words, for tokenizers that never join characters across white space.

    The ids of every word seen lie in one growing array, so that a text is encoded by
    looking up its distinct words and gathering their ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.begin = array("I"), array("q", [0])

    def ids(self, word: str) -> list[int]:
        """Equal to the tokenizer's ids of the word; Latin letters and trailing marks are looked up apart."""
        known = self.number.get(word)
        if known is not None:
            return self.flat[self.begin[known]:self.begin[known + 1]].tolist()
        head = word.rstrip(string.punctuation)
        if head != word and head.isalpha():
            self.numbers([head, word[len(head):]])
            return self.ids(head) + self.ids(word[len(head):])
        if head != word or not head.isalpha() or max(head) >= "\u0100":
            return self.whole.encode(word, add_special_tokens=False).ids
        if not (head.isascii() and head.islower()):
            head = self.letters.pre_tokenize_str(self.whole.normalizer.normalize_str(head))[0][0]
        return [t.id for t in self.whole.model.tokenize(head)]

    def numbers(self, words: list[str]) -> np.ndarray:
        """The place of each word in begin, after adding those not seen before."""
        found = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        for i in np.flatnonzero(found < 0).tolist():
            ids = self.ids(words[i])
            if words[i] not in self.number:
                self.number[words[i]] = len(self.number)
                self.flat.extend(ids)
                self.begin.append(len(self.flat))
            found[i] = self.number[words[i]]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, END_ID after each text, and the number of ids of each text."""
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = split_words(texts, lower=not special)
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        number = self.numbers(words.distinct.to_pylist())
        begin, flat = np.array(self.begin), np.array(self.flat, np.uint32)
        first, size = begin[number][words.code], np.diff(begin)[number][words.code]
        total = np.bincount(words.text, size, len(texts)).astype(np.int64)
        step = np.ones(size.sum(), np.int32)
        full = np.flatnonzero(size)
        first, size = first[full], size[full]
        if len(full):
            step[0] = first[0]
            step[np.cumsum(size)[:-1]] = first[1:] - first[:-1] - size[:-1] + 1
        return np.insert(flat[np.cumsum(step)], np.cumsum(total), END_ID), total + 1


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_into_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (key, piece, start, length, ids): the token ids of every text, cut where it is longer than limit.

    ids holds little-endian unsigned 32-bit numbers; END_ID follows each text's last token.
    A null or empty text is END_ID alone. tokenizer is a file of the tokenizers library for
    a tokenizer with lower case and word ends, at a path that executors can read; the
    default is TOKENIZER_FILE in the folder that TOKENIZER_DIR names there.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in batches:
            done = 0
            for texts in steps(batch.column(1)):
                ids, total = encoder.encode(texts)
                pieces = -(-total // limit)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(limit, total[row] - piece * limit)
                ends = np.r_[0, np.cumsum(length)].astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(done + row)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * limit), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])],
                    ["key", "piece", "start", "length", "ids"])
                done += len(texts)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        cut, f"key {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("key", key)


def plan_sequences(counts: np.ndarray, limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences from the number of pieces of each length, by best-two-fit.

    Each sequence is filled greedily with the longest pieces that fit. Then its smallest
    piece gives way to the two unpacked pieces that fit the widened gap most tightly, if
    they fill more of it. A filling is repeated as long as its pieces last, so the work
    depends on the number of lengths, not of pieces.

    counts[n] is the number of pieces of length n. Returns runs (length, first, number,
    each, sequence, offset): the pieces of that length numbered first to first + number - 1
    go to consecutive sequences, each of them taking `each` pieces from the offset on.
    """
    left, used, runs, sequence = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64), [], 0
    while left.any():
        free, gap, inside = left.copy(), limit, {}
        while len(fits := np.flatnonzero(free[:gap + 1])):
            longest = int(fits[-1])
            number = min(int(free[longest]), gap // longest)
            inside[longest] = number
            free[longest] -= number
            gap -= number * longest
        smallest = min(inside)
        room = gap + smallest
        lengths = np.flatnonzero(free[:room])
        if gap and len(lengths):
            other = np.searchsorted(lengths, room - lengths, "right") - 1
            other -= (other == np.arange(len(lengths))) & (free[lengths] < 2)
            both = np.where(other >= 0, lengths + lengths[other], 0)
            best = int(both.argmax())
            if both[best] > smallest:
                inside[smallest] -= 1
                for length in (int(lengths[best]), int(lengths[other[best]])):
                    inside[length] = inside.get(length, 0) + 1
        inside = {length: number for length, number in inside.items() if number}
        times = min(int(left[length]) // number for length, number in inside.items())
        offset = 0
        for length, number in inside.items():
            runs.append((length, int(used[length]), times * number, number, sequence, offset))
            used[length] += times * number
            left[length] -= times * number
            offset += number * length
        sequence += times
    return runs


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces(length), each 1 to limit long; columns of these names are replaced.

    The pieces are counted by length, so only limit numbers reach the driver. Every piece
    then takes the place that is planned for its number among the pieces of its length.
    Numbers are given out within parts of each length, so that a length that most pieces
    have is still numbered by many tasks. pieces is read twice and must read the same rows
    each time; a written table does.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    parts = pieces.select(*columns).withColumn(
        "_part", F.pmod(F.xxhash64(*[c for c in columns]), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    sizes = parts.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    by_length = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_part", F.coalesce(F.sum("_count").over(by_length), F.lit(0)).alias("_before"))
    counts = np.zeros(limit + 1, np.int64)
    for length, number in sizes.groupBy("length").agg(F.sum("_count")).collect():
        counts[length] = number
    runs = np.array(plan_sequences(counts, limit), np.int64).reshape(-1, 6)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy().astype(np.int64), number.to_numpy().astype(np.int64)
        own = runs[np.searchsorted(runs[:, 0] << 44 | runs[:, 1], length << 44 | number, "right") - 1]
        nth = number - own[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(own[:, 4] + nth // own[:, 3]), pa.array(own[:, 5] + nth % own[:, 3] * length)],
            names=["sequence_id", "offset"])

    within = Window.partitionBy("length", "_part").orderBy(*[F.xxhash64(*columns)])
    numbered = parts.withColumn("_nth", F.row_number().over(within) - 1).join(before, ["length", "_part"])
    placed = numbered.withColumn("_place", place(F.col("length"), F.col("_nth") + F.col("_before")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence."""
    folder = scratch_path(docs.sparkSession, "pieces")
    cut_into_pieces(docs, key, text, tokenizer, limit).write.parquet(folder)
    return pack(docs.sparkSession.read.parquet(folder), limit)
