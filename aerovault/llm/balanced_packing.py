"""Packs tokenised documents into full sequences that cost a model about the same to train on."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.packing import SEQUENCE_TOKENS, TOKENIZER_FILE, WordTokenizer
from aerovault.llm.words import steps

END_ID = 1
# Sequences that are filled at a time, from as many documents as they hold.
SEQUENCES_AT_ONCE = 1024
# Width of the model's layers. A token's own work grows with it, attention's does less.
MODEL_WIDTH = 4096


def training_cost(length: np.ndarray | int, width: int = MODEL_WIDTH) -> np.ndarray | float:
    """Work on a document of some tokens, in tokens: linear in its length plus quadratic for attention within it.

    A layer of width w takes about 24 w^2 operations a token and 4 w for each pair of tokens.
    """
    return length + length**2 / (6 * width)


def sequence_sizes(tokens: int, limit: int) -> list[int]:
    """Sizes that add up to tokens and need no padding: limit as often as possible, then powers of two."""
    full, rest = divmod(tokens, limit)
    return [limit] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def fill_sequences(lengths: np.ndarray, sizes: list[int], width: int = MODEL_WIDTH) -> np.ndarray:
    """Deal documents out to sequences that together hold exactly as many tokens.

    Documents come in descending length. Each goes to the sequence of the lowest cost among
    those with room for it. If none has room, its first part fills the largest gap, and the
    rest waits for its turn among the documents of its length.

    Returns rows (document, start, length, sequence, offset) in the order of the documents.
    """
    longest = max(int(lengths.max(initial=0)), max(sizes, default=0))
    cost = training_cost(np.arange(longest + 1), width).tolist()
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
    for document in np.argsort(lengths, kind="stable").tolist():
        waiting[lengths[document]].append((document, 0))
    room, spent = list(sizes), [0.0] * len(sizes)
    # Sequences by room, until documents are short enough for them.
    gaps: list[list[int]] = [[] for _ in range(longest + 1)]
    for sequence, size in enumerate(sizes):
        gaps[size].append(sequence)
    open_: list[tuple[float, int]] = []
    placed = []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        placed.append((document, start, length, sequence, sizes[sequence] - room[sequence]))
        room[sequence] -= length
        spent[sequence] += cost[length]

    for length in range(longest, 0, -1):
        for sequence in gaps[length]:
            heappush(open_, (spent[sequence], sequence))
        gaps[length] = []
        largest = length - 1
        for document, start in waiting[length]:
            while open_ and room[open_[0][1]] < length:
                sequence = heappop(open_)[1]
                gaps[room[sequence]].append(sequence)
                largest = max(largest, room[sequence])
            if open_:
                sequence = heappop(open_)[1]
                place(document, start, length, sequence)
                heappush(open_, (spent[sequence], sequence))
                continue
            while not gaps[largest]:
                largest -= 1
            place(document, start, largest, gaps[largest].pop())
            waiting[length - largest].append((document, start + largest))
    rows = np.array(placed, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Packs a stream of tokenised documents; holds one block of sequences at a time."""

    def __init__(self, limit: int, width: int, first_sequence: int):
        self.limit, self.width, self.sequence = limit, width, first_sequence
        self.block = limit * SEQUENCES_AT_ONCE
        self.keys: pa.Array | None = None
        self.start = self.total = self.left = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, keys: pa.Array, ids: np.ndarray, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.keys = keys if self.keys is None else pa.concat_arrays([self.keys, keys])
        self.start = np.r_[self.start, np.zeros(len(total), np.int64)]
        self.total, self.left = np.r_[self.total, total], np.r_[self.left, total]
        self.ids = np.r_[self.ids, ids]
        while len(self.ids) >= self.block:
            yield self.emit(self.block)

    def emit(self, tokens: int) -> pa.RecordBatch:
        """Pack the first tokens held. A document that goes on beyond them is cut there."""
        ends = np.cumsum(self.left)
        last = int(np.searchsorted(ends, tokens))
        taken = self.left[:last + 1].copy()
        taken[last] -= ends[last] - tokens
        # Longer documents come in parts of the limit, which fill sequences of their own.
        parts = -(-taken // self.limit)
        document = np.repeat(np.arange(last + 1), parts)
        before = (np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)) * self.limit
        sizes = sequence_sizes(tokens, self.limit)
        part, start, length, sequence, offset = fill_sequences(
            np.minimum(self.limit, taken[document] - before), sizes, self.width).T
        document, start = document[part], start + before[part]
        bounds = np.r_[0, np.cumsum(length)].astype(np.int32) * 4
        batch = pa.RecordBatch.from_arrays(
            [self.keys.take(pa.array(document)), pa.array(self.start[document] + start), pa.array(length),
             pa.Array.from_buffers(pa.binary(), len(length),
                                   [None, pa.py_buffer(bounds), pa.py_buffer(self.ids[:tokens].astype("<u4"))]),
             pa.array(self.total[document]), pa.array(self.sequence + sequence), pa.array(offset)],
            ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(sizes)
        self.start[last] += taken[last]
        self.left[last] -= taken[last]
        done = last + (self.left[last] == 0)
        self.keys, self.ids = self.keys.slice(done), self.ids[tokens:]
        self.start, self.total, self.left = self.start[done:], self.total[done:], self.left[done:]
        return batch


def pack_balanced(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                  limit: int = SEQUENCE_TOKENS, width: int = MODEL_WIDTH) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    Returns (key, start, length, ids, doc_tokens, sequence_id, offset): start counts the
    document's ids before the piece, ids holds little-endian unsigned 32-bit numbers, and
    doc_tokens is the length of the whole document. END_ID follows each text's last token; a
    null or empty text is END_ID alone. Rows with equal keys are documents of their own.
    Other columns of docs are left out.

    Sequences hold up to limit tokens and no padding: all are full but for up to log2(limit)
    per partition of docs, whose sizes are powers of two. Documents are cut only where they
    exceed the limit or where no sequence has room for them.

    Every task packs the documents of its own partition, some thousands at a time, so nothing
    is shuffled, gathered or held. A partition that runs again must meet its rows in the
    order of the first time, as in a table that is read from files.

    tokenizer is a file of the tokenizers library for a tokenizer with lower case and word
    ends, at a path that executors can read; the default is TOKENIZER_FILE in the folder that
    TOKENIZER_DIR names there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        packer = Packer(limit, width, TaskContext.get().partitionId() << 40)
        for batch in batches:
            done = 0
            for texts in steps(batch.column(1)):
                ids, total = encoder.encode(texts)
                ids[np.cumsum(total) - 1] = END_ID
                yield from packer.add(batch.column(0).slice(done, len(texts)), ids, total)
                done += len(texts)
        if len(packer.ids):
            yield packer.emit(len(packer.ids))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        pack, f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    ).withColumnRenamed("key", key)
