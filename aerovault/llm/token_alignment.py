"""Aligns the tokens that two tokenizers make of the same texts, and weighs the links between them."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerovault.llm.words import steps
from aerovault.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Bytes of stretches whose tokens a worker remembers. Beyond that it starts anew.
REMEMBERED_BYTES = 2 << 20
# New stretches that are encoded at a time; each takes some hundred bytes meanwhile.
ENCODED_AT_ONCE = 10_000
# Text that is aligned at a time; a token takes some hundred bytes meanwhile.
SLICE_BYTES = 1 << 20
# A longer document is merged as several at once, each of so many stretches.
STRETCHES_AT_ONCE = 256
PAIR = 1 << 32
# ASCII white space, and the last bytes of all other white space in UTF-8.
SPACE_ENDS = np.isin(np.arange(256), [*range(9, 14), 32, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def split_at_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The stretches of each text with a space before it: text numbers, and stretches.

    A stretch starts at a space that follows anything but white space. No token of either
    tokenizer reaches over such a place, so stretches can be encoded one by one.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    ends = np.r_[0, np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False))].astype(np.int64)
    data = np.frombuffer(spaced.buffers()[2], np.uint8, ends[-1], np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset])
    starting = np.zeros(len(data), bool)
    starting[1:] = (data[1:] == 32) & ~SPACE_ENDS[data[:-1]]
    starting[ends[:-1]] = True
    starts = np.flatnonzero(starting)
    stretches = pa.Array.from_buffers(pa.large_string(), len(starts),
                                      [None, pa.py_buffer(np.r_[starts, ends[-1]]), pa.py_buffer(data)])
    return np.searchsorted(ends, starts, "right") - 1, stretches


class TokenStore:
    """The token ids of remembered stretches, one after the other."""

    def __init__(self) -> None:
        self.begin, self.ids = array("q", [0]), array("q")

    def add(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Remember the ids of more stretches; returns them in one array, and where each stretch begins in it."""
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        begin = np.r_[0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]
        self.begin.frombytes((begin[1:] + len(self.ids)).tobytes())
        self.ids.frombytes(flat.tobytes())
        return flat, begin

    def gather(self, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some stretches, and where each stretch begins among them."""
        begin = np.frombuffer(self.begin, np.int64)
        first, count = begin[stretch], np.diff(begin)[stretch]
        ends = np.r_[0, np.cumsum(count)]
        return np.frombuffer(self.ids, np.int64)[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)], ends


class TokenizerPair:
    """A byte-level BPE (A) and a sentencepiece BPE that adds a space in front (B)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        vocabulary = self.a.get_vocab()
        self.a_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.b_pieces = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode()
                                  for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))], pa.large_binary())
        self.b_bytes = pc.binary_length(self.b_pieces).to_numpy()
        # The text of each id and the mark after it: "," within a group; "|" and ";" at its end.
        self.printed = pa.array([f"{i}{mark}" for size, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                                 for i in range(size) for mark in (",", last)], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.remembered = 0
        self.a_tokens, self.b_tokens = TokenStore(), TokenStore()
        self.faithful = array("b")

    def numbers(self, stretches: list[str]) -> np.ndarray:
        """The place of each stretch among those remembered, after encoding the new ones."""
        if self.remembered > REMEMBERED_BYTES:
            self._forget()
        found = np.fromiter(map(self.number.get, stretches, repeat(-1)), np.int64, len(stretches))
        new = np.flatnonzero(found < 0)
        if len(new):
            found[new] = np.arange(len(self.number), len(self.number) + len(new))
            texts = [stretches[i] for i in new.tolist()]
            self.number.update(zip(texts, found[new].tolist()))
            for i in range(0, len(texts), ENCODED_AT_ONCE):
                self._encode(texts[i:i + ENCODED_AT_ONCE])
        return found

    def _encode(self, texts: list[str]) -> None:
        raw = pa.array(texts, pa.large_string())
        size = pc.binary_length(raw).to_numpy()
        self.remembered += int(size.sum())
        a, a_begin = self.a_tokens.add([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        # An empty text would get no space, so the space at the end of a text is looked up.
        space = [self.b.piece_to_id("\u2581")]
        b, b_begin = self.b_tokens.add([ids or space for ids in self.b.encode([t[1:] for t in texts], num_threads=1)])
        a_end, b_end = np.r_[0, np.cumsum(self.a_bytes[a])], np.r_[0, np.cumsum(self.b_bytes[b])]
        same = (np.diff(a_end[a_begin]) == size) & (np.diff(b_end[b_begin]) == size)
        # Where the sizes agree, compare the pieces' bytes with the text's.
        pieces = self.b_pieces.take(pa.array(b[np.repeat(same, np.diff(b_begin))]))
        texts_ = raw.filter(pa.array(same)).cast(pa.large_binary())
        total = int(size[same].sum())
        other = np.flatnonzero(np.frombuffer(pieces.buffers()[2] or b"", np.uint8, total)
                               != np.frombuffer(texts_.buffers()[2] or b"", np.uint8, total))
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(size[same]), other, "right")]] = False
        self.faithful.frombytes(same.astype(np.int8).tobytes())


@lru_cache(1)
def _pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def merge(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray, b_first: np.ndarray,
          a_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Advance through the tokens of all documents in lockstep, one link of each at a time.

    a_end and b_end hold the end of each token in bytes. Document i has the tokens a_first[i]
    to a_stop[i] - 1 and those from b_first[i] on, and both cover the same bytes. Documents
    that are finished leave the state. Returns the tokens of each link, and those of A and of
    B after which all documents are cut since both end there.
    """
    live = a_first < a_stop
    a, b, stop = a_first[live], b_first[live], a_stop[live]
    links_a, links_b, cuts_a, cuts_b = [a[:0]], [b[:0]], [a[:0]], [b[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        ahead = a_end[a] - b_end[b]
        cut = ahead == 0
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (ahead <= 0), b + (ahead >= 0)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


@dataclass
class Aligned:
    """The alignment of a slice of a text column. Text numbers count within the slice."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    # a1,a2|b1;a3|b2,b3 of all texts in a row, and where each text's part starts and ends.
    groups: memoryview
    start: np.ndarray
    end: np.ndarray
    # Each different pair of linked ids of each text, as a * PAIR + b, and how often the text holds it.
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_texts(texts: pa.Array, tokenizers: TokenizerPair) -> Aligned:
    """Align the two tokenizers' tokens of every text of a large_string column without nulls."""
    n = len(texts)
    text, stretches = split_at_spaces(texts)
    coded = stretches.dictionary_encode()
    number = tokenizers.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy().astype(np.int64)]
    usable = pc.binary_length(texts).to_numpy() > 0
    usable[text[np.frombuffer(tokenizers.faithful, np.int8)[number] == 0]] = False
    kept = usable[text]
    text, number = text[kept], number[kept]

    (a, a_begin), (b, b_begin) = tokenizers.a_tokens.gather(number), tokenizers.b_tokens.gather(number)
    within = np.arange(len(text)) - np.searchsorted(text, text)
    first = np.flatnonzero(within % STRETCHES_AT_ONCE == 0)
    link_a, link_b, cut_a, cut_b = merge(np.cumsum(tokenizers.a_bytes[a]), np.cumsum(tokenizers.b_bytes[b]), a_begin[first], b_begin[first],
                                         a_begin[np.r_[first[1:], len(text)]])

    cut_a, cut_b = np.sort(cut_a), np.sort(cut_b)
    ends = np.searchsorted(text, np.arange(n + 1))
    a_ends, b_ends = a_begin[ends], b_begin[ends]
    groups_before = np.searchsorted(cut_a, a_ends)
    # Tokens in the order of print: those of A of a group, then those of B.
    a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_last[cut_a], b_last[cut_b] = 1, 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.r_[0, cut_b + 1][a_group]] = 2 * a + a_last
    order[np.arange(len(b)) + (cut_a + 1)[b_group]] = 2 * (len(tokenizers.a_bytes) + b) + b_last
    printed = tokenizers.printed.take(pa.array(order))
    bounds = np.frombuffer(printed.buffers()[1], np.int64, len(printed) + 1)[a_ends + b_ends]

    token_text = np.repeat(np.arange(n), np.diff(a_ends))
    linked = token_text[link_a]
    different = len(tokenizers.a_bytes) * len(tokenizers.b_bytes)
    held = np.sort(linked * different + a[link_a] * len(tokenizers.b_bytes) + b[link_b])
    first = np.flatnonzero(np.r_[True, held[1:] != held[:-1]][:len(held)])
    a_id, b_id = np.divmod(held[first] % different, len(tokenizers.b_bytes))
    return Aligned(np.diff(a_ends), np.diff(b_ends), np.diff(groups_before), np.bincount(linked, minlength=n),
                   memoryview(printed.buffers()[2] or b""), bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1]),
                   held[first] // different, a_id * PAIR + b_id, np.diff(np.r_[first, len(held)]))


def _slices(batches: Iterator[pa.RecordBatch], a_path: str | None, b_path: str | None) -> Iterator[tuple[pa.Array, Aligned]]:
    """Keys and alignments of the rows (key, text) of a task."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizers = _pair(a_path or os.path.join(folder, BYTE_TOKENIZER), b_path or os.path.join(folder, PIECE_TOKENIZER))
    for batch in batches:
        done = 0
        for texts in steps(batch.column(1), SLICE_BYTES):
            yield batch.column(0).slice(done, len(texts)), align_texts(texts, tokenizers)
            done += len(texts)


def align(docs: DataFrame, key: str = "doc_id", text: str = "text",
          byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Rows (key, groups): the tokens of both tokenizers, cut wherever both end.

    groups reads a1,a2|b1;a3|b2,b3: the ids of the byte-level tokenizer for a space and the
    text, and those of the sentencepiece tokenizer for the text. It is empty for a text that is null or
    empty, or that one of the tokenizers does not give back byte for byte. Strings of special
    tokens are plain text. Rows with equal keys are texts of their own; other columns are left out.

    The tokenizers are files at paths that executors can read, by default BYTE_TOKENIZER and
    PIECE_TOKENIZER in the folder that TOKENIZER_DIR names there.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in _slices(batches, byte_tokenizer, piece_tokenizer):
            printed = [str(found.groups[i:j], "ascii") for i, j in zip(found.start.tolist(), found.end.tolist())]
            yield pa.RecordBatch.from_arrays([keys, pa.array(printed, pa.string())], ["key", "groups"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        groups, f"key {kind}, groups string").withColumnRenamed("key", key)


def _numbers(values: np.ndarray) -> pa.Array:
    """An array of one binary value that holds 32-bit numbers."""
    return pa.array([values.astype("<i4").tobytes()], pa.binary())


def weigh_links(docs: DataFrame, key: str = "doc_id", text: str = "text",
                byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """How well the linked tokens of each text agree with those of all texts.

    A link is a pair of tokens that share bytes; its count is the number of texts that link
    the same two ids. Returns (key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): n_best counts the links of each first id to the second id that it is linked
    to in most texts, ties included; groups_sha256 is the digest of what align returns, and
    empty without tokens. Texts, keys and tokenizers are as in align.

    Texts are aligned once, in slices of some megabytes. Each slice sends its different pairs to be
    counted and gets their counts back, so what is shuffled does not depend on how many texts hold a pair.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for keys, found in _slices(batches, byte_tokenizer, piece_tokenizer):
            pairs, code = np.unique(found.pair, return_inverse=True)
            digests = [hashlib.sha256(found.groups[i:j]).hexdigest() if i < j else ""
                       for i, j in zip(found.start.tolist(), found.end.tolist())]
            texts = pa.StructArray.from_arrays(
                [keys, *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.n_links)), pa.array(digests, pa.string())],
                ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays([0, len(texts)], texts), pa.ListArray.from_arrays([0, len(pairs)], pairs),
                 pa.ListArray.from_arrays([0, len(pairs)], np.bincount(code, minlength=len(pairs))),
                 _numbers(found.text), _numbers(code), _numbers(found.times)],
                ["slice", "texts", "pairs", "holders", "text", "code", "times"])
            number += 1

    folder = scratch_path(spark, "aligned")
    docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        measure, f"slice bigint, texts array<struct<key: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, "
                 "groups_sha256: string>>, pairs array<bigint>, holders array<bigint>, text binary, code binary, times binary",
    ).write.parquet(folder)
    slices = spark.read.parquet(folder)
    pairs = slices.select(F.col("slice").alias("of"), F.inline(F.arrays_zip("pairs", "holders"))).withColumnRenamed("pairs", "pair")
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(of_first))

    def weigh(own: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("pair")
        texts = own["texts"].combine_chunks().flatten()
        row, code, times = (np.frombuffer(own[c][0].as_py(), "<i4") for c in ("text", "code", "times"))
        count, best = counted["count"].to_numpy()[code], counted["best"].to_numpy()[code]
        sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
        np.add.at(sums[0], row, times * best)
        np.add.at(sums[1], row, times * count)
        fields = dict(zip([f.name for f in texts.type], texts.flatten()))
        return pa.table({**fields, "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    found = slices.drop("pairs", "holders").groupBy("slice").cogroup(
        pairs.drop("holders").join(counts, "pair").groupBy("of")).applyInArrow(
        weigh, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint")
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
