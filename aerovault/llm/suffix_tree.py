"""A probabilistic suffix tree over words: learned from some texts, it scores all of them.

The next word depends on the longest context that the tree holds, of any number of words
before it. A context is held if, over the training text, its own next-word distribution
predicts better than that of the context without its first word, each word being left
out of the counts that predict it. Distributions are smoothed with those of the shorter
context, down to the frequencies of single words.

The tree grows by one word of context at a time until no context is left to lengthen. One
is lengthened while training texts go on differently after it, and it or the context one
word shorter is held. So two words that tell nothing new end the search, even if a third
one would tell more.

The tree grows with the corpus, so no machine holds it whole. Documents lie in blocks of
a few megabytes. For all counts, a block sends its own figure for each different word
sequence to where the sequence belongs, and gets the corpus's total back. After each
length, a block keeps only the places whose context is still to be lengthened.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.words import split_words, steps
from aerovault.session import arrow_batch_bytes, scratch_path

# Text in a block. While a worker tries contexts, its arrays take about 25 times as much.
BLOCK_BYTES = 2 << 20
# Totals are kept in as many parts as there are blocks, divided by this.
BLOCKS_PER_PART = 8
# A context is tried if it occurs so often in the training text.
LEAST = 2
# The natural logarithm of the gain in probability, over all training text, that holds a context.
GAIN = 1.0
SMALL = 0.1
END = np.uint64(xxhash.xxh64_intdigest(b" "))

# Sequences of several words are told apart by the first 48 bits of a hash.
SEQUENCE_BITS = np.uint64(0xFFFFFFFFFFFF0000)
# An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

# Sorted different keys, and what gives this block's figures for them if they are to be sent.
Request = tuple[np.ndarray, Callable[[], np.ndarray]]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes side by side, then their second ones and so on."""
    size = numbers.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, size).T.tobytes(), 1)


def _unpack(data: bytes, kind: type | str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_ordered(numbers: np.ndarray) -> bytes:
    """Numbers in order, by their differences, which take less room."""
    return _pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def _unpack_ordered(data: bytes, kind: type | str) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _rounded(numbers: np.ndarray) -> np.ndarray:
    """Numbers to eight binary digits, so that sums of the same parts in another order agree."""
    fraction, exponent = np.frexp(numbers)
    return np.ldexp(np.round(fraction * 256) / 256, exponent)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and which of them each key is.

    Each key is sorted with its place in its lowest bits, which is several times faster than
    sorting places by key. A second sort sets right the few keys that differ only in those bits.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    place = keys & ~low
    place |= np.arange(len(keys), dtype=np.uint64)
    place.sort()
    place &= low
    place = place.view(np.int64)
    place = place[np.argsort(keys[place], kind="stable")]
    ordered = keys[place]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)]
    of = np.empty(len(keys), np.int32)
    of[place] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], of


class Block:
    """The tokens of several texts, one after another: each text's words, then END.

    keys are the sorted hashes of the block's words and of END, words the place in keys of
    each word, sizes the number of words of each text, training whether to learn from it.
    """

    def __init__(self, keys: np.ndarray, words: np.ndarray, sizes: np.ndarray, training: np.ndarray):
        self.keys, self.sizes = keys, sizes
        self.number = np.insert(words, np.cumsum(sizes), np.searchsorted(keys, END))
        self.training, self._ends = training, np.cumsum(sizes + 1)
        # The hash of a sequence is a polynomial of its word hashes, from sums over all words before a place.
        power = lambda x: np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(self.number), x, np.uint64)])
        self._sums = np.r_[np.uint64(0), np.cumsum(keys[self.number] * power(FACTOR)[:-1], dtype=np.uint64)]
        self._scale = power(INVERSE)

    def sequences(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hashes of the tokens from start to before stop."""
        mixed = (self._sums[stop] - self._sums[start]) * self._scale[start]
        return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(FACTOR) & SEQUENCE_BITS

    def text(self, places: np.ndarray) -> np.ndarray:
        """The number of the text at each of some sorted places."""
        return np.repeat(np.arange(len(self._ends)), np.diff(np.searchsorted(places, np.r_[0, self._ends])))

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many words the text has before each place."""
        text = self.text(places)
        return places - (self._ends - self.sizes - 1)[text]

    def learned(self, places: np.ndarray) -> np.ndarray:
        """1 where the text is one to learn from, otherwise 0."""
        return self.training[self.text(places)].astype(float)

    def by_text(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text(places), values, len(self.sizes))


@dataclass
class Growth:
    """How far a block's scores are: score sums up the places that are done, the rest is about all others.

    at are those places, chance the probability of the token there, held whether its longest
    context tried is held, often how many times the next longer context occurs (-1: unknown).
    """

    score: np.ndarray
    at: np.ndarray
    chance: np.ndarray
    held: np.ndarray
    often: np.ndarray

    KINDS = {"score": float, "at": np.int32, "chance": np.float32, "held": np.uint8, "often": np.int64}

    def packed(self) -> dict[str, bytes]:
        pack = lambda name: _pack_ordered if name == "at" else _pack
        return {name: pack(name)(getattr(self, name).astype(kind)) for name, kind in self.KINDS.items()}

    @classmethod
    def unpacked(cls, row: dict) -> Growth:
        return cls(**{name: (_unpack_ordered if name == "at" else _unpack)(row[name], kind) for name, kind in cls.KINDS.items()})


def _going_on(block: Block, growth: Growth, going: np.ndarray, seen: np.ndarray, length: int) -> Growth:
    """Lengthen contexts of `length` words where `going`; seen is how often each place's context and token occur."""
    at = growth.at.astype(np.int64)
    often = np.where(np.diff(at, prepend=-2) == 1, np.r_[0, seen[:-1]][:len(at)], -1)
    going = going & (block.before(at) > length) & ((often < 0) | (often >= LEAST))
    done = block.by_text(at[~going], np.log10(growth.chance[~going]))
    return Growth(growth.score + done, at[going], growth.chance[going], growth.held[going], often[going])


def count_words(block: Block, tokens: float, different: float) -> Generator[Request, np.ndarray, tuple[dict, Growth]]:
    """Scores by single words. Asks for their totals; the numbers of training tokens are known after that."""
    every = np.arange(len(block.number))
    seen = (yield block.keys, lambda: np.bincount(block.number, block.learned(every), len(block.keys)))[block.number]
    chance = (seen + SMALL) / (tokens + SMALL * (different + 1))
    counts = {"n_tokens": block.sizes + 1, "n_known": block.by_text(every, seen > 0).astype(np.int64),
              "base_score": block.by_text(every, np.log10(chance))}
    start = Growth(np.zeros(len(block.sizes)), every, chance, np.ones(len(seen), bool), np.zeros(0))
    return counts, _going_on(block, start, np.ones(len(seen), bool), seen, 0)


def _occurrences(block: Block, at: np.ndarray, unknown: np.ndarray, length: int) -> Generator[Request, np.ndarray, tuple]:
    """How often each place's context and token occur, and how often the context alone where that is unknown.

    What only the request needs is let go with this step.
    """
    keys, of = _distinct(np.r_[block.sequences(at - length, at + 1), block.sequences(at[unknown] - length, at[unknown])])

    def counts() -> np.ndarray:
        learned = block.learned(at)
        return np.bincount(of, np.r_[learned, learned[unknown]], len(keys))

    total = (yield keys, counts)[of]
    return total[:len(at)], total[len(at):]


def lengthen(block: Block, growth: Growth, length: int) -> Generator[Request, np.ndarray, Growth]:
    """Tries contexts of `length` words.

    An answer holds the totals in the order of the request's keys. The first request is
    about counts, the second about gains, and its answer says which contexts are held.
    """
    at = growth.at.astype(np.int64)
    unknown, often = np.flatnonzero(growth.often < 0), growth.often.astype(float)
    seen, often[unknown] = yield from _occurrences(block, at, unknown, length)

    tried = np.flatnonzero(often >= LEAST)
    n, x, before = often[tried], seen[tried], growth.chance[tried].astype(float)
    weight = np.sqrt(n)
    contexts, number = _distinct(block.sequences(at[tried] - length, at[tried]))

    def gains() -> np.ndarray:
        left_out = np.log((np.maximum(x - 1, 0) + weight * before) / (n - 1 + weight) / before)
        # Single precision takes less room and keeps the sums the same however texts lie in blocks.
        return np.bincount(number, block.learned(at)[tried] * left_out, len(contexts)).astype(np.float32).astype(float)

    held = (yield contexts, gains)[number] > 0
    chance, now, going = growth.chance.astype(float), np.zeros(len(at), bool), np.zeros(len(at), bool)
    chance[tried[held]] = ((x + weight * before) / (n + weight))[held]
    now[tried] = held
    going[tried] = (held | (growth.held[tried] > 0)) & (x < n)
    return _going_on(block, Growth(growth.score, at, chance, now, growth.often), going, seen, length)


def _blocks(docs: DataFrame, key: str, text: str, training: str) -> DataFrame:
    """Rows (block, key, training, sizes, words) of many documents each."""
    kind = docs.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in steps(batch.column(1), BLOCK_BYTES):
                found = split_words(part, lower=True)
                hashes = np.fromiter((xxhash.xxh64_intdigest(w.as_buffer()) for w in found.distinct), np.uint64,
                                     len(found.distinct))
                hashes, place = np.unique(np.r_[hashes, END], return_inverse=True)
                code = _pack(place[found.code].astype(np.int32))
                one = lambda x, kind: pa.array([x], kind)
                yield pa.RecordBatch.from_arrays([
                    one(uuid.uuid4().hex, pa.string()),
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch.column(0).slice(done, len(part))),
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch.column(2).slice(done, len(part))),
                    one(found.counts, pa.list_(pa.int64())), one(_pack_ordered(hashes), pa.binary()), one(code, pa.binary())],
                    ["block", "key", "training", "sizes", "hashes", "codes"])
                done += len(part)

    return docs.select(F.col(key), F.col(text).cast("string"), F.coalesce(F.col(training), F.lit(False))).mapInArrow(
        build, f"block string, key array<{kind}>, training array<boolean>, sizes array<bigint>, hashes binary, codes binary")


def _sum_part(gains: bool) -> Callable[[pa.Table], pa.Table]:
    """Adds up the figures that all blocks send for the keys of one part; of gains, tells which are high enough."""
    return lambda rows: _totals(rows, gains)


def _totals(rows: pa.Table, gains: bool) -> pa.Table:
    keys = [_unpack_ordered(x.as_buffer(), np.uint64) for x in rows["keys"]]
    values = [_unpack(x.as_buffer(), float) for x in rows["values"]]
    different, of = _distinct(np.concatenate(keys))
    total = np.bincount(of, np.concatenate(values), len(different))
    total = (_rounded(total) > GAIN).astype(float) if gains else total
    ends = np.cumsum([len(k) for k in keys])[:-1]
    first = np.arange(len(keys)) == 0
    return pa.table({"part": rows["part"], "block": rows["block"],
                     "totals": pa.array([_pack(x) for x in np.split(total[of], ends)], pa.binary()),
                     "tokens": pa.array(first * total.sum()), "different": pa.array(first * float((total > 0).sum()))})


def _block(row: dict) -> Block:
    return Block(_unpack_ordered(row["hashes"], np.uint64), _unpack(row["codes"], np.int32), np.array(row["sizes"], np.int64),
                 np.array(row["training"], bool))


def _resume(run: Generator, answers: list) -> object:
    """Run one step of a block's scoring up to its next request, or to its result."""
    request = next(run)
    for answer in answers:
        # An answered request would keep the block's keys in memory.
        request = None
        totals = [np.zeros(0), *(_unpack(p["totals"], float) for p in answer or [])]
        try:
            request = run.send(np.concatenate(totals))
        except StopIteration as end:
            return end.value
    return request


def _each(step: Callable[[dict], Iterator[dict]], schema: str) -> Callable[[DataFrame], DataFrame]:
    """Apply a function from a row to rows, one block at a time."""
    names = [column.split(" ")[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = step(batch.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names)

    return lambda rows: rows.mapInArrow(run, schema)


def score_documents(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_tokens, n_known, train_tokens, base_score, score) for every document.

    training names a boolean column: the documents to learn from (null: not). A text is
    its words with A-Z in lower case and an end; null is an empty text. base_score is the
    log10 probability by single words with SMALL added to their counts, score that by the
    tree. Repeated rows are scored, and counted, each for itself.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = f"suffix_tree_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {run} LOCATION '{scratch_path(spark, 'suffix_tree')}'")

    def keep(rows: DataFrame, name: str, batch_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Write a table in buckets by block, so that joining such tables moves no data.

        A row holds megabytes, so workers get few rows at a time.
        """
        with arrow_batch_bytes(spark, batch_bytes):
            rows.write.bucketBy(buckets, "block").sortBy("block").saveAsTable(f"{run}.{name}")
        return spark.table(f"{run}.{name}")

    def drop(*names: str) -> None:
        """Delete tables of this run, files included, that no later step reads."""
        for name in names:
            spark.sql(f"DROP TABLE {run}.{name}")

    blocks = keep(_blocks(docs, key, text, training), "blocks", 8 * BLOCK_BYTES)
    bits = max(1, math.ceil(math.log2(blocks.select("block").count() / BLOCKS_PER_PART + 1)))

    def ask(rows: DataFrame, start: Callable[[dict], Generator], answers: list[str], name: str) -> DataFrame:
        """Rows (block, answer, tokens, different): the corpus's totals for each block's next request."""
        def send(row: dict) -> dict:
            keys, figures = _resume(start(row), [row[a] for a in answers])
            values = figures()
            part = (keys >> np.uint64(64 - bits)).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, int)
            cut = lambda x, pack: pa.array([pack(y) for y in np.split(x, starts[1:])][:len(starts)], pa.binary())
            return {"part": part[starts], "block": pa.array([row["block"]] * len(starts), pa.string()),
                    "keys": cut(keys, _pack_ordered), "values": cut(values, _pack)}

        told = _each(send, "part bigint, block string, keys binary, values binary")(rows).groupBy("part").applyInArrow(
            _sum_part(name == "gains"), "part bigint, block string, totals binary, tokens double, different double")
        return keep(told.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("answer"),
                                              F.sum("tokens").alias("tokens"), F.sum("different").alias("different")), name)

    def joined(rows: DataFrame, answer: DataFrame, name: str) -> DataFrame:
        return rows.join(answer.select("block", F.col("answer").alias(name)), "block", "left")

    words = ask(blocks, lambda row: count_words(_block(row), 0.0, 0.0), [], "words")
    tokens, different = (x or 0.0 for x in words.agg(F.sum("tokens"), F.sum("different")).first())

    def first(row: dict) -> dict:
        counts, growth = _resume(count_words(_block(row), tokens, different), [row["words"]])
        return {name: [x] for name, x in (counts | growth.packed() | {"block": row["block"], "open": len(growth.at)}).items()}

    kept = "block string, open bigint, " + ", ".join(f"{name} binary" for name in Growth.KINDS)
    rows = keep(_each(first, kept + ", n_tokens array<bigint>, n_known array<bigint>, base_score array<double>")(
        joined(blocks, words, "words")), "growth_0")
    drop("words")
    counts = keep(rows.select("block", "n_tokens", "n_known", "base_score"), "counts")
    growth, length = rows.select("block", "open", *Growth.KINDS), 0
    while not growth.where("open > 0").isEmpty():
        length += 1
        start = lambda row, length=length: lengthen(_block(row), Growth.unpacked(row), length)
        rows = blocks.drop("key").join(growth.drop("open"), "block")
        rows = joined(rows, ask(rows, start, [], "seen"), "seen")
        rows = joined(rows, ask(rows, start, ["seen"], "gains"), "gains")

        def grown(row: dict, start=start) -> dict:
            after = _resume(start(row), [row["seen"], row["gains"]])
            return {name: [x] for name, x in (after.packed() | {"block": row["block"], "open": len(after.at)}).items()}

        growth = keep(_each(grown, kept)(rows), f"growth_{length}")
        drop("seen", "gains", f"growth_{length - 1}")

    def finish(row: dict) -> dict:
        return {"key": row["key"], "n_tokens": row["n_tokens"], "n_known": row["n_known"],
                "base_score": row["base_score"], "score": _unpack(row["score"], float)}

    kind = docs.schema[key].dataType.simpleString()
    scores = blocks.select("block", "key").join(counts, "block").join(growth.select("block", "score"), "block")
    folder = scratch_path(spark, "scores")
    with arrow_batch_bytes(spark, BLOCK_BYTES):
        _each(finish, f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double")(scores).write.parquet(folder)
    spark.sql(f"DROP DATABASE {run} CASCADE")
    return spark.read.parquet(folder).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score")
