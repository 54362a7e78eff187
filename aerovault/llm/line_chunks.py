"""Removes passages that many documents share: runs of whole lines that stand elsewhere too.

A repeated run counts from MIN_WORDS words, be it one long line or many short ones;
shorter ones are left alone, since headings and set phrases repeat in good texts too. Each
line begins one window, the shortest run from it with MIN_WORDS words, and ends another.
Every repeated run is the union of such windows in it, so equal windows find all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerovault.llm.words import steps
from aerovault.session import scratch_path

MIN_WORDS = 20
WINDOW = "start int, lines int, hash bigint"
# An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def line_windows(texts: pa.Array, min_words: int = MIN_WORDS) -> pa.Array:
    """For each text, its windows as structs (start, lines, hash).

    No window ends with a line without words, so the blank line after a passage stays.
    """
    split = pc.split_pattern(texts, "\n")
    size = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    text, end = np.repeat(np.arange(len(texts)), size), np.cumsum(size)
    coded = split.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    line = np.fromiter((xxhash.xxh64_intdigest(x.as_buffer() or b"") for x in coded.dictionary), np.uint64,
                       len(coded.dictionary))[code]
    words = pc.count_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]+").to_numpy(zero_copy_only=False)[code]
    n, done = len(line), np.r_[0, np.cumsum(words, dtype=np.int64)]
    at = np.arange(n)
    stop = np.searchsorted(done, done[:-1] + min_words, "left")
    begins = stop <= end[text]
    start = np.searchsorted(done, done[1:] - min_words, "right") - 1
    ends = (start >= (end - size)[text]) & (words > 0)
    both = np.unique(np.r_[at[begins] * (n + 1) + stop[begins], start[ends] * (n + 1) + at[ends] + 1])
    start, stop = both // (n + 1), both % (n + 1)
    # The hash of a window is a polynomial of its line hashes, from sums over all lines before a place.
    power = lambda x: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, x, np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(line * power(FACTOR)[:-1], dtype=np.uint64)]
    window = (total[stop] - total[start]) * power(INVERSE)[start]
    offsets = np.searchsorted(text[start], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array((start - (end - size)[text[start]]).astype(np.int32)), pa.array((stop - start).astype(np.int32)),
         pa.array(window.view(np.int64))], names=["start", "lines", "hash"]))


def windows_of(text, min_words: int = MIN_WORDS):
    """An array column with the windows of a text column."""

    @F.arrow_udf(f"array<struct<{WINDOW.replace(' ', ':').replace(',:', ',')}>>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [line_windows(step, min_words) for step in steps(column)]
            yield pa.concat_arrays(found) if found else line_windows(pa.array([], pa.large_string()))

    return cut(text)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Rows that are read more than once, as Parquet, which takes less room than a checkpoint."""
    folder = scratch_path(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove: rows (key, start, lines), the runs that repeat another; they can overlap.

    Of equal windows, the one in the document with the smallest key stays, and there the
    first; one that overlaps it stays too. Neighbouring windows that repeat neighbouring ones
    form one run, which is compared byte by byte before it counts as a repeat. Rows with a
    null key are not searched.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    windows = _written(rows.select("key", F.inline(windows_of(F.col("text"), min_words))), "windows")
    first = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("first")).where("n > 1")
    repeats = windows.join(first, "hash").where("key != first.key or start >= first.start + lines").select(
        "key", "start", (F.col("start") + F.col("lines")).alias("stop"), F.col("first.key").alias("first_key"),
        (F.col("start") - F.col("first.start")).alias("shift"))
    beside = Window.partitionBy("key", "first_key", "shift").orderBy("start", "stop")
    before = F.max("stop").over(beside.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(beside.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "key", "first_key", "shift", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = _written(runs.select("key", "start", (F.col("stop") - F.col("start")).alias("lines"), F.struct(
        F.col("first_key").alias("key"), (F.col("start") - F.col("shift")).alias("start"),
        (F.col("stop") - F.col("start")).alias("lines")).alias("same")), "runs")
    stays = runs.select("same").distinct().select("same.*", "same", F.lit(True).alias("stays"))
    spots = runs.withColumn("stays", F.lit(False)).unionByName(stays).groupBy("key").agg(
        F.collect_list(F.struct("start", "lines", "same", "stays")).alias("spots"))
    found = _written(rows.join(spots, "key").withColumn("all", F.split("text", "\n", -1)).select(
        "key", "all", F.explode("spots").alias("s")).select(
        "key", "s.*", F.array_join(F.slice("all", F.col("s.start") + 1, F.col("s.lines")), "\n").alias("run")), "found")
    kept = found.where("stays").select("same", F.col("run").alias("kept"))
    return found.where("not stays").join(kept, "same").where("run = kept").select("key", "start", "lines").distinct()


def _lines_left(lines: str, gone: str):
    """The lines outside the spans (start, stop) of gone, which are sorted and apart, put together again."""
    every = F.size(lines)
    stops = F.concat(F.array(F.lit(0)), F.col(gone)["stop"])
    starts = F.concat(F.col(gone)["start"], F.array(every))
    between = F.arrays_zip(stops.alias("stop"), starts.alias("start"))
    return F.array_join(F.flatten(F.transform(
        between, lambda x: F.slice(F.col(lines), x["stop"] + 1, x["start"] - x["stop"]))), "\n")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents without repeated runs of lines, plus removed_lines; a column of this name is replaced.

    All documents stay, those of which nothing is left with an empty text. Null texts
    and rows with a null key stay as they are. Rows that share a key lose the same lines.
    The work grows with the number of lines, however many of them a text shares.
    """
    in_order = Window.partitionBy("key").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeated_runs(docs, key, text, **settings).withColumn("stop", F.col("start") + F.col("lines")).withColumn(
        "new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).groupBy(
        F.col("key").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_gone"),
                                        F.sum(F.col("stop") - F.col("start")).cast("int").alias("_removed"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(*kept).join(spans, F.col(key) == F.col("_key"), "left")
    # As the output of a generator, a text is split once and not anew for each span.
    rows = rows.select("*", F.explode(F.array(F.when(F.col("_gone").isNotNull(), F.split(F.col(text), "\n", -1)))).alias("_lines"))
    return rows.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(_lines_left("_lines", "_gone"))).withColumn(
        "removed_lines", F.coalesce("_removed", F.lit(0))).select(*kept, "removed_lines")
