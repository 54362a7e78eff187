"""Mixes document sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed point between 0 and 2^30, the hash of its key. A source gives
the documents below its threshold, so the mix of a smaller budget is part of the mix of a
larger one, and reruns agree. Thresholds come from histograms of size over hash buckets:
the bucket in which the budget runs out is cut into finer buckets, twice.

A null source is a source of its own. Documents with equal keys are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerovault.llm.own_columns import set_aside
from aerovault.session import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
LEVELS, LEVEL_BITS = 3, 10
# Sources whose thresholds are sent to every executor; more are joined instead.
SENT_SOURCES = 100_000


def count_words(text: str) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _point(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add target to sizes(source, source_size), which holds one row per source.

    Sources in code point order, null last, take the weights in turn. Together they get
    share times the total size by weight, but none gets more than max_repeats times its
    own size; the excess goes to the others by weight. With the sources in order of the
    weighted size at which they reach their limit, the common level is the highest one
    at which all from a source on could still be served.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(everywhere) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(1))
    served = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * share - served) / others
    return limits.withColumn("level", level).withColumn("level", F.max("level").over(everyone)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the point below which documents get one more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("copies", copies).withColumn("bucket", F.lit(0).cast("long")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        place = F.shiftright("point", LEVEL_BITS * (LEVELS - level))
        found = _send(cut_lineage(found))
        inside = sized.join(found, F.expr("of_source <=> source")).where(
            F.shiftright(place, LEVEL_BITS) == F.col("bucket"))
        sums = inside.groupBy(*found.columns, place.alias("next")).agg(F.sum("size").alias("held"))
        up_to = Window.partitionBy("source").orderBy("next").rowsBetween(Window.unboundedPreceding, 0)
        after = F.sum("held").over(up_to)
        reached = sums.withColumn("after", after).where("after >= rest").groupBy("source").agg(
            F.min_by(F.struct("next", "held", "after"), "next").alias("at"))
        # A source of size 0 fills no bucket up to its budget and stays as it is.
        found = found.alias("f").join(reached.alias("r"), F.expr("f.source <=> r.source"), "left").select(
            "f.source", "source_size", "target", "copies",
            F.coalesce(F.col("at.next"), F.shiftleft("bucket", LEVEL_BITS)).alias("bucket"),
            F.coalesce(F.col("rest") - (F.col("at.after") - F.col("at.held")), "rest").alias("rest"),
            F.col("at.held").alias("held"))
        if level < LEVELS:
            found = found.drop("held")
    more = F.coalesce(F.abs(F.col("held") - F.col("rest")) < F.col("rest"), F.lit(False))
    return found.select("source", "source_size", "target", "copies",
                        (F.col("bucket") + more.cast("long")).alias("threshold"))


def _send(per_source: DataFrame) -> DataFrame:
    return F.broadcast(per_source) if per_source.count() <= SENT_SOURCES else per_source


def mix(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add source_size, target and copies to every document; columns of these names are replaced.

    copies is how often the mix takes the document: 0 up to max_repeats times. The sizes
    taken from a source differ from its target by no more than half of what one hash
    bucket in 2^30 holds, which is one document in nearly all cases.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    sized = cut_lineage(docs.select(F.col(source).alias("of_source"), _point(key).alias("point"), size.alias("size")))
    sizes = sized.groupBy(F.col("of_source").alias("source")).agg(F.sum("size").alias("source_size"))
    found = _thresholds(sized, source_targets(sizes, weights, share, max_repeats))
    found = _send(cut_lineage(found.select(F.struct("source").alias("_source"), F.struct("*").alias("_mix"))))
    rows = docs.select(*kept).withColumn("_point", _point(key)).withColumn("_own", F.struct(F.col(source).alias("source")))
    return rows.join(found, F.expr("_own <=> _source")).select(
        *kept, "_mix.source_size", "_mix.target",
        (F.col("_mix.copies") + (F.col("_point") < F.col("_mix.threshold")).cast("long")).alias("copies"))


def take_mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", **settings) -> DataFrame:
    """The documents of the mix with their own columns and values, each as often as the mix takes it."""
    rows, own = set_aside(docs, text, key, source)
    mixed = mix(rows, count_words(text), key, source, **settings).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(own)
