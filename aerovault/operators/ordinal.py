"""Consecutive numbering of rows in a global order without a single-partition window.

A serial key numbers rows 1, 2, ... in file order. ``row_number()`` over an
unpartitioned window would pull every row into one task; instead the rows are
range-partitioned on the order, numbered inside each partition, and shifted by the
row counts of the partitions before them (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# monotonically_increasing_id keeps the row's position within its partition in the low 33 bits.
_POSITION_BITS = (1 << 33) - 1


def ordered_parts(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows sorted over all partitions, with the partition ``_part`` and the rising position ``_pos`` in it.

    The rows are written once, so that everything computed from them agrees on one partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))))


def number_rows(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of ``order`` (which must be unique per row)."""
    local = ordered_parts(df, order, partitions)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    # One row per partition, so the broadcast is bounded by the partition count.
    return (
        local.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_start")
    )
