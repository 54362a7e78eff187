"""Each row beside the row before it, for keys of any size.

A window per key would hand a key's whole history to one task, and one flight can hold a
tenth of all events. Rows are range-partitioned by key and order instead, so a long
history spans several partitions, and each partition hands its last row to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordinal import ordered_parts


def with_previous(df: DataFrame, key: list[str], order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the row before, null for the first row of a key.

    The key must not be null. ``order`` must settle the order of a key's rows.
    """
    local = ordered_parts(df, [*key, *order]).withColumn("_row", F.struct(*key, *columns))
    before = F.lag("_row").over(Window.partitionBy("_part").orderBy("_pos"))
    # One row per partition: the last row of the partition before.
    lasts = local.groupBy("_part").agg(F.max_by("_row", "_pos").alias("_row"))
    handed = lasts.select("_part", F.lag("_row").over(Window.orderBy("_part")).alias("_handed"))
    joined = local.withColumn("_before", before).join(F.broadcast(handed), "_part").withColumn(
        "_before", F.coalesce("_before", "_handed"))
    same_key = F.lit(True)
    for k in key:
        same_key = same_key & (F.col(f"_before.{k}") == F.col(k))
    return joined.select(*df.columns, F.when(same_key, F.struct(*[F.col(f"_before.{c}").alias(c) for c in columns])).alias(name))
