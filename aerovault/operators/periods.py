"""Periods in which a row exists and some of its columns stay the same, from a snapshot and the events after it.

One key can hold a tenth of all events, so neither its events nor its periods meet in one
task: neighbours are compared across range partitions, and periods are numbered over the
whole order, less the number of the key's first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import SOURCE_TABLES
from .current import snapshot_rows
from .ordinal import number_rows
from .previous import with_previous


def unchanged_periods(snapshot: DataFrame, events: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows (key, period, columns, valid_from, valid_to), one per longest period without a change of ``columns``.

    ``events`` are the decoded messages of the table, of which upserts and deletes count, each offset once.
    Periods are numbered from 1 per key. valid_from is null if the snapshot began the period, valid_to
    if it still lasts. A row that is deleted and created again begins a new period.
    """
    (key,) = SOURCE_TABLES[table].key
    state = F.struct(*columns)
    changes = events.where(F.col("event_status").isin("upsert", "delete")).select(
        key, F.col("offset").cast("bigint").alias("at"), F.col("load_dts").alias("since"),
        F.when(F.col("event_status") == "upsert", state).alias("state")).dropDuplicates([key, "at"])
    start = snapshot_rows(snapshot, table).where(F.col(key).isNotNull()).select(
        key, F.lit(-1).cast("bigint").alias("at"), F.lit(None).cast("timestamp").alias("since"), state.alias("state"))
    edges = with_previous(start.unionByName(changes), [key], ["at"], ["state"]).where(
        ~F.col("state").eqNullSafe(F.col("previous.state"))).drop("previous").withColumn("back", -F.col("at"))
    periods = with_previous(edges, [key], ["back"], ["since"], "next").where("state is not null")
    numbered = number_rows(periods, [key, "at"], "number")
    first = numbered.groupBy(key).agg(F.min("number").alias("first"))
    return numbered.join(first, key).select(
        key, (F.col("number") - F.col("first") + 1).alias("period"), "state.*", F.col("since").alias("valid_from"),
        F.col("next.since").alias("valid_to"))
