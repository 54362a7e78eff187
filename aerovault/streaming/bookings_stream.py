"""Bookings change stream: first-seen keys and a merge-on-read current table.

Each micro-batch writes only what it changes: the first event of keys never seen
before, and the newest event per key of the batch (deletes included). The current
table is the newest committed change per key laid over the snapshot, so no batch
rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import SOURCE_TABLES
from ..operators import cdc
from ..operators.current import snapshot_rows
from ..sources.tables import stream_change_log
from .store import BatchStore

FIRST_SEEN = "first_seen"
CHANGES = "changes"
TABLE = "bookings"


class BookingsStreamWriter:
    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if batch_id in store.refresh():
            return
        spec = SOURCE_TABLES[TABLE]
        ev = cdc.decode_table(batch, TABLE).where(F.col("event_status").isin("upsert", "delete"))
        first = (
            ev.where(F.col("event_status") == "upsert")
            .groupBy("book_ref")
            .agg(F.min_by(F.struct("offset", "load_dts"), F.col("offset")).alias("_f"))
            .select("book_ref", F.col("_f.offset").alias("first_offset"), F.col("_f.load_dts").alias("first_timestamp"))
        )
        seen = store.read(FIRST_SEEN)
        if seen is not None:
            first = first.join(seen.select("book_ref"), "book_ref", "left_anti")
        others = [c for c in spec.column_names if c not in spec.key]
        latest = ev.groupBy("book_ref").agg(
            F.max_by(F.struct("event_status", "offset", "partition", *others),
                     F.struct("offset", "partition")).alias("_r")
        ).select("book_ref", *[F.col(f"_r.{c}").alias(c) for c in ["event_status", "offset", "partition", *others]])
        store.write(FIRST_SEEN, first, batch_id)
        store.write(CHANGES, latest, batch_id)
        store.commit(batch_id)


def run_bookings_stream(spark: SparkSession, log_dir: str, store_root: str, checkpoint: str,
                        file_glob: str = "change_events*.parquet") -> BatchStore:
    store = BatchStore(spark, store_root)
    stream = stream_change_log(spark, log_dir, file_glob).where(F.col("topic") == SOURCE_TABLES[TABLE].topic)
    query = (
        stream.writeStream.foreachBatch(BookingsStreamWriter(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.refresh()
    return store


def first_seen(store: BatchStore) -> DataFrame:
    df = store.read(FIRST_SEEN)
    if df is None:
        return store.spark.createDataFrame([], "book_ref string, first_offset bigint, first_timestamp timestamp")
    return df.select("book_ref", "first_offset", "first_timestamp")


def current_bookings(store: BatchStore, snapshot: DataFrame | None) -> DataFrame:
    """Newest committed change per book_ref over the snapshot; deletes remove the key."""
    spec = SOURCE_TABLES[TABLE]
    others = [c for c in spec.column_names if c not in spec.key]
    changes = store.read(CHANGES)
    if changes is None:
        return snapshot_rows(snapshot, TABLE) if snapshot is not None else None
    latest = changes.groupBy("book_ref").agg(
        F.max_by(F.struct("event_status", *others), F.struct("offset", "partition")).alias("_r")
    ).select("book_ref", *[F.col(f"_r.{c}").alias(c) for c in ["event_status", *others]])
    live = latest.where(F.col("event_status") == "upsert").select(*spec.column_names)
    if snapshot is None:
        return live
    untouched = snapshot_rows(snapshot, TABLE).join(latest.select("book_ref"), "book_ref", "left_anti")
    return untouched.unionByName(live)
