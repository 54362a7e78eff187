"""Reads topics as a stream and keeps the ranges of offsets that were delivered."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import positions
from ..sources.tables import stream_change_log
from .store import BatchStore

DELIVERED = "delivered"


class PositionsWriter:
    """Merges the offsets of each micro-batch into the ranges of the batch before."""

    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        committed = self.store.refresh()
        if batch_id in committed:
            return
        ranges = positions.offset_ranges(batch)
        if committed:
            earlier = self.store.read(DELIVERED, only=committed[-1])
            ranges = positions.merge_ranges(ranges.unionByName(earlier.drop("batch_id")))
        self.store.write(DELIVERED, ranges, batch_id)
        self.store.commit(batch_id)


def run_positions_stream(spark: SparkSession, log_dir: str, store_root: str, checkpoint: str, topics: Iterable[str],
                         file_glob: str = "change_events*.parquet", max_files_per_trigger: int | None = None) -> BatchStore:
    """Read the named topics from their earliest offset, or from where an earlier run with this checkpoint stopped."""
    store = BatchStore(spark, store_root)
    stream = stream_change_log(spark, log_dir, file_glob, max_files_per_trigger).where(F.col("topic").isin(list(topics)))
    stream.writeStream.foreachBatch(PositionsWriter(store)).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    store.refresh()
    return store


def delivered_ranges(store: BatchStore) -> DataFrame:
    """(topic, partition, first_offset, last_offset) of everything delivered so far."""
    committed = store.committed()
    if not committed:
        return store.spark.createDataFrame([], "topic string, partition int, first_offset bigint, last_offset bigint")
    return store.read(DELIVERED, only=committed[-1]).select("topic", "partition", "first_offset", "last_offset")
