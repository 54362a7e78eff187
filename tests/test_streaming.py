"""Stream jobs: restart safety, held parents across batches, bookings state."""

import os
import tempfile

from pyspark.sql import functions as F
from aerovault.sources.tables import read_change_log, read_table
from aerovault.model import SOURCE_TABLES

SNAP = "2026-06-01 00:00:00"


def split_log(spark, folder, parts=3):
    """Write the change log as several files ordered by time, so the stream sees several batches."""
    out = tempfile.mkdtemp(prefix="split-log-")
    log = read_change_log(spark, folder)
    bounds = log.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("offset") <= edges[i + 1])
        log.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
        for f in os.listdir(os.path.join(out, f"part{i}")):
            if f.endswith(".parquet"):
                os.replace(os.path.join(out, f"part{i}", f), os.path.join(out, f"change_events_{i}.parquet"))
    return out


def test_stream_reads_a_log_that_is_a_folder_of_files(spark):
    from aerovault.sources.tables import stream_change_log

    folder = tempfile.mkdtemp(prefix="folder-log-")
    rows = spark.range(6, numPartitions=3).select(
        F.lit("postgres.public.airports").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2026-06-02").cast("timestamp").alias("timestamp"), F.lit("{}").alias("key"), F.lit("{").alias("value"))
    rows.write.parquet(os.path.join(folder, "change_events.parquet"))
    rows.write.parquet(os.path.join(folder, "other.parquet"))
    seen = []
    stream_change_log(spark, folder).writeStream.foreachBatch(
        lambda batch, _: seen.extend(r.offset for r in batch.collect())
    ).option("checkpointLocation", tempfile.mkdtemp(prefix="folder-log-ckpt-")).trigger(
        availableNow=True).start().awaitTermination()
    assert sorted(seen) == list(range(6))
