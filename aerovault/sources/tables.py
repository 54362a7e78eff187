"""Readers for the source snapshot tables, the change log and the CSV extract lines.

Every reader takes the folder the tables live in; a table is ``<folder>/<name>.parquet``.
Only the named columns are read, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..model import SOURCE_TABLES
from ..session import use_utc

CHANGE_LOG_DDL = "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, key string, value string"
EXTRACT_LINES_DDL = "file_name string, line_no bigint, line string"
PASSENGER_GROUPS_DDL = "passenger_id string, group_name string, assigned_at timestamp"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A snapshot table with the model's column order and types."""
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    if name in SOURCE_TABLES:
        spec = SOURCE_TABLES[name]
        df = df.select(*[df[c.name].cast(c.spark_type).alias(c.name) for c in spec.columns])
    return df


def read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change log in the message-log layout (topic, partition, offset, timestamp, key, value)."""
    use_utc(spark)
    return spark.read.schema(CHANGE_LOG_DDL).parquet(table_path(folder, "change_events"))


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(EXTRACT_LINES_DDL).parquet(table_path(folder, "extract_lines"))


def read_segment_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the seat, ticket segment and boarding pass files."""
    use_utc(spark)
    return spark.read.schema(EXTRACT_LINES_DDL).parquet(table_path(folder, "segment_extract_lines"))


def read_passenger_groups(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(PASSENGER_GROUPS_DDL).parquet(table_path(folder, "passenger_groups"))


def stream_change_log(spark: SparkSession, folder: str, file_glob: str = "change_events*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a stream: every new Parquet file in ``folder`` matching ``file_glob``.

    A match may also be a folder, as Spark writes a table; its files are read.
    """
    use_utc(spark)
    reader = spark.readStream.schema(CHANGE_LOG_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, file_glob))
