"""Chooses labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on, at most.
FIT_ROWS = 20_000


def remainder(key: str, parts: int) -> Column:
    """A fixed part of 0 to parts - 1 for each key, from the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string")) % parts


def with_labels(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """All labelled documents with their label as a whole number. Null labels and keys are left out; of several labels of a key one is used."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.col(label).cast("int")).alias("label"))
    return docs.join(known, key)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (text, label) of up to `rows` labelled documents, chosen by a hash of their key.

    The chosen labels are few enough to be sent to every executor, so documents are not
    shuffled. Null labels and keys are left out; of several labels of a key one is used.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropDuplicates(["_key"]).orderBy(
        F.xxhash64("_key"), "_key").limit(rows)
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), "label")
