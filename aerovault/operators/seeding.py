"""First load of tables from extract lines, with the declared keys and references enforced.

Of the lines that can be read, the first of each key loads if its parents have loaded. So
tables load parents first, and a row whose parent was left out is left out too, down
the whole graph of references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import SourceTable

MALFORMED, REPEATED, DUPLICATE_KEY, ORPHAN = "malformed", "repeated", "duplicate_key", "orphan"
POSITION = ["file_name", "line_no"]


def settle_lines(parsed: DataFrame, key: list[str]) -> DataFrame:
    """Add ``outcome`` to parsed lines: why a line cannot load, null for the first good line of its key.

    Needs file_name, line_no, text, reason (null for a good line) and the key columns. An
    empty key leaves only equal lines out.
    """
    place = F.struct(*POSITION)
    good = parsed.where(F.col("reason").isNull())

    def later(lines: DataFrame, columns: list[str], name: str) -> DataFrame:
        """Flag the lines that are not the first good one with their values in columns."""
        first = good.groupBy(*columns).agg(F.min(place).alias("_first"))
        return lines.join(first, columns).withColumn(name, F.col("_first") < place).drop("_first")

    settled = later(good, ["text"], "_repeated")
    settled = later(settled, key, "_taken") if key else settled.withColumn("_taken", F.lit(False))
    outcome = F.when(F.col("_repeated"), REPEATED).when(F.col("_taken"), DUPLICATE_KEY)
    return settled.withColumn("outcome", outcome).drop("_repeated", "_taken").unionByName(
        parsed.where(F.col("reason").isNotNull()).withColumn("outcome", F.lit(MALFORMED)))


def flag_orphans(rows: DataFrame, spec: SourceTable, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``orphan``: true if a reference of the table finds no loaded row. Loaded tables hold each key once."""
    found: list[Column] = []
    for i, ref in enumerate(spec.references):
        parent = loaded[ref.parent].select(*[F.col(c).alias(f"_{i}_{c}") for c in ref.parent_columns], F.lit(True).alias(f"_found_{i}"))
        rows = rows.join(parent, [F.col(c) == F.col(f"_{i}_{p}") for c, p in zip(ref.columns, ref.parent_columns)], "left").drop(
            *[f"_{i}_{c}" for c in ref.parent_columns])
        found.append(F.col(f"_found_{i}").isNotNull())
    return rows.withColumn("orphan", ~reduce(Column.__and__, found, F.lit(True))).drop(*[f"_found_{i}" for i in range(len(found))])
