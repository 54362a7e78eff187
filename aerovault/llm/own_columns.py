"""Keeps the columns of a table apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The table with all but the used columns under private names, and the columns that give it its own names again."""
    names = {c: c if c in used else f"_column{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[docs[c].alias(name) for c, name in names.items()])
    return renamed, [F.col(name).alias(c) for c, name in names.items()]
