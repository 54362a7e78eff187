"""Text as typed values, with stricter rules than a cast has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import BIGINT, DOUBLE, INT, TIMESTAMP

# Text that a cast takes but that is no full timestamp or number is refused by its shape.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|UTC|[+-]\d{2}(:?\d{2})?)?$"
NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def typed_text(raw: Column, kind: str) -> Column:
    """Text as a value of a kind; null if it does not have the kind's shape."""
    if kind == DOUBLE:
        return F.when(raw.rlike(NUMBER_SHAPE), raw.try_cast("double"))
    if kind == TIMESTAMP:
        return F.when(raw.rlike(TIMESTAMP_SHAPE), raw.try_cast("timestamp"))
    if kind == BIGINT:
        return raw.try_cast("bigint")
    if kind == INT:
        return raw.try_cast("int")
    return raw
