"""Column expressions for business keys and their vault hashes.

A hub hash is the lower-case hex MD5 of the key's text; a link hash is the MD5 of
its two hub hashes written one after the other, in the link's order. All of it is
built from Spark's own expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the fixed-width ticket number column.
TICKET_NO_WIDTH = 13


def pad_char(col: Column, width: int) -> Column:
    """Blank-pad text to a fixed width, as a char(n) column stores it.

    Longer text is returned unchanged so that width checks can still reject it.
    """
    return F.when(F.length(col) < width, F.rpad(col, width, " ")).otherwise(col)


def pad_ticket(col: Column) -> Column:
    return pad_char(col, TICKET_NO_WIDTH)


def key_hash(col: Column) -> Column:
    """MD5 of a key's text; integers hash their decimal text."""
    return F.md5(col.cast("string"))


def link_hash(first_hash: Column, second_hash: Column) -> Column:
    """MD5 of two hub hashes concatenated in order, with no separator."""
    return F.md5(F.concat(first_hash, second_hash))
