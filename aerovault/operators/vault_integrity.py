"""Keys and references of the vault tables.

The hashes of a hub or link are counted wherever they stand: as the key of their own table,
or as a reference from another. A key that stands twice and a reference without a key show up
in the same counts, without a join per reference. The rows of satellites, which nothing refers
to, are only counted by their own key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import HUBS, LINKS, SATELLITES

PRIMARY_KEY, FOREIGN_KEY = "primary_key", "foreign_key"


def _hash_column(name: str) -> str:
    return (HUBS.get(name) or LINKS[name]).hash_col


def _places(owner: str, names) -> list[tuple[str, str]]:
    """The (table, column) pairs that hold hashes of a hub or link, its own key first."""
    column = _hash_column(owner)
    links = [name for name in names if name in LINKS and owner in [hub for hub, _ in LINKS[name].ends]]
    satellites = [name for name in names if name in SATELLITES and SATELLITES[name].parent == owner]
    return [(name, column) for name in [owner, *links, *satellites]]


def _broken(table: str, rule: str, column: str, row_count, load_dts=None):
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col("hash_value"),
        (F.lit(None) if load_dts is None else load_dts).cast("timestamp").alias("load_dts"), row_count.alias("row_count"))


def _broken_hashes(owner: str, vault: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of a hub or link, and references to it that have no key there."""
    places = _places(owner, vault)
    hashes = reduce(DataFrame.unionByName, [
        vault[table].select(F.col(column).alias("hash_value"), F.lit(i).alias("place")) for i, (table, column) in enumerate(places)])
    counts = hashes.where(F.col("hash_value").isNotNull()).groupBy("hash_value").agg(
        *[F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(len(places))])
    keys = F.col("n0")
    faults = [F.when(keys > 1, _broken(*_with_rule(places[0], PRIMARY_KEY), keys))]
    faults += [F.when((keys == 0) & (F.col(f"n{i}") > 0), _broken(*_with_rule(place, FOREIGN_KEY), F.col(f"n{i}")))
               for i, place in enumerate(places) if i]
    return counts.where(keys != 1).select(F.inline(F.array_compact(F.array(*faults))))


def _with_rule(place: tuple[str, str], rule: str) -> tuple[str, str, str]:
    table, column = place
    return table, rule, column


def _repeated_rows(name: str, table: DataFrame) -> DataFrame:
    """Rows of a satellite that share their parent, load time and sub-key."""
    sat = SATELLITES[name]
    column = _hash_column(sat.parent)
    counts = table.where(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("hash_value"), "sat_load_dts", *sat.sub_key).agg(F.count("*").alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.inline(F.array(_broken(name, PRIMARY_KEY, column, F.col("row_count"), F.col("sat_load_dts")))))


def audit_vault(vault: dict[str, DataFrame]) -> DataFrame:
    """Each value that breaks a key or a reference: (table_name, rule, column_name, hash_value, load_dts, row_count).

    Hubs and links are unique in their hash, satellites in their parent's hash and load
    time (and the seat, for seats). Every hash of another table must exist there.
    row_count is the number of rows of the table that share the value. Null hashes refer to nothing.
    """
    return reduce(DataFrame.unionByName, [
        _repeated_rows(name, table) if name in SATELLITES else _broken_hashes(name, vault) for name, table in vault.items()])
