"""Data Vault loaders: three generic builders (hub, link, satellite) driven by the model.

Input to every builder is a frame of *loaded events* of one source table: the
table's typed columns plus ``load_dts`` and the log position (``src``, ``partition``,
``offset``; snapshot rows have ``src`` 0 and no position). Hubs and links are
insert-only: one row per business key or key pair with the load time of its first
event, computed with a grouped ``min`` that Spark pre-aggregates on the map side,
so a key that holds a large share of all events costs no more than any other.
Satellites append one row per loaded event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import json_string_value
from ..functions.keys import key_hash, link_hash, pad_char
from ..model import HUBS, JSON, LINKS, PARENT_CHECKS, REC_SRC, SATELLITES, SOURCE_TABLES, Hub, Link, Satellite
from . import cdc

def snapshot_events(snapshot: DataFrame, table: str, snapshot_ts) -> DataFrame:
    """Rows of a snapshot table as loadable events at ``snapshot_ts``.

    Rows with a null required column or an over-wide code load nothing, as for
    change events. Identical rows are collapsed where rows are counted (satellites).
    """
    spec = SOURCE_TABLES[table]
    rows = snapshot.select(*spec.column_names)
    problems = cdc.row_problems(spec, {c: F.col(c) for c in spec.column_names})
    cols = [pad_char(F.col(c.name), c.width).alias(c.name) if c.padded else F.col(c.name) for c in spec.columns]
    return rows.where(F.size(problems) == 0).select(
        *cols,
        F.lit("r").alias("op"),
        F.lit(0).alias("src"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(snapshot_ts).cast("timestamp").alias("load_dts"),
    )


def log_events(log: DataFrame, table: str, decoded: DataFrame | None = None) -> DataFrame:
    """Accepted insert, update and read events of a table from the change log."""
    spec = SOURCE_TABLES[table]
    ev = cdc.accepted_upserts(log, table, decoded)
    return ev.select(*spec.column_names, "op", F.lit(1).alias("src"), "partition", "offset", "load_dts")


def table_events(table: str, snapshot: DataFrame | None, log: DataFrame | None, snapshot_ts,
                 decoded: DataFrame | None = None) -> DataFrame:
    """Snapshot rows and accepted log events of one table, in one frame."""
    parts = []
    if snapshot is not None:
        parts.append(snapshot_events(snapshot, table, snapshot_ts))
    if log is not None:
        parts.append(log_events(log, table, decoded))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_parents(events: DataFrame, table: str, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Keep events whose parents are known; ``parent_keys[hub]`` has one column ``bk``."""
    for col, hub in PARENT_CHECKS.get(table, ()):
        events = events.join(parent_keys[hub].withColumnRenamed("bk", col), col, "left_semi")
    return events


def without_parents(events: DataFrame, table: str, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Events with at least one unknown parent (the complement of :func:`with_parents`)."""
    parts = [events.join(parent_keys[hub].withColumnRenamed("bk", col), col, "left_anti")
             for col, hub in PARENT_CHECKS.get(table, ())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def pending_events(events: dict[str, DataFrame]) -> DataFrame:
    """Messages (topic, partition, offset) whose parents none of the events bring."""
    parents = {h: hub_keys(events[HUBS[h].source], HUBS[h]) for checks in PARENT_CHECKS.values() for _, h in checks}
    waiting = [without_parents(events[t].where(F.col("src") == 1), t, parents).select(
        F.lit(SOURCE_TABLES[t].topic).alias("topic"), "partition", "offset") for t in PARENT_CHECKS]
    return reduce(DataFrame.unionByName, waiting)


def missing_parents(events: dict[str, DataFrame]) -> DataFrame:
    """For each parent row that no event brings, the messages that wait for it.

    Returns (parent_table, parent_key, waiting_events, released_events, first_waiting).
    Released events miss no other parent. A message counts once for each parent that it misses.
    """
    parents = [hub_keys(events[HUBS[h].source], HUBS[h]).select(F.lit(HUBS[h].source).alias("parent_table"), F.col("bk").alias("parent_key"))
               for h in sorted({h for checks in PARENT_CHECKS.values() for _, h in checks})]
    wanted = []
    for t, checks in PARENT_CHECKS.items():
        needs = F.array_distinct(F.array(*[
            F.struct(F.lit(HUBS[h].source).alias("parent_table"), F.col(c).alias("parent_key")) for c, h in checks]))
        wanted.append(events[t].where(F.col("src") == 1).select(
            F.lit(t).alias("table_name"), "partition", "offset", "load_dts", F.inline(needs)))
    place = ["table_name", "partition", "offset"]
    missing = reduce(DataFrame.unionByName, wanted).join(
        reduce(DataFrame.unionByName, parents), ["parent_table", "parent_key"], "left_anti").dropDuplicates(
        [*place, "parent_table", "parent_key"])
    # At most three rows per message.
    missed = missing.groupBy(*place).agg(F.count("*").alias("missed"))
    return missing.join(missed, place).groupBy("parent_table", "parent_key").agg(
        F.count("*").alias("waiting_events"), F.count_if(F.col("missed") == 1).alias("released_events"),
        F.min("load_dts").alias("first_waiting"))


def hub_keys(events: DataFrame, hub: Hub) -> DataFrame:
    return events.select(F.col(hub.column).alias("bk")).where(F.col("bk").isNotNull()).distinct()


def build_hub(events: DataFrame, hub: Hub) -> DataFrame:
    bk = F.col(hub.column)
    first = events.where(bk.isNotNull()).groupBy(bk.alias(hub.bk_col)).agg(F.min("load_dts").alias("hub_load_dts"))
    return first.select(
        key_hash(F.col(hub.bk_col)).alias(hub.hash_col), hub.bk_col, "hub_load_dts",
        F.lit(REC_SRC).alias("hub_rec_src"))


def build_link(events: DataFrame, link: Link, with_position: bool = False) -> DataFrame:
    """One row per pair of keys; ``with_position`` adds the log position of the event that brought it first."""
    (h1, c1), (h2, c2) = link.ends
    hub1, hub2 = HUBS[h1], HUBS[h2]
    pairs = (
        events.where(F.col(c1).isNotNull() & F.col(c2).isNotNull())
        .groupBy(F.col(c1).alias(hub1.bk_col), F.col(c2).alias(hub2.bk_col))
        .agg(F.min(F.struct("load_dts", "src", "partition", "offset")).alias("_first"))
    )
    k1, k2 = key_hash(F.col(hub1.bk_col)), key_hash(F.col(hub2.bk_col))
    position = [F.col(f"_first.{c}").alias(f"lnk_{c}") for c in ("src", "partition", "offset")] if with_position else []
    return pairs.select(
        link_hash(k1, k2).alias(link.hash_col), k1.alias(hub1.hash_col), k2.alias(hub2.hash_col),
        hub1.bk_col, hub2.bk_col, F.col("_first.load_dts").alias("lnk_load_dts"), F.lit(REC_SRC).alias("lnk_rec_src"), *position)


def unique_events(events: DataFrame, table: str) -> DataFrame:
    """Each snapshot row and each log message once."""
    spec = SOURCE_TABLES[table]
    snap = events.where(F.col("src") == 0).dropDuplicates(spec.column_names)
    log = events.where(F.col("src") == 1).dropDuplicates(["partition", "offset"])
    return snap.unionByName(log)


def parent_hash(sat: Satellite) -> tuple[str, Column]:
    if sat.parent in HUBS:
        hub = HUBS[sat.parent]
        return hub.hash_col, key_hash(F.col(hub.column))
    link = LINKS[sat.parent]
    (_, c1), (_, c2) = link.ends
    return link.hash_col, link_hash(key_hash(F.col(c1)), key_hash(F.col(c2)))


def build_satellite(events: DataFrame, sat: Satellite, with_position: bool = False) -> DataFrame:
    """One row per loaded event; JSON columns are stored as a JSON string value.

    ``with_position`` keeps the event's log position (src, partition, offset) so the
    latest row per parent can be chosen when two share a load time.
    """
    spec = SOURCE_TABLES[sat.source]
    hash_name, hash_col = parent_hash(sat)
    # One row per event: identical snapshot rows once, a message delivered twice once.
    events = unique_events(events, sat.source)
    attrs = []
    for a in sat.sub_key + sat.attributes:
        c = F.col(a)
        attrs.append((json_string_value(c) if spec.column(a).kind == JSON else c).alias(a))
    extra = [F.col("src").alias("sat_src"), F.col("partition").alias("sat_partition"),
             F.col("offset").alias("sat_offset")] if with_position else []
    out = events.select(hash_col.alias(hash_name), *attrs, F.col("load_dts").alias("sat_load_dts"),
                        F.lit(REC_SRC).alias("sat_rec_src"), *extra)
    if sat.sub_key:
        out = out.dropDuplicates([hash_name, *sat.sub_key, "sat_load_dts"])
    return out


def sources_needed(names) -> set[str]:
    """Source tables whose events the given vault tables need, parents included."""
    out = set()
    for name in names:
        obj = HUBS.get(name) or LINKS.get(name) or SATELLITES[name]
        out.add(obj.source)
        out |= {HUBS[h].source for _, h in PARENT_CHECKS.get(obj.source, ())}
    return out


def loaded_events(events: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the parent checks: a flight needs both airports and its aircraft, a ticket its
    booking and a seat its aircraft, each known from any event of the input."""
    hubs = {h for t in events for _, h in PARENT_CHECKS.get(t, ())}
    parents = {h: hub_keys(events[HUBS[h].source], HUBS[h]) for h in hubs}
    return {t: with_parents(df, t, parents) for t, df in events.items()}


def build_tables(loaded: dict[str, DataFrame], names, with_position: bool = False) -> dict[str, DataFrame]:
    """The named vault tables from loaded events."""
    out = {}
    for name in names:
        if name in HUBS:
            out[name] = build_hub(loaded[HUBS[name].source], HUBS[name])
        elif name in LINKS:
            out[name] = build_link(loaded[LINKS[name].source], LINKS[name], with_position)
        else:
            out[name] = build_satellite(loaded[SATELLITES[name].source], SATELLITES[name], with_position)
    return out


def build_vault(loaded: dict[str, DataFrame], with_position: bool = False) -> dict[str, DataFrame]:
    """All twenty vault tables from loaded events per source table."""
    out: dict[str, DataFrame] = {}
    for name, hub in HUBS.items():
        out[name] = build_hub(loaded[hub.source], hub)
    for name, link in LINKS.items():
        out[name] = build_link(loaded[link.source], link)
    for name, sat in SATELLITES.items():
        out[name] = build_satellite(loaded[sat.source], sat, with_position)
    return out


def vault_from_sources(snapshots: dict[str, DataFrame] | None, log: DataFrame | None, snapshot_ts,
                       with_position: bool = False) -> dict[str, DataFrame]:
    """The whole vault, lazily, from snapshot tables and/or a change log."""
    events = {
        t: table_events(t, (snapshots or {}).get(t), log, snapshot_ts)
        for t in SOURCE_TABLES
    }
    return build_vault(loaded_events(events), with_position)


def vault_table(snapshots: dict[str, DataFrame] | None, log: DataFrame | None, snapshot_ts, name: str,
                with_position: bool = False) -> DataFrame:
    """One vault table, computing only the events it needs."""
    if name in HUBS:
        source = HUBS[name].source
    elif name in LINKS:
        source = LINKS[name].source
    else:
        source = SATELLITES[name].source
    needed = {source} | {HUBS[h].source for _, h in PARENT_CHECKS.get(source, ())}
    events = {t: table_events(t, (snapshots or {}).get(t), log, snapshot_ts) for t in needed}
    parents = {h: hub_keys(events[HUBS[h].source], HUBS[h]) for _, h in PARENT_CHECKS.get(source, ())}
    ev = with_parents(events[source], source, parents)
    if name in HUBS:
        return build_hub(ev, HUBS[name])
    if name in LINKS:
        return build_link(ev, LINKS[name], with_position)
    return build_satellite(ev, SATELLITES[name], with_position)
