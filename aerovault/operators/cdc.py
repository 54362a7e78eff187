"""Change-data-capture operators over a log in the message-log layout.

The log has one row per message: topic, partition, offset, timestamp (append time),
key and value, where value is a JSON envelope
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_ms"}}`` or null
for a tombstone. Everything here is a column expression or a shuffle on a
well-spread key; the hot source key (one flight rewritten over and over) only ever
meets partial aggregation, never a window or a single-key join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsontext import is_json, whole_json
from ..functions.keys import pad_char
from ..functions.typedtext import typed_text
from ..model import BIGINT, DOUBLE, INT, SOURCE_TABLES, TIMESTAMP, TOPIC_PREFIX, SourceTable

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
UPSERT_OPS = ("r", "c", "u")

# Kinds of faults that keep a message from loading.
NOT_JSON, NO_IMAGE = "not JSON", "no after-image"
ABSENT, MISSING, TOO_LONG, UNREADABLE = "absent column", "null required value", "over-wide value", "unparsable value"

# Envelope as read by the loaders. Row images are kept as JSON text here and parsed
# per table, so an image's columns can be told apart as absent, null or present.
ENVELOPE = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("before", T.StringType()),
    ])),
])
IMAGE = T.MapType(T.StringType(), T.StringType())
# Envelope as decoded for loading: both row images as maps of column text, parsed in one pass.
ENVELOPE_IMAGES = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("after", IMAGE),
        T.StructField("before", IMAGE),
    ])),
])

# Capture include pattern and topic router defaults of the connector configuration.
DEFAULT_INCLUDE = "public.(.*)"
DEFAULT_SERVER = "postgres"
DEFAULT_ROUTE_PATTERN = "pg-dev.public.(.*)"
DEFAULT_ROUTE_REPLACEMENT = "data.cdc.dbname"


def source_topics() -> list[str]:
    return [t.topic for t in SOURCE_TABLES.values()]


def table_filter(log: DataFrame, include: str = DEFAULT_INCLUDE, server: str = DEFAULT_SERVER) -> DataFrame:
    """Rows whose topic is ``<server>.`` followed by a ``schema.table`` the include pattern matches whole."""
    prefix = f"{server}."
    rest = F.expr(f"substring(topic, {len(prefix) + 1})")
    return log.where(F.col("topic").startswith(prefix) & rest.rlike(f"^(?:{include})$"))


def topic_rewrite(log: DataFrame, pattern: str = DEFAULT_ROUTE_PATTERN,
                  replacement: str = DEFAULT_ROUTE_REPLACEMENT) -> DataFrame:
    """Rename topics the anchored pattern matches whole; other rows keep their topic."""
    anchored = f"^(?:{pattern})$"
    topic = F.when(F.col("topic").rlike(anchored), F.regexp_replace("topic", anchored, replacement)).otherwise(
        F.col("topic"))
    return log.withColumn("topic", topic).select(*LOG_COLUMNS)


def dispatch(log: DataFrame) -> dict[str, DataFrame]:
    """One frame per source table, by exact topic name; other topics are skipped."""
    return {name: log.where(F.col("topic") == spec.topic) for name, spec in SOURCE_TABLES.items()}


def dispatch_counts(log: DataFrame) -> DataFrame:
    """Distinct (partition, offset) messages per mapped source table; tables with none get 0."""
    spark = log.sparkSession
    names = spark.createDataFrame([(n, f"{TOPIC_PREFIX}{n}") for n in SOURCE_TABLES], "table_name string, topic string")
    counts = (
        log.where(F.col("topic").isin(source_topics()))
        .select("topic", "partition", "offset").distinct()
        .groupBy("topic").agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        names.join(F.broadcast(counts), "topic", "left")
        .select("table_name", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    )


def parse_envelope(log: DataFrame) -> DataFrame:
    """Add ``op``, ``after_json`` and ``before_json``; ``envelope_ok`` is false for a value
    that is not JSON or has no payload object. Tombstones keep a null value."""
    env = whole_json(F.col("value"), ENVELOPE)
    return (
        log.withColumn("_env", env)
        .withColumn("op", F.col("_env.payload.op"))
        .withColumn("after_json", F.col("_env.payload.after"))
        .withColumn("before_json", F.col("_env.payload.before"))
        .withColumn("envelope_ok", F.col("value").isNotNull() & F.col("_env.payload").isNotNull())
        .drop("_env")
    )


def unwrap(log: DataFrame) -> DataFrame:
    """(topic, partition, offset, op, after_json) per distinct message of a source topic.

    Tombstones and values that are not JSON envelopes are left out; a delete has a null after_json.
    """
    return (
        parse_envelope(log.where(F.col("topic").isin(source_topics())))
        .where(F.col("envelope_ok"))
        .select("topic", "partition", "offset", "op", "after_json")
        .dropDuplicates(["topic", "partition", "offset"])
    )


def profile(log: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, offset range, tombstones and the value at the least offset."""
    # Counting keeps a few numbers per offset. Message texts are only read again at the least offsets.
    offsets = log.groupBy("topic", "partition", "offset").agg(F.max(F.col("value").isNull()).alias("tombstone"))
    counts = offsets.groupBy("topic", "partition").agg(
        F.count("offset").alias("events"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("tombstone") & F.col("offset").isNotNull()).alias("tombstones"),
    )
    first = F.broadcast(counts.select(*[F.col(c).alias(f"_{c}") for c in ("topic", "partition", "first_offset")]))
    at_first = (F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition").eqNullSafe(F.col("_partition"))
                & (F.col("offset") == F.col("_first_offset")))
    values = log.join(first, at_first).groupBy("_topic", "_partition").agg(F.min_by("value", "offset").alias("first_value"))
    return counts.join(
        F.broadcast(values), F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition").eqNullSafe(F.col("_partition")), "left"
    ).drop("_topic", "_partition")


def row_problems(spec: SourceTable, typed: dict[str, Column]) -> Column:
    """Reasons a typed row cannot load (a null required column, an over-wide code), as an array of text."""
    checks = []
    for c in spec.columns:
        v = typed[c.name]
        if not c.nullable:
            checks.append((v.isNull(), f"null {c.name}"))
        if c.width is not None and c.event_width:
            checks.append((F.length(v) > c.width, f"{c.name} longer than {c.width}"))
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))


def _fault(condition: Column, kind: str, detail: str) -> Column:
    return F.when(condition, F.struct(F.lit(kind).alias("kind"), F.lit(detail).alias("detail")))


def _faults(spec: SourceTable) -> Column:
    """What keeps a message of a table from loading: an array of (kind, detail).

    Reads the columns ``op``, ``_no_after`` and ``image`` (the row image as a map of column
    text). A delete only needs its key.
    """
    upsert, delete = [], []
    for c in spec.columns:
        text, present = F.col("image")[c.name], F.map_contains_key("image", c.name)
        unreadable = None
        if c.kind in (BIGINT, INT, DOUBLE, TIMESTAMP):
            unreadable = _fault(text.isNotNull() & typed_text(text, c.kind).isNull(), UNREADABLE, f"invalid {c.kind} in {c.name}")
        upsert.append(_fault(~present, ABSENT, f"absent column {c.name}"))
        if not c.nullable:
            upsert.append(_fault(present & text.isNull(), MISSING, f"null {c.name}"))
        if c.width is not None and c.event_width:
            upsert.append(_fault(F.length(text) > c.width, TOO_LONG, f"{c.name} longer than {c.width}"))
        if c.name in spec.key:
            delete.append(_fault(F.col("image").isNull() | text.isNull(), MISSING, f"delete without key {c.name}"))
        if unreadable is not None:
            upsert.append(unreadable)
            if c.name in spec.key:
                delete.append(unreadable)
    return (F.when(F.col("op") == "d", F.array_compact(F.array(*delete)))
            .when(F.col("_no_after"), F.array(_fault(F.lit(True), NO_IMAGE, "missing after-image")))
            .otherwise(F.array_compact(F.array(*upsert))))


def decode_log(log: DataFrame, tables: Iterable[str] = tuple(SOURCE_TABLES)) -> DataFrame:
    """Parse and check every message of some source tables, all of them in one pass over the log.

    One row per message: table_name, topic, partition, offset, load_dts (append time), op,
    image (the row as a map of column text; for a delete the row before it), event_status,
    faults, and for a rejected message its key and value as delivered. The status is

    * ``upsert`` or ``delete`` for a message that can be applied,
    * ``rejected`` for text that is no JSON, and for a row with faults,
    * ``tombstone`` for a null value,
    * ``other`` for JSON without one of the operations r, c, u and d.
    """
    specs = [SOURCE_TABLES[t] for t in tables]
    # As the output of a generator the envelope is parsed once a message. Otherwise a later
    # filter would be moved below it and parse it anew for each column that it looks at.
    parsed = log.where(F.col("topic").isin([spec.topic for spec in specs])).select(
        *LOG_COLUMNS, F.explode(F.array(whole_json(F.col("value"), ENVELOPE_IMAGES)["payload"])).alias("_p"))
    known = F.col("op").isin(*UPSERT_OPS, "d")
    staged = parsed.select(
        F.expr(f"substring(topic, {len(TOPIC_PREFIX) + 1})").alias("table_name"), *LOG_COLUMNS, F.col("_p.op").alias("op"),
        F.col("_p.after").isNull().alias("_no_after"),
        F.when(F.col("_p.op") == "d", F.col("_p.before")).otherwise(F.col("_p.after")).alias("image"))
    # Only text without an operation is parsed again, to tell other JSON from text that is none.
    not_json = F.col("value").isNotNull() & F.col("op").isNull() & ~is_json(F.col("value"))
    faults = F.when(not_json, F.array(_fault(F.lit(True), NOT_JSON, "value is not JSON")))
    for spec in specs:
        faults = faults.when(known & (F.col("topic") == spec.topic), _faults(spec))
    status = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.size("faults") > 0, F.lit("rejected"))
        .when(F.col("op") == "d", F.lit("delete"))
        .when(known, F.lit("upsert"))
        .otherwise(F.lit("other"))
    )
    checked = staged.withColumn("faults", faults).withColumn("event_status", status)
    rejected = F.col("event_status") == "rejected"
    return checked.select(
        "table_name", "topic", "partition", "offset", F.col("timestamp").alias("load_dts"), "op", "image", "event_status",
        "faults", F.when(rejected, F.col("key")).alias("key"), F.when(rejected, F.col("value")).alias("value"))


def fault_text(faults: Column) -> Column:
    """Faults in words."""
    return F.array_join(faults["detail"], "; ")


def table_rows(decoded: DataFrame, table: str) -> DataFrame:
    """The decoded messages of one table with its typed columns; char keys are padded.

    Also: op, partition, offset, load_dts, event_status (``upsert``, ``delete``, ``rejected``
    or ``tombstone``) and reason.
    """
    spec = SOURCE_TABLES[table]
    columns = []
    for c in spec.columns:
        value = typed_text(F.col("image")[c.name], c.kind)
        columns.append((pad_char(value, c.width) if c.padded else value).alias(c.name))
    return decoded.where((F.col("table_name") == table) & (F.col("event_status") != "other")).select(
        *columns, "op", "partition", "offset", "load_dts", "event_status",
        F.when(F.col("event_status") == "rejected", fault_text(F.col("faults"))).alias("reason"))


def decode_table(log: DataFrame, table: str) -> DataFrame:
    """The messages of one source table as typed rows, as :func:`table_rows` gives them."""
    return table_rows(decode_log(log, [table]), table)


def accepted_upserts(log: DataFrame, table: str, decoded: DataFrame | None = None) -> DataFrame:
    """Accepted insert, update and snapshot-read events of a table.

    ``decoded`` may hold the decoded log, to avoid decoding it again. A message delivered
    twice appears twice; consumers that count messages deduplicate on (partition, offset),
    while first-load and latest-state aggregates are unaffected by repeats and skip that shuffle.
    """
    rows = decode_table(log, table) if decoded is None else table_rows(decoded, table)
    return rows.where(F.col("event_status") == "upsert")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Every rejected message of a decoded log once, as delivered, with its faults and the reason in words.

    Rejected deletes are left out: they change nothing.
    """
    return decoded.where((F.col("event_status") == "rejected") & (F.coalesce("op", F.lit("")) != "d")).select(
        "topic", "partition", "offset", F.col("load_dts").alias("timestamp"), "key", "value", "faults",
        fault_text(F.col("faults")).alias("reason")).dropDuplicates(["topic", "partition", "offset"])


def rejects(log: DataFrame) -> DataFrame:
    """Every insert, update or read event of a source table that cannot load whole, with the reason."""
    return rejected_messages(decode_log(log)).select("topic", "partition", "offset", "reason")


# What becomes of a message, by status; upserts are split into loaded and pending.
OUTCOMES = {"upsert": "loaded", "rejected": "rejected", "delete": "deleted", "tombstone": "tombstones", "other": "skipped"}


def outcomes(log: DataFrame, decoded: DataFrame, pending: DataFrame) -> DataFrame:
    """Per topic of the log, the number of its messages and of those with each outcome; repeats count once.

    ``pending`` lists the accepted messages (topic, partition, offset) that wait for a parent.
    """
    place = ["topic", "partition", "offset"]
    # A delete that names no row is still a delete.
    status = F.when(F.col("op") == "d", F.lit("delete")).otherwise(F.col("event_status"))
    known = decoded.select(*place, status.alias("status")).unionByName(
        pending.select(*place, F.lit("pending").alias("status"))).unionByName(
        log.where(~F.col("topic").isin(source_topics())).select(*place, F.lit("other").alias("status")))
    # A pending message is also among the accepted ones; "pending" comes before "upsert".
    once = known.groupBy(*place).agg(F.min("status").alias("status"))
    counts = [F.count_if(F.col("status") == s).alias(name) for s, name in OUTCOMES.items()]
    return once.groupBy("topic").agg(
        F.count("*").alias("events"), F.count_if(F.col("status") == "pending").alias("pending"), *counts
    ).select("topic", "events", "loaded", "pending", "rejected", "deleted", "tombstones", "skipped")


def snapshot_events(df: DataFrame, table: str, key_col: str | None = None) -> DataFrame:
    """Initial read events of a snapshot table in the change-log value layout.

    ``after_json`` holds every column by name, nulls written out, timestamps as ISO-8601
    UTC text with microseconds, so parsing it gives back the row exactly.
    """
    spec = SOURCE_TABLES[table]
    key_col = key_col or spec.key[0]
    after = F.to_json(
        F.struct(*[F.col(c) for c in spec.column_names]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return df.select(*spec.column_names).distinct().select(key_col, F.lit("r").alias("op"), after.alias("after_json"))
