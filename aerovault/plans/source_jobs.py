"""Jobs over the source tables and the change log: log inspection, replicas and integrity."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import HUBS, PARENT_CHECKS, SOURCE_TABLES
from ..operators import cdc, current, integrity, periods
from ..operators import reports as R
from ..operators import vault as V
from ..session import scratch_path
from ..sources.tables import read_change_log, read_table

# Time the source snapshot was taken; snapshot rows load at this time.
SNAPSHOT_TS = "2026-06-01 00:00:00"
# Airports removed by the cascade example job: the busiest hub of the source data.
CASCADE_CODES = ("HSG",)


def _tables(spark, folder, names=None) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in (names or SOURCE_TABLES)}


# Change-log inspection


def cdc_table_filter(spark: SparkSession, folder: str, include: str = cdc.DEFAULT_INCLUDE) -> DataFrame:
    return cdc.table_filter(read_change_log(spark, folder), include)


def cdc_topic_rewrite(spark: SparkSession, folder: str, pattern: str = cdc.DEFAULT_ROUTE_PATTERN,
                      replacement: str = cdc.DEFAULT_ROUTE_REPLACEMENT) -> DataFrame:
    return cdc.topic_rewrite(read_change_log(spark, folder), pattern, replacement)


def cdc_topic_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.dispatch_counts(read_change_log(spark, folder))


def cdc_envelope_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.unwrap(read_change_log(spark, folder))


def cdc_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.rejects(read_change_log(spark, folder))


def staged_log(log: DataFrame, path: str, tables=tuple(SOURCE_TABLES)) -> DataFrame:
    """The decoded messages of some source tables written once, by table, for jobs that load several tables from them."""
    decoded = cdc.decode_log(log, tables)
    decoded.write.mode("overwrite").partitionBy("table_name").parquet(path)
    # With its schema given, a log without messages of these tables reads as empty.
    return log.sparkSession.read.schema(decoded.schema).parquet(path)


def _parent_checked_events(spark: SparkSession, folder: str, log: DataFrame, decoded: DataFrame, snapshot_ts) -> dict[str, DataFrame]:
    """Events of the tables whose rows need parents, and of those parents."""
    needed = set(PARENT_CHECKS) | {HUBS[h].source for checks in PARENT_CHECKS.values() for _, h in checks}
    return {t: V.table_events(t, read_table(spark, folder, t), log, snapshot_ts, decoded) for t in needed}


def change_log_outcomes(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Per topic, what became of each message: loaded, waiting for a parent, rejected, deleted, a tombstone or skipped.

    The log is decoded once. Messages wait if the snapshot and the whole log never bring their parent.
    """
    log = read_change_log(spark, folder)
    decoded = staged_log(log, scratch_path(spark, "decoded-log"))
    return cdc.outcomes(log, decoded, V.pending_events(_parent_checked_events(spark, folder, log, decoded, snapshot_ts)))


def missing_parent_backlog(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Parent rows that never arrived, with the events that wait for each, so that they can be fetched from the source."""
    log = read_change_log(spark, folder)
    decoded = staged_log(log, scratch_path(spark, "decoded-log"))
    return V.missing_parents(_parent_checked_events(spark, folder, log, decoded, snapshot_ts))


def cdc_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.profile(read_change_log(spark, folder))


def cdc_snapshot_events(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.snapshot_events(read_table(spark, folder, "flights"), "flights")


# Replicas


def current_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return current.current_state(read_table(spark, folder, table), read_change_log(spark, folder), table)


def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "flights")


def current_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "bookings")


def current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "tickets")


def current_ticket_flights(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "ticket_flights")


def flight_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which route and aircraft each flight had from when to when."""
    events = cdc.decode_table(read_change_log(spark, folder), "flights")
    return periods.unchanged_periods(read_table(spark, folder, "flights"), events, "flights",
                                     ["departure_airport", "arrival_airport", "aircraft_code"])


def replica_current_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the current rows of all eight source tables; (table_name, live_rows, changed_keys, deleted_keys).

    The log is decoded once for all tables.
    """
    out_dir = out_dir or scratch_path(spark, "replica")
    log = read_change_log(spark, folder)
    decoded = staged_log(log, os.path.join(out_dir, "_decoded"))
    parts = []
    for t in SOURCE_TABLES:
        path = os.path.join(out_dir, t)
        current.current_state(read_table(spark, folder, t), log, t, decoded=decoded).write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count("*").alias("live_rows")).select(F.lit(t).alias("table_name"), "live_rows"))
    keys = [current.latest_events(decoded, t).agg(
        F.count("*").alias("changed_keys"), F.count_if(F.col("event_status") == "delete").alias("deleted_keys")
    ).select(F.lit(t).alias("table_name"), "changed_keys", "deleted_keys") for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts).join(reduce(DataFrame.unionByName, keys), "table_name")


def replica_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings against the copy rebuilt from the change log alone: missing, extra and changed keys."""
    copy = current.current_state(None, read_change_log(spark, folder), "bookings",
                                 order=("load_dts", "partition", "offset"))
    cols = ["book_date", "total_amount"]
    return current.reconcile(read_table(spark, folder, "bookings"), copy, ["book_ref"], cols)


def airport_traffic_from_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Airport traffic on the replica state of airports, flights and ticket_flights."""
    return R.airport_traffic(current_table(spark, folder, "airports"), current_table(spark, folder, "flights"),
                             current_table(spark, folder, "ticket_flights"))


# Integrity


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(_tables(spark, folder, integrity.NOT_NULL_TABLES))


def check_type_width(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_type_width(_tables(spark, folder, integrity.TYPE_WIDTH_TABLES))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_key(_tables(spark, folder, integrity.PRIMARY_KEY_TABLES))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_key(_tables(spark, folder))


def source_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.integrity_audit(_tables(spark, folder))


def cascade_delete(spark: SparkSession, folder: str, codes=CASCADE_CODES) -> DataFrame:
    t = _tables(spark, folder, integrity.CASCADES)
    return integrity.cascade_delete(t["airports"], t["flights"], t["ticket_flights"], t["boarding_passes"],
                                    list(codes))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs above return.

CDC_TABLE_FILTER_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM change_events
WHERE starts_with(topic, 'postgres.') AND regexp_full_match(substr(topic, 10), 'public.(.*)')
"""

CDC_TOPIC_REWRITE_SQL = """
SELECT CASE WHEN regexp_full_match(topic, 'pg-dev.public.(.*)') THEN 'data.cdc.dbname' ELSE topic END AS topic,
       "partition", "offset", "timestamp", key, value
FROM change_events
"""

CDC_TOPIC_DISPATCH_SQL = """
WITH t(table_name) AS (VALUES ('airports'), ('aircrafts'), ('seats'), ('flights'), ('bookings'), ('tickets'),
                              ('ticket_flights'), ('boarding_passes')),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM change_events),
c AS (SELECT topic, count(*) AS n FROM m GROUP BY topic)
SELECT t.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS events
FROM t LEFT JOIN c ON c.topic = 'postgres.public.' || t.table_name
"""

CDC_TOPIC_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM change_events)
SELECT topic, "partition", count(*) AS events, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, arg_min_null(value, "offset") AS first_value
FROM m GROUP BY topic, "partition"
"""

CHECK_NOT_NULL_SQL = """
WITH f AS (SELECT coalesce(CAST(flight_id AS VARCHAR), '') AS k, * FROM flights),
t AS (SELECT coalesce(ticket_no, '') AS k, * FROM tickets),
tf AS (SELECT coalesce(ticket_no, '') || '|' || coalesce(CAST(flight_id AS VARCHAR), '') AS k, * FROM ticket_flights),
b AS (SELECT coalesce(book_ref, '') AS k, * FROM bookings)
SELECT 'flights' AS table_name, 'flight_id' AS column_name, k AS row_key FROM f WHERE flight_id IS NULL
UNION ALL SELECT 'flights', 'flight_no', k FROM f WHERE flight_no IS NULL
UNION ALL SELECT 'flights', 'scheduled_departure', k FROM f WHERE scheduled_departure IS NULL
UNION ALL SELECT 'flights', 'scheduled_arrival', k FROM f WHERE scheduled_arrival IS NULL
UNION ALL SELECT 'flights', 'departure_airport', k FROM f WHERE departure_airport IS NULL
UNION ALL SELECT 'flights', 'arrival_airport', k FROM f WHERE arrival_airport IS NULL
UNION ALL SELECT 'flights', 'status', k FROM f WHERE status IS NULL
UNION ALL SELECT 'flights', 'aircraft_code', k FROM f WHERE aircraft_code IS NULL
UNION ALL SELECT 'tickets', 'ticket_no', k FROM t WHERE ticket_no IS NULL
UNION ALL SELECT 'tickets', 'book_ref', k FROM t WHERE book_ref IS NULL
UNION ALL SELECT 'tickets', 'passenger_id', k FROM t WHERE passenger_id IS NULL
UNION ALL SELECT 'tickets', 'passenger_name', k FROM t WHERE passenger_name IS NULL
UNION ALL SELECT 'ticket_flights', 'ticket_no', k FROM tf WHERE ticket_no IS NULL
UNION ALL SELECT 'ticket_flights', 'flight_id', k FROM tf WHERE flight_id IS NULL
UNION ALL SELECT 'ticket_flights', 'fare_conditions', k FROM tf WHERE fare_conditions IS NULL
UNION ALL SELECT 'ticket_flights', 'amount', k FROM tf WHERE amount IS NULL
UNION ALL SELECT 'bookings', 'book_ref', k FROM b WHERE book_ref IS NULL
UNION ALL SELECT 'bookings', 'book_date', k FROM b WHERE book_date IS NULL
UNION ALL SELECT 'bookings', 'total_amount', k FROM b WHERE total_amount IS NULL
"""

CHECK_TYPE_WIDTH_SQL = """
SELECT 'flights' AS table_name, 'flight_no' AS column_name, flight_no AS value FROM flights WHERE length(flight_no) > 6
UNION ALL SELECT 'flights', 'departure_airport', departure_airport FROM flights WHERE length(departure_airport) > 3
UNION ALL SELECT 'flights', 'arrival_airport', arrival_airport FROM flights WHERE length(arrival_airport) > 3
UNION ALL SELECT 'flights', 'status', status FROM flights WHERE length(status) > 20
UNION ALL SELECT 'flights', 'aircraft_code', aircraft_code FROM flights WHERE length(aircraft_code) > 3
UNION ALL SELECT 'tickets', 'ticket_no', ticket_no FROM tickets WHERE length(ticket_no) > 13
UNION ALL SELECT 'tickets', 'book_ref', book_ref FROM tickets WHERE length(book_ref) > 6
UNION ALL SELECT 'tickets', 'passenger_id', passenger_id FROM tickets WHERE length(passenger_id) > 20
UNION ALL SELECT 'tickets', 'contact_data', contact_data FROM tickets
  WHERE contact_data IS NOT NULL AND NOT coalesce(json_valid(contact_data) AND json_type(contact_data) = 'OBJECT', false)
UNION ALL SELECT 'seats', 'aircraft_code', aircraft_code FROM seats WHERE length(aircraft_code) > 3
UNION ALL SELECT 'seats', 'seat_no', seat_no FROM seats WHERE length(seat_no) > 4
UNION ALL SELECT 'seats', 'fare_conditions', fare_conditions FROM seats WHERE length(fare_conditions) > 10
UNION ALL SELECT 'aircrafts', 'aircraft_code', aircraft_code FROM aircrafts WHERE length(aircraft_code) > 3
UNION ALL SELECT 'aircrafts', 'model', model FROM aircrafts
  WHERE model IS NOT NULL AND NOT coalesce(json_valid(model) AND json_type(model) = 'OBJECT', false)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT table_name, row_key, count(*) AS copies FROM (
  SELECT 'flights' AS table_name, coalesce(CAST(flight_id AS VARCHAR), '') AS row_key FROM flights
  UNION ALL SELECT 'bookings', coalesce(book_ref, '') FROM bookings
  UNION ALL SELECT 'tickets', coalesce(ticket_no, '') FROM tickets
  UNION ALL SELECT 'ticket_flights', coalesce(ticket_no, '') || '|' || coalesce(CAST(flight_id AS VARCHAR), '')
    FROM ticket_flights
  UNION ALL SELECT 'boarding_passes', coalesce(ticket_no, '') || '|' || coalesce(CAST(flight_id AS VARCHAR), '')
    FROM boarding_passes
  UNION ALL SELECT 'seats', coalesce(aircraft_code, '') || '|' || coalesce(seat_no, '') FROM seats) k
GROUP BY table_name, row_key HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'seats' AS child_table, 'aircraft_code' AS column_name,
       coalesce(s.aircraft_code, '') || '|' || coalesce(s.seat_no, '') AS row_key
FROM seats s WHERE s.aircraft_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM aircrafts a WHERE a.aircraft_code = s.aircraft_code)
UNION ALL
SELECT 'flights', 'aircraft_code', coalesce(CAST(f.flight_id AS VARCHAR), '') FROM flights f
WHERE f.aircraft_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aircrafts a WHERE a.aircraft_code = f.aircraft_code)
UNION ALL
SELECT 'flights', 'departure_airport', coalesce(CAST(f.flight_id AS VARCHAR), '') FROM flights f
WHERE f.departure_airport IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_code = f.departure_airport)
UNION ALL
SELECT 'flights', 'arrival_airport', coalesce(CAST(f.flight_id AS VARCHAR), '') FROM flights f
WHERE f.arrival_airport IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_code = f.arrival_airport)
UNION ALL
SELECT 'tickets', 'book_ref', coalesce(t.ticket_no, '') FROM tickets t
WHERE t.book_ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.book_ref = t.book_ref)
UNION ALL
SELECT 'ticket_flights', 'ticket_no', coalesce(tf.ticket_no, '') || '|' || coalesce(CAST(tf.flight_id AS VARCHAR), '')
FROM ticket_flights tf
WHERE tf.ticket_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_no = tf.ticket_no)
UNION ALL
SELECT 'ticket_flights', 'flight_id', coalesce(tf.ticket_no, '') || '|' || coalesce(CAST(tf.flight_id AS VARCHAR), '')
FROM ticket_flights tf
WHERE tf.flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = tf.flight_id)
UNION ALL
SELECT 'boarding_passes', 'ticket_no,flight_id',
       coalesce(bp.ticket_no, '') || '|' || coalesce(CAST(bp.flight_id AS VARCHAR), '')
FROM boarding_passes bp
WHERE bp.ticket_no IS NOT NULL AND bp.flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ticket_flights tf WHERE tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id)
"""

CASCADE_DELETE_SQL = """
WITH gone_airports AS (SELECT DISTINCT airport_code FROM airports WHERE airport_code IN ('HSG')),
gone_flights AS (
  SELECT flight_id FROM flights
  WHERE departure_airport IN (SELECT airport_code FROM gone_airports)
     OR arrival_airport IN (SELECT airport_code FROM gone_airports)),
gone_segments AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights
                  WHERE flight_id IN (SELECT flight_id FROM gone_flights))
SELECT bp.ticket_no, bp.flight_id, bp.boarding_no, bp.seat_no FROM boarding_passes bp
WHERE NOT EXISTS (SELECT 1 FROM gone_segments g WHERE g.ticket_no = bp.ticket_no AND g.flight_id = bp.flight_id)
"""

# Accepted bookings events of the change log, typed; the basis of the bookings replica SQL below.
BOOKINGS_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.bookings' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(value, '$.payload.op') AS op,
         CASE WHEN json_extract_string(value, '$.payload.op') = 'd' THEN json_extract(value, '$.payload.before')
              ELSE json_extract(value, '$.payload.after') END AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'),
t AS (
  SELECT "partition", "offset", "timestamp", op, img,
         json_extract_string(img, '$.book_ref') AS book_ref,
         json_extract_string(img, '$.book_date') AS d,
         json_extract_string(img, '$.total_amount') AS a
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
SELECT "partition", "offset", "timestamp", CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS kind,
       book_ref, try_cast(d AS TIMESTAMPTZ) AS book_date, try_cast(a AS DOUBLE) AS total_amount
FROM t
WHERE book_ref IS NOT NULL AND (
  op = 'd' OR (
    json_exists(img, '$.book_ref') AND json_exists(img, '$.book_date') AND json_exists(img, '$.total_amount')
    AND length(book_ref) <= 6 AND d IS NOT NULL AND a IS NOT NULL
    AND try_cast(d AS TIMESTAMPTZ) IS NOT NULL AND try_cast(a AS DOUBLE) IS NOT NULL))
"""

CURRENT_BOOKINGS_SQL = """
WITH ev AS ({events}),
latest AS (SELECT book_ref, arg_max(kind, ("offset", "partition")) AS kind,
                  arg_max(book_date, ("offset", "partition")) AS book_date,
                  arg_max(total_amount, ("offset", "partition")) AS total_amount
           FROM ev GROUP BY book_ref)
SELECT book_ref, book_date, total_amount FROM latest WHERE kind = 'upsert'
UNION ALL
SELECT s.book_ref, s.book_date, s.total_amount FROM bookings s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.book_ref = s.book_ref)
""".replace("{events}", BOOKINGS_EVENTS_SQL)

REPLICA_RECONCILE_SQL = """
WITH ev AS ({events}),
latest AS (SELECT book_ref, arg_max(kind, ("timestamp", "partition", "offset")) AS kind,
                  arg_max(book_date, ("timestamp", "partition", "offset")) AS book_date,
                  arg_max(total_amount, ("timestamp", "partition", "offset")) AS total_amount
           FROM ev GROUP BY book_ref),
c AS (SELECT DISTINCT book_ref, book_date, total_amount FROM latest WHERE kind = 'upsert'),
s AS (SELECT DISTINCT book_ref, book_date, total_amount FROM bookings)
SELECT coalesce(s.book_ref, c.book_ref) AS book_ref,
       CASE WHEN c.book_ref IS NULL THEN 'missing' WHEN s.book_ref IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM s FULL OUTER JOIN c ON s.book_ref = c.book_ref
WHERE s.book_ref IS NULL OR c.book_ref IS NULL
   OR s.book_date IS DISTINCT FROM c.book_date OR s.total_amount IS DISTINCT FROM c.total_amount
""".replace("{events}", BOOKINGS_EVENTS_SQL)

# Snapshot bookings that load into the vault, and all loaded bookings events with their load time.
BOOKINGS_VAULT_EVENTS_SQL = """
WITH ev AS ({events}),
s AS (SELECT DISTINCT book_ref, book_date, total_amount FROM bookings
      WHERE book_ref IS NOT NULL AND length(book_ref) <= 6 AND book_date IS NOT NULL AND total_amount IS NOT NULL)
SELECT book_ref, book_date, total_amount, TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts FROM s
UNION ALL
SELECT book_ref, book_date, total_amount, "timestamp" FROM ev WHERE kind = 'upsert'
""".replace("{events}", BOOKINGS_EVENTS_SQL)

HUB_BOOKING_SQL = """
WITH e AS ({loaded})
SELECT md5(book_ref) AS hub_book_ref_hash, book_ref AS bk_book_ref, min(load_dts) AS hub_load_dts,
       'kafka' AS hub_rec_src
FROM e GROUP BY book_ref
""".replace("{loaded}", BOOKINGS_VAULT_EVENTS_SQL)

SAT_BOOKING_SQL = """
WITH e AS ({loaded})
SELECT md5(book_ref) AS hub_book_ref_hash, book_date, total_amount, load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM e
""".replace("{loaded}", BOOKINGS_VAULT_EVENTS_SQL)

STREAM_FIRST_SEEN_BOOKINGS_SQL = """
WITH ev AS ({events})
SELECT book_ref, min("offset") AS first_offset, arg_min("timestamp", "offset") AS first_timestamp
FROM ev WHERE kind = 'upsert' GROUP BY book_ref
""".replace("{events}", BOOKINGS_EVENTS_SQL)

LIVE_REVENUE_DAILY_SQL = """
WITH cur AS ({current})
SELECT CAST(timezone('UTC', book_date) AS DATE) AS day, sum(total_amount) AS total_revenue
FROM cur WHERE book_date >= TIMESTAMPTZ '{window_start}' GROUP BY 1 ORDER BY 1
""".replace("{current}", CURRENT_BOOKINGS_SQL)

# Accepted flights events of the change log, typed.
FLIGHTS_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.flights' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(value, '$.payload.op') AS op,
         CASE WHEN json_extract_string(value, '$.payload.op') = 'd' THEN json_extract(value, '$.payload.before')
              ELSE json_extract(value, '$.payload.after') END AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'),
t AS (
  SELECT "partition", "offset", "timestamp", op, img,
         json_extract_string(img, '$.flight_id') AS id,
         json_extract_string(img, '$.flight_no') AS flight_no,
         json_extract_string(img, '$.scheduled_departure') AS sd,
         json_extract_string(img, '$.scheduled_arrival') AS sa,
         json_extract_string(img, '$.departure_airport') AS departure_airport,
         json_extract_string(img, '$.arrival_airport') AS arrival_airport,
         json_extract_string(img, '$.status') AS status,
         json_extract_string(img, '$.aircraft_code') AS aircraft_code,
         json_extract_string(img, '$.actual_departure') AS ad,
         json_extract_string(img, '$.actual_arrival') AS aa
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
SELECT "partition", "offset", "timestamp", CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS kind,
       try_cast(id AS BIGINT) AS flight_id, flight_no, try_cast(sd AS TIMESTAMPTZ) AS scheduled_departure,
       try_cast(sa AS TIMESTAMPTZ) AS scheduled_arrival, departure_airport, arrival_airport, status, aircraft_code,
       try_cast(ad AS TIMESTAMPTZ) AS actual_departure, try_cast(aa AS TIMESTAMPTZ) AS actual_arrival
FROM t
WHERE try_cast(id AS BIGINT) IS NOT NULL AND (
  op = 'd' OR (
    json_exists(img, '$.flight_id') AND json_exists(img, '$.flight_no') AND json_exists(img, '$.scheduled_departure')
    AND json_exists(img, '$.scheduled_arrival') AND json_exists(img, '$.departure_airport')
    AND json_exists(img, '$.arrival_airport') AND json_exists(img, '$.status') AND json_exists(img, '$.aircraft_code')
    AND json_exists(img, '$.actual_departure') AND json_exists(img, '$.actual_arrival')
    AND flight_no IS NOT NULL AND length(flight_no) <= 6
    AND try_cast(sd AS TIMESTAMPTZ) IS NOT NULL AND try_cast(sa AS TIMESTAMPTZ) IS NOT NULL
    AND departure_airport IS NOT NULL AND length(departure_airport) <= 3
    AND arrival_airport IS NOT NULL AND length(arrival_airport) <= 3
    AND status IS NOT NULL AND aircraft_code IS NOT NULL AND length(aircraft_code) <= 3
    AND (ad IS NULL OR try_cast(ad AS TIMESTAMPTZ) IS NOT NULL)
    AND (aa IS NULL OR try_cast(aa AS TIMESTAMPTZ) IS NOT NULL)))
"""

CURRENT_FLIGHTS_SQL = """
WITH ev AS ({events}),
latest AS (
  SELECT flight_id, arg_max(kind, ("offset", "partition")) AS kind,
         arg_max({{'flight_no': flight_no, 'sd': scheduled_departure, 'sa': scheduled_arrival,
                   'dep': departure_airport, 'arr': arrival_airport, 'status': status, 'ac': aircraft_code,
                   'ad': actual_departure, 'aa': actual_arrival}}, ("offset", "partition")) AS r
  FROM ev GROUP BY flight_id)
SELECT flight_id, r.flight_no, r.sd AS scheduled_departure, r.sa AS scheduled_arrival, r.dep AS departure_airport,
       r.arr AS arrival_airport, r.status, r.ac AS aircraft_code, r.ad AS actual_departure, r.aa AS actual_arrival
FROM latest WHERE kind = 'upsert'
UNION ALL
SELECT s.flight_id, s.flight_no, s.scheduled_departure, s.scheduled_arrival, s.departure_airport, s.arrival_airport,
       s.status, s.aircraft_code, s.actual_departure, s.actual_arrival
FROM flights s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.flight_id = s.flight_id)
""".replace("{events}", FLIGHTS_EVENTS_SQL).replace("{{", "{").replace("}}", "}")

# Accepted events of tickets, ticket_flights and airports, typed, in the layout of the bookings and flights ones.
TICKETS_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.tickets' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(value, '$.payload.op') AS op,
         CASE WHEN json_extract_string(value, '$.payload.op') = 'd' THEN json_extract(value, '$.payload.before')
              ELSE json_extract(value, '$.payload.after') END AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'),
t AS (
  SELECT "partition", "offset", "timestamp", op, img,
         json_extract_string(img, '$.ticket_no') AS ticket_no, json_extract_string(img, '$.book_ref') AS book_ref,
         json_extract_string(img, '$.passenger_id') AS passenger_id,
         json_extract_string(img, '$.passenger_name') AS passenger_name,
         json_extract_string(img, '$.contact_data') AS contact_data
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
SELECT "partition", "offset", "timestamp", CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS kind,
       CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
       book_ref, passenger_id, passenger_name, contact_data
FROM t
WHERE ticket_no IS NOT NULL AND (
  op = 'd' OR (
    json_exists(img, '$.ticket_no') AND json_exists(img, '$.book_ref') AND json_exists(img, '$.passenger_id')
    AND json_exists(img, '$.passenger_name') AND json_exists(img, '$.contact_data')
    AND length(ticket_no) <= 13 AND book_ref IS NOT NULL AND length(book_ref) <= 6
    AND passenger_id IS NOT NULL AND length(passenger_id) <= 20 AND passenger_name IS NOT NULL))
"""

TICKET_FLIGHTS_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.ticket_flights' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(value, '$.payload.op') AS op,
         CASE WHEN json_extract_string(value, '$.payload.op') = 'd' THEN json_extract(value, '$.payload.before')
              ELSE json_extract(value, '$.payload.after') END AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'),
t AS (
  SELECT "partition", "offset", "timestamp", op, img,
         json_extract_string(img, '$.ticket_no') AS ticket_no, json_extract_string(img, '$.flight_id') AS id,
         json_extract_string(img, '$.fare_conditions') AS fc, json_extract_string(img, '$.amount') AS am
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
SELECT "partition", "offset", "timestamp", CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS kind,
       CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
       try_cast(id AS BIGINT) AS flight_id, try_cast(fc AS DOUBLE) AS fare_conditions, try_cast(am AS DOUBLE) AS amount
FROM t
WHERE ticket_no IS NOT NULL AND try_cast(id AS BIGINT) IS NOT NULL AND (
  op = 'd' OR (
    json_exists(img, '$.ticket_no') AND json_exists(img, '$.flight_id') AND json_exists(img, '$.fare_conditions')
    AND json_exists(img, '$.amount') AND length(ticket_no) <= 13
    AND try_cast(fc AS DOUBLE) IS NOT NULL AND try_cast(am AS DOUBLE) IS NOT NULL))
"""

AIRPORTS_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.airports' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(value, '$.payload.op') AS op,
         CASE WHEN json_extract_string(value, '$.payload.op') = 'd' THEN json_extract(value, '$.payload.before')
              ELSE json_extract(value, '$.payload.after') END AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'),
t AS (
  SELECT "partition", "offset", "timestamp", op, img,
         json_extract_string(img, '$.airport_code') AS airport_code,
         json_extract_string(img, '$.airport_name') AS airport_name, json_extract_string(img, '$.city') AS city,
         json_extract_string(img, '$.coordinates_lon') AS lon, json_extract_string(img, '$.coordinates_lat') AS lat,
         json_extract_string(img, '$.timezone') AS timezone
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
SELECT "partition", "offset", "timestamp", CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS kind,
       airport_code, airport_name, city, try_cast(lon AS DOUBLE) AS coordinates_lon,
       try_cast(lat AS DOUBLE) AS coordinates_lat, timezone
FROM t
WHERE airport_code IS NOT NULL AND (
  op = 'd' OR (
    json_exists(img, '$.airport_code') AND json_exists(img, '$.airport_name') AND json_exists(img, '$.city')
    AND json_exists(img, '$.coordinates_lon') AND json_exists(img, '$.coordinates_lat')
    AND json_exists(img, '$.timezone') AND length(airport_code) <= 3 AND airport_name IS NOT NULL
    AND city IS NOT NULL AND timezone IS NOT NULL
    AND try_cast(lon AS DOUBLE) IS NOT NULL AND try_cast(lat AS DOUBLE) IS NOT NULL))
"""

CURRENT_TICKETS_SQL = """
WITH ev AS ({events}),
latest AS (
  SELECT ticket_no, arg_max(kind, ("offset", "partition")) AS kind,
         arg_max({{'b': book_ref, 'p': passenger_id, 'n': passenger_name, 'c': contact_data}},
                 ("offset", "partition")) AS r
  FROM ev GROUP BY ticket_no),
snap AS (SELECT DISTINCT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
                book_ref, passenger_id, passenger_name, contact_data FROM tickets)
SELECT ticket_no, r.b AS book_ref, r.p AS passenger_id, r.n AS passenger_name, r.c AS contact_data
FROM latest WHERE kind = 'upsert'
UNION ALL
SELECT * FROM snap s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ticket_no = s.ticket_no)
""".replace("{events}", TICKETS_EVENTS_SQL).replace("{{", "{").replace("}}", "}")

CURRENT_TICKET_FLIGHTS_SQL = """
WITH ev AS ({events}),
latest AS (
  SELECT ticket_no, flight_id, arg_max(kind, ("offset", "partition")) AS kind,
         arg_max({{'f': fare_conditions, 'a': amount}}, ("offset", "partition")) AS r
  FROM ev GROUP BY ticket_no, flight_id),
snap AS (
  SELECT ticket_no, flight_id, fare_conditions, amount FROM (
    SELECT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
           flight_id, fare_conditions, amount,
           row_number() OVER (PARTITION BY CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ')
                                                ELSE ticket_no END, flight_id
                              ORDER BY fare_conditions DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM ticket_flights) x WHERE rn = 1)
SELECT ticket_no, flight_id, r.f AS fare_conditions, r.a AS amount FROM latest WHERE kind = 'upsert'
UNION ALL
SELECT * FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ticket_no = s.ticket_no AND l.flight_id = s.flight_id)
""".replace("{events}", TICKET_FLIGHTS_EVENTS_SQL).replace("{{", "{").replace("}}", "}")

CURRENT_AIRPORTS_SQL = """
WITH ev AS ({events}),
latest AS (
  SELECT airport_code, arg_max(kind, ("offset", "partition")) AS kind,
         arg_max({{'n': airport_name, 'c': city, 'lon': coordinates_lon, 'lat': coordinates_lat, 'tz': timezone}},
                 ("offset", "partition")) AS r
  FROM ev GROUP BY airport_code)
SELECT airport_code, r.n AS airport_name, r.c AS city, r.lon AS coordinates_lon, r.lat AS coordinates_lat,
       r.tz AS timezone
FROM latest WHERE kind = 'upsert'
UNION ALL
SELECT DISTINCT * FROM airports s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.airport_code = s.airport_code)
""".replace("{events}", AIRPORTS_EVENTS_SQL).replace("{{", "{").replace("}}", "}")

AIRPORT_TRAFFIC_FROM_CDC_SQL = """
WITH airports_now AS ({airports}),
flights_now AS ({flights}),
tf_now AS ({ticket_flights}),
seg AS (SELECT flight_id, count(*) AS n FROM (SELECT DISTINCT ticket_no, flight_id FROM tf_now) s GROUP BY flight_id),
f AS (SELECT f.departure_airport, f.arrival_airport, coalesce(seg.n, 0) AS n
      FROM flights_now f LEFT JOIN seg ON f.flight_id = seg.flight_id),
d AS (SELECT departure_airport AS code, count(*) AS fl, sum(n) AS ps FROM f GROUP BY 1),
a AS (SELECT arrival_airport AS code, count(*) AS fl, sum(n) AS ps FROM f GROUP BY 1)
SELECT ap.airport_code,
       CAST(coalesce(d.fl, 0) AS BIGINT) AS departure_flights_num, CAST(coalesce(d.ps, 0) AS BIGINT) AS departure_psngr_num,
       CAST(coalesce(a.fl, 0) AS BIGINT) AS arrival_flights_num, CAST(coalesce(a.ps, 0) AS BIGINT) AS arrival_psngr_num
FROM airports_now ap LEFT JOIN d ON d.code = ap.airport_code LEFT JOIN a ON a.code = ap.airport_code
""".replace("{airports}", CURRENT_AIRPORTS_SQL).replace("{flights}", CURRENT_FLIGHTS_SQL).replace(
    "{ticket_flights}", CURRENT_TICKET_FLIGHTS_SQL)


def cdc_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected change events per topic and kind of fault; an event with several kinds counts under each."""
    rejected = cdc.rejected_messages(cdc.decode_log(read_change_log(spark, folder)))
    kinds = rejected.select("topic", F.explode(F.array_distinct(F.col("faults")["kind"])).alias("fault"))
    return kinds.groupBy("topic", "fault").agg(F.count("*").alias("events"))

CDC_SNAPSHOT_EVENTS_SQL = """
SELECT flight_id, 'r' AS op, CAST(json_object(
  'flight_id', flight_id, 'flight_no', flight_no,
  'scheduled_departure', strftime(timezone('UTC', scheduled_departure), '%Y-%m-%dT%H:%M:%S.%fZ'),
  'scheduled_arrival', strftime(timezone('UTC', scheduled_arrival), '%Y-%m-%dT%H:%M:%S.%fZ'),
  'departure_airport', departure_airport, 'arrival_airport', arrival_airport, 'status', status,
  'aircraft_code', aircraft_code,
  'actual_departure', strftime(timezone('UTC', actual_departure), '%Y-%m-%dT%H:%M:%S.%fZ'),
  'actual_arrival', strftime(timezone('UTC', actual_arrival), '%Y-%m-%dT%H:%M:%S.%fZ')) AS VARCHAR) AS after_json
FROM (SELECT DISTINCT * FROM flights) f
"""

CDC_ENVELOPE_UNWRAP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       json_extract_string(value, '$.payload.op') AS op,
       CASE WHEN json_type(value, '$.payload.after') IN ('NULL') OR json_type(value, '$.payload.after') IS NULL
            THEN NULL ELSE CAST(json_extract(value, '$.payload.after') AS VARCHAR) END AS after_json
FROM change_events
WHERE topic IN ('postgres.public.airports', 'postgres.public.aircrafts', 'postgres.public.seats',
                'postgres.public.flights', 'postgres.public.bookings', 'postgres.public.tickets',
                'postgres.public.ticket_flights', 'postgres.public.boarding_passes')
  AND value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value, '$.payload') = 'OBJECT'
"""

FLIGHT_ASSIGNMENT_HISTORY_SQL = f"""
WITH ev AS ({FLIGHTS_EVENTS_SQL}),
every AS (
  SELECT flight_id, -1 AS pos, NULL::TIMESTAMPTZ AS since,
         {{'dep': departure_airport, 'arr': arrival_airport, 'ac': aircraft_code}} AS state FROM flights
  UNION ALL
  SELECT flight_id, "offset", "timestamp", CASE WHEN kind = 'upsert' THEN
         {{'dep': departure_airport, 'arr': arrival_airport, 'ac': aircraft_code}} END FROM ev),
edges AS (
  SELECT * FROM every
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY flight_id ORDER BY pos)),
ended AS (SELECT *, lead(since) OVER (PARTITION BY flight_id ORDER BY pos) AS until FROM edges)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY pos) AS period, state.dep AS departure_airport,
       state.arr AS arrival_airport, state.ac AS aircraft_code, since AS valid_from, until AS valid_to
FROM ended WHERE state IS NOT NULL
"""
