"""Vault jobs over the snapshot tables and change log in a folder.

A vault table built from a folder covers the snapshot rows (loaded at
``snapshot_ts``) followed by every accepted event of the change log (loaded at its
append time). Each job returns the lazy table; ``vault_batch_load`` writes all twenty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import key_hash, link_hash, pad_ticket
from ..model import SATELLITES, SOURCE_TABLES, VAULT_TABLES
from ..operators import vault as V
from ..operators import vault_views as VV
from ..operators.vault_integrity import audit_vault
from . import dashboard, source_jobs
from ..session import scratch_path
from ..sources.tables import read_change_log, read_table

SNAPSHOT_TS = source_jobs.SNAPSHOT_TS
# Vault tables are mostly hashes in hexadecimal digits, which zstd halves and snappy leaves as they are.
COMPRESSION = "zstd"


def _snapshots(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in SOURCE_TABLES}


def vault_table(spark: SparkSession, folder: str, name: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    return V.vault_table(_snapshots(spark, folder), read_change_log(spark, folder), snapshot_ts, name)


def _job(name: str):
    def job(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
        return vault_table(spark, folder, name, snapshot_ts)

    job.__name__ = name
    job.__doc__ = f"The {name} vault table over the snapshot and the change log."
    return job


hub_airport = _job("hub_airport")
hub_aircraft = _job("hub_aircraft")
hub_flight = _job("hub_flight")
hub_ticket = _job("hub_ticket")
hub_booking = _job("hub_booking")
hub_passenger = _job("hub_passenger")
lnk_flight_aircraft = _job("lnk_flight_aircraft")
lnk_flight_airport_departure = _job("lnk_flight_airport_departure")
lnk_flight_airport_arrival = _job("lnk_flight_airport_arrival")
lnk_flight_ticket = _job("lnk_flight_ticket")
lnk_ticket_booking = _job("lnk_ticket_booking")
lnk_ticket_passenger = _job("lnk_ticket_passenger")
sat_airport = _job("sat_airport")
sat_aircraft = _job("sat_aircraft")
sat_aircraft_seats = _job("sat_aircraft_seats")
sat_flight = _job("sat_flight")
sat_flight_ticket = _job("sat_flight_ticket")
sat_boarding_passes = _job("sat_boarding_passes")
sat_booking = _job("sat_booking")
sat_passenger = _job("sat_passenger")


def ticket_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hub hash of every ticket and link hash of every ticket segment of ticket_flights."""
    tf = read_table(spark, folder, "ticket_flights")
    seg = (
        tf.where(F.col("ticket_no").isNotNull() & F.col("flight_id").isNotNull())
        .select(pad_ticket(F.col("ticket_no")).alias("ticket_no"), "flight_id").distinct()
    )
    th, fh = key_hash(F.col("ticket_no")), key_hash(F.col("flight_id"))
    return seg.select("ticket_no", "flight_id", th.alias("ticket_hash"), fh.alias("flight_hash"),
                      link_hash(fh, th).alias("link_hash"))


def stage_events(spark: SparkSession, folder: str, tables, snapshot_ts, out_dir: str,
                 with_log: bool = True) -> dict[str, DataFrame]:
    """Snapshot rows and log events of each source table; their part of the log is decoded once, into a staged table."""
    log = read_change_log(spark, folder) if with_log else None
    decoded = source_jobs.staged_log(log, os.path.join(out_dir, "_decoded"), sorted(tables)) if with_log else None
    return {t: V.table_events(t, read_table(spark, folder, t), log, snapshot_ts, decoded) for t in sorted(tables)}


def materialized_vault(spark: SparkSession, folder: str, names, snapshot_ts=SNAPSHOT_TS, with_log: bool = True,
                       out_dir: str | None = None, with_position: bool = True) -> dict[str, DataFrame]:
    """Write the named vault tables (from staged events) and return them read back.

    Views that read several vault tables then start from written tables instead of
    re-deriving every table from the raw log.
    """
    out_dir = out_dir or scratch_path(spark, "vault")
    staged = stage_events(spark, folder, V.sources_needed(names), snapshot_ts, out_dir, with_log)
    built = V.build_tables(V.loaded_events(staged), names, with_position)
    out = {}
    for name in names:
        path = os.path.join(out_dir, name)
        built[name].write.mode("overwrite").parquet(path, compression=COMPRESSION)
        out[name] = spark.read.parquet(path)
    return out


def vault_batch_load(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS, out_dir: str | None = None) -> DataFrame:
    """Bootstrap all twenty vault tables from the snapshot tables in one batch and write them.

    Each source table is decoded once into a staged Parquet table, and the twenty
    targets are built from the staged rows, so no input is scanned twenty times.
    """
    out_dir = out_dir or scratch_path(spark, "vault-batch")
    tables = materialized_vault(spark, folder, VAULT_TABLES, snapshot_ts, with_log=False, out_dir=out_dir,
                                with_position=False)
    return _row_counts(spark, tables, out_dir)


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    parts = [df.groupBy(F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("path", F.lit(os.path.join(out_dir, name))) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Time the vault views are read at by default: after the whole change log.
VAULT_VIEW_AS_OF = "2026-10-01 00:00:00"
# Length of one retry round of held events.
ROUND_SECONDS = 86400


FLIGHT_VIEW_TABLES = ["hub_flight", "sat_flight", "lnk_flight_aircraft", "lnk_flight_airport_departure",
                      "lnk_flight_airport_arrival"]
TICKET_VIEW_TABLES = ["hub_ticket", "lnk_ticket_booking", "lnk_ticket_passenger", "sat_passenger"]
CURRENT_VIEW_TABLES = FLIGHT_VIEW_TABLES + [
    "hub_airport", "sat_airport", "hub_booking", "sat_booking", "hub_ticket", "lnk_ticket_booking",
    "lnk_ticket_passenger", "sat_passenger", "lnk_flight_ticket", "sat_flight_ticket"]


def vault_current_flights(spark: SparkSession, folder: str, as_of=VAULT_VIEW_AS_OF,
                          snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Current flights rebuilt from the vault's latest satellite and link rows at ``as_of``."""
    return VV.current_flights_view(materialized_vault(spark, folder, FLIGHT_VIEW_TABLES, snapshot_ts), as_of)


def vault_current_tickets(spark: SparkSession, folder: str, as_of=VAULT_VIEW_AS_OF,
                          snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Current tickets rebuilt from the vault's latest link and satellite rows at ``as_of``."""
    return VV.current_tickets_view(materialized_vault(spark, folder, TICKET_VIEW_TABLES, snapshot_ts), as_of)


def sat_flight_changes(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """The rows of sat_flight whose attributes differ from the flight's row before."""
    sat = V.vault_table(_snapshots(spark, folder), read_change_log(spark, folder), snapshot_ts, "sat_flight", with_position=True)
    return VV.changed_rows(sat, "hub_flight_id_hash", list(SATELLITES["sat_flight"].attributes))


def vault_integrity_audit(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Each value that breaks a key or a reference of the twenty vault tables over the snapshot and the log."""
    return audit_vault(materialized_vault(spark, folder, VAULT_TABLES, snapshot_ts, with_position=False))


def rerouted_flights(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Flights with more than one departure, arrival or aircraft link row."""
    links = ["lnk_flight_aircraft", "lnk_flight_airport_departure", "lnk_flight_airport_arrival"]
    return VV.rerouted_flights(materialized_vault(spark, folder, links, snapshot_ts))


def vault_dashboard_reports(spark: SparkSession, folder: str, as_of=VAULT_VIEW_AS_OF,
                            snapshot_ts=SNAPSHOT_TS, out_dir: str | None = None) -> DataFrame:
    """Dashboard reports on source-shaped tables rebuilt from the vault, written as tables."""
    out_dir = out_dir or scratch_path(spark, "vault-dashboard")
    vault = materialized_vault(spark, folder, CURRENT_VIEW_TABLES, snapshot_ts, out_dir=os.path.join(out_dir, "vault"))
    current = _written(VV.vault_current_tables(vault, as_of), os.path.join(out_dir, "current"))
    return dashboard.refresh_dashboard(current, None, out_dir, as_of)


def _written(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each frame once and read it back, so several reports share one computation."""
    out = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        out[name] = df.sparkSession.read.parquet(path)
    return out


def report_parity(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> DataFrame:
    """Per report, row counts on both sides and rows found on only one side."""
    rows = None
    for name, a in left.items():
        # Both sides are counted by row in one pass, so that each report is computed once.
        sides = a.select("*", F.lit(1).alias("_vault"), F.lit(0).alias("_source")).union(
            right[name].select("*", F.lit(0).alias("_vault"), F.lit(1).alias("_source")))
        counts = sides.groupBy(*a.columns).agg(F.sum("_vault").alias("_vault"), F.sum("_source").alias("_source"))
        total = lambda n, alias: F.coalesce(F.sum(n), F.lit(0)).alias(alias)
        more = F.col("_vault") - F.col("_source")
        part = counts.agg(total(F.col("_vault"), "vault_rows"), total(F.col("_source"), "source_rows"),
                          total(F.greatest(more, F.lit(0)), "only_vault"), total(F.greatest(-more, F.lit(0)), "only_source")
                          ).select(F.lit(name).alias("report"), "*")
        rows = part if rows is None else rows.unionByName(part)
    return rows.withColumn("equal", (F.col("only_vault") == 0) & (F.col("only_source") == 0))


def vault_report_parity(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """Each dashboard report on the vault's current view against the same report on the source tables.

    The vault is bootstrapped from the snapshot alone and read at the snapshot time,
    so any difference points at source rows the vault declined (pending parents,
    rejected rows) or at duplicates the source holds and the vault collapses.
    """
    out_dir = scratch_path(spark, "vault-parity")
    vault = materialized_vault(spark, folder, CURRENT_VIEW_TABLES, snapshot_ts, with_log=False,
                               out_dir=os.path.join(out_dir, "vault"))
    vault_tables = _written(VV.vault_current_tables(vault, snapshot_ts), os.path.join(out_dir, "current"))
    source_tables = _snapshots(spark, folder)
    as_of = snapshot_ts
    left = dashboard.dashboard_reports(vault_tables, None, as_of)
    right = dashboard.dashboard_reports(source_tables, None, as_of)
    return report_parity(left, right)


def vault_replay_idempotence(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS,
                             out_dir: str | None = None) -> DataFrame:
    """Load snapshot and change log into a written vault, replay the log as a new batch, and count
    the hub and link rows the replay would add."""
    out_dir = out_dir or scratch_path(spark, "vault-replay")
    names = list(V.HUBS) + list(V.LINKS)
    existing = materialized_vault(spark, folder, names, snapshot_ts, out_dir=os.path.join(out_dir, "first"))
    # The replayed batch: log events only; parents are those already in the vault or in the batch.
    log = read_change_log(spark, folder)
    decoded = source_jobs.staged_log(log, os.path.join(out_dir, "replayed"), sorted(V.sources_needed(names)))
    batch = {t: V.table_events(t, None, log, snapshot_ts, decoded) for t in V.sources_needed(names)}
    parents = {}
    for hub_name in {h for checks in V.PARENT_CHECKS.values() for _, h in checks}:
        hub = V.HUBS[hub_name]
        parents[hub_name] = V.hub_keys(batch[hub.source], hub).unionByName(
            existing[hub_name].select(F.col(hub.bk_col).alias("bk"))).distinct()
    loaded = {t: V.with_parents(df, t, parents) for t, df in batch.items()}
    return VV.new_keys(V.build_tables(loaded, names), existing)


def late_parent_retry_rounds(spark: SparkSession, folder: str, snapshot_ts=SNAPSHOT_TS,
                             round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """The round each held flight, ticket and seat event loads in, retrying once per round."""
    log = read_change_log(spark, folder)
    snaps = _snapshots(spark, folder)
    names = ["airports", "aircrafts", "bookings", "flights", "tickets", "seats"]
    events = {t: V.table_events(t, snaps[t], log, snapshot_ts) for t in names}
    start = F.lit(snapshot_ts).cast("timestamp")

    def round_of(ts):
        elapsed = F.unix_micros(ts) - F.unix_micros(start)
        return F.when(elapsed <= 0, F.lit(0)).otherwise(
            F.floor(elapsed / F.lit(round_seconds * 1_000_000)) + 1).cast("bigint")

    return VV.retry_rounds(events, round_of)


# Reference SQL (DuckDB) for the ticket hash keys.
TICKET_HASH_KEYS_SQL = """
WITH s AS (
  SELECT DISTINCT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
         flight_id
  FROM ticket_flights WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL)
SELECT ticket_no, flight_id, md5(ticket_no) AS ticket_hash, md5(CAST(flight_id AS VARCHAR)) AS flight_hash,
       md5(md5(CAST(flight_id AS VARCHAR)) || md5(ticket_no)) AS link_hash
FROM s
"""


# Reference SQL (DuckDB) for vault tables over the snapshot (loaded at '{snapshot_ts}') and the change log.
# Loaded events per source table: valid snapshot rows plus accepted log upserts, each with its load time.

_AIRPORTS_LOADED = """
SELECT airport_code, airport_name, city, coordinates_lon, coordinates_lat, timezone, 0 AS src,
       NULL AS "partition", NULL AS "offset", TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
FROM (SELECT DISTINCT * FROM airports) s
WHERE airport_code IS NOT NULL AND length(airport_code) <= 3 AND airport_name IS NOT NULL AND city IS NOT NULL
  AND coordinates_lon IS NOT NULL AND coordinates_lat IS NOT NULL AND timezone IS NOT NULL
UNION ALL
SELECT airport_code, airport_name, city, coordinates_lon, coordinates_lat, timezone, 1, "partition", "offset",
       "timestamp"
FROM ({airport_events}) e WHERE kind = 'upsert'
""".replace("{airport_events}", source_jobs.AIRPORTS_EVENTS_SQL)

_BOOKING_KEYS = """
SELECT book_ref FROM bookings WHERE book_ref IS NOT NULL AND length(book_ref) <= 6 AND book_date IS NOT NULL
  AND total_amount IS NOT NULL
UNION
SELECT book_ref FROM ({booking_events}) e WHERE kind = 'upsert'
""".replace("{booking_events}", source_jobs.BOOKINGS_EVENTS_SQL)

_TICKETS_LOADED = """
SELECT * FROM (
  SELECT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
         book_ref, passenger_id, passenger_name, contact_data, 0 AS src, NULL AS "partition", NULL AS "offset",
         TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
  FROM (SELECT DISTINCT * FROM tickets) s
  WHERE ticket_no IS NOT NULL AND length(ticket_no) <= 13 AND book_ref IS NOT NULL AND length(book_ref) <= 6
    AND passenger_id IS NOT NULL AND length(passenger_id) <= 20 AND passenger_name IS NOT NULL
  UNION ALL
  SELECT ticket_no, book_ref, passenger_id, passenger_name, contact_data, 1, "partition", "offset", "timestamp"
  FROM ({ticket_events}) e WHERE kind = 'upsert') t
WHERE book_ref IN ({booking_keys})
""".replace("{ticket_events}", source_jobs.TICKETS_EVENTS_SQL).replace("{booking_keys}", _BOOKING_KEYS)

_TICKET_FLIGHTS_LOADED = """
SELECT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
       flight_id, fare_conditions, amount, 0 AS src, NULL AS "partition", NULL AS "offset",
       TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
FROM (SELECT DISTINCT * FROM ticket_flights) s
WHERE ticket_no IS NOT NULL AND length(ticket_no) <= 13 AND flight_id IS NOT NULL AND fare_conditions IS NOT NULL
  AND amount IS NOT NULL
UNION ALL
SELECT ticket_no, flight_id, fare_conditions, amount, 1, "partition", "offset", "timestamp"
FROM ({tf_events}) e WHERE kind = 'upsert'
""".replace("{tf_events}", source_jobs.TICKET_FLIGHTS_EVENTS_SQL)

HUB_AIRPORT_SQL = """
SELECT md5(airport_code) AS hub_airport_code_hash, airport_code AS bk_airport_code, min(load_dts) AS hub_load_dts,
       'kafka' AS hub_rec_src
FROM ({loaded}) e GROUP BY airport_code
""".replace("{loaded}", _AIRPORTS_LOADED)

SAT_AIRPORT_SQL = """
SELECT md5(airport_code) AS hub_airport_code_hash, airport_name, city, coordinates_lon, coordinates_lat, timezone,
       load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM ({loaded}) e
""".replace("{loaded}", _AIRPORTS_LOADED)

HUB_TICKET_SQL = """
SELECT md5(ticket_no) AS hub_ticket_no_hash, ticket_no AS bk_ticket_no, min(load_dts) AS hub_load_dts,
       'kafka' AS hub_rec_src
FROM ({loaded}) e GROUP BY ticket_no
""".replace("{loaded}", _TICKETS_LOADED)

HUB_PASSENGER_SQL = """
SELECT md5(passenger_id) AS hub_passenger_id_hash, passenger_id AS bk_passenger_id, min(load_dts) AS hub_load_dts,
       'kafka' AS hub_rec_src
FROM ({loaded}) e GROUP BY passenger_id
""".replace("{loaded}", _TICKETS_LOADED)

LNK_TICKET_BOOKING_SQL = """
SELECT md5(md5(ticket_no) || md5(book_ref)) AS lnk_ticket_booking_hash, md5(ticket_no) AS hub_ticket_no_hash,
       md5(book_ref) AS hub_book_ref_hash, ticket_no AS bk_ticket_no, book_ref AS bk_book_ref,
       min(load_dts) AS lnk_load_dts, 'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY ticket_no, book_ref
""".replace("{loaded}", _TICKETS_LOADED)

LNK_TICKET_PASSENGER_SQL = """
SELECT md5(md5(ticket_no) || md5(passenger_id)) AS lnk_ticket_passenger_hash, md5(ticket_no) AS hub_ticket_no_hash,
       md5(passenger_id) AS hub_passenger_id_hash, ticket_no AS bk_ticket_no, passenger_id AS bk_passenger_id,
       min(load_dts) AS lnk_load_dts, 'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY ticket_no, passenger_id
""".replace("{loaded}", _TICKETS_LOADED)

SAT_PASSENGER_SQL = """
SELECT md5(passenger_id) AS hub_passenger_id_hash, passenger_name,
       coalesce(CAST(to_json(contact_data) AS VARCHAR), 'null') AS contact_data, load_dts AS sat_load_dts,
       'kafka' AS sat_rec_src
FROM (SELECT DISTINCT ON (src, "partition", "offset", ticket_no, book_ref, passenger_id, passenger_name,
                          contact_data) * FROM ({loaded}) x) e
""".replace("{loaded}", _TICKETS_LOADED)

LNK_FLIGHT_TICKET_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(ticket_no)) AS lnk_flight_ticket_hash,
       md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, md5(ticket_no) AS hub_ticket_no_hash,
       flight_id AS bk_flight_id, ticket_no AS bk_ticket_no, min(load_dts) AS lnk_load_dts, 'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY flight_id, ticket_no
""".replace("{loaded}", _TICKET_FLIGHTS_LOADED)

SAT_FLIGHT_TICKET_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(ticket_no)) AS lnk_flight_ticket_hash, fare_conditions, amount,
       load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM (SELECT DISTINCT ON (src, "partition", "offset", ticket_no, flight_id, fare_conditions, amount) *
      FROM ({loaded}) x) e
""".replace("{loaded}", _TICKET_FLIGHTS_LOADED)

# Accepted aircraft, seat and boarding-pass events: all columns present and typed, keys within width.
_ENVELOPE_CTE = """
m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM change_events WHERE topic = 'postgres.public.{table}' AND value IS NOT NULL),
e AS (
  SELECT "partition", "offset", "timestamp", json_extract(value, '$.payload.after') AS img
  FROM m WHERE json_valid(value) AND json_type(value, '$.payload') = 'OBJECT'
    AND json_extract_string(value, '$.payload.op') IN ('r', 'c', 'u')
    AND json_type(value, '$.payload.after') = 'OBJECT')
"""

_AIRCRAFTS_LOADED = """
WITH {cte}
SELECT aircraft_code, model, "range", 0 AS src, NULL AS "partition", NULL AS "offset",
       TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
FROM (SELECT DISTINCT * FROM aircrafts) s
WHERE aircraft_code IS NOT NULL AND length(aircraft_code) <= 3 AND model IS NOT NULL AND "range" IS NOT NULL
UNION ALL
SELECT json_extract_string(img, '$.aircraft_code'), json_extract_string(img, '$.model'),
       try_cast(json_extract_string(img, '$.range') AS INTEGER), 1, "partition", "offset", "timestamp"
FROM e
WHERE json_exists(img, '$.aircraft_code') AND json_exists(img, '$.model') AND json_exists(img, '$.range')
  AND json_extract_string(img, '$.aircraft_code') IS NOT NULL
  AND length(json_extract_string(img, '$.aircraft_code')) <= 3
  AND json_extract_string(img, '$.model') IS NOT NULL
  AND try_cast(json_extract_string(img, '$.range') AS INTEGER) IS NOT NULL
""".replace("{cte}", _ENVELOPE_CTE.replace("{table}", "aircrafts"))

_FLIGHTS_LOADED = """
WITH ap AS (SELECT DISTINCT airport_code FROM ({airports}) a),
ac AS (SELECT DISTINCT aircraft_code FROM ({aircrafts}) c),
f AS (
  SELECT flight_id, flight_no, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport, status,
         aircraft_code, actual_departure, actual_arrival, 0 AS src, NULL AS "partition", NULL AS "offset",
         TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
  FROM (SELECT DISTINCT * FROM flights) s
  WHERE flight_id IS NOT NULL AND flight_no IS NOT NULL AND length(flight_no) <= 6
    AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
    AND departure_airport IS NOT NULL AND length(departure_airport) <= 3
    AND arrival_airport IS NOT NULL AND length(arrival_airport) <= 3 AND status IS NOT NULL
    AND aircraft_code IS NOT NULL AND length(aircraft_code) <= 3
  UNION ALL
  SELECT flight_id, flight_no, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport, status,
         aircraft_code, actual_departure, actual_arrival, 1, "partition", "offset", "timestamp"
  FROM ({flight_events}) e WHERE kind = 'upsert')
SELECT * FROM f
WHERE departure_airport IN (SELECT airport_code FROM ap) AND arrival_airport IN (SELECT airport_code FROM ap)
  AND aircraft_code IN (SELECT aircraft_code FROM ac)
""".replace("{airports}", _AIRPORTS_LOADED).replace("{aircrafts}", _AIRCRAFTS_LOADED).replace(
    "{flight_events}", source_jobs.FLIGHTS_EVENTS_SQL)

_SEATS_LOADED = """
WITH {cte},
ac AS (SELECT DISTINCT aircraft_code FROM ({aircrafts}) c),
s AS (
  SELECT aircraft_code, seat_no, fare_conditions, 0 AS src, NULL AS "partition", NULL AS "offset",
         TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
  FROM (SELECT DISTINCT * FROM seats) x
  WHERE aircraft_code IS NOT NULL AND length(aircraft_code) <= 3 AND seat_no IS NOT NULL AND length(seat_no) <= 4
    AND fare_conditions IS NOT NULL
  UNION ALL
  SELECT json_extract_string(img, '$.aircraft_code'), json_extract_string(img, '$.seat_no'),
         json_extract_string(img, '$.fare_conditions'), 1, "partition", "offset", "timestamp"
  FROM e
  WHERE json_exists(img, '$.aircraft_code') AND json_exists(img, '$.seat_no') AND json_exists(img, '$.fare_conditions')
    AND json_extract_string(img, '$.aircraft_code') IS NOT NULL
    AND length(json_extract_string(img, '$.aircraft_code')) <= 3
    AND json_extract_string(img, '$.seat_no') IS NOT NULL AND length(json_extract_string(img, '$.seat_no')) <= 4
    AND json_extract_string(img, '$.fare_conditions') IS NOT NULL)
SELECT * FROM s WHERE aircraft_code IN (SELECT aircraft_code FROM ac)
""".replace("{cte}", _ENVELOPE_CTE.replace("{table}", "seats")).replace("{aircrafts}", _AIRCRAFTS_LOADED)

_BOARDING_LOADED = """
WITH {cte}
SELECT CASE WHEN length(ticket_no) < 13 THEN rpad(ticket_no, 13, ' ') ELSE ticket_no END AS ticket_no,
       flight_id, boarding_no, seat_no, 0 AS src, NULL AS "partition", NULL AS "offset",
       TIMESTAMPTZ '{snapshot_ts}+00' AS load_dts
FROM (SELECT DISTINCT * FROM boarding_passes) x
WHERE ticket_no IS NOT NULL AND length(ticket_no) <= 13 AND flight_id IS NOT NULL AND boarding_no IS NOT NULL
  AND seat_no IS NOT NULL AND length(seat_no) <= 4
UNION ALL
SELECT CASE WHEN length(t) < 13 THEN rpad(t, 13, ' ') ELSE t END, try_cast(f AS BIGINT), try_cast(b AS INTEGER), s,
       1, "partition", "offset", "timestamp"
FROM (SELECT *, json_extract_string(img, '$.ticket_no') AS t, json_extract_string(img, '$.flight_id') AS f,
             json_extract_string(img, '$.boarding_no') AS b, json_extract_string(img, '$.seat_no') AS s FROM e) y
WHERE json_exists(img, '$.ticket_no') AND json_exists(img, '$.flight_id') AND json_exists(img, '$.boarding_no')
  AND json_exists(img, '$.seat_no') AND t IS NOT NULL AND length(t) <= 13
  AND try_cast(f AS BIGINT) IS NOT NULL AND try_cast(b AS INTEGER) IS NOT NULL AND s IS NOT NULL AND length(s) <= 4
""".replace("{cte}", _ENVELOPE_CTE.replace("{table}", "boarding_passes"))

HUB_AIRCRAFT_SQL = """
SELECT md5(aircraft_code) AS hub_aircraft_code_hash, aircraft_code AS bk_aircraft_code,
       min(load_dts) AS hub_load_dts, 'kafka' AS hub_rec_src
FROM ({loaded}) e GROUP BY aircraft_code
""".replace("{loaded}", _AIRCRAFTS_LOADED)

SAT_AIRCRAFT_SQL = """
SELECT md5(aircraft_code) AS hub_aircraft_code_hash, coalesce(CAST(to_json(model) AS VARCHAR), 'null') AS model,
       "range", load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM (SELECT DISTINCT ON (src, "partition", "offset", aircraft_code, model, "range") * FROM ({loaded}) x) e
""".replace("{loaded}", _AIRCRAFTS_LOADED)

HUB_FLIGHT_SQL = """
SELECT md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, flight_id AS bk_flight_id, min(load_dts) AS hub_load_dts,
       'kafka' AS hub_rec_src
FROM ({loaded}) e GROUP BY flight_id
""".replace("{loaded}", _FLIGHTS_LOADED)

LNK_FLIGHT_AIRCRAFT_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(aircraft_code)) AS lnk_flight_aircraft_hash,
       md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, md5(aircraft_code) AS hub_aircraft_code_hash,
       flight_id AS bk_flight_id, aircraft_code AS bk_aircraft_code, min(load_dts) AS lnk_load_dts,
       'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY flight_id, aircraft_code
""".replace("{loaded}", _FLIGHTS_LOADED)

LNK_FLIGHT_AIRPORT_DEPARTURE_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(departure_airport)) AS lnk_flight_departure_hash,
       md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, md5(departure_airport) AS hub_airport_code_hash,
       flight_id AS bk_flight_id, departure_airport AS bk_airport_code, min(load_dts) AS lnk_load_dts,
       'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY flight_id, departure_airport
""".replace("{loaded}", _FLIGHTS_LOADED)

LNK_FLIGHT_AIRPORT_ARRIVAL_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(arrival_airport)) AS lnk_flight_arrival_hash,
       md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, md5(arrival_airport) AS hub_airport_code_hash,
       flight_id AS bk_flight_id, arrival_airport AS bk_airport_code, min(load_dts) AS lnk_load_dts,
       'kafka' AS lnk_rec_src
FROM ({loaded}) e GROUP BY flight_id, arrival_airport
""".replace("{loaded}", _FLIGHTS_LOADED)

SAT_FLIGHT_SQL = """
SELECT md5(CAST(flight_id AS VARCHAR)) AS hub_flight_id_hash, flight_no, scheduled_departure, scheduled_arrival,
       status, actual_departure, actual_arrival, load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM (SELECT DISTINCT ON (src, "partition", "offset", flight_id, flight_no, scheduled_departure, scheduled_arrival,
                          departure_airport, arrival_airport, status, aircraft_code, actual_departure, actual_arrival)
      * FROM ({loaded}) x) e
""".replace("{loaded}", _FLIGHTS_LOADED)

SAT_AIRCRAFT_SEATS_SQL = """
SELECT DISTINCT ON (md5(aircraft_code), seat_no, load_dts)
       md5(aircraft_code) AS hub_aircraft_code_hash, seat_no, fare_conditions, load_dts AS sat_load_dts,
       'kafka' AS sat_rec_src
FROM ({loaded}) e
ORDER BY md5(aircraft_code), seat_no, load_dts, fare_conditions
""".replace("{loaded}", _SEATS_LOADED)

SAT_BOARDING_PASSES_SQL = """
SELECT md5(md5(CAST(flight_id AS VARCHAR)) || md5(ticket_no)) AS lnk_flight_ticket_hash, boarding_no, seat_no,
       load_dts AS sat_load_dts, 'kafka' AS sat_rec_src
FROM (SELECT DISTINCT ON (src, "partition", "offset", ticket_no, flight_id, boarding_no, seat_no) *
      FROM ({loaded}) x) e
""".replace("{loaded}", _BOARDING_LOADED)

# Flights as of '{as_of}' from the vault: the latest satellite row (load time, then log position) and the latest
# link row of each kind.
VAULT_CURRENT_FLIGHTS_SQL = """
WITH ev AS ({loaded}),
sat AS (
  SELECT flight_id, arg_max({{'no': flight_no, 'sd': scheduled_departure, 'sa': scheduled_arrival, 'st': status,
                               'ad': actual_departure, 'aa': actual_arrival}},
                            (load_dts, src, coalesce("partition", -1), coalesce("offset", -1))) AS r
  FROM ev WHERE load_dts <= TIMESTAMPTZ '{as_of}+00' GROUP BY flight_id),
dep AS (SELECT flight_id, departure_airport AS code, min(load_dts) AS t FROM ev
        WHERE load_dts <= TIMESTAMPTZ '{as_of}+00' GROUP BY 1, 2),
arr AS (SELECT flight_id, arrival_airport AS code, min(load_dts) AS t FROM ev
        WHERE load_dts <= TIMESTAMPTZ '{as_of}+00' GROUP BY 1, 2),
acr AS (SELECT flight_id, aircraft_code AS code, min(load_dts) AS t FROM ev
        WHERE load_dts <= TIMESTAMPTZ '{as_of}+00' GROUP BY 1, 2)
SELECT s.flight_id, r.no AS flight_no, r.sd AS scheduled_departure, r.sa AS scheduled_arrival,
       (SELECT arg_max(code, (t, code)) FROM dep WHERE dep.flight_id = s.flight_id) AS departure_airport,
       (SELECT arg_max(code, (t, code)) FROM arr WHERE arr.flight_id = s.flight_id) AS arrival_airport,
       r.st AS status,
       (SELECT arg_max(code, (t, code)) FROM acr WHERE acr.flight_id = s.flight_id) AS aircraft_code,
       r.ad AS actual_departure, r.aa AS actual_arrival
FROM sat s
""".replace("{loaded}", _FLIGHTS_LOADED).replace("{{", "{").replace("}}", "}")

REROUTED_FLIGHTS_SQL = """
WITH ev AS ({loaded}),
k AS (
  SELECT flight_id, count(DISTINCT departure_airport) AS d, count(DISTINCT arrival_airport) AS a,
         count(DISTINCT aircraft_code) AS c
  FROM ev GROUP BY flight_id)
SELECT flight_id AS bk_flight_id, d AS departure_links, a AS arrival_links, c AS aircraft_links
FROM k WHERE greatest(d, a, c) >= 2
""".replace("{loaded}", _FLIGHTS_LOADED)

VAULT_TABLE_SQL = {
    "hub_airport": HUB_AIRPORT_SQL, "hub_aircraft": HUB_AIRCRAFT_SQL, "hub_flight": HUB_FLIGHT_SQL,
    "hub_ticket": HUB_TICKET_SQL, "hub_booking": source_jobs.HUB_BOOKING_SQL, "hub_passenger": HUB_PASSENGER_SQL,
    "lnk_flight_aircraft": LNK_FLIGHT_AIRCRAFT_SQL, "lnk_flight_airport_departure": LNK_FLIGHT_AIRPORT_DEPARTURE_SQL,
    "lnk_flight_airport_arrival": LNK_FLIGHT_AIRPORT_ARRIVAL_SQL, "lnk_flight_ticket": LNK_FLIGHT_TICKET_SQL,
    "lnk_ticket_booking": LNK_TICKET_BOOKING_SQL, "lnk_ticket_passenger": LNK_TICKET_PASSENGER_SQL,
    "sat_airport": SAT_AIRPORT_SQL, "sat_aircraft": SAT_AIRCRAFT_SQL, "sat_aircraft_seats": SAT_AIRCRAFT_SEATS_SQL,
    "sat_flight": SAT_FLIGHT_SQL, "sat_flight_ticket": SAT_FLIGHT_TICKET_SQL,
    "sat_boarding_passes": SAT_BOARDING_PASSES_SQL, "sat_booking": source_jobs.SAT_BOOKING_SQL,
    "sat_passenger": SAT_PASSENGER_SQL,
}

# Row counts of the twenty vault tables after the whole log: what the stream load and its restart must end with.
VAULT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t_{i}"
    for i, (name, sql) in enumerate(VAULT_TABLE_SQL.items()))

# A replayed batch adds no hub or link row.
VAULT_REPLAY_IDEMPOTENCE_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS added FROM (VALUES
  ('hub_airport'), ('hub_aircraft'), ('hub_flight'), ('hub_ticket'), ('hub_booking'), ('hub_passenger'),
  ('lnk_flight_aircraft'), ('lnk_flight_airport_departure'), ('lnk_flight_airport_arrival'), ('lnk_flight_ticket'),
  ('lnk_ticket_booking'), ('lnk_ticket_passenger')) t(table_name)
"""
