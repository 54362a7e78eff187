"""Change-log decoding, vault loaders and replicas on small hand-built logs and on the test tables."""

import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerovault.functions.keys import key_hash, link_hash, pad_ticket
from aerovault.operators import cdc, vault as V
from aerovault.plans import vault_jobs
from aerovault.sources.tables import CHANGE_LOG_DDL

SNAP = "2026-06-01 00:00:00"


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def envelope(op, after=None, before=None):
    return json.dumps({"schema": None, "payload": {"before": before, "after": after, "op": op, "ts_ms": 0}})


def log_frame(spark, rows):
    """rows: (topic suffix, partition, offset, 'YYYY-mm-dd HH:MM:SS', value or None)."""
    data = [(f"postgres.public.{t}", p, o, ts, "{}", v) for t, p, o, ts, v in rows]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, ts string, key string, value string")
    return df.select("topic", "partition", "offset", F.col("ts").cast("timestamp").alias("timestamp"), "key", "value")


def airport(code, name="Name"):
    return {"airport_code": code, "airport_name": name, "city": "City", "coordinates_lon": 1.5,
            "coordinates_lat": 2.5, "timezone": "+03:00"}


def test_hash_vectors(spark):
    df = spark.createDataFrame([("ABA", "1", "TKT-0000001", "KZN")], "a string, f string, t string, k string")
    row = df.select(
        key_hash(F.col("a")).alias("a"), key_hash(F.col("f")).alias("f"),
        key_hash(pad_ticket(F.col("t"))).alias("t"), key_hash(F.col("t")).alias("t_unpadded"),
        link_hash(key_hash(F.col("f")), key_hash(F.col("k"))).alias("fk"),
        link_hash(key_hash(F.col("f")), key_hash(pad_ticket(F.col("t")))).alias("ft")).first()
    assert row.a == md5("ABA") == "38741ea2d795b2dcac17dcde7dd7f863"
    assert row.f == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.t == md5("TKT-0000001  ") == "0e4286794fddae52be865cec2f1433d7"
    assert row.t_unpadded == "e3aa9f04fd1dcd998bff06416f7378fd"
    assert row.fk == "9d2479e816c722aff137e2d3324672a7"
    assert row.ft == "f782f9a1f75be47f718783bb84139c97"


def test_rejects_name_each_fault(spark):
    good = airport("AAA")
    missing = dict(good)
    del missing["timezone"]
    rows = [
        ("airports", 0, 0, "2026-06-02 00:00:00", envelope("c", good)),
        ("airports", 0, 1, "2026-06-02 00:00:01", envelope("c", missing)),
        ("airports", 0, 2, "2026-06-02 00:00:02", envelope("c", airport("ABCD"))),
        ("airports", 0, 3, "2026-06-02 00:00:03", envelope("c", dict(good, airport_code=None))),
        ("airports", 0, 4, "2026-06-02 00:00:04", envelope("c", dict(good, coordinates_lon="1,5"))),
        # Made-up truncated message for the test.
        ("airports", 0, 5, "2026-06-02 00:00:05", envelope("c", good)[:40]),
        ("airports", 0, 6, "2026-06-02 00:00:06", envelope("d", None, {"airport_code": "AAA"})),
        ("airports", 0, 7, "2026-06-02 00:00:07", None),
        ("airports", 0, 1, "2026-06-02 00:00:01", envelope("c", missing)),
    ]
    out = {r.offset: r.reason for r in cdc.rejects(log_frame(spark, rows)).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert "absent column timezone" in out[1]
    assert "longer than 3" in out[2]
    assert "null airport_code" in out[3]
    assert "invalid double" in out[4]


def test_hub_first_load_wins_and_satellite_appends(spark):
    snap = spark.createDataFrame([tuple(airport("AAA").values())],
                                 "airport_code string, airport_name string, city string, coordinates_lon double, "
                                 "coordinates_lat double, timezone string")
    rows = [
        ("airports", 0, 0, "2026-06-02 00:00:00", envelope("u", airport("AAA", "Renamed"))),
        ("airports", 0, 0, "2026-06-02 00:00:00", envelope("u", airport("AAA", "Renamed"))),
        ("airports", 0, 1, "2026-06-03 00:00:00", envelope("u", airport("AAA", "Renamed"))),
        ("airports", 0, 2, "2026-06-04 00:00:00", envelope("d", None, {"airport_code": "AAA"})),
    ]
    log = log_frame(spark, rows)
    hub = V.vault_table({"airports": snap}, log, SNAP, "hub_airport").collect()
    assert len(hub) == 1 and str(hub[0].hub_load_dts) == SNAP
    sat = V.vault_table({"airports": snap}, log, SNAP, "sat_airport").collect()
    # Snapshot row plus two distinct messages; the repeated message counts once, the delete adds nothing.
    assert len(sat) == 3


def test_json_columns_are_encoded_once(spark):
    after = {"ticket_no": "TK000000001", "book_ref": "B00001", "passenger_id": "0000 000001",
             "passenger_name": "A B", "contact_data": None}
    booking = {"book_ref": "B00001", "book_date": "2026-06-01T10:00:00Z", "total_amount": 10.0}
    log = log_frame(spark, [
        ("bookings", 0, 0, "2026-06-02 00:00:00", envelope("c", booking)),
        ("tickets", 0, 0, "2026-06-02 00:00:01", envelope("c", after)),
        ("tickets", 0, 1, "2026-06-02 00:00:02", envelope("u", dict(after, contact_data='{"phone": "1"}'))),
    ])
    sat = sorted(V.vault_table(None, log, SNAP, "sat_passenger").collect(), key=lambda r: r.sat_load_dts)
    assert sat[0].contact_data == "null"
    assert json.loads(sat[1].contact_data) == '{"phone": "1"}'
    hub = V.vault_table(None, log, SNAP, "hub_ticket").first()
    assert hub.bk_ticket_no == "TK000000001  " and hub.hub_ticket_no_hash == md5("TK000000001  ")


def test_late_parent_and_missing_field(spark):
    flight = {"flight_id": 7, "flight_no": "XX0001", "scheduled_departure": "2026-06-02T10:00:00Z",
              "scheduled_arrival": "2026-06-02T12:00:00Z", "departure_airport": "AAA", "arrival_airport": "AAA",
              "status": "pending", "aircraft_code": "P01", "actual_departure": None, "actual_arrival": None}
    aircraft = {"aircraft_code": "P01", "model": '{"model_name": "M"}', "range": 100}
    log = log_frame(spark, [
        ("flights", 0, 0, "2026-06-02 00:00:00", envelope("c", flight)),
        ("airports", 0, 0, "2026-06-02 00:00:01", envelope("c", airport("AAA"))),
        ("aircrafts", 0, 0, "2026-06-03 00:00:00", envelope("c", aircraft)),
        ("flights", 0, 1, "2026-06-04 00:00:00", envelope("u", dict(flight, aircraft_code="P02"))),
    ])
    vault = V.vault_from_sources(None, log, SNAP)
    assert vault["hub_flight"].count() == 1
    # The second event's aircraft never arrives, so only the first event loads.
    assert vault["sat_flight"].count() == 1
    assert vault["lnk_flight_aircraft"].count() == 1
    assert vault["lnk_flight_airport_departure"].count() == 1


def _python_booking_vault(folder):
    """Brute-force hub_booking and sat_booking straight from the files, following the rules in plain Python."""
    snap = pq.read_table(os.path.join(folder, "bookings.parquet")).to_pylist()
    log = pq.read_table(os.path.join(folder, "change_events.parquet")).to_pylist()
    events = {}
    for r in {(r["book_ref"], r["book_date"], r["total_amount"]) for r in snap}:
        if r[0] is not None and len(r[0]) <= 6 and r[1] is not None and r[2] is not None:
            events[("s",) + r] = (r[0], SNAP)
    for m in log:
        if m["topic"] != "postgres.public.bookings" or m["value"] is None:
            continue
        try:
            p = json.loads(m["value"])["payload"]
        except (ValueError, KeyError, TypeError):
            continue
        a = p.get("after")
        if p.get("op") not in ("r", "c", "u") or not isinstance(a, dict):
            continue
        if set(a) < {"book_ref", "book_date", "total_amount"} or any(a[k] is None for k in a if k in
                                                                       ("book_ref", "book_date", "total_amount")):
            continue
        if len(str(a["book_ref"])) > 6 or not isinstance(a["total_amount"], (int, float)):
            continue
        try:
            import datetime as dt
            dt.datetime.fromisoformat(a["book_date"].replace("Z", "+00:00"))
        except ValueError:
            continue
        events[(m["partition"], m["offset"])] = (a["book_ref"], m["timestamp"].strftime("%Y-%m-%d %H:%M:%S.%f"))
    hub = {}
    for ref, ts in events.values():
        hub[ref] = min(hub.get(ref, ts), ts)
    return hub, len(events)


def test_booking_vault_matches_brute_force(spark, sf001):
    hub_expected, sat_rows = _python_booking_vault(sf001)
    hub = vault_jobs.hub_booking(spark, sf001).collect()
    assert {r.bk_book_ref for r in hub} == set(hub_expected)
    assert all(r.hub_book_ref_hash == md5(r.bk_book_ref) for r in hub)
    assert vault_jobs.sat_booking(spark, sf001).count() == sat_rows


def test_replay_adds_no_hub_or_link_rows(spark, sf0001):
    out = {r.table_name: r.added for r in vault_jobs.vault_replay_idempotence(spark, sf0001).collect()}
    assert len(out) == 12 and set(out.values()) == {0}


@pytest.mark.parametrize("name", ["hub_flight", "lnk_flight_ticket", "sat_aircraft_seats"])
def test_vault_keys_unique(spark, sf0001, name):
    df = getattr(vault_jobs, name)(spark, sf0001)
    key = df.columns[0]
    if name.startswith("sat"):
        key_cols = [key, "seat_no", "sat_load_dts"]
        assert df.count() == df.dropDuplicates(key_cols).count()
    else:
        assert df.count() == df.select(key).distinct().count()


def test_change_log_schema_matches_files(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "change_events.parquet"))
    assert [f.name for f in df.schema] == [c.split()[0].strip("`") for c in CHANGE_LOG_DDL.split(", ")]
