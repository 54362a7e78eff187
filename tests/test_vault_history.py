"""Flight history, tickets rebuilt from the vault and the vault's integrity, on small data made up for the test."""

import random

from aerovault.model import VAULT_TABLES
from aerovault.operators import cdc
from aerovault.operators import vault as V
from aerovault.operators import vault_views as VV
from aerovault.operators.previous import with_previous
from aerovault.operators.vault_integrity import audit_vault
from aerovault.plans import source_jobs, vault_jobs
from tests.test_cdc_and_vault import SNAP, airport, envelope, log_frame, md5


def test_the_row_before_is_found_across_partitions(spark):
    draw = random.Random(7)
    rows = [("hot" if draw.random() < 0.7 else f"k{draw.randint(0, 40)}", i, draw.choice(["a", "b", None])) for i in range(600)]
    expected, last = {}, {}
    for key, at, value in rows:
        expected[at] = last.get(key, "none")
        last[key] = value
    draw.shuffle(rows)
    found = with_previous(spark.createDataFrame(rows, "key string, at int, value string"), ["key"], ["at"], ["value"])
    assert {r["at"]: "none" if r.previous is None else r.previous.value for r in found.collect()} == expected
    sizes = found.groupBy("key").count().orderBy("count", ascending=False).first()
    assert sizes.key == "hot"


def test_only_real_changes_stay(spark):
    rows = [("f", SNAP, 0, None, None, "A", None)] + [
        ("f", f"2026-06-0{2 + i // 4} 00:00:00", 1, 0, i, status, None) for i, status in enumerate("AABBA BAa")]
    sat = spark.createDataFrame(rows, "h string, sat_load_dts string, sat_src int, sat_partition int, sat_offset long, status string, "
                                      "actual string")
    once = VV.changed_rows(sat, "h", ["status", "actual"])
    assert [r.status for r in once.orderBy("sat_load_dts").collect()].count("A") == 3
    assert sorted(r.status for r in once.collect()) == sorted("ABA BAa")


def test_current_tickets_take_the_latest_link_and_the_plain_contact_data(spark):
    booking = lambda ref: {"book_ref": ref, "book_date": "2026-06-01T10:00:00Z", "total_amount": 1.0}
    ticket = lambda no, ref, who, name, contact: {
        "ticket_no": no, "book_ref": ref, "passenger_id": who, "passenger_name": name, "contact_data": contact}
    same = "2026-06-02 00:00:00"
    log = log_frame(spark, [
        ("bookings", 0, 0, same, envelope("c", booking("B1"))), ("bookings", 0, 1, same, envelope("c", booking("B2"))),
        ("tickets", 0, 0, same, envelope("c", ticket("T1", "B2", "p", "Old", '{"phone": "1"}'))),
        ("tickets", 0, 1, same, envelope("u", ticket("T1", "B1", "p", "New \"N\"", '{"phone": "2"}'))),
        ("tickets", 0, 2, same, envelope("c", ticket("T2", "B1", "q", "Q", None))),
        ("tickets", 0, 3, "2026-06-09 00:00:00", envelope("u", ticket("T2", "B2", "p", "Later", None))),
    ])
    loaded = V.loaded_events({t: V.table_events(t, None, log, SNAP) for t in ("tickets", "bookings")})
    vault = V.build_tables(loaded, ["hub_ticket", "lnk_ticket_booking", "lnk_ticket_passenger", "sat_passenger"], with_position=True)
    found = {r.ticket_no.strip(): tuple(r)[1:] for r in VV.current_tickets_view(vault, "2026-06-05").collect()}
    assert found == {"T1": ("B1", "p", 'New "N"', '{"phone": "2"}'), "T2": ("B1", "q", "Q", None)}


def test_only_planted_faults_of_the_vault_are_found(spark):
    log = log_frame(spark, [("airports", 0, i, f"2026-06-02 00:00:0{i}", envelope("c", airport(code)))
                            for i, code in enumerate(["AAA", "BBB", "AAA"])] + [
        ("ticket_flights", 0, 0, "2026-06-02 00:00:00", envelope("c", {"ticket_no": "T1", "flight_id": 1, "fare_conditions": 1, "amount": 5}))])
    vault = V.vault_from_sources(None, log, SNAP)
    assert sorted(vault) == sorted(VAULT_TABLES)
    # The segment's flight and ticket are in no hub.
    lost = {("lnk_flight_ticket", "foreign_key", "hub_flight_id_hash", md5("1"), 1),
            ("lnk_flight_ticket", "foreign_key", "hub_ticket_no_hash", md5("T1".ljust(13)), 1)}
    found = lambda v: {(r.table_name, r.rule, r.column_name, r.hash_value, r.row_count) for r in audit_vault(v).collect()}
    assert found(vault) == lost
    twice = dict(vault, hub_airport=vault["hub_airport"].where("bk_airport_code = 'BBB'").unionAll(vault["hub_airport"]).where(
        "bk_airport_code != 'AAA'"), sat_airport=vault["sat_airport"].unionAll(vault["sat_airport"].where("sat_load_dts = '2026-06-02 00:00:02'")))
    assert found(twice) == lost | {
        ("hub_airport", "primary_key", "hub_airport_code_hash", md5("BBB"), 2),
        ("sat_airport", "primary_key", "hub_airport_code_hash", md5("AAA"), 2),
        ("sat_airport", "foreign_key", "hub_airport_code_hash", md5("AAA"), 3)}


def test_the_vault_is_checked_without_sorting_all_rows_of_a_key(spark):
    log = log_frame(spark, [("airports", 0, i, f"2026-06-02 00:00:0{i}", envelope("c", airport("AAA"))) for i in range(3)])
    audit = audit_vault(V.vault_from_sources(None, log, SNAP))
    assert "Window" not in audit._jdf.queryExecution().optimizedPlan().toString()


def test_only_the_needed_tables_of_the_log_are_staged(spark, tmp_path):
    code = lambda i: envelope("r", {"aircraft_code": f"A{i}", "model": {"en": "m"}, "range": i})
    log = log_frame(spark, [("aircrafts", 0, i, SNAP, code(i)) for i in range(3)] + [("airports", 0, 0, SNAP, envelope("r", airport("AAA")))])
    staged = source_jobs.staged_log(log, str(tmp_path / "one"), ["airports"])
    assert [(r.table_name, r.event_status) for r in staged.collect()] == [("airports", "upsert")]
    assert source_jobs.staged_log(log, str(tmp_path / "none"), ["tickets"]).count() == 0


def test_a_replay_decodes_the_log_once(spark, sf0001, monkeypatch):
    calls, decode = [], cdc.decode_log
    monkeypatch.setattr(cdc, "decode_log", lambda *a: calls.append(a) or decode(*a))
    vault_jobs.vault_replay_idempotence(spark, sf0001)
    assert len(calls) == 2  # the first load and the replay


def test_reports_are_compared_row_by_row_in_one_pass(spark):
    frame = lambda rows: spark.createDataFrame(rows, "k string, n double")
    left = {"a": frame([("x", 1.0), ("x", 1.0), (None, None)]), "b": frame([]), "c": frame([("x", 1.0)])}
    right = {"a": frame([("x", 1.0), (None, None), ("y", None)]), "b": frame([]), "c": frame([("x", 1.0)])}
    found = vault_jobs.report_parity(left, right)
    assert sorted(map(tuple, found.collect())) == [("a", 3, 3, 1, 1, False), ("b", 0, 0, 0, 0, True), ("c", 1, 1, 0, 0, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") <= 6
