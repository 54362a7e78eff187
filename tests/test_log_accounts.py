"""What becomes of each message, and where delivered offsets leave gaps, on small logs made up for the test."""

import random

from aerovault.operators import cdc
from aerovault.operators import vault as V
from tests.test_cdc_and_vault import SNAP, airport, envelope, log_frame


def ticket(number, booking):
    return {"ticket_no": number, "book_ref": booking, "passenger_id": "1", "passenger_name": "A", "contact_data": None}


def test_each_message_has_one_outcome(spark):
    booking = {"book_ref": "B1", "book_date": "2026-06-01T10:00:00Z", "total_amount": 1.0}
    rows = [
        ("tickets", 0, 0, envelope("c", ticket("T1", "B1"))),
        ("tickets", 0, 1, envelope("c", ticket("T2", "B1 "))),
        ("tickets", 0, 2, envelope("c", ticket("T3", "GONE"))),
        ("tickets", 0, 2, envelope("c", ticket("T3", "GONE"))),
        ("tickets", 1, 0, envelope("c", ticket("T4", None))),
        ("tickets", 1, 1, "{"),
        ("tickets", 1, 2, envelope("d", None, {"ticket_no": "T1"})),
        ("tickets", 1, 3, envelope("d", None, None)),
        ("tickets", 1, 4, None),
        ("tickets", 1, 5, envelope("t", None)),
        ("tickets", 1, 6, '{"a": 1}'),
        ("bookings", 0, 0, envelope("c", booking)),
        ("other", 0, 0, "{"),
    ]
    log = log_frame(spark, [(t, p, o, "2026-06-02 00:00:00", v) for t, p, o, v in rows])
    decoded = cdc.decode_log(log)
    events = {t: V.table_events(t, None, log, SNAP, decoded) for t in ("tickets", "bookings", "flights", "seats", "airports", "aircrafts")}
    found = {r.topic.split(".")[-1]: tuple(r)[1:] for r in cdc.outcomes(log, decoded, V.pending_events(events)).collect()}
    # events, loaded, pending, rejected, deleted, tombstones, skipped
    assert found == {"tickets": (10, 1, 2, 2, 2, 1, 2), "bookings": (1, 1, 0, 0, 0, 0, 0), "other": (1, 0, 0, 0, 0, 0, 1)}


def test_the_log_is_scanned_once_for_all_tables(spark):
    plan = cdc.rejects(log_frame(spark, [("airports", 0, 0, "2026-06-02 00:00:00", envelope("c", airport("AAA")))]))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
