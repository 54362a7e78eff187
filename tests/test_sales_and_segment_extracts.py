"""Sales checks and the segment extract loads, on hand-worked rows and against their reference SQL."""

import pytest

from aerovault.plans import extract_jobs, sales_jobs
from aerovault.sources import extracts as X

from .compare import assert_same, duck_rows, rows_of

CASES = [
    (sales_jobs.booking_amount_audit, sales_jobs.BOOKING_AMOUNT_AUDIT_SQL),
    (sales_jobs.flight_seat_occupancy, sales_jobs.FLIGHT_SEAT_OCCUPANCY_SQL),
    (extract_jobs.csv_load_seats, X.CSV_LOAD_SEATS_SQL),
    (extract_jobs.csv_load_ticket_flights, X.CSV_LOAD_TICKET_FLIGHTS_SQL),
    (extract_jobs.csv_load_boarding_passes, X.CSV_LOAD_BOARDING_PASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    found = rows_of(job(spark, sf001))
    assert found
    assert_same(found, duck_rows(duck001, sql))


def test_amount_gaps(spark):
    bookings = spark.createDataFrame(
        [("SAME", 30.0), ("LESS", 10.0), ("NONE", None), ("BARE", 5.0), ("FREE", None)], "book_ref string, total_amount double")
    tickets = spark.createDataFrame([("T1", "SAME"), ("T2", "LESS"), ("T3", "NONE"), ("T4", "GONE")],
                                    "ticket_no string, book_ref string")
    segments = spark.createDataFrame(
        [("T1", 1, 10.0), ("T1", 1, 10.0), ("T1", 1, 20.0), ("T2           "[:13], 1, 12.0), ("T3", 2, 4.0), ("T4", 2, 9.0),
         ("T2", 3, None)], "ticket_no string, flight_id bigint, amount double")
    assert {tuple(r) for r in sales_jobs.amount_gaps(bookings, tickets, segments).collect()} == {
        ("LESS", 10.0, 12.0), ("NONE", None, 4.0), ("BARE", 5.0, None)}


def test_seat_occupancy(spark):
    flights = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "flight_id bigint, aircraft_code string")
    seats = spark.createDataFrame([("AAA", "1A"), ("AAA", "1A"), ("AAA", "1B")], "aircraft_code string, seat_no string")
    sold = spark.createDataFrame([("T1", 1), ("T1", 1), ("T2", 1), ("T3", 1), ("T3", 9)], "ticket_no string, flight_id bigint")
    boarded = spark.createDataFrame([("T1", 1), ("T8", 2)], "ticket_no string, flight_id bigint")
    assert {tuple(r) for r in sales_jobs.seat_occupancy(flights, seats, sold, boarded).collect()} == {
        (1, 2, 3, 1, 1.5), (2, 0, 0, 1, None)}


def test_segment_lines_with_a_fault_are_left_out(spark):
    name = "ticket_flights_data_0001.csv"
    texts = ["ticket_no;flight_id;fare_conditions;amount", "TK000000001;5;1.0;10.50\r", 'TK000000001;"5";1;10.5', "TK1;5;1;",
             "TK1;5;1;10,5", "TK1;5.5;1;10", "TK1;5;1;1e3", "TK000000000001;5;1;10", "TK1;5;1", "TK1;5;1;10;x"]
    lines = spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    found = extract_jobs.load_segment_extract(lines, "ticket_flights").collect()
    assert [tuple(r) for r in found] == [("TK000000001  ", 5, 1.0, 10.5)]
