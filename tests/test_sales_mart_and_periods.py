"""The dashboards' sales table and the history of flight assignments."""

from datetime import datetime

from aerovault.operators.periods import unchanged_periods
from aerovault.plans import sales_jobs, source_jobs

from .compare import assert_same, duck_rows, rows_of


def test_sales_table_matches_reference_sql(spark, sf001, duck001):
    found = rows_of(sales_jobs.segment_sales_mart(spark, sf001))
    assert found
    assert_same(found, duck_rows(duck001, sales_jobs.SEGMENT_SALES_MART_SQL))


def test_segments_stay_when_their_parents_are_missing(spark):
    segments = spark.createDataFrame([("T1", 1, 1.0, 10.0), ("T2", 9, 1.0, None)],
                                     "ticket_no string, flight_id long, fare_conditions double, amount double")
    tickets = spark.createDataFrame([("T1", "B1", "P1")], "ticket_no string, book_ref string, passenger_id string")
    bookings = spark.createDataFrame([("b1", datetime(2026, 1, 1))], "book_ref string, book_date timestamp")
    flights = spark.createDataFrame([(1, "F1", "AAA", "BBB", None)], "flight_id long, flight_no string, departure_airport string, "
                                    "arrival_airport string, scheduled_departure timestamp")
    groups = spark.createDataFrame([("P1", " Gold ", datetime(2026, 1, 2)), ("P1", "basic", datetime(2026, 1, 1))],
                                   "passenger_id string, group_name string, assigned_at timestamp")
    assert {tuple(r) for r in sales_jobs.segment_sales(segments, tickets, bookings, flights, groups).collect()} == {
        ("T1", 1, 1.0, 10.0, "B1", "P1", None, "F1", "AAA", "BBB", None, "gold"),
        ("T2", 9, 1.0, None, None, None, None, None, None, None, None, None)}


def test_flight_history_matches_reference_sql(spark, sf001, duck001):
    found = rows_of(source_jobs.flight_assignment_history(spark, sf001))
    assert_same(found, duck_rows(duck001, source_jobs.FLIGHT_ASSIGNMENT_HISTORY_SQL))
    assert sum(r[-1] is None for r in found) == source_jobs.current_flights(spark, sf001).count()


def test_periods_of_a_route_that_returns_and_of_a_deleted_row(spark):
    spec = "aircraft_code string, model string, range int"
    snapshot = spark.createDataFrame([("A", "x", 1), ("B", "x", 1)], spec)
    time = lambda n: datetime(2026, 1, n)
    log = [("A", "y", 5, "upsert"), ("A", "y", 6, "upsert"), ("A", "x", 7, "upsert"), ("B", None, 8, "delete"),
           ("B", None, 9, "delete"), ("B", "x", 10, "upsert"), ("C", None, 11, "delete"), ("C", "z", 12, "rejected")]
    events = spark.createDataFrame([(k, m, n, time(n), s) for k, m, n, s in log + log[:1]],
                                   "aircraft_code string, model string, offset long, load_dts timestamp, event_status string")
    assert sorted(map(tuple, unchanged_periods(snapshot, events, "aircrafts", ["model"]).collect())) == [
        ("A", 1, "x", None, time(5)), ("A", 2, "y", time(5), time(7)), ("A", 3, "x", time(7), None),
        ("B", 1, "x", None, time(8)), ("B", 2, "x", time(10), None)]
