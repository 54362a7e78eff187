import pytest

from aerovault.functions.window import DEFAULT_AS_OF, sql_window_start
from aerovault.operators import reports as R
from aerovault.plans import dashboard as D

from .compare import assert_same, duck_rows, rows_of

CASES = [
    ("airport_traffic", R.AIRPORT_TRAFFIC_SQL, None),
    ("active_airports", R.ACTIVE_AIRPORTS_SQL, 180),
    ("active_airports_daily", R.ACTIVE_AIRPORTS_DAILY_SQL, 180),
    ("airport_flight_counts", R.AIRPORT_FLIGHT_COUNTS_SQL, None),
    ("airport_flight_share", R.AIRPORT_FLIGHT_SHARE_SQL, None),
    ("airport_passenger_share", R.AIRPORT_PASSENGER_SHARE_SQL, None),
    ("unique_passengers", R.UNIQUE_PASSENGERS_SQL, 180),
    ("avg_booking_amount", R.AVG_BOOKING_AMOUNT_SQL, 180),
    ("avg_tickets_per_passenger", R.AVG_TICKETS_PER_PASSENGER_SQL, 180),
    ("revenue_daily", R.REVENUE_DAILY_SQL, 180),
    ("passengers_by_book_time", R.PASSENGERS_BY_BOOK_TIME_SQL, None),
    ("passengers_daily", R.PASSENGERS_DAILY_SQL, None),
    ("avg_flights_per_passenger", R.AVG_FLIGHTS_PER_PASSENGER_SQL, 30),
    ("gmv_share_by_passenger_group", R.GMV_SHARE_BY_PASSENGER_GROUP_SQL, 30),
]


@pytest.mark.parametrize("name,sql,days", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, duck001, name, sql, days):
    job = getattr(D, name)
    if days is not None:
        sql = sql.replace("{window_start}", sql_window_start(DEFAULT_AS_OF, days))
    assert_same(rows_of(job(spark, sf001)), duck_rows(duck001, sql))


def test_approximate_passengers_within_five_percent(spark, sf001):
    exact = D.unique_passengers(spark, sf001).first()[0]
    approx = D.unique_passengers_approx(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_departures_equal_arrivals_when_airports_cover_flights(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "airport_code string")
    flights = spark.createDataFrame(
        [(1, "AAA", "BBB"), (2, "BBB", "BBB"), (3, "CCC", "AAA")],
        "flight_id bigint, departure_airport string, arrival_airport string")
    tf = spark.createDataFrame([("T1", 1), ("T1", 1), ("T2", 1), ("T3", 2)], "ticket_no string, flight_id bigint")
    rows = {r[0]: tuple(r[1:]) for r in R.airport_traffic(airports, flights, tf).collect()}
    # A repeated segment counts once; a flight to itself counts on both sides.
    assert rows == {"AAA": (1, 2, 1, 0), "BBB": (1, 1, 2, 3), "CCC": (1, 0, 0, 0)}
    assert sum(v[0] for v in rows.values()) == sum(v[2] for v in rows.values())


def test_empty_window_gives_zero_counts_and_null_means(spark):
    flights = spark.createDataFrame([], "flight_id bigint, scheduled_departure timestamp, scheduled_arrival timestamp, "
                                        "departure_airport string, arrival_airport string")
    bookings = spark.createDataFrame([], "book_ref string, book_date timestamp, total_amount double")
    assert R.active_airports(flights, "2026-01-01").first()[0] == 0
    assert R.active_airports_daily(flights, "2026-01-01").count() == 0
    assert R.avg_booking_amount(bookings, "2026-01-01").first()[0] is None
    assert R.revenue_daily(bookings, "2026-01-01").count() == 0
