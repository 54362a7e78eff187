"""Dashboard reports over source-shaped tables.

Each report is a function from DataFrames to a lazy DataFrame. They are written so
the work is distributed and skew-tolerant at any size:

* counts per flight are aggregated before any join (partial aggregation absorbs a
  hot flight or a hub airport),
* a flight's two ends are produced by one ``explode`` over a single scan instead of
  a union of two scans,
* window bounds are literals, so the filter reaches the Parquet scan,
* money is summed as a decimal so totals do not depend on task order.

Windowed reports take ``as_of`` and ``days``: a row is in the window when its
timestamp is at or after ``as_of - days``; there is no upper bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.window import in_window, utc_date

# Exact decimal used to add up money before returning it as a double.
MONEY = "decimal(38,10)"


def money_sum(col) -> F.Column:
    return F.sum(col.cast(MONEY)).cast("double")


def _total_share(df: DataFrame, value: str, share: str) -> DataFrame:
    """Attach value / total over all rows; the total is one row, broadcast by construction."""
    total = df.agg(F.sum(value).alias("_total")).withColumn("_one", F.lit(1))
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn(share, F.when(F.col("_total") > 0, F.col(value) / F.col("_total")))
        .drop("_one", "_total")
    )


def segments(ticket_flights: DataFrame) -> DataFrame:
    """Distinct (ticket_no, flight_id) segments; a repeated row is one segment."""
    return (
        ticket_flights.select("ticket_no", "flight_id")
        .where(F.col("ticket_no").isNotNull() & F.col("flight_id").isNotNull())
        .distinct()
    )


def flight_ends(flights: DataFrame, with_passengers: DataFrame | None = None) -> DataFrame:
    """One row per flight end: (side, code[, passengers]) from a single scan of flights."""
    cols = [F.struct(F.lit("D").alias("side"), F.col("departure_airport").alias("code")),
            F.struct(F.lit("A").alias("side"), F.col("arrival_airport").alias("code"))]
    src = flights if with_passengers is None else with_passengers
    extra = [] if with_passengers is None else ["passengers"]
    return src.select(F.explode(F.array(*cols)).alias("e"), *extra).select("e.side", "e.code", *extra)


def airport_traffic(airports: DataFrame, flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Per airport: departing and arriving flights and passengers (ticket segments).

    Idle airports get zeros; a flight without segments counts as a flight with no passengers.
    """
    per_flight = segments(ticket_flights).groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers"))
    flights_n = (
        flights.select("flight_id", "departure_airport", "arrival_airport")
        .join(per_flight, "flight_id", "left")
        .withColumn("passengers", F.coalesce("passengers", F.lit(0)))
    )
    ends = flight_ends(flights, flights_n)
    dep, arr = F.col("side") == "D", F.col("side") == "A"
    per_code = (
        ends.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.when(dep, 1)).alias("departure_flights_num"),
            F.sum(F.when(dep, F.col("passengers")).otherwise(0)).cast("bigint").alias("departure_psngr_num"),
            F.count(F.when(arr, 1)).alias("arrival_flights_num"),
            F.sum(F.when(arr, F.col("passengers")).otherwise(0)).cast("bigint").alias("arrival_psngr_num"),
        )
    )
    out_cols = ["departure_flights_num", "departure_psngr_num", "arrival_flights_num", "arrival_psngr_num"]
    return (
        airports.select("airport_code")
        .join(per_code, airports["airport_code"] == per_code["code"], "left")
        .select("airport_code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out_cols])
    )


AIRPORT_TRAFFIC_SQL = """
WITH seg AS (
  SELECT flight_id, count(*) AS n
  FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights
        WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL) s
  GROUP BY flight_id),
f AS (SELECT f.departure_airport, f.arrival_airport, coalesce(seg.n, 0) AS n
      FROM flights f LEFT JOIN seg ON f.flight_id = seg.flight_id),
d AS (SELECT departure_airport AS code, count(*) AS fl, sum(n) AS ps FROM f GROUP BY 1),
a AS (SELECT arrival_airport AS code, count(*) AS fl, sum(n) AS ps FROM f GROUP BY 1)
SELECT ap.airport_code,
       CAST(coalesce(d.fl, 0) AS BIGINT) AS departure_flights_num,
       CAST(coalesce(d.ps, 0) AS BIGINT) AS departure_psngr_num,
       CAST(coalesce(a.fl, 0) AS BIGINT) AS arrival_flights_num,
       CAST(coalesce(a.ps, 0) AS BIGINT) AS arrival_psngr_num
FROM airports ap
LEFT JOIN d ON d.code = ap.airport_code
LEFT JOIN a ON a.code = ap.airport_code
"""


def active_airports(flights: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Distinct airports with a scheduled departure or arrival in the window; each end on its own time."""
    dep_in = in_window(F.col("scheduled_departure"), as_of, days)
    arr_in = in_window(F.col("scheduled_arrival"), as_of, days)
    ends = flights.where(dep_in | arr_in).select(
        F.explode(F.array(F.when(dep_in, F.col("departure_airport")),
                          F.when(arr_in, F.col("arrival_airport")))).alias("code"))
    return ends.agg(F.count_distinct("code").alias("active_airports"))


ACTIVE_AIRPORTS_SQL = """
SELECT count(DISTINCT code) AS active_airports FROM (
  SELECT departure_airport AS code FROM flights WHERE scheduled_departure >= TIMESTAMPTZ '{window_start}'
  UNION
  SELECT arrival_airport FROM flights WHERE scheduled_arrival >= TIMESTAMPTZ '{window_start}') t
"""


def active_airports_daily(flights: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Per UTC date, distinct airports with an end in the window on that date."""
    dep_in = in_window(F.col("scheduled_departure"), as_of, days)
    arr_in = in_window(F.col("scheduled_arrival"), as_of, days)
    ends = flights.where(dep_in | arr_in).select(
        F.explode(F.array(
            F.when(dep_in, F.struct(utc_date(F.col("scheduled_departure")).alias("d"),
                                    F.col("departure_airport").alias("code"))),
            F.when(arr_in, F.struct(utc_date(F.col("scheduled_arrival")).alias("d"),
                                    F.col("arrival_airport").alias("code"))))).alias("e"))
    return (
        ends.where(F.col("e.code").isNotNull())
        .groupBy(F.col("e.d").alias("flight_date"))
        .agg(F.count_distinct("e.code").alias("active_airports"))
        .orderBy("flight_date")
    )


ACTIVE_AIRPORTS_DAILY_SQL = """
SELECT d AS flight_date, count(DISTINCT code) AS active_airports FROM (
  SELECT CAST(timezone('UTC', scheduled_departure) AS DATE) AS d, departure_airport AS code
  FROM flights WHERE scheduled_departure >= TIMESTAMPTZ '{window_start}'
  UNION ALL
  SELECT CAST(timezone('UTC', scheduled_arrival) AS DATE), arrival_airport
  FROM flights WHERE scheduled_arrival >= TIMESTAMPTZ '{window_start}') t
WHERE code IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport code over all time, busiest first."""
    return (
        flight_ends(flights)
        .where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("airport"))
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy(F.desc("value"))
    )


AIRPORT_FLIGHT_COUNTS_SQL = """
SELECT code AS airport, count(*) AS value FROM (
  SELECT departure_airport AS code FROM flights UNION ALL SELECT arrival_airport FROM flights) t
WHERE code IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""


def airport_flight_share(flights: DataFrame) -> DataFrame:
    """Each airport's share of all flight movements."""
    return _total_share(airport_flight_counts(flights), "value", "share").select("airport", "value", "share")


AIRPORT_FLIGHT_SHARE_SQL = """
WITH c AS (
  SELECT code AS airport, count(*) AS value FROM (
    SELECT departure_airport AS code FROM flights UNION ALL SELECT arrival_airport FROM flights) t
  WHERE code IS NOT NULL GROUP BY 1)
SELECT airport, value, CASE WHEN sum(value) OVER () > 0 THEN value / sum(value) OVER () END AS share FROM c
"""


def airport_passenger_share(airports: DataFrame, flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Each airport's share of all departing plus arriving passengers."""
    traffic = airport_traffic(airports, flights, ticket_flights).select(
        "airport_code", (F.col("departure_psngr_num") + F.col("arrival_psngr_num")).alias("passengers"))
    return _total_share(traffic, "passengers", "share").select("airport_code", "passengers", "share")


AIRPORT_PASSENGER_SHARE_SQL = """
WITH t AS ({traffic})
SELECT airport_code, departure_psngr_num + arrival_psngr_num AS passengers,
       CASE WHEN sum(departure_psngr_num + arrival_psngr_num) OVER () > 0
            THEN (departure_psngr_num + arrival_psngr_num) / sum(departure_psngr_num + arrival_psngr_num) OVER ()
       END AS share
FROM t
""".replace("{traffic}", AIRPORT_TRAFFIC_SQL)


def _flights_departing_in_window(flights: DataFrame, as_of, days: int) -> DataFrame:
    return flights.where(in_window(F.col("scheduled_departure"), as_of, days)).select("flight_id")


def unique_passengers(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame,
                      as_of, days: int = 180, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct passengers holding a segment on a flight departing in the window.

    Semi joins keep each ticket once however many segments it has; with
    ``approximate`` a HyperLogLog++ sketch replaces the exact distinct count.
    """
    seg = ticket_flights.select("ticket_no", "flight_id").join(
        _flights_departing_in_window(flights, as_of, days), "flight_id", "left_semi")
    holders = tickets.select("ticket_no", "passenger_id").join(seg.select("ticket_no"), "ticket_no", "left_semi")
    if approximate:
        agg = F.approx_count_distinct("passenger_id", rsd)
    else:
        agg = F.count_distinct("passenger_id")
    return holders.agg(agg.cast("bigint").alias("unique_passengers"))


UNIQUE_PASSENGERS_SQL = """
SELECT count(DISTINCT t.passenger_id) AS unique_passengers
FROM tickets t
WHERE t.ticket_no IN (
  SELECT tf.ticket_no FROM ticket_flights tf JOIN flights f ON f.flight_id = tf.flight_id
  WHERE f.scheduled_departure >= TIMESTAMPTZ '{window_start}')
"""


def avg_booking_amount(bookings: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Mean booking total over bookings made in the window (shown as the average ticket price)."""
    b = bookings.where(in_window(F.col("book_date"), as_of, days))
    return b.agg(
        F.try_divide(F.sum(F.col("total_amount").cast(MONEY)), F.count("total_amount")).cast("double")
        .alias("avg_ticket_price"))


AVG_BOOKING_AMOUNT_SQL = """
SELECT avg(total_amount) AS avg_ticket_price FROM bookings WHERE book_date >= TIMESTAMPTZ '{window_start}'
"""


def _bookings_in_window(bookings: DataFrame, as_of, days: int) -> DataFrame:
    return bookings.where(in_window(F.col("book_date"), as_of, days)).select("book_ref")


def avg_tickets_per_passenger(tickets: DataFrame, bookings: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Mean ticket count per passenger among passengers with a booking in the window."""
    t = tickets.select("book_ref", "passenger_id").join(
        _bookings_in_window(bookings, as_of, days), "book_ref", "left_semi")
    per = t.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.avg("n").alias("avg_flights_per_passenger"))


AVG_TICKETS_PER_PASSENGER_SQL = """
SELECT avg(n) AS avg_flights_per_passenger FROM (
  SELECT passenger_id, count(*) AS n FROM tickets
  WHERE book_ref IN (SELECT book_ref FROM bookings WHERE book_date >= TIMESTAMPTZ '{window_start}')
  GROUP BY passenger_id) t
"""


def revenue_daily(bookings: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Sum of booking totals per UTC day of booking, for bookings in the window."""
    return (
        bookings.where(in_window(F.col("book_date"), as_of, days))
        .groupBy(utc_date(F.col("book_date")).alias("day"))
        .agg(money_sum(F.col("total_amount")).alias("total_revenue"))
        .orderBy("day")
    )


REVENUE_DAILY_SQL = """
SELECT CAST(timezone('UTC', book_date) AS DATE) AS day, sum(total_amount) AS total_revenue
FROM bookings WHERE book_date >= TIMESTAMPTZ '{window_start}' GROUP BY 1 ORDER BY 1
"""


def passengers_by_book_time(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct passengers per exact booking timestamp."""
    j = tickets.select("book_ref", "passenger_id").join(bookings.select("book_ref", "book_date"), "book_ref")
    return j.groupBy("book_date").agg(F.count_distinct("passenger_id").alias("count")).select("count", "book_date")


PASSENGERS_BY_BOOK_TIME_SQL = """
SELECT count(DISTINCT t.passenger_id) AS count, b.book_date
FROM tickets t JOIN bookings b ON t.book_ref = b.book_ref GROUP BY b.book_date
"""


def passengers_daily(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct passengers per UTC calendar day of booking."""
    j = tickets.select("book_ref", "passenger_id").join(bookings.select("book_ref", "book_date"), "book_ref")
    return (
        j.groupBy(utc_date(F.col("book_date")).alias("day"))
        .agg(F.count_distinct("passenger_id").alias("passengers"))
        .where(F.col("passengers") > 0)
        .orderBy("day")
    )


PASSENGERS_DAILY_SQL = """
SELECT CAST(timezone('UTC', b.book_date) AS DATE) AS day, count(DISTINCT t.passenger_id) AS passengers
FROM tickets t JOIN bookings b ON t.book_ref = b.book_ref GROUP BY 1 HAVING count(DISTINCT t.passenger_id) > 0
ORDER BY 1
"""


def avg_flights_per_passenger(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame,
                              as_of, days: int = 30) -> DataFrame:
    """Mean distinct flight segments per passenger over flights departing in the window."""
    seg = segments(ticket_flights).join(_flights_departing_in_window(flights, as_of, days), "flight_id", "left_semi")
    per = (
        seg.join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
        .where(F.col("passenger_id").isNotNull())
        .select("passenger_id", "ticket_no", "flight_id")
        .distinct()
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per.agg(F.avg("n").alias("avg_flights_per_passenger"))


AVG_FLIGHTS_PER_PASSENGER_SQL = """
SELECT avg(n) AS avg_flights_per_passenger FROM (
  SELECT passenger_id, count(*) AS n FROM (
    SELECT DISTINCT t.passenger_id, tf.ticket_no, tf.flight_id
    FROM ticket_flights tf
    JOIN tickets t ON t.ticket_no = tf.ticket_no
    WHERE t.passenger_id IS NOT NULL
      AND tf.flight_id IN (SELECT flight_id FROM flights
                           WHERE scheduled_departure >= TIMESTAMPTZ '{window_start}')) s
  GROUP BY passenger_id) p
"""


def current_passenger_group(passenger_groups: DataFrame) -> DataFrame:
    """Each passenger's group: the latest assignment, ties to the smallest name; names trimmed and lower-cased."""
    name = F.lower(F.trim(F.col("group_name")))
    pick = F.min(F.struct((-F.unix_micros(F.col("assigned_at"))).alias("t"), name.alias("g")))
    return passenger_groups.groupBy("passenger_id").agg(pick["g"].alias("group_name"))


def gmv_share_by_passenger_group(tickets: DataFrame, ticket_flights: DataFrame, bookings: DataFrame,
                                 passenger_groups: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Each passenger group's share of segment sales for bookings made in the window."""
    tk = tickets.select("ticket_no", "book_ref", "passenger_id").join(
        _bookings_in_window(bookings, as_of, days), "book_ref", "left_semi")
    # Sales are added up per passenger first, so a passenger with very many tickets joins as one row.
    sales = (
        ticket_flights.where(F.col("amount").isNotNull()).distinct()
        .join(tk.select("ticket_no", "passenger_id"), "ticket_no")
        .groupBy("passenger_id").agg(F.sum(F.col("amount").cast(MONEY)).alias("amount"))
        .join(current_passenger_group(passenger_groups), "passenger_id", "left")
    )
    per_group = sales.groupBy("group_name").agg(money_sum(F.col("amount")).alias("gmv"))
    return _total_share(per_group, "gmv", "share").select("group_name", "gmv", "share")


GMV_SHARE_BY_PASSENGER_GROUP_SQL = """
WITH g AS (
  SELECT passenger_id, arg_min(lower(trim(group_name)), (-epoch_us(assigned_at), lower(trim(group_name)))) AS group_name
  FROM passenger_groups GROUP BY passenger_id),
tk AS (SELECT ticket_no, passenger_id FROM tickets
       WHERE book_ref IN (SELECT book_ref FROM bookings WHERE book_date >= TIMESTAMPTZ '{window_start}')),
s AS (SELECT g.group_name, tf.amount
      FROM (SELECT DISTINCT * FROM ticket_flights WHERE amount IS NOT NULL) tf
      JOIN tk ON tk.ticket_no = tf.ticket_no
      LEFT JOIN g ON g.passenger_id = tk.passenger_id),
pg AS (SELECT group_name, sum(amount) AS gmv FROM s GROUP BY group_name)
SELECT group_name, gmv, CASE WHEN sum(gmv) OVER () > 0 THEN gmv / sum(gmv) OVER () END AS share FROM pg
"""
