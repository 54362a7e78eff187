"""Sales over the source tables: bookings against their segments, seats against tickets, and the dashboards' sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import pad_ticket
from ..operators import current
from ..operators.reports import current_passenger_group
from ..session import scratch_path
from ..sources.tables import read_change_log, read_table
from .source_jobs import (CURRENT_BOOKINGS_SQL, CURRENT_FLIGHTS_SQL, CURRENT_TICKET_FLIGHTS_SQL, CURRENT_TICKETS_SQL,
                          staged_log)

# Totals and sums that differ by less than half a cent are equal.
HALF_A_CENT = 0.005


def amount_gaps(bookings: DataFrame, tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Bookings whose total is not the sum of their segments' amounts: (book_ref, total_amount, segment_amount).

    Exactly repeated rows count once. The sum is null if no segment of the booking has an
    amount; a booking is listed if just one of the two is null. Segments are summed per
    ticket before they meet the tickets, so only one row per ticket is joined.
    """
    per_ticket = ticket_flights.distinct().groupBy(pad_ticket(F.col("ticket_no")).alias("ticket_no")).agg(
        F.sum("amount").alias("amount"))
    owners = tickets.select(pad_ticket(F.col("ticket_no")).alias("ticket_no"), "book_ref").distinct()
    per_booking = owners.join(per_ticket, "ticket_no").groupBy("book_ref").agg(F.sum("amount").alias("segment_amount"))
    total, segments = F.col("total_amount"), F.col("segment_amount")
    differ = (total.isNull() != segments.isNull()) | F.coalesce(F.abs(total - segments) >= HALF_A_CENT, F.lit(False))
    return bookings.select("book_ref", "total_amount").distinct().join(per_booking, "book_ref", "left").where(
        differ).select("book_ref", "total_amount", "segment_amount")


def seat_occupancy(flights: DataFrame, seats: DataFrame, ticket_flights: DataFrame,
                   boarding_passes: DataFrame) -> DataFrame:
    """Per flight: seats of its aircraft, tickets sold, passengers boarded, and sold divided by seats.

    A ticket counts once per flight. Flights without tickets or passes get 0, and an
    aircraft without seats gives a null occupancy.
    """
    def tickets_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("flight_id").agg(F.count_distinct(pad_ticket(F.col("ticket_no"))).alias(name))

    per_aircraft = seats.distinct().groupBy("aircraft_code").agg(F.count("*").alias("seats"))
    counted = (
        flights.select("flight_id", "aircraft_code").distinct()
        .join(per_aircraft, "aircraft_code", "left")
        .join(tickets_of(ticket_flights, "sold"), "flight_id", "left")
        .join(tickets_of(boarding_passes, "boarded"), "flight_id", "left")
        .select("flight_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("seats", "sold", "boarded")])
    )
    return counted.withColumn("occupancy", F.when(F.col("seats") > 0, F.col("sold") / F.col("seats")))


def booking_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings behind the gap between the revenue report and the sales report."""
    return amount_gaps(*[read_table(spark, folder, t) for t in ("bookings", "tickets", "ticket_flights")])


def flight_seat_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """How full every flight was sold and boarded."""
    return seat_occupancy(*[read_table(spark, folder, t) for t in ("flights", "seats", "ticket_flights", "boarding_passes")])


# Reference SQL (DuckDB) stating what the jobs above return.

BOOKING_AMOUNT_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_flights),
p AS (
  SELECT t.book_ref, sum(s.amount) AS segment_amount
  FROM (SELECT DISTINCT rpad(ticket_no, greatest(13, length(ticket_no))::INTEGER, ' ') AS ticket_no, book_ref
        FROM tickets) t
  JOIN s ON t.ticket_no = rpad(s.ticket_no, greatest(13, length(s.ticket_no))::INTEGER, ' ')
  GROUP BY t.book_ref)
SELECT b.book_ref, b.total_amount, p.segment_amount
FROM (SELECT DISTINCT book_ref, total_amount FROM bookings) b LEFT JOIN p ON b.book_ref = p.book_ref
WHERE (b.total_amount IS NULL) <> (p.segment_amount IS NULL) OR abs(b.total_amount - p.segment_amount) >= 0.005
"""

FLIGHT_SEAT_OCCUPANCY_SQL = """
WITH c AS (
  SELECT f.flight_id,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM seats) s WHERE s.aircraft_code = f.aircraft_code) AS seats,
         (SELECT count(DISTINCT rtrim(ticket_no, ' ')) FROM ticket_flights t WHERE t.flight_id = f.flight_id) AS sold,
         (SELECT count(DISTINCT rtrim(ticket_no, ' ')) FROM boarding_passes b WHERE b.flight_id = f.flight_id) AS boarded
  FROM (SELECT DISTINCT flight_id, aircraft_code FROM flights) f)
SELECT flight_id, seats, sold, boarded, CASE WHEN seats > 0 THEN sold / seats END AS occupancy FROM c
"""


def segment_sales(segments: DataFrame, tickets: DataFrame, bookings: DataFrame, flights: DataFrame,
                  passenger_groups: DataFrame) -> DataFrame:
    """Every ticket segment with what is known of its ticket, booking, flight and passenger group.

    Each table holds a key once. A segment stays when something it refers to is missing; those columns are null.
    """
    return (
        segments.select("ticket_no", "flight_id", "fare_conditions", "amount")
        .join(tickets.select("ticket_no", "book_ref", "passenger_id"), "ticket_no", "left")
        .join(bookings.select("book_ref", "book_date"), "book_ref", "left")
        .join(flights.select("flight_id", "flight_no", "departure_airport", "arrival_airport", "scheduled_departure"),
              "flight_id", "left")
        .join(current_passenger_group(passenger_groups), "passenger_id", "left")
        .select("ticket_no", "flight_id", "fare_conditions", "amount", "book_ref", "passenger_id", "book_date", "flight_no",
                "departure_airport", "arrival_airport", "scheduled_departure", "group_name")
    )


def segment_sales_mart(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide sales table that dashboards read, from the current state of its sources; returns the written table.

    The change log is decoded once for all four source tables.
    """
    out_dir = out_dir or scratch_path(spark, "segment-sales")
    log = read_change_log(spark, folder)
    decoded = staged_log(log, scratch_path(spark, "decoded-log"))
    now = [current.current_state(read_table(spark, folder, t), log, t, decoded=decoded)
           for t in ("ticket_flights", "tickets", "bookings", "flights")]
    segment_sales(*now, read_table(spark, folder, "passenger_groups")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


SEGMENT_SALES_MART_SQL = f"""
SELECT s.ticket_no, s.flight_id, s.fare_conditions, s.amount, t.book_ref, t.passenger_id, b.book_date, f.flight_no,
       f.departure_airport, f.arrival_airport, f.scheduled_departure, g.group_name
FROM ({CURRENT_TICKET_FLIGHTS_SQL}) s
LEFT JOIN ({CURRENT_TICKETS_SQL}) t ON t.ticket_no = s.ticket_no
LEFT JOIN ({CURRENT_BOOKINGS_SQL}) b ON b.book_ref = t.book_ref
LEFT JOIN ({CURRENT_FLIGHTS_SQL}) f ON f.flight_id = s.flight_id
LEFT JOIN (
  SELECT passenger_id, arg_min(lower(trim(group_name)), (-epoch_us(assigned_at), lower(trim(group_name)))) AS group_name
  FROM passenger_groups GROUP BY passenger_id) g ON g.passenger_id = t.passenger_id
"""
