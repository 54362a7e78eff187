"""Dashboard report jobs over the source snapshot tables in a folder.

Each job takes a session and the folder holding the tables and returns the lazy
report. ``dashboard_refresh`` recomputes all of them for one report time and
writes each as a table for the charts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.window import DEFAULT_AS_OF
from ..operators import reports as R
from ..session import scratch_path
from ..sources.tables import read_passenger_groups, read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return R.airport_traffic(*_t(spark, folder, "airports", "flights", "ticket_flights"))


def active_airports(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.active_airports(read_table(spark, folder, "flights"), as_of, days)


def active_airports_daily(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.active_airports_daily(read_table(spark, folder, "flights"), as_of, days)


def airport_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.airport_flight_counts(read_table(spark, folder, "flights"))


def airport_flight_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.airport_flight_share(read_table(spark, folder, "flights"))


def airport_passenger_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.airport_passenger_share(*_t(spark, folder, "airports", "flights", "ticket_flights"))


def unique_passengers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.unique_passengers(*_t(spark, folder, "tickets", "ticket_flights", "flights"), as_of, days)


def unique_passengers_approx(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.unique_passengers(*_t(spark, folder, "tickets", "ticket_flights", "flights"), as_of, days,
                               approximate=True)


def avg_booking_amount(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.avg_booking_amount(read_table(spark, folder, "bookings"), as_of, days)


def avg_tickets_per_passenger(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.avg_tickets_per_passenger(*_t(spark, folder, "tickets", "bookings"), as_of, days)


def revenue_daily(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    return R.revenue_daily(read_table(spark, folder, "bookings"), as_of, days)


def passengers_by_book_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.passengers_by_book_time(*_t(spark, folder, "tickets", "bookings"))


def passengers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.passengers_daily(*_t(spark, folder, "tickets", "bookings"))


def avg_flights_per_passenger(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return R.avg_flights_per_passenger(*_t(spark, folder, "tickets", "ticket_flights", "flights"), as_of, days)


def gmv_share_by_passenger_group(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    tickets, ticket_flights, bookings = _t(spark, folder, "tickets", "ticket_flights", "bookings")
    return R.gmv_share_by_passenger_group(tickets, ticket_flights, bookings,
                                          read_passenger_groups(spark, folder), as_of, days)


def dashboard_reports(tables: dict[str, DataFrame], passenger_groups: DataFrame | None,
                      as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every dashboard report over one set of source-shaped tables."""
    a, f, tf = tables["airports"], tables["flights"], tables["ticket_flights"]
    t, b = tables["tickets"], tables["bookings"]
    out = {
        "airport_traffic": R.airport_traffic(a, f, tf),
        "active_airports": R.active_airports(f, as_of),
        "active_airports_daily": R.active_airports_daily(f, as_of),
        "airport_flight_counts": R.airport_flight_counts(f),
        "airport_flight_share": R.airport_flight_share(f),
        "airport_passenger_share": R.airport_passenger_share(a, f, tf),
        "unique_passengers": R.unique_passengers(t, tf, f, as_of),
        "avg_booking_amount": R.avg_booking_amount(b, as_of),
        "avg_tickets_per_passenger": R.avg_tickets_per_passenger(t, b, as_of),
        "revenue_daily": R.revenue_daily(b, as_of),
        "passengers_by_book_time": R.passengers_by_book_time(t, b),
        "passengers_daily": R.passengers_daily(t, b),
        "avg_flights_per_passenger": R.avg_flights_per_passenger(t, tf, f, as_of),
    }
    if passenger_groups is not None:
        out["gmv_share_by_passenger_group"] = R.gmv_share_by_passenger_group(t, tf, b, passenger_groups, as_of)
    return out


def refresh_dashboard(tables: dict[str, DataFrame], passenger_groups: DataFrame | None, out_dir: str,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every report as a Parquet table under ``out_dir``; return (report, rows, path)."""
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in dashboard_reports(tables, passenger_groups, as_of).items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "report string, row_count bigint, path string")


def dashboard_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Recompute all dashboard reports for one report time and write each as a table."""
    names = ["airports", "aircrafts", "seats", "flights", "bookings", "tickets", "ticket_flights", "boarding_passes"]
    tables = {n: read_table(spark, folder, n) for n in names}
    out_dir = out_dir or scratch_path(spark, "dashboard")
    return refresh_dashboard(tables, read_passenger_groups(spark, folder), out_dir, as_of).withColumn(
        "as_of", F.lit(str(as_of)))
