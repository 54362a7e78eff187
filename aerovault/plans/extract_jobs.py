"""Bulk load of the CSV extract lines into typed source tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import SOURCE_TABLES
from ..operators import seeding
from ..operators.ordinal import number_rows
from ..session import scratch_path
from ..sources import extracts as X
from ..sources.tables import read_extract_lines, read_segment_extract_lines

FLIGHT_COLUMNS = ["flight_id", "flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport",
                  "arrival_airport", "status", "aircraft_code", "actual_departure", "actual_arrival"]


def load_extract(lines: DataFrame, table: str) -> DataFrame:
    """Typed good rows of one extract kind; flights are numbered 1.. in (file_name, line_no) order."""
    spec = X.EXTRACTS[table]
    good = X.good_rows(X.parse_lines(lines, table), table)
    if table == "flights":
        return number_rows(good, ["file_name", "line_no"], "flight_id").select(*FLIGHT_COLUMNS)
    return good.select(*[f.name for f in spec.fields])


def _csv_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return load_extract(read_extract_lines(spark, folder), table)

    job.__name__ = f"csv_load_{table}"
    job.__doc__ = f"Typed {table} rows from the {X.EXTRACTS[table].prefix}*.csv extract lines."
    return job


csv_load_airports = _csv_job("airports")
csv_load_aircrafts = _csv_job("aircrafts")
csv_load_flights = _csv_job("flights")
csv_load_bookings = _csv_job("bookings")
csv_load_tickets = _csv_job("tickets")


def load_segment_extract(lines: DataFrame, table: str) -> DataFrame:
    """Typed good rows of the seat, ticket segment or boarding pass files, equal rows once."""
    good = X.parse_lines(lines, table).where(F.col("reason").isNull())
    return good.select(*[f.name for f in X.SEGMENT_EXTRACTS[table].fields]).distinct()


def csv_load_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Typed seats from the seats_data*.csv lines."""
    return load_segment_extract(read_segment_extract_lines(spark, folder), "seats")


def csv_load_ticket_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket segments from the ticket_flights_data*.csv lines."""
    return load_segment_extract(read_segment_extract_lines(spark, folder), "ticket_flights")


def csv_load_boarding_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed boarding passes from the boarding_passes_data*.csv lines."""
    return load_segment_extract(read_segment_extract_lines(spark, folder), "boarding_passes")


def extract_bad_lines(lines: DataFrame) -> DataFrame:
    parts = [X.bad_lines(X.parse_lines(lines, t)) for t in X.EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_bulk_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five typed tables parsed from the extract lines and return the set-aside lines.

    The lines are staged once as Parquet so each table's parse reads the staged copy.
    """
    out_dir = out_dir or scratch_path(spark, "extract-load")
    staged_path = os.path.join(out_dir, "_lines")
    read_extract_lines(spark, folder).write.mode("overwrite").parquet(staged_path)
    lines = spark.read.parquet(staged_path)
    for table in X.EXTRACTS:
        load_extract(lines, table).write.mode("overwrite").parquet(os.path.join(out_dir, table))
    rejects_path = os.path.join(out_dir, "_rejected_lines")
    extract_bad_lines(lines).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(rejects_path)


def csv_seed_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write all eight source tables from the extract lines, parents first, with keys and references enforced.

    Returns the data lines that did not load (file_name, line_no, table_name, outcome), which
    are written beside the tables. Flights are numbered in file order before their references are checked.
    """
    out_dir = out_dir or scratch_path(spark, "seed-load")
    lines = {t: read_extract_lines(spark, folder) if t in X.EXTRACTS else read_segment_extract_lines(spark, folder)
             for t in SOURCE_TABLES}
    loaded, aside = {}, []

    def written(df: DataFrame, *place: str) -> DataFrame:
        path = os.path.join(out_dir, *place)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    for table, spec in SOURCE_TABLES.items():
        serial = table == "flights"
        parsed = written(X.parse_lines(lines[table], table), "_parsed", table)
        settled = written(seeding.settle_lines(parsed, [] if serial else list(spec.key)), "_settled", table)
        rows = settled.where(F.col("outcome").isNull())
        if serial:
            rows = number_rows(rows, seeding.POSITION, spec.key[0])
        rows = seeding.flag_orphans(rows, spec, loaded)
        loaded[table] = written(rows.where(~F.col("orphan")).select(*spec.column_names), table)
        aside += [d.select(*seeding.POSITION, F.lit(table).alias("table_name"), outcome.alias("outcome")) for d, outcome in (
            (settled.where(F.col("outcome").isNotNull()), F.col("outcome")),
            (rows.where(F.col("orphan")), F.lit(seeding.ORPHAN)))]
    return written(reduce(DataFrame.unionByName, aside), "_set_aside")
