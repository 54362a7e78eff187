"""Semicolon CSV extract files, given as lines (file_name, line_no, line).

Line 1 of each file is its header; a trailing carriage return is ignored; fields
split on ';' outside double quotes, a quoted field loses its quotes and a doubled
quote inside stands for one quote. A line with the wrong field count, unbalanced
quotes, an over-wide code or a value that does not parse as its type is set aside
with a reason. Identical repeated lines load once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json, is_json_object
from ..functions.keys import pad_char
from ..functions.typedtext import typed_text
from ..model import BIGINT, DOUBLE, INT, TIMESTAMP

_QUOTE = '"'


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"  # text, code, double, int, timestamp, json (an object), any json
    width: int | None = None
    empty_is_null: bool = False
    padded_to: int | None = None
    # Never empty, and a number is digits with an optional sign and point.
    plain: bool = False


@dataclass(frozen=True)
class ExtractSpec:
    table: str
    prefix: str
    fields: tuple[Field, ...]


EXTRACTS: dict[str, ExtractSpec] = {
    s.table: s
    for s in [
        ExtractSpec("airports", "airports_data", (
            Field("airport_code", "code", 3), Field("airport_name"), Field("city"),
            Field("coordinates_lon", "double"), Field("coordinates_lat", "double"), Field("timezone"))),
        ExtractSpec("aircrafts", "aircrafts_data", (
            Field("aircraft_code", "code", 3), Field("model", "json"), Field("range", "int"))),
        ExtractSpec("flights", "flights_data", (
            Field("flight_no", "code", 6), Field("scheduled_departure", "timestamp"),
            Field("scheduled_arrival", "timestamp"), Field("departure_airport", "code", 3),
            Field("arrival_airport", "code", 3), Field("status"), Field("aircraft_code", "code", 3),
            Field("actual_departure", "timestamp", empty_is_null=True),
            Field("actual_arrival", "timestamp", empty_is_null=True))),
        ExtractSpec("bookings", "bookings_data", (
            Field("book_ref", "code", 6), Field("book_date", "timestamp"), Field("total_amount", "double"))),
        ExtractSpec("tickets", "tickets_data", (
            Field("ticket_no", "code", 13, padded_to=13), Field("book_ref", "code", 6), Field("passenger_id"),
            Field("passenger_name"), Field("contact_data", "any json", empty_is_null=True))),
    ]
}

# Seats, ticket segments and boarding passes come as separate lines. An empty field makes such a line bad.
SEGMENT_EXTRACTS: dict[str, ExtractSpec] = {
    s.table: s
    for s in [
        ExtractSpec("seats", "seats_data", (
            Field("aircraft_code", "code", 3, plain=True), Field("seat_no", "code", 4, plain=True),
            Field("fare_conditions", "code", 10, plain=True))),
        ExtractSpec("ticket_flights", "ticket_flights_data", (
            Field("ticket_no", "code", 13, padded_to=13, plain=True), Field("flight_id", "bigint", plain=True),
            Field("fare_conditions", "double", plain=True), Field("amount", "double", plain=True))),
        ExtractSpec("boarding_passes", "boarding_passes_data", (
            Field("ticket_no", "code", 13, padded_to=13, plain=True), Field("flight_id", "bigint", plain=True),
            Field("boarding_no", "int", plain=True), Field("seat_no", "code", 4, plain=True))),
    ]
}

_TYPED = (BIGINT, DOUBLE, INT, TIMESTAMP)
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def split_fields(line: Column) -> Column:
    """Fields of a line, split at each ';' outside double quotes; quotes stay.

    Every second piece between quotes lies outside them. There a ';' becomes a line break,
    which no line holds, and the line is put together and split again.
    """
    pieces = F.transform(F.split(line, _QUOTE), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ";", "\n")).otherwise(piece))
    return F.when(line.contains(_QUOTE), F.split(F.array_join(pieces, _QUOTE), "\n")).otherwise(F.split(line, ";"))


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and turn each doubled quote inside into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def extract_spec(table: str) -> ExtractSpec:
    return EXTRACTS.get(table) or SEGMENT_EXTRACTS[table]


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one extract kind with a ``reason`` (null for a good line)."""
    spec = extract_spec(table)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = (
        lines.where(F.col("file_name").startswith(spec.prefix) & F.col("file_name").endswith(".csv")
                    & (F.col("line_no") > 1))
        .select("file_name", "line_no", text.alias("text"))
        # As the output of a generator, a line is split once and not anew for each use of a field.
        .select("*", F.explode(F.array(split_fields(F.col("text")))).alias("_raw"))
    )
    n = len(spec.fields)
    checks = [
        ((F.length(F.col("text")) - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))) % 2 == 1,
         "unbalanced quotes"),
        (F.size("_raw") != n, f"expected {n} fields"),
    ]
    cols = []
    for i, f in enumerate(spec.fields):
        raw = unquote(F.get(F.col("_raw"), i))
        value = F.when(raw == "", F.lit(None)).otherwise(raw) if f.empty_is_null else raw
        if f.kind in _TYPED:
            typed = typed_text(value, f.kind)
            checks.append((value.isNotNull() & typed.isNull(), f"invalid {f.kind} in {f.name}"))
        else:
            typed = value
        if f.plain:
            checks.append((value == "", f"empty {f.name}"))
            if f.kind in _TYPED:
                checks.append((~value.rlike(_PLAIN_NUMBER), f"{f.name} is not a plain number"))
        if f.width is not None:
            checks.append((F.length(value) > f.width, f"{f.name} longer than {f.width}"))
        if f.kind == "json":
            checks.append((value.isNotNull() & ~is_json_object(value), f"{f.name} is not a JSON object"))
        if f.kind == "any json":
            checks.append((value.isNotNull() & ~is_json(value), f"{f.name} is not JSON"))
        if f.padded_to:
            typed = pad_char(typed, f.padded_to)
        cols.append(typed.alias(f.name))
    count_ok = F.size("_raw") == n
    # Field checks only speak for lines that split into the right number of fields.
    checks = checks[:2] + [(count_ok & c, m) for c, m in checks[2:]]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(m)) for c, m in checks]))
    return df.select(
        "file_name", "line_no", "text",
        *[F.when(count_ok, c).alias(f.name) for c, f in zip(cols, spec.fields)],
        F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")).alias("reason"),
    )


def good_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Good lines, identical lines once, keeping the first occurrence's position."""
    spec = extract_spec(table)
    names = [f.name for f in spec.fields]
    good = parsed.where(F.col("reason").isNull())
    first = F.min(F.struct("file_name", "line_no"))
    return (
        good.groupBy("text")
        .agg(first.alias("_pos"), *[F.first(n).alias(n) for n in names])
        .select(F.col("_pos.file_name").alias("file_name"), F.col("_pos.line_no").alias("line_no"), *names)
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


# Reference SQL (DuckDB) for the extract loads. Fields are tokenised by repeated matching
# (a quoted field, or text up to the next ';'), unquoted, typed and checked; identical
# good lines keep their first position; flights are numbered in (file_name, line_no) order.
_LINES_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM extract_lines
  WHERE starts_with(file_name, '{prefix}') AND ends_with(file_name, '.csv') AND line_no > 1),
r AS (
  SELECT file_name, line_no, text,
         (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS unbalanced,
         list_transform(regexp_extract_all(text, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM l)
"""

CSV_LOAD_AIRPORTS_SQL = _LINES_SQL.replace("{prefix}", "airports_data") + """,
g AS (
  SELECT * FROM r
  WHERE NOT unbalanced AND len(f) = 6 AND length(f[1]) <= 3
    AND try_cast(f[4] AS DOUBLE) IS NOT NULL AND try_cast(f[5] AS DOUBLE) IS NOT NULL)
SELECT DISTINCT ON (text) f[1] AS airport_code, f[2] AS airport_name, f[3] AS city,
       try_cast(f[4] AS DOUBLE) AS coordinates_lon, try_cast(f[5] AS DOUBLE) AS coordinates_lat, f[6] AS timezone
FROM g
"""

CSV_LOAD_AIRCRAFTS_SQL = _LINES_SQL.replace("{prefix}", "aircrafts_data") + """,
g AS (
  SELECT * FROM r
  WHERE NOT unbalanced AND len(f) = 3 AND length(f[1]) <= 3
    AND coalesce(json_valid(f[2]) AND json_type(f[2]) = 'OBJECT', false)
    AND try_cast(f[3] AS INTEGER) IS NOT NULL)
SELECT DISTINCT ON (text) f[1] AS aircraft_code, f[2] AS model, try_cast(f[3] AS INTEGER) AS "range" FROM g
"""

CSV_LOAD_BOOKINGS_SQL = _LINES_SQL.replace("{prefix}", "bookings_data") + """,
g AS (
  SELECT * FROM r
  WHERE NOT unbalanced AND len(f) = 3 AND length(f[1]) <= 6
    AND try_cast(f[2] AS TIMESTAMPTZ) IS NOT NULL AND try_cast(f[3] AS DOUBLE) IS NOT NULL)
SELECT DISTINCT ON (text) f[1] AS book_ref, try_cast(f[2] AS TIMESTAMPTZ) AS book_date,
       try_cast(f[3] AS DOUBLE) AS total_amount
FROM g
"""

CSV_LOAD_TICKETS_SQL = _LINES_SQL.replace("{prefix}", "tickets_data") + """,
g AS (
  SELECT * FROM r
  WHERE NOT unbalanced AND len(f) = 5 AND length(f[1]) <= 13 AND length(f[2]) <= 6
    AND (f[5] = '' OR json_valid(f[5])))
SELECT DISTINCT ON (text) CASE WHEN length(f[1]) < 13 THEN rpad(f[1], 13, ' ') ELSE f[1] END AS ticket_no,
       f[2] AS book_ref, f[3] AS passenger_id, f[4] AS passenger_name, nullif(f[5], '') AS contact_data
FROM g
"""

_SEGMENT_LINES_SQL = _LINES_SQL.replace("FROM extract_lines", "FROM segment_extract_lines")

CSV_LOAD_SEATS_SQL = _SEGMENT_LINES_SQL.replace("{prefix}", "seats_data") + """
SELECT DISTINCT f[1] AS aircraft_code, f[2] AS seat_no, f[3] AS fare_conditions FROM r
WHERE NOT unbalanced AND len(f) = 3 AND length(f[1]) BETWEEN 1 AND 3 AND length(f[2]) BETWEEN 1 AND 4
  AND length(f[3]) BETWEEN 1 AND 10
"""

CSV_LOAD_TICKET_FLIGHTS_SQL = _SEGMENT_LINES_SQL.replace("{prefix}", "ticket_flights_data") + """
SELECT DISTINCT CASE WHEN length(f[1]) < 13 THEN rpad(f[1], 13, ' ') ELSE f[1] END AS ticket_no,
       CAST(f[2] AS BIGINT) AS flight_id, CAST(f[3] AS DOUBLE) AS fare_conditions, CAST(f[4] AS DOUBLE) AS amount
FROM r
WHERE NOT unbalanced AND len(f) = 4 AND length(f[1]) BETWEEN 1 AND 13 AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
  AND regexp_full_match(f[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
"""

CSV_LOAD_BOARDING_PASSES_SQL = _SEGMENT_LINES_SQL.replace("{prefix}", "boarding_passes_data") + """
SELECT DISTINCT CASE WHEN length(f[1]) < 13 THEN rpad(f[1], 13, ' ') ELSE f[1] END AS ticket_no,
       CAST(f[2] AS BIGINT) AS flight_id, CAST(f[3] AS INTEGER) AS boarding_no, f[4] AS seat_no
FROM r
WHERE NOT unbalanced AND len(f) = 4 AND length(f[1]) BETWEEN 1 AND 13 AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND length(f[4]) BETWEEN 1 AND 4
"""

CSV_LOAD_FLIGHTS_SQL =_LINES_SQL.replace("{prefix}", "flights_data") + """,
g AS (
  SELECT * FROM r
  WHERE NOT unbalanced AND len(f) = 9 AND length(f[1]) <= 6 AND length(f[4]) <= 3 AND length(f[5]) <= 3
    AND length(f[7]) <= 3
    AND try_cast(f[2] AS TIMESTAMPTZ) IS NOT NULL AND try_cast(f[3] AS TIMESTAMPTZ) IS NOT NULL
    AND (f[8] = '' OR try_cast(f[8] AS TIMESTAMPTZ) IS NOT NULL)
    AND (f[9] = '' OR try_cast(f[9] AS TIMESTAMPTZ) IS NOT NULL)),
firsts AS (SELECT DISTINCT ON (text) * FROM g ORDER BY text, file_name, line_no)
SELECT row_number() OVER (ORDER BY file_name, line_no) AS flight_id, f[1] AS flight_no,
       try_cast(f[2] AS TIMESTAMPTZ) AS scheduled_departure, try_cast(f[3] AS TIMESTAMPTZ) AS scheduled_arrival,
       f[4] AS departure_airport, f[5] AS arrival_airport, f[6] AS status, f[7] AS aircraft_code,
       try_cast(nullif(f[8], '') AS TIMESTAMPTZ) AS actual_departure,
       try_cast(nullif(f[9], '') AS TIMESTAMPTZ) AS actual_arrival
FROM firsts
"""
