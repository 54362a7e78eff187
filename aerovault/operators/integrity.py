"""Integrity checks the source database would enforce, as Spark jobs over the tables.

Parquet tables carry no key constraints, so keys, nulls, widths and references are
checked here. Each check is one scan per table plus, for keys and references, one
aggregation or anti join on the key; no check collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object
from ..model import SOURCE_TABLES

# Tables and columns each check covers.
NOT_NULL_TABLES = ["flights", "tickets", "ticket_flights", "bookings"]
TYPE_WIDTH_TABLES = ["flights", "tickets", "seats", "aircrafts"]
PRIMARY_KEY_TABLES = ["flights", "bookings", "tickets", "ticket_flights", "boarding_passes", "seats"]
JSON_OBJECT_COLUMNS = {"aircrafts": ["model"], "tickets": ["contact_data"]}
# Parents of a cascade, child table and columns first.
CASCADES = ("airports", "flights", "ticket_flights", "boarding_passes")


def row_key(table: str) -> Column:
    """A row's key values as text joined by '|'; a null part is empty."""
    spec = SOURCE_TABLES[table]
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key])


def _explode_findings(df: DataFrame, findings: list[tuple[Column, Column]], fields: list[str]) -> DataFrame:
    """One output row per (input row, true condition); each finding is (condition, struct)."""
    arr = F.array_compact(F.array(*[F.when(cond, val) for cond, val in findings]))
    return df.select(F.explode(arr).alias("f")).select(*[F.col(f"f.{n}").alias(n) for n in fields])


def not_null_violations(table: str, df: DataFrame) -> DataFrame:
    spec = SOURCE_TABLES[table]
    findings = [
        (F.col(c.name).isNull(), F.struct(F.lit(table).alias("table_name"), F.lit(c.name).alias("column_name"),
                                          row_key(table).alias("row_key")))
        for c in spec.columns if not c.nullable
    ]
    return _explode_findings(df, findings, ["table_name", "column_name", "row_key"])


def check_not_null(tables: dict[str, DataFrame], names=NOT_NULL_TABLES) -> DataFrame:
    return _union([not_null_violations(t, tables[t]) for t in names])


def type_width_violations(table: str, df: DataFrame, with_json: bool = True) -> DataFrame:
    spec = SOURCE_TABLES[table]
    findings = []
    for c in spec.columns:
        if c.width is not None:
            findings.append((F.length(F.col(c.name)) > c.width,
                             F.struct(F.lit(table).alias("table_name"), F.lit(c.name).alias("column_name"),
                                      F.col(c.name).cast("string").alias("value"), row_key(table).alias("row_key"))))
    if with_json:
        for name in JSON_OBJECT_COLUMNS.get(table, []):
            col = F.col(name)
            findings.append((col.isNotNull() & ~is_json_object(col),
                             F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                      col.alias("value"), row_key(table).alias("row_key"))))
    return _explode_findings(df, findings, ["table_name", "column_name", "value", "row_key"])


def check_type_width(tables: dict[str, DataFrame], names=TYPE_WIDTH_TABLES) -> DataFrame:
    return _union([type_width_violations(t, tables[t]).drop("row_key") for t in names])


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Key values held by more than one row, with the number of rows."""
    return (
        df.groupBy(*SOURCE_TABLES[table].key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("row_key", row_key(table))
        .select(F.lit(table).alias("table_name"), "row_key", "copies")
    )


def check_primary_key(tables: dict[str, DataFrame], names=PRIMARY_KEY_TABLES) -> DataFrame:
    return _union([duplicate_keys(t, tables[t]) for t in names])


def orphans(table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row, per declared reference."""
    spec = SOURCE_TABLES[table]
    child = tables[table]
    parts = []
    for ref in spec.references:
        parent = tables[ref.parent].select(
            *[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)])
        not_null = F.lit(True)
        for c in ref.columns:
            not_null = not_null & F.col(c).isNotNull()
        missing = child.where(not_null).join(parent, list(ref.columns), "left_anti")
        parts.append(missing.select(F.lit(table).alias("child_table"),
                                    F.lit(",".join(ref.columns)).alias("column_name"),
                                    row_key(table).alias("row_key")))
    return _union(parts)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphans(t, tables) for t, spec in SOURCE_TABLES.items() if spec.references])


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared key, null, width and reference violation of the eight source tables.

    A duplicated key yields one row per extra copy.
    """
    parts = []
    for t, spec in SOURCE_TABLES.items():
        df = tables[t]
        dup = duplicate_keys(t, df).select(
            "table_name", F.lit("primary_key").alias("rule"), F.lit(",".join(spec.key)).alias("column_name"),
            "row_key", F.explode(F.sequence(F.lit(1), F.col("copies") - 1)).alias("_n")).drop("_n")
        parts.append(dup)
        parts.append(not_null_violations(t, df).select(
            "table_name", F.lit("not_null").alias("rule"), "column_name", "row_key"))
        parts.append(type_width_violations(t, df, with_json=False).select(
            "table_name", F.lit("width").alias("rule"), "column_name", "row_key"))
        if spec.references:
            parts.append(orphans(t, tables).select(
                F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("rule"),
                "column_name", "row_key"))
    return _union(parts)


def cascade_delete(airports: DataFrame, flights: DataFrame, ticket_flights: DataFrame,
                   boarding_passes: DataFrame, codes: list[str]) -> DataFrame:
    """Boarding passes that survive deleting the given airports with the declared cascades.

    Deleting an airport deletes its departing and arriving flights, their ticket
    segments, and the boarding passes of those segments. Repeated rows are kept.
    """
    gone_airports = airports.where(F.col("airport_code").isin(list(codes))).select("airport_code").distinct()
    gone_flights = (
        flights.join(gone_airports.withColumnRenamed("airport_code", "departure_airport"), "departure_airport",
                     "left_semi").select("flight_id")
        .unionByName(flights.join(gone_airports.withColumnRenamed("airport_code", "arrival_airport"),
                                  "arrival_airport", "left_semi").select("flight_id"))
        .distinct()
    )
    gone_segments = ticket_flights.join(gone_flights, "flight_id", "left_semi").select("ticket_no", "flight_id")
    return boarding_passes.join(gone_segments.distinct(), ["ticket_no", "flight_id"], "left_anti").select(
        "ticket_no", "flight_id", "boarding_no", "seat_no")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
