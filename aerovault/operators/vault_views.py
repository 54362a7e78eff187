"""Views over the vault: source-shaped current tables, link audits and late-parent rounds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import json_string_text
from ..functions.window import DEFAULT_AS_OF
from ..model import HUBS, LINKS, PARENT_CHECKS, SOURCE_TABLES
from .previous import with_previous


def _upto(df: DataFrame, col: str, as_of) -> DataFrame:
    return df.where(F.col(col) <= F.lit(str(as_of)).cast("timestamp"))


def latest_satellite(sat: DataFrame, parent_hash: str, attrs: list[str]) -> DataFrame:
    """Per parent, the satellite row with the greatest load time; ties go to the later log position."""
    rank = F.struct("sat_load_dts", "sat_src", "sat_partition", "sat_offset")
    return sat.groupBy(parent_hash).agg(F.max_by(F.struct(*attrs), rank).alias("_r")).select(
        parent_hash, *[F.col(f"_r.{a}").alias(a) for a in attrs])


def latest_link_end(link: DataFrame, own_hash: str, other_bk: str, alias: str) -> DataFrame:
    """Per parent hub key, the other end of its link row with the greatest load time."""
    return link.groupBy(own_hash).agg(
        F.max_by(F.col(other_bk), F.struct("lnk_load_dts", other_bk)).alias(alias))


def current_flights_view(vault: dict[str, DataFrame], as_of) -> DataFrame:
    """Flights as of a time from hub_flight, sat_flight and the three flight links.

    ``vault`` must hold sat_flight with log positions (``with_position``). Deletes are
    not reflected, since the vault never closes a row.
    """
    attrs = ["flight_no", "scheduled_departure", "scheduled_arrival", "status", "actual_departure", "actual_arrival"]
    h = "hub_flight_id_hash"
    sat = latest_satellite(_upto(vault["sat_flight"], "sat_load_dts", as_of), h, attrs)
    hub = _upto(vault["hub_flight"], "hub_load_dts", as_of).select(h, F.col("bk_flight_id").alias("flight_id"))
    ends = {
        "departure_airport": ("lnk_flight_airport_departure", "bk_airport_code"),
        "arrival_airport": ("lnk_flight_airport_arrival", "bk_airport_code"),
        "aircraft_code": ("lnk_flight_aircraft", "bk_aircraft_code"),
    }
    out = hub.join(sat, h)
    for alias, (name, bk) in ends.items():
        out = out.join(latest_link_end(_upto(vault[name], "lnk_load_dts", as_of), h, bk, alias), h, "left")
    cols = [c for c in SOURCE_TABLES["flights"].column_names]
    return out.select(*cols)


def current_tickets_view(vault: dict[str, DataFrame], as_of) -> DataFrame:
    """Tickets as of a time, with the latest booking and passenger of each and that passenger's latest data.

    ``vault`` must hold links and satellites with log positions. Of rows with one load time
    the later in the log counts, the snapshot being earliest; of snapshot rows, the one with
    the greatest name, then contact data. Deletes are not reflected.
    """
    ticket, passenger = "hub_ticket_no_hash", "hub_passenger_id_hash"

    def latest_link(name: str, columns: list[str]) -> DataFrame:
        rank = F.struct("lnk_load_dts", "lnk_src", "lnk_partition", "lnk_offset", *columns)
        return _upto(vault[name], "lnk_load_dts", as_of).groupBy(ticket).agg(
            F.max_by(F.struct(*columns), rank).alias("_r")).select(ticket, "_r.*")

    people = _upto(vault["sat_passenger"], "sat_load_dts", as_of).withColumn("contact_data", json_string_text(F.col("contact_data")))
    attributes = ["passenger_name", "contact_data"]
    rank = F.struct("sat_load_dts", "sat_src", "sat_partition", "sat_offset", *attributes)
    people = people.groupBy(passenger).agg(F.max_by(F.struct(*attributes), rank).alias("_r")).select(passenger, "_r.*")
    return (
        _upto(vault["hub_ticket"], "hub_load_dts", as_of).select(ticket, F.col("bk_ticket_no").alias("ticket_no"))
        .join(latest_link("lnk_ticket_booking", ["bk_book_ref"]), ticket, "left")
        .join(latest_link("lnk_ticket_passenger", ["bk_passenger_id", passenger]), ticket, "left")
        .join(people, passenger, "left")
        .select("ticket_no", F.col("bk_book_ref").alias("book_ref"), F.col("bk_passenger_id").alias("passenger_id"), *attributes)
    )


def changed_rows(sat: DataFrame, parent_hash: str, attributes: list[str]) -> DataFrame:
    """Satellite rows, with log positions, whose attributes differ from the row of their parent just before.

    The first row of a parent counts as a change, and so does a value that comes back. Rows
    are ordered by load time, then log position, the snapshot first.
    """
    order = ["sat_load_dts", "sat_src", "sat_partition", "sat_offset", *attributes]
    beside = with_previous(sat, [parent_hash], order, attributes)
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"previous.{a}")) for a in attributes])
    return beside.where(F.col("previous").isNull() | ~same).drop("previous", "sat_src", "sat_partition", "sat_offset")


def rerouted_flights(vault: dict[str, DataFrame]) -> DataFrame:
    """Flights holding two or more link rows of one kind (departure, arrival or aircraft)."""
    kinds = {"departure_links": "lnk_flight_airport_departure", "arrival_links": "lnk_flight_airport_arrival",
             "aircraft_links": "lnk_flight_aircraft"}
    parts = []
    for alias, name in kinds.items():
        parts.append(vault[name].select("bk_flight_id", F.lit(alias).alias("kind")))
    links = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = links.groupBy("bk_flight_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds])
    return counts.where(F.greatest(*[F.col(k) for k in kinds]) >= 2)


def vault_current_tables(vault: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Source-shaped airports, flights, bookings, tickets and ticket_flights from the vault."""
    def sat_latest(name, h, attrs):
        return latest_satellite(_upto(vault[name], "sat_load_dts", as_of), h, attrs)

    airports = _upto(vault["hub_airport"], "hub_load_dts", as_of).join(
        sat_latest("sat_airport", "hub_airport_code_hash",
                   ["airport_name", "city", "coordinates_lon", "coordinates_lat", "timezone"]),
        "hub_airport_code_hash").withColumnRenamed("bk_airport_code", "airport_code")
    bookings = _upto(vault["hub_booking"], "hub_load_dts", as_of).join(
        sat_latest("sat_booking", "hub_book_ref_hash", ["book_date", "total_amount"]),
        "hub_book_ref_hash").select(F.col("bk_book_ref").alias("book_ref"), "book_date", "total_amount")
    tf = _upto(vault["lnk_flight_ticket"], "lnk_load_dts", as_of).join(
        sat_latest("sat_flight_ticket", "lnk_flight_ticket_hash", ["fare_conditions", "amount"]),
        "lnk_flight_ticket_hash", "left").select(
        F.col("bk_ticket_no").alias("ticket_no"), F.col("bk_flight_id").alias("flight_id"), "fare_conditions",
        "amount")
    return {
        "airports": airports.select(*SOURCE_TABLES["airports"].column_names),
        "flights": current_flights_view(vault, as_of),
        "bookings": bookings,
        "tickets": current_tickets_view(vault, as_of),
        "ticket_flights": tf,
    }


def new_keys(incoming: dict[str, DataFrame], existing: dict[str, DataFrame]) -> DataFrame:
    """Rows each hub and link would add: incoming keys absent from the existing table."""
    rows = None
    for name in list(HUBS) + list(LINKS):
        key = HUBS[name].hash_col if name in HUBS else LINKS[name].hash_col
        added = incoming[name].select(key).join(existing[name].select(key), key, "left_anti")
        part = added.groupBy(F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("added"))
        part = incoming[name].sparkSession.createDataFrame([(name,)], "table_name string").join(
            part, "table_name", "left").select("table_name", F.coalesce("added", F.lit(0)).alias("added"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def retry_rounds(events: dict[str, DataFrame], round_of) -> DataFrame:
    """The round each held event loads in, when events are retried once per round.

    ``round_of`` maps a load time to a round number (snapshot rows are round 0). An
    event can load in the later of its own round and the first round each of its
    parents is known; an event whose parent never arrives has no load round. This is
    the fixed point of retrying every held event in every round, computed with joins
    and aggregates instead of a loop.
    """
    first_seen = {}
    for hub in ("hub_airport", "hub_aircraft", "hub_booking"):
        h = HUBS[hub]
        first_seen[hub] = events[h.source].groupBy(F.col(h.column).alias("bk")).agg(
            F.min(round_of(F.col("load_dts"))).alias("ready"))
    parts = []
    for table, checks in PARENT_CHECKS.items():
        ev = events[table].where(F.col("src") == 1).dropDuplicates(["partition", "offset"]).select(
            F.lit(SOURCE_TABLES[table].topic).alias("topic"), "partition", "offset",
            round_of(F.col("load_dts")).alias("arrival_round"), *[c for c, _ in checks])
        ready_cols = []
        for i, (col, hub) in enumerate(checks):
            r = first_seen[hub].withColumnRenamed("bk", col).withColumnRenamed("ready", f"_ready{i}")
            ev = ev.join(r, col, "left")
            ready_cols.append(F.col(f"_ready{i}"))
        all_known = F.lit(True)
        for c in ready_cols:
            all_known = all_known & c.isNotNull()
        loaded = F.when(all_known, F.greatest(F.col("arrival_round"), *ready_cols))
        parts.append(ev.select("topic", "partition", "offset", "arrival_round", loaded.alias("loaded_round")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rounds_held", F.col("loaded_round") - F.col("arrival_round"))

