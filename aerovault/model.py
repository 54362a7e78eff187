"""Declarative model of the airline source schema and of the Data Vault built from it.

Everything else in the package is driven by these declarations: the change-log
validator reads column kinds and widths from here, the vault loaders read the hub,
link and satellite targets, and the integrity checks read keys and references.
"""

from __future__ import annotations

from dataclasses import dataclass


# Column kinds. "code" is bounded text, "text" unbounded text, "json" text that holds JSON.
CODE, TEXT, JSON, BIGINT, INT, DOUBLE, TIMESTAMP = "code", "text", "json", "bigint", "int", "double", "timestamp"

SPARK_TYPES = {
    CODE: "string",
    TEXT: "string",
    JSON: "string",
    BIGINT: "bigint",
    INT: "int",
    DOUBLE: "double",
    TIMESTAMP: "timestamp",
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    width: int | None = None
    nullable: bool = False
    # Blank-pad to the declared width (the source column is a fixed-width char).
    padded: bool = False
    # Width is enforced on change events as well as on source rows.
    event_width: bool = True

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)


# Topics are "<server>.<schema>.<table>".
TOPIC_PREFIX = "postgres.public."

SOURCE_TABLES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        SourceTable(
            "airports",
            (
                Column("airport_code", CODE, 3),
                Column("airport_name", TEXT),
                Column("city", TEXT),
                Column("coordinates_lon", DOUBLE),
                Column("coordinates_lat", DOUBLE),
                Column("timezone", TEXT),
            ),
            ("airport_code",),
        ),
        SourceTable(
            "aircrafts",
            (Column("aircraft_code", CODE, 3), Column("model", JSON), Column("range", INT)),
            ("aircraft_code",),
        ),
        SourceTable(
            "seats",
            (
                Column("aircraft_code", CODE, 3),
                Column("seat_no", CODE, 4),
                Column("fare_conditions", CODE, 10, event_width=False),
            ),
            ("aircraft_code", "seat_no"),
            (Reference(("aircraft_code",), "aircrafts", ("aircraft_code",)),),
        ),
        SourceTable(
            "flights",
            (
                Column("flight_id", BIGINT),
                Column("flight_no", CODE, 6),
                Column("scheduled_departure", TIMESTAMP),
                Column("scheduled_arrival", TIMESTAMP),
                Column("departure_airport", CODE, 3),
                Column("arrival_airport", CODE, 3),
                Column("status", CODE, 20, event_width=False),
                Column("aircraft_code", CODE, 3),
                Column("actual_departure", TIMESTAMP, nullable=True),
                Column("actual_arrival", TIMESTAMP, nullable=True),
            ),
            ("flight_id",),
            (
                Reference(("aircraft_code",), "aircrafts", ("aircraft_code",)),
                Reference(("departure_airport",), "airports", ("airport_code",)),
                Reference(("arrival_airport",), "airports", ("airport_code",)),
            ),
        ),
        SourceTable(
            "bookings",
            (Column("book_ref", CODE, 6), Column("book_date", TIMESTAMP), Column("total_amount", DOUBLE)),
            ("book_ref",),
        ),
        SourceTable(
            "tickets",
            (
                Column("ticket_no", CODE, 13, padded=True),
                Column("book_ref", CODE, 6),
                Column("passenger_id", CODE, 20),
                Column("passenger_name", TEXT),
                Column("contact_data", JSON, nullable=True),
            ),
            ("ticket_no",),
            (Reference(("book_ref",), "bookings", ("book_ref",)),),
        ),
        SourceTable(
            "ticket_flights",
            (
                Column("ticket_no", CODE, 13, padded=True),
                Column("flight_id", BIGINT),
                Column("fare_conditions", DOUBLE),
                Column("amount", DOUBLE),
            ),
            ("ticket_no", "flight_id"),
            (
                Reference(("ticket_no",), "tickets", ("ticket_no",)),
                Reference(("flight_id",), "flights", ("flight_id",)),
            ),
        ),
        SourceTable(
            "boarding_passes",
            (
                Column("ticket_no", CODE, 13, padded=True),
                Column("flight_id", BIGINT),
                Column("boarding_no", INT),
                Column("seat_no", CODE, 4),
            ),
            ("ticket_no", "flight_id"),
            (Reference(("ticket_no", "flight_id"), "ticket_flights", ("ticket_no", "flight_id")),),
        ),
    ]
}


# Record source written into every vault row.
REC_SRC = "kafka"


@dataclass(frozen=True)
class Hub:
    name: str
    source: str
    column: str
    hash_col: str
    bk_col: str


@dataclass(frozen=True)
class Link:
    name: str
    source: str
    hash_col: str
    # (hub, source column) for both ends, in hashing order.
    ends: tuple[tuple[str, str], tuple[str, str]]


@dataclass(frozen=True)
class Satellite:
    name: str
    source: str
    parent: str  # hub or link name
    attributes: tuple[str, ...]
    sub_key: tuple[str, ...] = ()


HUBS: dict[str, Hub] = {
    h.name: h
    for h in [
        Hub("hub_airport", "airports", "airport_code", "hub_airport_code_hash", "bk_airport_code"),
        Hub("hub_aircraft", "aircrafts", "aircraft_code", "hub_aircraft_code_hash", "bk_aircraft_code"),
        Hub("hub_flight", "flights", "flight_id", "hub_flight_id_hash", "bk_flight_id"),
        Hub("hub_ticket", "tickets", "ticket_no", "hub_ticket_no_hash", "bk_ticket_no"),
        Hub("hub_booking", "bookings", "book_ref", "hub_book_ref_hash", "bk_book_ref"),
        Hub("hub_passenger", "tickets", "passenger_id", "hub_passenger_id_hash", "bk_passenger_id"),
    ]
}


LINKS: dict[str, Link] = {
    lk.name: lk
    for lk in [
        Link("lnk_flight_aircraft", "flights", "lnk_flight_aircraft_hash",
             (("hub_flight", "flight_id"), ("hub_aircraft", "aircraft_code"))),
        Link("lnk_flight_airport_departure", "flights", "lnk_flight_departure_hash",
             (("hub_flight", "flight_id"), ("hub_airport", "departure_airport"))),
        Link("lnk_flight_airport_arrival", "flights", "lnk_flight_arrival_hash",
             (("hub_flight", "flight_id"), ("hub_airport", "arrival_airport"))),
        Link("lnk_flight_ticket", "ticket_flights", "lnk_flight_ticket_hash",
             (("hub_flight", "flight_id"), ("hub_ticket", "ticket_no"))),
        Link("lnk_ticket_booking", "tickets", "lnk_ticket_booking_hash",
             (("hub_ticket", "ticket_no"), ("hub_booking", "book_ref"))),
        Link("lnk_ticket_passenger", "tickets", "lnk_ticket_passenger_hash",
             (("hub_ticket", "ticket_no"), ("hub_passenger", "passenger_id"))),
    ]
}

SATELLITES: dict[str, Satellite] = {
    s.name: s
    for s in [
        Satellite("sat_airport", "airports", "hub_airport",
                  ("airport_name", "city", "coordinates_lon", "coordinates_lat", "timezone")),
        Satellite("sat_aircraft", "aircrafts", "hub_aircraft", ("model", "range")),
        Satellite("sat_aircraft_seats", "seats", "hub_aircraft", ("fare_conditions",), sub_key=("seat_no",)),
        Satellite("sat_flight", "flights", "hub_flight",
                  ("flight_no", "scheduled_departure", "scheduled_arrival", "status",
                   "actual_departure", "actual_arrival")),
        Satellite("sat_flight_ticket", "ticket_flights", "lnk_flight_ticket", ("fare_conditions", "amount")),
        Satellite("sat_boarding_passes", "boarding_passes", "lnk_flight_ticket", ("boarding_no", "seat_no")),
        Satellite("sat_booking", "bookings", "hub_booking", ("book_date", "total_amount")),
        Satellite("sat_passenger", "tickets", "hub_passenger", ("passenger_name", "contact_data")),
    ]
}

VAULT_TABLES: list[str] = list(HUBS) + list(LINKS) + list(SATELLITES)

# Parents a source row needs in the vault before it may load: (column, parent hub).
# Segments and boarding passes load without a parent check.
PARENT_CHECKS: dict[str, tuple[tuple[str, str], ...]] = {
    "flights": (("departure_airport", "hub_airport"), ("arrival_airport", "hub_airport"),
                ("aircraft_code", "hub_aircraft")),
    "tickets": (("book_ref", "hub_booking"),),
    "seats": (("aircraft_code", "hub_aircraft"),),
}

