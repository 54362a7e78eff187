"""Laws of the change-log queries that have no single reference SQL."""

from pyspark.sql import functions as F

from aerovault.operators import cdc
from aerovault.model import SOURCE_TABLES
from aerovault.plans import source_jobs as S
from aerovault.sources.tables import read_table

from .compare import duck_rows


def test_snapshot_events_round_trip(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    events = S.cdc_snapshot_events(spark, sf001)
    parsed = events.select(F.from_json("after_json", SOURCE_TABLES["flights"].ddl).alias("r")).select("r.*")
    assert parsed.exceptAll(flights.distinct()).count() == 0
    assert flights.distinct().exceptAll(parsed).count() == 0
    assert events.where(F.col("op") != "r").count() == 0


def test_unwrap_keeps_after_images_of_upserts(spark, sf001):
    out = S.cdc_envelope_unwrap(spark, sf001)
    assert out.where(F.col("op").isin("r", "c", "u") & F.col("after_json").isNull()).count() == 0
    assert out.count() == out.select("topic", "partition", "offset").distinct().count()
    assert out.where(~F.col("topic").startswith("postgres.public.")).count() == 0


EVENTS_SQL = {
    "bookings": S.BOOKINGS_EVENTS_SQL,
    "flights": S.FLIGHTS_EVENTS_SQL,
    "tickets": S.TICKETS_EVENTS_SQL,
    "ticket_flights": S.TICKET_FLIGHTS_EVENTS_SQL,
    "airports": S.AIRPORTS_EVENTS_SQL,
}


def test_reject_keys_are_the_complement_of_accepted_upserts(spark, sf001, duck001):
    rejects = S.cdc_event_rejects(spark, sf001)
    assert rejects.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    for table, events_sql in EVENTS_SQL.items():
        topic = f"postgres.public.{table}"
        candidates = f"""
            SELECT DISTINCT "partition", "offset" FROM change_events
            WHERE topic = '{topic}' AND value IS NOT NULL
              AND (NOT coalesce(json_valid(value), false)
                   OR json_type(value, '$.payload') IS DISTINCT FROM 'OBJECT'
                   OR json_extract_string(value, '$.payload.op') IN ('r', 'c', 'u'))"""
        expected = duck_rows(duck001, f"""
            SELECT "partition", "offset" FROM ({candidates}) c
            EXCEPT SELECT "partition", "offset" FROM ({events_sql}) e WHERE kind = 'upsert'""")
        got = sorted((r.partition, r.offset) for r in rejects.where(F.col("topic") == topic).collect())
        assert got == sorted(expected), table


def test_reject_summary_accounts_for_every_reject(spark, sf0001):
    summary = S.cdc_reject_summary(spark, sf0001)
    total = summary.agg(F.sum("events")).first()[0] or 0
    assert total == S.cdc_event_rejects(spark, sf0001).count()


def test_snapshot_events_match_reference_sql(spark, sf001, duck001):
    from .compare import assert_same, rows_of

    assert_same(rows_of(S.cdc_snapshot_events(spark, sf001)), duck_rows(duck001, S.CDC_SNAPSHOT_EVENTS_SQL))


def test_unwrap_matches_reference_sql(spark, sf001, duck001):
    from .compare import assert_same, rows_of

    assert_same(rows_of(S.cdc_envelope_unwrap(spark, sf001)), duck_rows(duck001, S.CDC_ENVELOPE_UNWRAP_SQL))


def test_profile_counts_repeats_once_and_shuffles_no_texts_to_do_so(spark):
    # Messages made up for the test; the second one is delivered twice.
    rows = [("t", 0, 5, None), ("t", 0, 7, "b"), ("t", 0, 7, "b"), ("t", 1, 2, "c"), ("t", 1, 3, None), ("T", 0, 1, "d")]
    found = cdc.profile(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"))
    assert sorted(map(tuple, found.collect())) == [
        ("T", 0, 1, 1, 1, 0, "d"), ("t", 0, 2, 5, 7, 1, None), ("t", 1, 2, 2, 3, 1, "c")]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
