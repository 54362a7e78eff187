"""Change-log, replica and integrity jobs against their reference SQL on the sf0.01 tables."""

import pytest

from aerovault.plans import source_jobs as S
from aerovault.plans import vault_jobs as VJ

from .compare import assert_same, duck_rows, rows_of

CASES = [
    ("cdc_table_filter", S.cdc_table_filter, S.CDC_TABLE_FILTER_SQL),
    ("cdc_topic_rewrite", S.cdc_topic_rewrite, S.CDC_TOPIC_REWRITE_SQL),
    ("cdc_topic_dispatch", S.cdc_topic_dispatch, S.CDC_TOPIC_DISPATCH_SQL),
    ("cdc_topic_profile", S.cdc_topic_profile, S.CDC_TOPIC_PROFILE_SQL),
    ("check_not_null", S.check_not_null, S.CHECK_NOT_NULL_SQL),
    ("check_type_width", S.check_type_width, S.CHECK_TYPE_WIDTH_SQL),
    ("check_primary_key", S.check_primary_key, S.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", S.check_foreign_key, S.CHECK_FOREIGN_KEY_SQL),
    ("cascade_delete", S.cascade_delete, S.CASCADE_DELETE_SQL),
    ("current_bookings", S.current_bookings, S.CURRENT_BOOKINGS_SQL),
    ("replica_reconcile", S.replica_reconcile, S.REPLICA_RECONCILE_SQL),
    ("ticket_hash_keys", VJ.ticket_hash_keys, VJ.TICKET_HASH_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert_same(rows_of(job(spark, sf001)), duck_rows(duck001, sql))


def test_current_flights_matches_reference_sql(spark, sf001, duck001):
    assert_same(rows_of(S.current_flights(spark, sf001)), duck_rows(duck001, S.CURRENT_FLIGHTS_SQL))


@pytest.mark.parametrize("name", ["current_tickets", "current_ticket_flights", "airport_traffic_from_cdc"])
def test_replicas_match_reference_sql(spark, sf001, duck001, name):
    sql = getattr(S, f"{name.upper()}_SQL")
    assert_same(rows_of(getattr(S, name)(spark, sf001)), duck_rows(duck001, sql))


VAULT_SQL = ["hub_airport", "sat_airport", "hub_ticket", "hub_passenger", "lnk_ticket_booking",
             "lnk_ticket_passenger", "sat_passenger", "lnk_flight_ticket", "sat_flight_ticket"]


@pytest.mark.parametrize("name", VAULT_SQL)
def test_vault_tables_match_reference_sql(spark, sf001, duck001, name):
    sql = getattr(VJ, f"{name.upper()}_SQL").replace("{snapshot_ts}", VJ.SNAPSHOT_TS)
    assert_same(rows_of(getattr(VJ, name)(spark, sf001)), duck_rows(duck001, sql))


MORE_VAULT_SQL = ["hub_aircraft", "sat_aircraft", "hub_flight", "lnk_flight_aircraft", "lnk_flight_airport_departure",
                  "lnk_flight_airport_arrival", "sat_flight", "sat_aircraft_seats", "sat_boarding_passes"]


@pytest.mark.parametrize("name", MORE_VAULT_SQL)
def test_more_vault_tables_match_reference_sql(spark, sf001, duck001, name):
    sql = getattr(VJ, f"{name.upper()}_SQL").replace("{snapshot_ts}", VJ.SNAPSHOT_TS)
    assert_same(rows_of(getattr(VJ, name)(spark, sf001)), duck_rows(duck001, sql))


def test_vault_views_match_reference_sql(spark, sf001, duck001):
    sql = VJ.VAULT_CURRENT_FLIGHTS_SQL.replace("{snapshot_ts}", VJ.SNAPSHOT_TS).replace("{as_of}", VJ.VAULT_VIEW_AS_OF)
    assert_same(rows_of(VJ.vault_current_flights(spark, sf001)), duck_rows(duck001, sql))
    sql = VJ.REROUTED_FLIGHTS_SQL.replace("{snapshot_ts}", VJ.SNAPSHOT_TS)
    assert_same(rows_of(VJ.rerouted_flights(spark, sf001)), duck_rows(duck001, sql))
