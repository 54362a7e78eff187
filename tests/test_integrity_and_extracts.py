"""Integrity checks and CSV extract parsing on small inputs with odd rows, and on the test tables."""

from pyspark.sql import functions as F

from aerovault.operators import integrity
from aerovault.operators.ordinal import number_rows
from aerovault.plans import extract_jobs


def test_cascade_delete_follows_the_chain(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",)], "airport_code string")
    flights = spark.createDataFrame([(1, "AAA", "BBB"), (2, "BBB", "BBB")],
                                    "flight_id bigint, departure_airport string, arrival_airport string")
    tf = spark.createDataFrame([("T1", 1), ("T2", 2)], "ticket_no string, flight_id bigint")
    bp = spark.createDataFrame([("T1", 1, 1, "1A"), ("T2", 2, 1, "1A"), ("T2", 2, 1, "1A"), ("T9", 1, 2, "2A")],
                               "ticket_no string, flight_id bigint, boarding_no int, seat_no string")
    kept = sorted(tuple(r) for r in integrity.cascade_delete(airports, flights, tf, bp, ["AAA"]).collect())
    # The pass of a deleted segment goes; repeated rows stay; a pass with no segment has nothing to cascade from.
    assert kept == [("T2", 2, 1, "1A"), ("T2", 2, 1, "1A"), ("T9", 1, 2, "2A")]
    assert integrity.cascade_delete(airports, flights, tf, bp, []).count() == bp.count()


def test_primary_key_copies_and_audit_extra_copies(spark):
    tables = {
        "flights": spark.createDataFrame([(1, "F1"), (1, "F2"), (1, "F2"), (2, None)], "flight_id bigint, flight_no string"),
    }
    dups = integrity.duplicate_keys("flights", tables["flights"]).collect()
    assert [(r.row_key, r.copies) for r in dups] == [("1", 3)]
    nn = integrity.not_null_violations("flights", tables["flights"].select(
        "flight_id", "flight_no", *[F.lit(1).alias(c) for c in [
            "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport", "status",
            "aircraft_code"]], F.lit(None).alias("actual_departure"), F.lit(None).alias("actual_arrival"))).collect()
    assert [(r.column_name, r.row_key) for r in nn] == [("flight_no", "2")]


def test_numbering_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file_name"),
                                     (F.col("id") * 3).alias("line_no"))
    rows = number_rows(df, ["file_name", "line_no"], "n", partitions=6).orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 5001))
    assert [(r.file_name, r.line_no) for r in rows] == sorted((r.file_name, r.line_no) for r in rows)


def test_extract_parsing_of_odd_lines(spark):
    lines = spark.createDataFrame([
        ("tickets_data_0001.csv", 1, "ticket_no;book_ref;passenger_id;passenger_name;contact_data"),
        ("tickets_data_0001.csv", 2, 'TK000000001;B00001;0000 000001;ANNA  LEE ;"{""phone"": ""1""}"\r'),
        ("tickets_data_0001.csv", 3, "50000000000011;B00001;0000 000001;X;"),
        ("tickets_data_0001.csv", 4, "5000000000002;B00001;0000 000001;X"),
        ("tickets_data_0001.csv", 5, "5000000000003;B00001;0000 000001;X;not json"),
        ("tickets_data_0001.csv", 6, "5000000000004;B00001;0000 000001;X;"),
        ("tickets_data_0001.csv", 7, "5000000000004;B00001;0000 000001;X;"),
        ("tickets_data_0001.csv", 8, 'TK2;B2;P;"a;b";"{""x"": 1'),
    ], "file_name string, line_no bigint, line string")
    good = {r.ticket_no: r for r in extract_jobs.load_extract(lines, "tickets").collect()}
    assert set(good) == {"TK000000001  ", "5000000000004"}
    assert good["TK000000001  "].passenger_name == "ANNA  LEE "
    assert good["TK000000001  "].contact_data == '{"phone": "1"}'
    assert good["5000000000004"].contact_data is None
    bad = {r.line_no: r.reason for r in extract_jobs.extract_bad_lines(lines).collect()}
    assert set(bad) == {3, 4, 5, 8}


def test_flight_extracts_numbered_in_file_order(spark, sf001):
    rows = extract_jobs.csv_load_flights(spark, sf001).orderBy("flight_id").collect()
    assert [r.flight_id for r in rows] == list(range(1, len(rows) + 1))


def test_extract_loads_match_reference_sql(spark, sf001, duck001):
    from aerovault.sources import extracts as X

    from .compare import assert_same, duck_rows, rows_of

    for table in X.EXTRACTS:
        sql = getattr(X, f"CSV_LOAD_{table.upper()}_SQL")
        assert_same(rows_of(getattr(extract_jobs, f"csv_load_{table}")(spark, sf001)), duck_rows(duck001, sql))
