"""Values that look nearly right are refused, and messages delivered again change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerovault.functions.jsontext import is_json, is_json_object
from aerovault.operators import cdc, integrity
from aerovault.sources import extracts
from tests.test_cdc_and_vault import  envelope, log_frame


def booking(total, date="2026-06-01T10:00:00Z"):
    return envelope("u", {"book_ref": "B00001", "book_date": date, "total_amount": total})


# Deliberately faulty messages, made up for the test.
FAULTY = [booking(1.0) + " x", booking(1.0) + "}", booking(1.0).replace('"', "'"), booking(1.0, "12:00:00"),
          booking(1.0, "2026"), booking("12.5f"), booking("NaN")]


def test_faulty_values_are_rejected(spark):
    rows = [("bookings", 0, i, "2026-06-02 00:00:00", v) for i, v in enumerate([booking(5.0), *FAULTY])]
    log = log_frame(spark, rows)
    assert {r.offset for r in cdc.rejects(log).collect()} == set(range(1, len(FAULTY) + 1))
    assert [r.offset for r in cdc.accepted_upserts(log, "bookings").collect()] == [0]


@pytest.mark.parametrize("text, any_json, an_object", [
    ('{"a":1}', True, True), ('{"a":1} x', False, False), ("[1]", True, False), ("'a'", False, False), ("", False, False),
    ('{"a":1},"b":{"c":2}', False, False), ('{"a":1},1] junk', False, False), ('1,"end":1} x', False, False), ("null", True, False)])
def test_json_text(spark, text, any_json, an_object):
    row = spark.createDataFrame([(text,)], "t string").select(is_json(F.col("t")).alias("a"), is_json_object(F.col("t")).alias("o"))
    assert tuple(row.first()) == (any_json, an_object)


def test_keys_compare_exactly(spark):
    seats = spark.createDataFrame([("A|B", "C", "x"), ("A", "B|C", "x"), ("A", None, "x"), ("A", "", "x"), ("Z", "1", "x"), ("Z", "1", "y")],
                                  "aircraft_code string, seat_no string, fare_conditions string")
    assert [(r.row_key, r.copies) for r in integrity.duplicate_keys("seats", seats).collect()] == [("Z|1", 2)]


def test_a_line_with_very_many_quotes_loads(spark):
    model = "{" + ",".join(f'"k{i}":"a;b"' for i in range(25_000)) + "}"
    line = 'AB1;"' + model.replace('"', '""') + '";5000'
    lines = spark.createDataFrame([("aircrafts_data.csv", 2, line)], "file_name string, line_no bigint, line string")
    row = extracts.parse_lines(lines, "aircrafts").first()
    assert row.model == model and row.range == 5000 and row.reason is None
