"""The first load of all source tables, against hand-made lines and a plain walk over the extract lines."""

import os
from collections import Counter

from aerovault.plans import extract_jobs
from aerovault.sources import extracts as X

DDL = "file_name string, line_no bigint, line string"


def write_lines(spark, folder, files):
    """Lines are made up for the test; each file starts with its header."""
    rows = {"extract_lines": [], "segment_extract_lines": []}
    for table, lines in files.items():
        kind = "extract_lines" if table in X.EXTRACTS else "segment_extract_lines"
        rows[kind] += [(f"{table}_data_1.csv", i, line) for i, line in enumerate(["header", *lines], 1)]
    for name, data in rows.items():
        spark.createDataFrame(data, DDL).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_orphans_of_orphans_stay_out(spark, tmp_path):
    times = "2025-03-04 10:20:00+00:00;2025-03-04 12:20:00+00:00"
    write_lines(spark, str(tmp_path), {
        "airports": ["AAA;n;c;1;2;+00:00", "AAA;n;c;1;2;+00:00\r", "AAA;other;c;1;2;+00:00", "BBBB;n;c;1;2;+00:00"],
        "aircrafts": ['P01;"{}";5'],
        "seats": ["P01;1A;Economy", "P02;1A;Economy"],
        "flights": [f"F1;{times};AAA;AAA;pending;P01;;", f"F2;{times};AAA;XXX;pending;P01;;", f"F2;{times};AAA;XXX;pending;P01;;",
                    f"F3;{times};AAA;AAA;pending;P01;;"],
        "bookings": ["B1;2025-03-04 10:20:00+00:00;5"],
        "tickets": ["T1;B1;1;A;", "T2;GONE;1;A;", "T3;b1;1;A;"],
        "ticket_flights": ["T1;1;1;5", "T1;1;1;6", "T1;2;1;5", "T2;1;1;5", "T1;3;1;5"],
        "boarding_passes": ["T1;1;1;1A", "T1;2;1;1A", "T2;1;1;1A", "T1;3;2;1A", "T1;3;x;1A"],
    })
    out = str(tmp_path / "out")
    found = {(r.table_name, r.line_no - 1): r.outcome for r in extract_jobs.csv_seed_load(spark, str(tmp_path), out).collect()}
    assert found == {
        ("airports", 2): "repeated", ("airports", 3): "duplicate_key", ("airports", 4): "malformed", ("seats", 2): "orphan",
        ("flights", 2): "orphan", ("flights", 3): "repeated", ("tickets", 2): "orphan", ("tickets", 3): "orphan",
        ("ticket_flights", 2): "duplicate_key", ("ticket_flights", 3): "orphan", ("ticket_flights", 4): "orphan",
        ("boarding_passes", 2): "orphan", ("boarding_passes", 3): "orphan", ("boarding_passes", 5): "malformed"}
    flights = spark.read.parquet(os.path.join(out, "flights"))
    assert sorted((r.flight_id, r.flight_no) for r in flights.collect()) == [(1, "F1"), (3, "F3")]


def test_every_line_loads_or_is_listed_once(spark, sf001, tmp_path):
    out = str(tmp_path)
    aside = Counter((r.file_name, r.line_no) for r in extract_jobs.csv_seed_load(spark, sf001, out).collect())
    assert max(aside.values()) == 1
    lines = sum(spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).where("line_no > 1").count()
                for t in ("extract_lines", "segment_extract_lines"))
    loaded = {t: spark.read.parquet(os.path.join(out, t)) for t in extract_jobs.SOURCE_TABLES}
    assert lines == len(aside) + sum(df.count() for df in loaded.values())
    for table, spec in extract_jobs.SOURCE_TABLES.items():
        rows = [r.asDict() for r in loaded[table].collect()]
        assert len({tuple(r[k] for k in spec.key) for r in rows}) == len(rows)
        for ref in spec.references:
            parents = {tuple(r) for r in loaded[ref.parent].select(*ref.parent_columns).collect()}
            assert {tuple(r[c] for c in ref.columns) for r in rows} <= parents
