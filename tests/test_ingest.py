"""Delivered CSV: ingestion, header checks, quarantine and sample level counts."""

from __future__ import annotations

import os

import pytest

from severitas.plans import ingest
from severitas.schema import DECLARED_NAMES
from severitas.sources import delivered_csv
from tests.oracle import assert_matches_sql

CASES = [
    (ingest.accident_csv_ingest, ingest.ACCIDENT_CSV_INGEST_SQL),
    (ingest.csv_header_check, ingest.CSV_HEADER_CHECK_SQL),
    (ingest.csv_quarantine, ingest.CSV_QUARANTINE_SQL),
    (ingest.level_counts_from_lines, ingest.LEVEL_COUNTS_FROM_LINES_SQL),
    (ingest.merge_level_counts, ingest.MERGE_LEVEL_COUNTS_SQL),
    (ingest.level_dictionary_job, ingest.LEVEL_DICTIONARY_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, tables), tables, sql)


def _line(fields):
    return ",".join(fields)


def _record(**overrides):
    values = {name: "" for name in DECLARED_NAMES}
    values.update({"ID": "A-1", "Severity": "3", "State": "CA", "Pressure_in": "30.1"})
    values.update(overrides)
    return [values[n] for n in DECLARED_NAMES]


def _lines_df(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_positional_binding_and_dirt(spark):
    # Made-up delivered lines, deliberately corrupted for the test.
    header = _line(n.lower() for n in DECLARED_NAMES)  # wrong case: still bound by position
    quoted = _record(ID="A-2", Description='"say ""hi"", ok"', Humidity="bad")
    short = _record(ID="A-3")[:20]
    extra = _record(ID="A-4") + ["surplus"]
    nan = _record(ID="A-5", Temperature_F="NaN", Humidity="12..5")
    lines = [header, _line(quoted) + "\r", "", _line(short), _line(extra), _line(nan)]
    df = _lines_df(spark, lines)
    rows = {r["id"]: r for r in delivered_csv.typed_records(df).collect()}
    assert set(rows) == {"A-2", "A-3", "A-4", "A-5"}
    assert rows["A-2"]["description"] == 'say "hi", ok' and rows["A-2"]["humidity"] is None
    assert rows["A-2"]["astronomical_twilight"] is None
    assert rows["A-3"]["timezone"] is None and rows["A-3"]["state"] == "CA"
    assert rows["A-4"]["pressure_in"] == 30.1
    assert rows["A-5"]["temperature_f"] != rows["A-5"]["temperature_f"]  # NaN
    reasons = {r["line_no"]: r["reason"] for r in delivered_csv.quarantined(delivered_csv.classify_lines(df)).collect()}
    assert reasons == {2: "bad_number", 4: "field_count", 5: "field_count", 6: "bad_number"}
    report = delivered_csv.header_report(df).first()
    assert report["header_matches"] is False and report["record_lines"] == 4


def test_files_and_lines_agree(spark, scratch):
    # Made-up delivered file for the test.
    lines = [",".join(DECLARED_NAMES), _line(_record(ID="A-7", Description='"a, b"')), _line(_record(ID="A-8"))]
    path = os.path.join(scratch, "delivered.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    from_files = delivered_csv.read_csv_files(spark, path).collect()
    from_lines = delivered_csv.typed_records(_lines_df(spark, lines)).collect()
    assert sorted(from_files) == sorted(from_lines)
    assert delivered_csv.header_report(_lines_df(spark, lines)).first()["header_matches"] is True


def test_field_count_edges(spark):
    from pyspark.sql import functions as F

    from severitas.functions.csv import field_count

    # Made-up lines: empty fields, quoted commas, doubled quotes, a stray quote.
    lines = ["a", "", ",", "a,,b", '"x, y",z', '"say ""hi"", ok",1', 'a,ab"c,d,"e"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(field_count(F.col("line"))).collect()]
    assert got == [1, 1, 2, 3, 2, 2, 4]


def test_files_keep_inner_carriage_returns_and_may_lack_a_header(spark, scratch):
    # Made-up delivered file with a carriage return inside a field and one before each line end.
    lines = [_line(_record(ID="A-1", Street="a\rb")), _line(_record(ID="A-2", Astronomical_Twilight='"Day"'))]
    path = os.path.join(scratch, "plain.csv")
    with open(path, "w", newline="") as f:
        f.write("".join(f"{line}\r\n" for line in lines))
    rows = {r["id"]: r for r in delivered_csv.read_csv_files(spark, path, header=False).collect()}
    assert set(rows) == {"A-1", "A-2"}
    assert rows["A-1"]["street"] == "a\rb" and rows["A-2"]["astronomical_twilight"] == "Day"
    assert [r["id"] for r in delivered_csv.read_csv_files(spark, path).collect()] == ["A-2"]
