"""Tables that later jobs rely on: loading twice changes nothing, broken writes do no harm."""

from __future__ import annotations

import os

import pytest

from severitas.plans import ingest, levels
from severitas.schema import RECORD_COLUMNS, RECORD_SCHEMA
from severitas.session import path_exists, run_dir
from severitas.sources import dictionary
from severitas.sources.record_table import add_records
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

NAN = float("nan")


def record(**values):
    return tuple(values.get(c) for c in RECORD_COLUMNS)


def files(path):
    return sorted((f, os.path.getmtime(os.path.join(path, f))) for f in os.listdir(path))


def test_each_record_stands_once(spark, scratch):
    rows = [
        record(id="A", street="x", humidity=NAN), record(id="A", street="x", humidity=NAN), record(id="A", street="x"),
        record(id="A", street="X", humidity=NAN), record(id="A", city="x", humidity=NAN), record(id="A ", street="é\"\n"),
        record(), record(), record(id="A", humidity=0.0), record(id="A", humidity=-0.0), record(id="NaN"), record(humidity=NAN),
    ]
    table = spark.createDataFrame(rows, RECORD_SCHEMA)
    path = f"{scratch}/table"
    assert add_records(table.limit(3), path) == 2
    assert add_records(table, path) == 7
    before = files(path)
    assert add_records(table.orderBy("street"), path) == 0 and files(path) == before
    stored = spark.read.schema(RECORD_SCHEMA).parquet(path)
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted({repr(r).replace("-0.0", "0.0") for r in rows})


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_updated_table(spark, scale):
    tables = os.path.join(data_root(), scale)
    for _ in range(2):
        assert_matches_sql(ingest.accident_table_update(spark, tables), tables, ingest.ACCIDENT_TABLE_UPDATE_SQL)


def test_new_dictionary_replaces_the_earlier_one(spark, scratch):
    one = lambda level: spark.createDataFrame([("state", level, 5, 1, 1.0, True, f"state_{level}")], dictionary.DICTIONARY_SCHEMA)
    current = lambda: [r["level"] for r in dictionary.current_dictionary(spark, "test_dictionary", scratch).collect()]
    assert dictionary.current_dictionary(spark, "test_dictionary", scratch) is None
    for level in ("CA", " é"):
        assert dictionary.replace_dictionary(one(level), "test_dictionary", scratch).first()["level"] == level
        assert current() == [level]
    # A write that broke off: files, but no mark of completion.
    broken = run_dir(spark, "test_dictionary", scratch)
    one("TX").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert path_exists(spark, broken) and current() == [" é"]


def test_features_use_the_stored_dictionary(spark, odd, monkeypatch):
    stored = levels.level_dictionary_store(spark, odd)
    expected = levels.level_dictionary_apply_features(spark, odd).count()
    monkeypatch.setattr(levels, "fitted_dictionary", None)  # not fitted again
    assert levels.level_dictionary_apply_features(spark, odd).count() == expected
    assert stored.count() > 0
