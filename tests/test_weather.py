"""Filled weather measures against a plain loop and against reference SQL."""

from __future__ import annotations

import math
import os
import random

import pytest

from severitas.functions.times import clock_seconds
from severitas.operators.fill import fill_from_earlier
from severitas.plans import weather
from tests.conftest import data_root
from tests.executed import rows_made
from tests.oracle import assert_matches_sql

NAN = float("nan")


def plain_fill(rows, max_age):
    present = lambda v: v is not None and not math.isnan(v)
    out = []
    for key, place, at, *values in rows:
        filled = 0
        for i, value in enumerate(values):
            if present(value) or place is None or at is None:
                continue
            found = [(t, v[i]) for _, p, t, *v in rows if p == place and t is not None and at - max_age <= t <= at and present(v[i])]
            if found:
                values[i] = max(found)[1]
                filled += 1
        out.append((key, place, at, *map(repr, values), filled))
    return sorted(out, key=repr)


def test_fill_equals_a_plain_loop(spark):
    draw = random.Random(5)
    value = lambda: draw.choice([None, None, NAN, -1.0, 0.0, 2.5, 7.0])
    rows = [(i, draw.choice(["A", "A", "A", "b", None]), draw.choice([None, *range(-60, 200)]), value(), value()) for i in range(400)]
    # Just in time and just too late, over the edge of a span.
    rows += [(900, "C", 95, 1.0, 3.0), (901, "C", 125, None, NAN), (902, "D", 94, 1.0, None), (903, "D", 125, None, None)]
    rows += rows[:10]
    table = spark.createDataFrame(rows, "id int, place string, seconds bigint, x double, y double").repartition(4)
    found = fill_from_earlier(table, "place", "seconds", ["x", "y"], 30).collect()
    assert sorted(((*r[:3], *map(repr, r[3:5]), r[5]) for r in map(tuple, found)), key=repr) == plain_fill(rows, 30)


def test_few_reports_are_copied_to_the_next_span(spark):
    # Regular reports of two places over many spans and their edges.
    draw = random.Random(6)
    rows = [(i, place, at, draw.choice([None, None, None, 1.0, 2.0]), None) for place in "AB" for i, at in enumerate(range(-900, 900, 3))]
    rows += [(-1, None, None, None, NAN), (-2, "A", None, None, 4.0), (-3, None, 5, 5.0, None)]
    table = spark.createDataFrame(rows, "id int, place string, seconds bigint, x double, y double")
    filled = fill_from_earlier(table, "place", "seconds", ["x", "y"], 10)
    assert sorted(((*r[:3], *map(repr, r[3:5]), r[5]) for r in map(tuple, filled.collect())), key=repr) == plain_fill(rows, 10)
    assert 1200 < rows_made(filled, "GenerateExec") < 1400


def test_times_as_written(spark):
    texts = ["1970-01-02 00:00:01", "1970-01-01 01:02:03.999", "2019-02-30 00:00:00", "2019-02-28 24:00:00", "2019-02-28", " 1970-01-01 00:00:00", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(clock_seconds("t")).collect()] == [86401, 3723] + [None] * 6


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_station_weather(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_matches_sql(weather.station_weather_fill(spark, tables), tables, weather.STATION_WEATHER_FILL_SQL)
