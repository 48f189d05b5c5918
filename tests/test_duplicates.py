"""Reports of one accident against a search through all pairs. All places and times are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from severitas.operators import nearby
from severitas.plans import duplicates

SCHEMA = "id string, start_time string, start_lat double, start_lng double"


def seconds(text):
    try:
        return (datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1)).total_seconds()
    except (TypeError, ValueError):
        return None


def metres(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def plain_groups(rows):
    group = {r[0]: r[0] for r in rows}
    valid = [r for r in rows if seconds(r[1]) is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    for i, a in enumerate(valid):
        for b in valid[:i]:
            if abs(seconds(a[1]) - seconds(b[1])) <= 600 and metres(a[2:], b[2:]) <= 250 and group[a[0]] != group[b[0]]:
                old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    sizes = {g: sum(v == g for v in group.values()) for g in group.values()}
    return sorted((k, g, sizes[g]) for k, g in group.items())


def test_groups_equal_a_search_through_all_pairs(spark):
    draw = random.Random(11)
    start = datetime(2019, 3, 1)
    rows = []
    # Clusters at ordinary places, at the date line, at the equator and around both poles.
    for lat, lng in [(34.05, -118.2), (34.05, -118.2), (10.0, 180.0), (0.0, 0.0), (89.999, 40.0), (-90.0, 0.0), (60.0, 25.0)]:
        for _ in range(60):
            north, east = draw.uniform(-900, 900) / 111_195, draw.uniform(-900, 900) / 111_195
            y = max(-90.0, min(90.0, lat + north))
            x = lng + east / max(math.cos(math.radians(y)), 1e-5)
            x = (x + 180) % 360 - 180
            time = start + timedelta(seconds=draw.randint(0, 5000))
            rows.append((f"A-{draw.randint(0, 350)}", str(time), y, x))
    rows += [(f"B-{i}", "2019-03-01 00:00:00.000", 45.0, 45.0) for i in range(50)]  # many reports of one place
    rows += [("C-1", None, 45.0, 45.0), ("C-2", "2019-02-30 00:00:00", 45.0, 45.0), ("C-3", "2019-03-01 00:00:00", math.nan, 45.0),
             ("C-4", "2019-03-01 00:00:00", 45.0, 181.0), ("Ä", "2019-03-01 00:10:00", 45.0, 45.0)]
    rows += rows[:20]
    found = duplicates.grouped_reports(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows)


def shuffled_rows(plan):
    """Rows that the shuffles of a finished plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_scattered_reports_are_not_sent_to_every_cell_around(spark, monkeypatch):
    monkeypatch.setattr(nearby, "checkpointed", lambda df: df)  # so that one plan holds every step
    n = 5000
    # Pairs 200 metres apart, each pair far from all others.
    pair = F.floor(F.col("id") / 2)
    reports = spark.range(n).select(
        F.col("id").alias("node"),
        (pair * 7919).alias("seconds"),
        (25 + pair % 20 + F.col("id") % 2 * 200 / 111_195).alias("lat"),
        (pair % 50 - 120.0).alias("lng"),
    )
    links = nearby.close_links(reports, 250.0, 600)
    # Small tables would be broadcast, large ones are shuffled.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = links.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {tuple(sorted(r)) for r in found} == {(i, i + 1) for i in range(0, n, 2)}
    assert 0 < shuffled_rows(links._jdf.queryExecution().executedPlan()) < 15 * n


def test_a_report_with_several_places_keeps_the_links_of_each(spark):
    # "A-0" comes first in two cells: alone in one, with a second spot in the other.
    rows = [("A-0", "2019-03-01 00:00:00", 45.0, 45.0), ("A-0", "2019-03-01 00:00:00", 46.0, 45.0),
            ("A-1", "2019-03-01 00:00:01", 46.0, 45.0), ("A-2", "2019-03-01 00:10:00", 45.0, 45.0),
            ("A-3", "2019-03-01 00:10:01", 45.0, 45.0)]
    found = duplicates.grouped_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows)


def test_no_records(spark):
    assert duplicates.grouped_reports(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_folder_of_records(spark, sf0001):
    rows = duplicates.duplicate_report_job(spark, sf0001).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    assert all(r["accident_id"] <= r["id"] for r in rows)
