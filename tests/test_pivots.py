"""Pivot summaries against their reference SQL, and the pivot edge cases."""

from __future__ import annotations

import pytest

from severitas.operators import pivot
from severitas.plans import pivots
from tests.oracle import assert_matches_sql

CASES = [
    (pivots.pivot_mean, pivots.PIVOT_MEAN_SQL),
    (pivots.pivot_mean_timezone, pivots.PIVOT_MEAN_TIMEZONE_SQL),
    (pivots.pivot_mean_side, pivots.PIVOT_MEAN_SIDE_SQL),
    (pivots.pivot_mean_wind, pivots.PIVOT_MEAN_WIND_SQL),
    (pivots.pivot_sum, pivots.PIVOT_SUM_SQL),
    (pivots.contingency_table, pivots.CONTINGENCY_TABLE_SQL),
    (pivots.accident_pivot_report, pivots.ACCIDENT_PIVOT_REPORT_SQL),
    (pivots.severity_by_hour, pivots.SEVERITY_BY_HOUR_SQL),
    (pivots.severity_association, pivots.SEVERITY_ASSOCIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, tables), tables, sql)


def test_empty_cells(spark):
    # (row, column, value): cell (2, 1) has no rows.
    df = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (2, 0, 3)], "r int, c int, v int")
    mean = {r["r"]: r for r in pivot.pivot_mean(df, "r", "c", "v", prefix="c").collect()}
    total = {r["r"]: r for r in pivot.pivot_sum(df, "r", "c", "v", prefix="c").collect()}
    counts = {r["r"]: r for r in pivot.contingency_table(df, "r", "c", prefix="c").collect()}
    assert mean[2]["c1"] is None and total[2]["c1"] is None
    assert counts[2]["c1"] == 0 and counts[1]["c0"] == 1
    assert mean[1]["c1"] == 2.0 and total[2]["c0"] == 3


def test_report_scans_once(spark, sf001):
    plan = pivots.accident_pivot_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_hour_of_delivered_times(spark):
    from pyspark.sql import functions as F

    from severitas.functions.flags import hour_of

    texts = ["2016-02-10 12:02:05", "2016-02-10 07:42:39.000000000", "2016-02-10", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(hour_of(F.col("t"))).collect()] == [12, 7, None, None, None]
