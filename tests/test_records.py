"""Record-level analyses against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from severitas.plans import features, records
from tests.oracle import assert_matches_sql

CASES = [
    (records.select_columns, records.SELECT_COLUMNS_SQL),
    (records.non_null_profile, records.NON_NULL_PROFILE_SQL),
    (records.non_null_profile_nan, records.NON_NULL_PROFILE_NAN_SQL),
    (records.drop_sparse_columns, records.DROP_SPARSE_COLUMNS_SQL),
    (records.drop_incomplete_rows, records.DROP_INCOMPLETE_ROWS_SQL),
    (records.ordinal_label, records.ORDINAL_LABEL_SQL),
    (records.threshold_flag, records.THRESHOLD_FLAG_SQL),
    (records.level_flags, records.LEVEL_FLAGS_SQL),
    (records.text_boolean_flags, records.TEXT_BOOLEAN_FLAGS_SQL),
    (records.daylight_flags, records.DAYLIGHT_FLAGS_SQL),
    (features.feature_table, features.FEATURE_TABLE_SQL),
    (features.flags_to_int, features.FLAGS_TO_INT_SQL),
    (features.preview_rows, features.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates(spark, request, folder):
    from tests.oracle import duckdb_rows

    tables = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in records.approx_distinct_levels(spark, tables).collect()}
    _, exact = duckdb_rows(tables, records.EXACT_DISTINCT_LEVELS_SQL)
    assert len(got) == 49
    for name, n in exact:
        if n <= 3:
            assert got[name] == n, name
        else:
            assert abs(got[name] - n) <= 0.1 * n, (name, got[name], n)


def test_plans_stay_in_the_jvm(spark, sf001):
    for plan in (features.feature_table, records.non_null_profile, records.drop_sparse_columns):
        text = plan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text
        assert text.count("FileScan parquet") == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exactly_the_two_weather_columns_are_sparse(spark, request, folder):
    from severitas.operators import profile
    from severitas.schema import CANDIDATE_COLUMNS, SPARSE_COLUMNS
    from severitas.sources.tables import read_accidents

    tables = request.getfixturevalue(folder)
    narrowed, dropped = profile.drop_sparse(read_accidents(spark, tables), CANDIDATE_COLUMNS)
    assert sorted(dropped) == sorted(SPARSE_COLUMNS)
    assert not set(SPARSE_COLUMNS) & set(narrowed.columns)


def test_sparse_edge(spark):
    from severitas.operators import profile

    # Four rows; one column with 2 NULLs (kept at exactly half), one with 3.
    df = spark.createDataFrame(
        [(1.0, None), (None, None), (None, 2.0), (4.0, None)], "a double, b double"
    )
    _, dropped = profile.drop_sparse(df, ["a", "b"])
    assert dropped == ["b"]
