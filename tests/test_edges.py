"""Hand-made edge rows for flags, profiles and feature vectors."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from severitas.functions.flags import above, daytime, text_true
from severitas.operators import model, profile
from severitas.schema import FEATURE_COLUMNS


def test_pressure_flag_nan_and_boundary(spark):
    df = spark.createDataFrame([(30.0,), (30.01,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(above("p", 30.0)).collect()] == [False, True, None, None]


def test_profile_counts_nan_as_present_unless_asked(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, t string")
    plain = profile.non_null_profile(df, ["x", "t"]).first()
    nan_missing = profile.non_null_profile(df, ["x", "t"], nan_as_missing=True).first()
    assert (plain["x"], plain["t"]) == (2, 2)
    assert (nan_missing["x"], nan_missing["t"]) == (1, 2)
    empty = profile.non_null_profile(df.limit(0), ["x"]).first()
    assert empty["x"] == 0


def test_exact_tokens(spark):
    df = spark.createDataFrame([("TRUE",), ("True",), (" TRUE",), ("FALSE",), (None,)], "f string")
    assert [r[0] for r in df.select(text_true("f")).collect()] == [True, False, False, False, None]
    days = spark.createDataFrame([("Day",), ("day",), ("Day ",), ("Night",), (None,)], "d string")
    assert [r[0] for r in days.select(daytime("d")).collect()] == [True, False, False, False, None]


def test_vector_holds_only_the_features(spark):
    # The label first and an id present: neither may enter the vector.
    values = {c: float(i) for i, c in enumerate(FEATURE_COLUMNS)}
    row = {"severe_condition_int": 1, "id": "A-1", **values}
    df = spark.createDataFrame([row])
    out = model.labeled_vectors(df).first()
    assert out["label"] == 1.0
    assert out["features"] == [float(i) for i in range(26)]
    assembled = model.assemble_features(df).first()
    assert list(assembled["features"]) == out["features"]
    assert not any(math.isnan(v) for v in out["features"])


def test_unlabelled_rows_leave_the_vectors(spark):
    values = {c: 0.0 for c in FEATURE_COLUMNS}
    df = spark.createDataFrame(
        [{"id": "A-1", "severe_condition_int": None, **values}, {"id": "A-2", "severe_condition_int": 0, **values}],
        schema=", ".join(["id string", "severe_condition_int int"] + [f"{c} double" for c in FEATURE_COLUMNS]),
    )
    assert model.labeled_vectors(df).count() == 1
    assert model.assemble_features(df).filter(F.col("severe_condition_int").isNull()).count() == 1


def test_text_rules_at_line_ends_and_empty_text(spark):
    from severitas.functions.flags import ordinal_label
    from severitas.operators.profile import distinct_estimates

    df = spark.createDataFrame([("3\n",), (" 3 ",), ("2",)], "severity string")
    assert [r[0] for r in df.select(ordinal_label()).collect()] == [None, True, False]
    df = spark.createDataFrame([("", ""), ("a", ""), ("b", None)], "x string, y string")
    assert {r[0]: r[1] for r in distinct_estimates(df, ["x", "y"]).collect()} == {"x": 3.0, "y": 1.0}


def test_half_written_model_is_not_complete(spark, scratch):
    from severitas import session

    spark.range(1).write.parquet(f"{scratch}/model/metadata")
    assert not session.is_complete(spark, f"{scratch}/model")
    session.mark_complete(spark, f"{scratch}/model")
    assert session.is_complete(spark, f"{scratch}/model")
