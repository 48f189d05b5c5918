"""Split, vectors, categorical indexing and the forest."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from severitas.operators import metrics, model, split
from severitas.plans import model as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.train_test_split, plans.TRAIN_TEST_SPLIT_SQL),
    (plans.row_counts, plans.ROW_COUNTS_SQL),
    (plans.labeled_vectors, plans.LABELED_VECTORS_SQL),
    (plans.assemble_features, plans.ASSEMBLE_FEATURES_SQL),
    (plans.index_categorical_features, plans.INDEX_CATEGORICAL_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, tables), tables, sql)


def test_split_ignores_partitioning_and_keeps_ids_together(spark):
    rows = [(f"A-{i % 700}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, x int")
    one = {(r["id"], r["x"]): r["split"] for r in split.train_test_split(df.coalesce(1)).collect()}
    many = {(r["id"], r["x"]): r["split"] for r in split.train_test_split(df.repartition(9)).collect()}
    assert one == many
    by_id = {}
    for (i, _), side in one.items():
        by_id.setdefault(i, set()).add(side)
    assert all(len(s) == 1 for s in by_id.values())


def test_indexer_categories(spark):
    df = spark.createDataFrame(
        [(-1.0, 1.0, 0.0), (0.0, 2.0, 0.0), (5.0, 3.0, 0.0), (5.0, 4.0, 0.0)], "a double, b double, c double"
    )
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    fitted = model.indexer().fit(vec)
    maps = fitted.categoryMaps
    assert maps[0] == {-1.0: 1, 0.0: 0, 5.0: 2}
    assert 1 not in maps and maps[2] == {0.0: 0}
    unseen = spark.createDataFrame([(0.0, 1.0, 1.0)], "a double, b double, c double")
    out = fitted.transform(VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(unseen))
    assert out.first()["indexedFeatures"][2] == 1.0


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return plans.fitted_forest(spark, sf001)


def test_forest_shape(spark, fitted):
    shapes = model.tree_shapes(spark, fitted).collect()
    assert len(shapes) == 10
    assert all(r["depth"] <= 4 and r["num_nodes"] % 2 == 1 and r["num_nodes"] <= 31 for r in shapes)
    assert fitted.stages[-1].numFeatures == 26


def test_forest_scores_and_leaves(spark, sf001, fitted):
    test = plans._test(spark, sf001)
    scored = model.score(fitted, test)
    n = test.count()
    assert scored.count() == n
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    pairs = scored.select(F.col("prediction").alias("score"), F.col("severe_condition_int").alias("label"))
    assert metrics.evaluate(pairs).first()["roc_auc"] >= 0.65
    leaves = model.leaf_profile(fitted, test)
    per_tree = {r["tree"]: r["n"] for r in leaves.groupBy("tree").agg(F.sum("rows").alias("n")).collect()}
    assert per_tree == {t: n for t in range(10)}
    assert leaves.groupBy("tree").count().agg(F.max("count")).first()[0] <= 16


def test_same_seed_same_model(spark, sf001, fitted):
    again = plans.fitted_forest(spark, sf001, refit=True)
    test = plans._test(spark, sf001)
    a = sorted(r[0] for r in model.score(fitted, test, keep=("id",)).select("prediction").collect())
    b = sorted(r[0] for r in model.score(again, test, keep=("id",)).select("prediction").collect())
    assert a == b


def test_stored_model_is_reused(spark, sf001, fitted):
    plans.fitted_forest(spark, sf001, refit=True)
    loaded = plans.fitted_forest(spark, sf001)
    def trees(m):
        return m.stages[-1].toDebugString.split("\n", 1)[1]

    assert trees(loaded) == trees(fitted)


def test_feature_importances(spark, fitted):
    rows = model.feature_importances(spark, fitted).collect()
    assert len(rows) == 26 and rows[0]["feature_name"] == "distance_mi"
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)


def test_tree_text(spark, fitted):
    lines = model.tree_text(spark, fitted)
    assert lines.select("tree").distinct().count() == 10
    assert lines.filter(F.col("line").contains("Predict")).count() > 0


def test_whole_model_job(spark, sf001):
    row = plans.severity_forest_job(spark, sf001).first()
    total = plans.labelled_split(spark, sf001).count()
    assert row["train_rows"] + row["test_rows"] == total
    assert row["tp"] + row["fn"] + row["tn"] + row["fp"] == row["test_rows"]
    assert abs(row["train_rows"] / total - 0.7) <= 0.02
    assert row["roc_auc"] >= 0.65


def test_keyless_split_is_disjoint_and_complete(spark):
    df = spark.range(2000).withColumn("v", F.col("id") % 7)
    train, test = split.random_split(df)
    a = {r[0] for r in train.select("id").collect()}
    b = {r[0] for r in test.select("id").collect()}
    assert not a & b and len(a | b) == 2000
    assert abs(len(a) / 2000 - 0.7) < 0.05
