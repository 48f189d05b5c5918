"""Held-out rows stay out: of the choice of settings, of earlier years' forests, and severity of the scores."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from severitas.operators import encode, model, validation
from severitas.plans import ingest
from severitas.plans import validation as plans
from severitas.plans.model import labelled_split
from severitas.schema import LABEL
from severitas.session import checkpointed
from severitas.sources.tables import read_accidents


def test_folds_are_even_and_keep_ids_together(spark):
    ids = spark.range(3000).selectExpr("concat('A-', id) as id")
    rows = validation.with_fold(ids.union(ids)).groupBy("id").agg(F.collect_set("fold").alias("folds")).collect()
    assert all(len(r["folds"]) == 1 for r in rows)
    sizes = [sum(r["folds"] == [k] for r in rows) for k in range(3)]
    assert min(sizes) > 900


def test_best_setting_breaks_ties():
    errors = {(20, 4): 0.3, (10, 6): 0.3, (10, 4): 0.4, (5, 4): None}
    assert validation.best_setting(errors) == (10, 6)
    assert validation.best_setting({(20, 4): None, (10, 6): None}) == (10, 6)


def test_tuning_ignores_held_out_rows(spark, sf001, monkeypatch):
    first = {(r["num_trees"], r["max_depth"]): r for r in plans.forest_tuning_job(spark, sf001).collect()}
    assert sum(r["chosen"] for r in first.values()) == 1 and len(first) == 2
    assert all((r["test_rmse"] is not None) == r["chosen"] for r in first.values())

    def spoiled(spark, tables_dir):
        # Labels of held-out rows turned round.
        label = F.when(F.col("split") == "test", 1 - F.col(LABEL)).otherwise(F.col(LABEL))
        return labelled_split(spark, tables_dir).withColumn(LABEL, label)

    monkeypatch.setattr(plans, "labelled_split", spoiled)
    for r in plans.forest_tuning_job(spark, sf001).collect():
        before = first[r["num_trees"], r["max_depth"]]
        assert (r["cv_rmse"], r["chosen"]) == (before["cv_rmse"], before["chosen"])
        assert not r["chosen"] or r["test_rmse"] > before["test_rmse"]


def test_backtest_knows_only_earlier_years(spark, sf001):
    features = encode.labelled(encode.feature_table(read_accidents(spark, sf001), also=["start_time"]))
    rows = checkpointed(features.withColumn("year", F.substring("start_time", 1, 4).cast("int")).drop("start_time"))
    found = {r["test_year"]: r for r in validation.backtest(rows, "year").collect()}
    sizes = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
    assert {y: (r["train_rows"], r["test_rows"]) for y, r in found.items()} == {
        y: (sum(n for e, n in sizes.items() if e < y), sizes[y]) for y in sizes if y > min(sizes)
    }
    changed = rows.filter("year < 2019").union(rows.filter("year = 2019").withColumn(LABEL, 1 - F.col(LABEL)).limit(200))
    again = {r["test_year"]: r for r in validation.backtest(checkpointed(changed), "year").collect()}
    assert again[2017] == found[2017] and again[2018] == found[2018] and again[2019] != found[2019]
    assert validation.backtest(rows.filter("year = 2018"), "year").count() == 0


def test_severity_never_changes_a_score(spark, odd, sf001):
    fitted = model.fit_forest(encode.feature_table(read_accidents(spark, sf001)))
    records = read_accidents(spark, odd).withColumn("n", F.monotonically_increasing_id())
    records = checkpointed(records)
    score = lambda rows: {r["n"]: r for r in plans.scored_records(fitted, rows, ["n"]).collect()}
    found, other = score(records), score(records.withColumn("severity", F.lit("x")))
    complete = {r["n"] for r in encode.feature_table(records.withColumn("severity", F.lit("1")), also=["n"]).select("n").collect()}
    assert {n for n, r in found.items() if r["score"] is not None} == complete and 0 < len(complete) < len(found)
    assert all(r["score"] == other[n]["score"] and other[n][LABEL] is None for n, r in found.items())


def test_every_well_formed_line_is_scored(spark, odd):
    rows = plans.delivery_scoring_job(spark, odd).collect()
    assert len(rows) == ingest.well_formed_lines(spark, odd).count()
    scores = [r["score"] for r in rows if r["score"] is not None]
    assert all(0 <= s <= 1 for s in scores) and statistics.pstdev(scores) > 0
    assert all(r["predicted_severe"] == (None if r["score"] is None else int(r["score"] >= 0.5)) for r in rows)
