"""The whole study and the preprocessing job."""

from __future__ import annotations

from severitas.plans import features, model, records, study
from tests.oracle import assert_matches_sql


def test_feature_job_writes_the_feature_table(spark, odd):
    assert_matches_sql(features.accident_feature_job(spark, odd), odd, features.FEATURE_TABLE_SQL)


def test_study_runs_end_to_end(spark, sf0001):
    figures = {(r["stage"], r["item"]): r["value"] for r in study.accident_study_run(spark, sf0001).collect()}
    present = records.non_null_profile(spark, sf0001).first()
    assert figures[("model", "tp")] + figures[("model", "fn")] + figures[("model", "tn")] + figures[
        ("model", "fp")
    ] == figures[("model", "test_rows")]
    assert figures[("profile", "severity")] >= present["severity"]
    assert figures[("levels", "state_kept")] >= 1
    assert any(stage.startswith("pivot:") for stage, _ in figures)


def test_model_job_over_feature_table(spark, sf0001):
    row = model.severity_forest_job(spark, sf0001).first()
    assert row["train_rows"] > row["test_rows"] > 0


def test_feature_job_profile_is_observed_during_the_write(spark, odd, scratch):
    import os

    from severitas.sources.tables import read_accidents

    present, table = features.run_feature_job(read_accidents(spark, odd), os.path.join(scratch, "ft"))
    assert present.collect() == records.non_null_profile(spark, odd).collect()
    assert table.count() == records.drop_incomplete_rows(spark, odd).count()


def test_feature_job_stores_its_profile(spark, odd):
    from severitas.session import newest_run
    from severitas.sources.tables import table_path

    features.accident_feature_job(spark, odd)
    base = newest_run(spark, "feature_job", table_path(odd, "accidents"), marker="profile/_SUCCESS")
    stored = spark.read.parquet(f"{base}/profile").collect()
    assert stored == records.non_null_profile(spark, odd).collect()


def test_results_outlive_later_runs(spark, sf0001):
    from severitas.plans import ingest, levels

    for job in (ingest.accident_csv_ingest, ingest.csv_quarantine, ingest.level_dictionary_job,
                levels.level_dictionary_store, features.accident_feature_job):
        first = job(spark, sf0001)
        rows = job(spark, sf0001).count()
        assert len(first.collect()) == rows
