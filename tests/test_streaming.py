"""Streaming jobs: batch-equal results, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import os

import pytest

from severitas.operators import metrics
from severitas.plans import evaluation, ingest, levels, pivots, records
from severitas.plans.sql_parts import FEATURE_TABLE_SQL
from severitas.session import finished_parts
from severitas.sources.tables import read_accidents, read_table
from severitas.streaming import jobs
from severitas.streaming import plans as streaming
from severitas.streaming.runner import StreamPaths
from tests.oracle import assert_matches_sql

CASES = [
    (streaming.streaming_csv_ingest, ingest.ACCIDENT_CSV_INGEST_SQL),
    (streaming.streaming_level_counts, levels.LEVEL_COUNTS_SQL),
    (streaming.streaming_non_null_profile, records.NON_NULL_PROFILE_SQL),
    (streaming.streaming_feature_table, FEATURE_TABLE_SQL),
    (streaming.streaming_severe_counts, pivots.PIVOT_SUM_SQL),
    (streaming.streaming_run_metrics, evaluation.RUN_METRICS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, plan, sql):
    assert_matches_sql(plan(spark, odd), odd, sql)
    # A second run resumes from the checkpoint and finds nothing new.
    assert_matches_sql(plan(spark, odd), odd, sql)


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    accidents = read_accidents(spark, sf0001)
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    paths = StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink"))
    first, second = accidents.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.mode("append").parquet(source)
    jobs.run_feature_table(spark, source, paths)
    jobs.run_severe_counts(spark, source, StreamPaths(paths.checkpoint + "2", paths.sink + "2"))
    second.repartition(2).write.mode("append").parquet(source)
    features = jobs.run_feature_table(spark, source, paths)
    counts = jobs.run_severe_counts(spark, source, StreamPaths(paths.checkpoint + "2", paths.sink + "2"))
    batch = pivots.pivot_sum(spark, sf0001)
    assert sorted(counts.collect()) == sorted(batch.collect())
    expected = sorted(records.drop_incomplete_rows(spark, sf0001).select("id").collect())
    assert sorted(features.select("id").collect()) == expected


def test_run_metrics_stream_over_several_batches(spark, sf0001, scratch):
    scores = read_table(spark, sf0001, "model_scores")
    source = os.path.join(scratch, "scores")
    scores.repartition(4).write.parquet(source)
    paths = StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink"))
    got = jobs.run_run_metrics(
        spark, source, read_accidents(spark, sf0001), read_table(spark, sf0001, "model_runs"), paths
    )
    want = evaluation.run_metrics(spark, sf0001)
    assert sorted(got.collect()) == sorted(want.collect()) or _close(got, want)


def test_run_metrics_are_current_after_every_batch(spark, sf0001, scratch, monkeypatch):
    records, runs = read_accidents(spark, sf0001), read_table(spark, sf0001, "model_runs")
    source = os.path.join(scratch, "scores")
    parts = read_table(spark, sf0001, "model_scores").randomSplit([1.0, 1.0, 1.0], seed=4)
    paths = StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink"))
    read = []
    score_pairs = metrics.score_pairs
    monkeypatch.setattr(metrics, "score_pairs", lambda scores, labels: read.append(scores.count()) or score_pairs(scores, labels))
    arrived, usable = None, []
    for number, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(source)
        arrived = part if arrived is None else arrived.union(part)
        usable.append(metrics.usable_scores(part).count())
        jobs.run_run_metrics(spark, source, records, runs, paths)
        figures = spark.read.parquet(finished_parts(spark, f"{paths.sink}/figures")[number])
        assert _close(figures, metrics.evaluate_runs(score_pairs(arrived, metrics.record_labels(records)), runs))
    assert read == usable  # every score was counted once


def _close(a, b):
    ra = sorted(a.collect())
    rb = sorted(b.collect())
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) < 1e-9
            else:
                assert u == v
    return len(ra) == len(rb)


def test_ingest_and_level_counts_resume_across_stops(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from severitas.operators import levels as level_ops
    from severitas.sources import delivered_csv

    lines = read_table(spark, sf0001, "accident_lines")
    landing = os.path.join(scratch, "lines")
    # Lines of every file are split across two deliveries, with a stop between.
    lines.filter(F.col("line_no") % 2 == 0).write.parquet(os.path.join(landing, "part1"))
    ingest_paths = StreamPaths(os.path.join(scratch, "ck_ingest"), os.path.join(scratch, "typed"))
    source = os.path.join(landing, "*")
    jobs.run_csv_ingest(spark, source, ingest_paths)
    lines.filter(F.col("line_no") % 2 == 1).write.parquet(os.path.join(landing, "part2"))
    typed = jobs.run_csv_ingest(spark, source, ingest_paths)
    assert sorted(typed.collect()) == sorted(delivered_csv.typed_records(lines).collect())

    records = read_accidents(spark, sf0001)
    rec_landing = os.path.join(scratch, "records")
    first, second = records.randomSplit([0.3, 0.7], seed=11)
    first.write.parquet(os.path.join(rec_landing, "a"))
    count_paths = StreamPaths(os.path.join(scratch, "ck_counts"), os.path.join(scratch, "counts"))
    columns = ["state", "timezone"]
    jobs.run_level_counts(spark, os.path.join(rec_landing, "*"), columns, count_paths)
    second.write.parquet(os.path.join(rec_landing, "b"))
    counts = jobs.run_level_counts(spark, os.path.join(rec_landing, "*"), columns, count_paths)
    assert sorted(counts.collect()) == sorted(level_ops.level_counts(records, columns).collect())


def test_replaced_file_is_read_again_and_new_files_resume(spark, sf0001, scratch):
    from severitas.streaming.runner import stream_paths

    landing = os.path.join(scratch, "landing")
    read_accidents(spark, sf0001).limit(50).coalesce(1).write.parquet(landing)
    first = stream_paths(spark, "replaced", landing)
    read_accidents(spark, sf0001).limit(9).coalesce(1).write.mode("append").parquet(landing)
    assert stream_paths(spark, "replaced", landing) == first
    read_accidents(spark, sf0001).limit(70).coalesce(1).write.mode("overwrite").parquet(landing)
    again = stream_paths(spark, "replaced", landing)
    assert again != first
    assert jobs.run_non_null_profile(spark, landing, again).first()["state"] <= 70


def test_score_counts_once_its_accident_is_there(spark, sf0001, scratch):
    accidents, runs = read_accidents(spark, sf0001), read_table(spark, sf0001, "model_runs")
    source = os.path.join(scratch, "scores")
    read_table(spark, sf0001, "model_scores").repartition(12).write.parquet(source)
    paths = StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink"))
    early = jobs.run_run_metrics(spark, source, accidents.limit(0), runs, paths)
    assert {r["pairs"] for r in early.collect()} == {0}
    late = jobs.run_run_metrics(spark, source, accidents, runs, paths)
    assert _close(late, evaluation.run_metrics(spark, sf0001))
    # Twelve small files were one batch.
    assert len([f for f in os.listdir(os.path.join(scratch, "ckpt", "commits")) if f.isdigit()]) == 1
