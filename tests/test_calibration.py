"""Calibrated scores against a plain pooling of neighbours, however the scores are spread over tasks."""

from __future__ import annotations

import random

import pytest

from severitas.operators import calibration
from severitas.plans import evaluation


def plain_calibration(counts):
    """Least squares among rising functions: the largest of the smallest means around each score."""
    mean = lambda part: sum(s for _, s in part) / sum(p for p, _ in part)
    return [
        max(min(mean(counts[a : b + 1]) for b in range(i, len(counts))) for a in range(i + 1)) for i in range(len(counts))
    ]


def test_example_and_equal_shares():
    assert plain_calibration([(1, 0), (1, 1), (1, 0), (1, 1)]) == [0, 0.5, 0.5, 1]
    assert calibration.pool_neighbours([(1, 0), (1, 1), (1, 0), (1, 1)]) == [(0, 1, 1, 0), (1, 2, 2, 1), (3, 1, 1, 1)]
    assert calibration.pool_neighbours([]) == []


@pytest.mark.parametrize("blocks", [1, 7])
def test_blocks_do_not_change_the_function(spark, blocks):
    draw = random.Random(blocks)
    rows = []
    for run in range(4):
        for score in sorted(draw.sample(range(1000), 40)):
            pairs = draw.randint(1, 5)
            severe = sum(draw.random() < [0.5, score / 1000, 1 - score / 1000, 1.0][run] for _ in range(pairs))
            rows.append((run, score / 1000 - 0.5, severe, pairs - severe))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(blocks))
    try:
        table = spark.createDataFrame(rows, "run_id bigint, score double, pos bigint, neg bigint").repartition(3)
        found = sorted(map(tuple, calibration.calibrate(table).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for run in range(4):
        own = [r for r in rows if r[0] == run]
        expected = plain_calibration([(pos + neg, pos) for *_, pos, neg in own])
        assert [r[:4] for r in found if r[0] == run] == [(run, score, pos + neg, pos) for _, score, pos, neg in own]
        assert [r[4] for r in found if r[0] == run] == pytest.approx(expected)


def test_calibrated_runs(spark, sf001):
    runs = {}
    for r in evaluation.score_calibration_job(spark, sf001).orderBy("run_id", "score").collect():
        runs.setdefault(r["run_id"], []).append(r)
    sizes = {r["run_id"]: r["pairs"] for r in evaluation.run_metrics(spark, sf001).collect()}
    for run, rows in runs.items():
        chances = [r["calibrated"] for r in rows]
        assert chances == sorted(chances) and 0 <= chances[0] and chances[-1] <= 1
        assert sum(r["pairs"] * r["calibrated"] for r in rows) == pytest.approx(sum(r["severe"] for r in rows))
        assert sum(r["pairs"] for r in rows) == sizes[run]
