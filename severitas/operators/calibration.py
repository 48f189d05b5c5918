"""Turn scores into chances: the rising function of the score closest to the 0/1 labels.

Neighbouring scores are pooled while a higher one was severe less often than a lower
one. Pooling neighbours first in blocks of scores and then across the edges of the
blocks gives the same function, so a run's scores never meet in one task; what
does are its pools. Their shares of severe accidents rise from pool to pool, and n
pairs have room for about n^(2/3) different shares at most.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from severitas.session import checkpointed

# Functions for Python workers travel whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOLED = "run_id bigint, score double, pairs bigint, severe bigint, pool double, pool_pairs bigint, pool_severe bigint"
ROWS_A_BATCH = 50_000


def pool_neighbours(counts: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """First position, size, pairs and severe ones of each pool, for (pairs, severe) in the order of scores."""
    pools: list[tuple[int, int, int, int]] = []
    for position, (pairs, severe) in enumerate(counts):
        size = 1
        # Shares are compared as whole numbers, so equal ones are found exactly.
        while pools and pools[-1][3] * pairs >= severe * pools[-1][2]:
            position, more, pairs_before, severe_before = pools.pop()
            size, pairs, severe = size + more, pairs + pairs_before, severe + severe_before
        pools.append((position, size, pairs, severe))
    return pools


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its pool, named by the pool's lowest score; rows come by run and score."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, own in groupby(rows, key=lambda row: row[0]):
        own = list(own)
        for first, size, pairs, severe in pool_neighbours([row[2:] for row in own]):
            for row in own[first : first + size]:
                found.append((*row, own[first][1], pairs, severe))
                if len(found) == ROWS_A_BATCH:
                    yield _batch(found)
                    found = []
    if found:
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in POOLED.split(", ")]
    kinds = {"score": pa.float64(), "pool": pa.float64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names, zip(*rows))], names
    )


def calibrate(by_score: DataFrame) -> DataFrame:
    """``run_id``, ``score``, ``pairs``, ``severe`` and ``calibrated`` from positives and negatives per score.

    ``calibrated`` never falls as the score rises, and no other such function has a
    smaller squared distance to the labels. Only the order of the scores matters.
    """
    counts = by_score.select("run_id", "score", (F.col("pos") + F.col("neg")).alias("pairs"), F.col("pos").alias("severe"))
    in_blocks = counts.repartitionByRange("run_id", "score").sortWithinPartitions("run_id", "score")
    # A pool's lowest score stands in one block only, so it names the pool within its run.
    scores = checkpointed(in_blocks.mapInArrow(_pool, POOLED))
    pools = scores.select("run_id", "pool", "pool_pairs", "pool_severe").distinct()
    whole = pools.repartition("run_id").sortWithinPartitions("run_id", "pool").mapInArrow(_pool, POOLED)
    shares = whole.select("run_id", F.col("score").alias("pool"), (F.col("pool_severe") / F.col("pool_pairs")).alias("calibrated"))
    return scores.join(shares, ["run_id", "pool"]).select("run_id", "score", "pairs", "severe", "calibrated")
