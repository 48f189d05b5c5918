"""How well a forest predicts accidents that it has not seen: by folds, and by years.

Both take prepared feature rows that are stored, since every fit reads them again.
Only counts, errors and the trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from severitas.operators import metrics, model
from severitas.operators.split import split_bucket
from severitas.schema import ID, LABEL

FOLDS = 3
# Not the seed of the split into training and held-out rows, so folds do not follow it.
FOLD_SEED = 1


def with_fold(rows: DataFrame, folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``, from 0; rows with equal ids share one."""
    return rows.withColumn("fold", (split_bucket(F.col(ID), seed) % folds).cast("int"))


def forest_error(train: DataFrame, test: DataFrame, num_trees: int, max_depth: int) -> float | None:
    """Root mean squared error on ``test`` of a forest fitted on ``train``; None if either is empty."""
    if train.isEmpty():
        return None
    fitted = model.fit_forest(train, num_trees, max_depth, cache_input=False)
    gap = F.col("prediction") - F.col(LABEL)
    return model.score(fitted, test, keep=(LABEL,)).agg(F.sqrt(F.avg(gap * gap))).first()[0]


def cross_validate(
    train: DataFrame, settings: Sequence[tuple[int, int]], folds: int = FOLDS
) -> dict[tuple[int, int], float | None]:
    """The mean error of each (number of trees, depth) over the folds of the training rows.

    Each fold is scored by a forest that learned from the others. None where a
    fold has no rows or no others to learn from.
    """
    errors = {}
    for trees, depth in settings:
        found = [
            forest_error(train.filter(F.col("fold") != k), train.filter(F.col("fold") == k), trees, depth)
            for k in range(folds)
        ]
        errors[trees, depth] = None if None in found else sum(found) / folds
    return errors


def best_setting(errors: dict[tuple[int, int], float | None]) -> tuple[int, int]:
    """The setting with the least error; then fewer trees, then smaller depth."""
    return min(errors, key=lambda s: (errors[s] is None, errors[s] or 0.0, s))


def backtest(rows: DataFrame, year: str) -> DataFrame:
    """For each ``test_year`` with earlier rows: the figures of a forest that learned from these alone.

    There is one fit for each year that has accidents.
    """
    spark = rows.sparkSession
    sizes = {r[year]: r["count"] for r in rows.groupBy(year).count().collect()}
    years = sorted(sizes)
    counts = [(y, sum(sizes[e] for e in years if e < y), sizes[y]) for y in years[1:]]
    pairs = spark.createDataFrame([], "test_year int, score double, label int")
    for test_year, *_ in counts:
        fitted = model.fit_forest(rows.filter(F.col(year) < test_year), cache_input=False)
        scored = model.score(fitted, rows.filter(F.col(year) == test_year), keep=(LABEL,))
        pairs = pairs.union(scored.select(F.lit(test_year), "prediction", LABEL))
    # The last digits of a sum of doubles depend on the order in which tasks end.
    rmse = F.round("rmse", 12).alias("rmse")
    figures = metrics.evaluate(pairs, ["test_year"]).select("test_year", "accuracy", "recall", "roc_auc", rmse)
    return spark.createDataFrame(counts, "test_year int, train_rows bigint, test_rows bigint").join(figures, "test_year")
