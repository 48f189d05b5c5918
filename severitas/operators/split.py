"""Reproducible train/held-out split keyed by record id.

A row's side depends only on the seed and its id: the first 32 bits of
MD5("<seed>:<id>") modulo 10,000 against the training share. The rule needs no
shuffle and no sort, gives the same answer under any partitioning or order,
and sends rows with equal ids to the same side. (``randomSplit`` would sort
each partition and still depend on how the input is partitioned.)
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The analysis splits 70/30 with seed 250.
SPLIT_SEED = 250
TRAIN_RATIO = 0.7
_BUCKETS = 10_000


def split_bucket(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % _BUCKETS


def split_side(key: Column, seed: int = SPLIT_SEED, train_ratio: float = TRAIN_RATIO) -> Column:
    return F.when(
        split_bucket(key, seed) < F.lit(int(round(train_ratio * _BUCKETS))), F.lit("train")
    ).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, key: str = "id", seed: int = SPLIT_SEED, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """``df`` with a ``split`` column, 'train' or 'test'."""
    return df.withColumn("split", split_side(F.col(key), seed, train_ratio))


def split_counts(split: DataFrame) -> DataFrame:
    """(split, n) for 'train' and 'test', both always present."""
    totals = split.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return totals.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n")),
    )).alias("c")).select("c.*")


def random_split(
    df: DataFrame, seed: int = SPLIT_SEED, train_ratio: float = TRAIN_RATIO
) -> tuple[DataFrame, DataFrame]:
    """(train, test) for rows without a key, by ``randomSplit``.

    ``randomSplit`` samples each partition after sorting it, so the sides
    depend on how the input is partitioned; the input is persisted so that
    both sides are drawn from the same partitions. Prefer ``train_test_split``
    whenever rows carry a key.
    """
    stable = df.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = stable.randomSplit([train_ratio, 1.0 - train_ratio], seed)
    return train, test
