"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

Vectors are dealt to shards of a bounded size. Each shard builds a tree: a
vantage point splits the vectors into a near and a far half. On unit vectors the
triangle inequality tells how close a half can be at best; it is skipped when
that bound, times a factor, lies beyond the neighbours found so far. Factor 1
skips only what cannot hold a neighbour, a larger one gives up some recall for
speed. Each shard builds its tree once; all queries then pass through it, batch
by batch, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from severitas.llm.rows import table
from severitas.session import checkpointed

LEAF = 256  # vectors compared at once at the end of a branch
SHARD = 20_000  # vectors in a shard, on average
DIGITS = 12  # decimals in which cosines must differ; beyond them is rounding


@dataclass
class Branch:
    """``radius`` around ``point`` holds the near half."""

    point: np.ndarray
    radius: float
    near: Branch | np.ndarray
    far: Branch | np.ndarray


def build(points: np.ndarray, members: np.ndarray, draw: np.random.Generator) -> Branch | np.ndarray:
    """A tree over ``points[members]``; its leaves are arrays of members."""
    if len(members) <= LEAF:
        return members
    point = points[draw.choice(members)]
    distance = np.linalg.norm(points[members] - point, axis=1)
    radius = float(np.median(distance))
    inside = distance <= radius
    if inside.all():  # more than half lie equally far away
        inside = distance < radius
        if not inside.any():
            return members
        radius = float(distance[inside].max())
    return Branch(point, radius, build(points, members[inside], draw), build(points, members[~inside], draw))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a largest component near 1, so that squares neither overflow nor vanish.

    Divided by powers of two, which changes no digit.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class Search:
    """The ``k`` nearest points of each query, found in one walk for all queries; ties go to earlier points."""

    def __init__(self, tree: Branch | np.ndarray, points: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.points, self.queries, self.factor = points, queries, factor
        self.distance = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        self.walk(tree, np.arange(len(queries)))

    def walk(self, node: Branch | np.ndarray, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            return self.compare(node, who)
        # How far each query is inside (below 0) or outside the near half.
        depth = np.linalg.norm(self.queries[who] - node.point, axis=1) - node.radius
        inside = depth <= 0
        self.walk(node.near, who[inside])
        self.walk(node.far, who[~inside])
        # By now the neighbours found on the query's own side rule out most of the other.
        open_ = np.abs(depth) * self.factor <= self.distance[who, -1] + 1e-9
        self.walk(node.far, who[inside & open_])
        self.walk(node.near, who[~inside & open_])

    def compare(self, members: np.ndarray, who: np.ndarray) -> None:
        k = self.distance.shape[1]
        for some in np.array_split(who, -(-len(who) // 1024)):
            cosine = np.round(self.queries[some] @ self.points[members].T, DIGITS)
            distance = np.concatenate([self.distance[some], np.sqrt(np.maximum(0, 2 - 2 * cosine))], axis=1)
            found = np.concatenate([self.found[some], np.broadcast_to(members, cosine.shape)], axis=1)
            best = np.lexsort((found, distance), axis=1)[:, :k]
            self.distance[some] = np.take_along_axis(distance, best, 1)
            self.found[some] = np.take_along_axis(found, best, 1)


class Shard:
    """The vectors of one shard, each with all ids that have it, and the tree over them."""

    def __init__(self, rows: pd.DataFrame):
        # Rows come in the order of their smallest ids, which decide ties.
        self.ids = rows["ids"].tolist()
        self.vectors = scaled(np.stack(rows["vector"]))
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.points = self.vectors / self.lengths[:, None]
        self.tree = build(self.points, np.arange(len(self.points)), np.random.default_rng(5))

    def answer(self, asked: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
        """``query_id``, ``id`` and ``score`` of the ``k`` nearest vectors of each row."""
        queries = scaled(np.stack(asked["vector"]))
        lengths = np.linalg.norm(queries, axis=1)
        found = Search(self.tree, self.points, queries / lengths[:, None], k, factor).found
        rows = []
        for query_id, query, length, members in zip(asked["id"], queries, lengths, found):
            for m in members[members >= 0]:
                score = float(self.vectors[m] @ query / (self.lengths[m] * length))
                rows += [(query_id, i, score) for i in self.ids[m] if i != query_id]
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])


def nearest(
    vectors: DataFrame,
    is_query: str,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 5,
    factor: float = 1.0,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (cosine in double precision).

    ``is_query`` is a condition on ``id`` that picks the queries; all rows but a
    query's own are candidates. Ties go to the smaller id. Vectors that are null
    or zero, or hold a null or a number that is not finite, take no part, and
    neither do rows without an id. Only vectors of equal length are compared.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    clean = checkpointed(
        vectors.select(
            F.col(f"`{id_column}`").cast("bigint").alias("id"),
            F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
        ).filter(F.col("id").isNotNull() & usable)
    )
    # Equal vectors are equally near: the k + 1 smallest ids are all a query can need.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (
        clean.withColumn("place", place)
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    )
    shards = -(-clean.count() // SHARD) or 1
    members = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    # Every shard is sent all queries, which follow its members.
    queries = clean.filter(is_query).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    visits = (
        members.withColumn("asks", F.lit(False))
        .unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
        .withColumn("length", F.size("vector"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "length", "asks", "id")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, gathered, shard = None, [], None
        for batch in batches:
            for (number, length, asks), rows in batch.groupby(["shard", "length", "asks"], sort=False):
                if (number, length) != current:
                    current, gathered, shard = (number, length), [], None
                if not asks:
                    gathered.append(rows)
                elif gathered:
                    shard = shard or Shard(pd.concat(gathered))
                    yield shard.answer(rows, k + 1, factor)

    found = visits.mapInPandas(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, "id % 50 = 0", factor=1.1).withColumnRenamed("id", "vec_id")
