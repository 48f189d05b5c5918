"""Column profiles computed in one aggregate pass over the records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from severitas.functions.flags import is_missing


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def present_count(df: DataFrame, c: str, nan_as_missing: bool = False) -> Column:
    """Rows where ``c`` is present; NaN is missing only when asked, and only in floats."""
    missing = is_missing(c, _is_double(df, c), nan_as_missing)
    return F.count_if(~missing).alias(c)


def non_null_profile(
    df: DataFrame, columns: Sequence[str], nan_as_missing: bool = False
) -> DataFrame:
    """One row: for each column, the number of rows where it is present.

    A single global aggregate: each task counts its rows, and only one partial
    row per task is shuffled. An empty table gives zeros, not NULLs.
    """
    return df.agg(*[present_count(df, c, nan_as_missing) for c in columns])


def missing_shares(df: DataFrame, columns: Sequence[str], max_share: float = 0.5) -> DataFrame:
    """One row per column: share of rows where it is NULL or NaN, and whether it is too sparse.

    A column is dropped when its missing share exceeds ``max_share``; exactly
    ``max_share`` is kept. An empty table drops nothing (share NULL).
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(is_missing(c, _is_double(df, c))).alias(c)
            for c in columns
        ],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                    for c in columns
                ]
            )
        ).alias("m"),
    )
    share = F.try_divide(F.col("m.missing").cast("double"), F.col("_rows"))
    return stacked.select(
        F.col("m.column_name").alias("column_name"),
        share.alias("missing_share"),
        F.coalesce(share > F.lit(max_share), F.lit(False)).alias("dropped"),
    )


def distinct_estimates(
    df: DataFrame, columns: Sequence[str], lg_k: int = 12, merge_buckets: int = 256
) -> DataFrame:
    """One row per column: estimated number of distinct non-NULL values.

    Uses mergeable HLL sketches. Values are compared as text, so text matches
    exactly and NaN is one value; -0.0 is folded into 0.0 as SQL equality does.
    The sketch keeps exact coupons for small counts, so tiny cardinalities come
    back exact; larger ones carry a relative standard error of about
    1.04 / sqrt(2^lg_k) (1.6% at the default).

    Sketches are merged in two levels: first within ``merge_buckets`` groups of
    scan partitions, then globally. A single global aggregate would send one
    sketch per column from every scan task to one reducer, which grows with the
    number of tasks.
    """

    def as_text(c: str) -> Column:
        col = F.col(c)
        if _is_double(df, c):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        # The sketch leaves out empty text, which is a value like any other.
        return F.concat(F.lit("="), col.cast("string"))

    bucket = (F.spark_partition_id() % merge_buckets).alias("_bucket")
    partial = df.groupBy(bucket).agg(
        *[F.hll_sketch_agg(as_text(c), lg_k).alias(f"_s{i}") for i, c in enumerate(columns)]
    )
    merged = partial.agg(
        *[F.hll_union_agg(f"_s{i}", True).alias(f"_s{i}") for i in range(len(columns))]
    )
    return merged.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.hll_sketch_estimate(F.col(f"_s{i}")).cast("double").alias("distinct_estimate"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("e")
    ).select("e.*")


def drop_sparse(
    df: DataFrame, columns: Sequence[str], max_share: float = 0.5
) -> tuple[DataFrame, list[str]]:
    """Drop the columns among ``columns`` missing in more than ``max_share`` of rows.

    Returns the narrowed DataFrame and the dropped names. The decision is one
    aggregate pass; only one row per examined column reaches the driver.
    """
    decided = missing_shares(df, columns, max_share).filter(F.col("dropped"))
    sparse = [r["column_name"] for r in decided.select("column_name").collect()]
    return df.drop(*sparse), sparse
