"""Running totals over an ordered table without gathering a group in one task.

A window ``PARTITION BY g ORDER BY o`` sorts each whole group inside a single
task. For groups whose size grows with the data (all levels of a column, all
distinct scores of a run) that task becomes the bottleneck. Instead the rows
are range-partitioned on ``(g, o)`` into blocks of bounded size; each block
computes its local running totals, and a small table of per-block totals (one
row per group and block) supplies the offset every block starts from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from severitas.session import checkpointed


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    blocks: int | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_sum`` (sum of ``value`` up to and including the row),
    ``running_rank`` (1-based position) and ``group_total`` within each group,
    ordered by ``order``. ``order`` must make rows unique within a group; with
    no ``groups`` the whole table is one group. Each column named in ``also`` gets
    ``running_<column>`` and ``total_<column>`` from the same pass.

    Without ``blocks``, the range exchange uses the session's shuffle
    partitions and adaptive execution merges adjacent ones up to its advisory
    partition size, so blocks stay contiguous, bounded in size and few for
    small inputs. The blocked rows are checkpointed so both uses of a block id
    see the same assignment even when work is redone after an executor loss.
    """
    # The names of each value's running sum and group total.
    names = {value: ("running_sum", "group_total")} | {c: (f"running_{c}", f"total_{c}") for c in also}
    keys = [F.col(g) for g in groups] + list(order)
    if blocks:
        keyed = df.repartitionByRange(blocks, *keys)
    else:
        keyed = df.repartitionByRange(*keys)
    keyed = checkpointed(keyed.withColumn("_block", F.spark_partition_id()))

    per_block = keyed.groupBy(*groups, "_block").agg(
        *[F.sum(v).alias(f"_block_{v}") for v in names], F.count(F.lit(1)).alias("_row_count")
    )
    # Without groups the whole table is one group; its per-block table still
    # has one row per block.
    group_keys = [F.col(g) for g in groups] or [F.lit(0)]
    before = Window.partitionBy(*group_keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_keys)
    # One row per group and block: at most (groups + blocks) rows, so each
    # group of this window holds at most the block count of rows.
    offsets = per_block.select(
        *groups,
        "_block",
        *[F.coalesce(F.sum(f"_block_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in names],
        F.coalesce(F.sum("_row_count").over(before), F.lit(0)).alias("_rows_before"),
        *[F.sum(f"_block_{v}").over(whole).alias(total) for v, (_, total) in names.items()],
    )

    local = Window.partitionBy(*groups, "_block").orderBy(*order)
    within = keyed.select(
        "*",
        *[F.sum(v).over(local.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_in_{v}") for v in names],
        F.row_number().over(local).alias("_rank_in"),
    )
    # A plain equi-join: adaptive execution broadcasts the offsets when their
    # measured size allows; otherwise the join reuses the window's
    # partitioning on (groups, block), so the blocked rows are not shuffled again.
    joined = within.join(offsets, [*groups, "_block"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_before_{v}") + F.col(f"_in_{v}")).alias(running) for v, (running, _) in names.items()],
        (F.col("_rows_before") + F.col("_rank_in")).cast("int").alias("running_rank"),
        *[total for _, total in names.values()],
    )
