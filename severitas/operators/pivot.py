"""Two-way summaries: pivot means, pivot sums and contingency tables.

Pivot values are passed explicitly, so Spark plans one aggregate (partial on
each task, final after one small shuffle) and runs no job to discover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The values a 0/1 indicator takes.
BINARY = (0, 1)


def _cells(df: DataFrame, rows: str, columns: str, values: Sequence, agg, prefix: str) -> DataFrame:
    pivoted = df.groupBy(rows).pivot(columns, list(values)).agg(agg)
    return pivoted.select(
        rows, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values]
    )


def pivot_mean(
    df: DataFrame, rows: str, columns: str, value: str,
    values: Sequence = BINARY, prefix: str = "",
) -> DataFrame:
    """Mean of ``value`` per row key and column key; an empty cell is NULL."""
    return _cells(df, rows, columns, values, F.avg(value), prefix)


def pivot_sum(
    df: DataFrame, rows: str, columns: str, value: str,
    values: Sequence = BINARY, prefix: str = "",
) -> DataFrame:
    """Sum of ``value`` per row key and column key; an empty cell is NULL."""
    return _cells(df, rows, columns, values, F.sum(value), prefix)


def contingency_table(
    df: DataFrame, rows: str, columns: str,
    values: Sequence = BINARY, prefix: str = "",
) -> DataFrame:
    """Row counts per row key and column key; an empty cell is 0."""
    pivoted = _cells(df, rows, columns, values, F.count(F.lit(1)), prefix)
    return pivoted.fillna(0, subset=[f"{prefix}{v}" for v in values])


def pivot_report(df: DataFrame, pivots: Sequence[tuple[str, str, str, str, str]]) -> DataFrame:
    """Several two-way summaries of one table in a single aggregate pass.

    ``pivots`` holds ``(name, row column, column column, "mean"|"sum", value
    column)``. All of them are grouping sets of one ``GROUP BY``, so the table
    is scanned once and shuffled once. Output is long: pivot, row_value,
    column_value, value (double), one row per pair that occurs.
    """
    keys = sorted({p[1] for p in pivots} | {p[2] for p in pivots})
    measures = sorted({(p[3], p[4]) for p in pivots})
    # Each distinct key pair is one grouping set; pivots that share a pair
    # read different measures of the same grouped rows.
    pairs = list(dict.fromkeys((p[1], p[2]) for p in pivots))
    sets = [[F.col(r), F.col(c)] for r, c in pairs]
    grouped = df.groupingSets(sets, *keys).agg(
        *[F.grouping(k).alias(f"g_{k}") for k in keys],
        *[
            (F.avg(value) if how == "mean" else F.sum(value)).alias(f"{how}_{value}")
            for how, value in measures
        ],
    )
    parts = []
    for name, row_col, col_col, how, value in pivots:
        mine = F.lit(True)
        for k in keys:
            mine = mine & (F.col(f"g_{k}") == (0 if k in (row_col, col_col) else 1))
        parts.append(
            F.when(
                mine,
                F.struct(
                    F.lit(name).alias("pivot"),
                    F.col(row_col).cast("int").alias("row_value"),
                    F.col(col_col).cast("int").alias("column_value"),
                    F.col(f"{how}_{value}").cast("double").alias("value"),
                ),
            )
        )
    return (
        grouped.select(F.explode(F.array(*parts)).alias("p"))
        .filter(F.col("p").isNotNull())
        .select("p.*")
    )


def associations(rows: DataFrame, flags: Sequence[str], label: str) -> DataFrame:
    """How strongly each 0/1 flag goes with a 0/1 label: the four counts, chi-square and phi.

    One row per flag from a single aggregate. ``phi`` is positive when the flag goes
    with label 1; both figures are NULL when a flag or the label has one value only.
    """
    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("severe"),
        *[F.count_if(F.col(f) == 1).alias(f"{f}_on") for f in flags],
        *[F.count_if((F.col(f) == 1) & (F.col(label) == 1)).alias(f"{f}_both") for f in flags],
    )
    per_flag = F.explode(
        F.array(*[F.struct(F.lit(f).alias("indicator"), F.col(f"{f}_on").alias("on"), F.col(f"{f}_both").alias("both")) for f in flags])
    ).alias("f")
    cells = totals.select("rows", "severe", per_flag).select(
        "f.indicator",
        F.col("f.both").alias("on_severe"),
        (F.col("f.on") - F.col("f.both")).alias("on_not_severe"),
        (F.col("severe") - F.col("f.both")).alias("off_severe"),
        (F.col("rows") - F.col("f.on") - F.col("severe") + F.col("f.both")).alias("off_not_severe"),
    )
    a, b, c, d = (F.col(x).cast("double") for x in ("on_severe", "on_not_severe", "off_severe", "off_not_severe"))
    phi = F.try_divide(a * d - b * c, F.sqrt(a + b) * F.sqrt(c + d) * F.sqrt(a + c) * F.sqrt(b + d))
    return cells.select("*", ((a + b + c + d) * phi * phi).alias("chi_square"), phi.alias("phi"))
