"""Projection and row cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from severitas.functions.flags import is_missing


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL in ``columns`` and no NaN among their floating columns.

    Written as one conjunctive filter (rather than ``na.drop``) so the NOT NULL
    parts reach the Parquet scan as pushed filters.
    """
    keep = F.lit(True)
    for c in columns:
        is_double = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        keep = keep & ~is_missing(c, is_double)
    return df.filter(keep)
