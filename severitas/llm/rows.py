"""How operators carry input rows, read tables and lower-case text."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that separate words for most text rules: space, tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def carried(table: DataFrame, text_column: str) -> DataFrame:
    """``row`` (the whole input row as a struct) and ``text`` (null becomes empty)."""
    return table.select(
        F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so no other letter changes into an ASCII one."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = SPACE) -> Column:
    """The words between runs of ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def kept_in_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker process and kept for later tasks."""
    memory = vars(sys.modules.setdefault("severitas_worker_memory", ModuleType("severitas_worker_memory")))
    if key not in memory:
        memory[key] = make()
    return memory[key]
