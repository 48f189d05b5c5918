"""Store and load the fitted level dictionary as a Parquet table.

Jobs that share a dictionary keep it by name. A new one is written aside and
counts once its write is complete; from then on it is the current one, and
earlier ones are never read again. So a reader finds a whole dictionary at any
time, also while the next is being written or after such a write broke off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.operators.levels import DICTIONARY_COLUMNS
from severitas.session import newest_run, run_dir

DICTIONARY_SCHEMA = (
    "column_name string, level string, n bigint, level_rank int, "
    "cum_share double, kept boolean, dummy_name string"
)


def store_dictionary(dictionary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the dictionary; with ``mode="overwrite"`` it replaces the one stored before."""
    dictionary.select(*DICTIONARY_COLUMNS).write.mode(mode).parquet(path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)


def replace_dictionary(dictionary: DataFrame, name: str, *inputs: str) -> DataFrame:
    """Make ``dictionary`` the current one of ``name`` over ``inputs``, and read it back."""
    spark = dictionary.sparkSession
    path = run_dir(spark, name, *inputs)
    store_dictionary(dictionary, path)
    return load_dictionary(spark, path)


def current_dictionary(spark: SparkSession, name: str, *inputs: str) -> DataFrame | None:
    """The dictionary stored last under ``name`` over ``inputs``, if there is one."""
    path = newest_run(spark, name, *inputs)
    return load_dictionary(spark, path) if path else None
