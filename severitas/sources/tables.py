"""Read the analysis tables from a folder of Parquet tables.

Each table is ``<tables_dir>/<name>.parquet``. Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.schema import RECORD_SCHEMA

ACCIDENTS = "accidents"
ACCIDENT_LINES = "accident_lines"
MODEL_SCORES = "model_scores"
MODEL_RUNS = "model_runs"
LEVEL_RULES = "level_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident records, read against the declared record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, ACCIDENTS))
