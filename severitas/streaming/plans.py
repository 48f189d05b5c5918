"""The streaming jobs over a folder of tables: each streams one table's files.

Checkpoint and sink folders live under the session's shared folder, keyed by
the source, so rerunning a job over the same source resumes from its
checkpoint and finds its earlier output instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.plans.evaluation import RUN_METRICS_SQL
from severitas.plans.ingest import ACCIDENT_CSV_INGEST_SQL
from severitas.plans.levels import LEVEL_COUNTS_SQL, fold_rules
from severitas.plans.pivots import PIVOT_SUM_SQL
from severitas.plans.records import NON_NULL_PROFILE_SQL
from severitas.plans.sql_parts import FEATURE_TABLE_SQL
from severitas.sources.tables import (
    ACCIDENT_LINES, ACCIDENTS, MODEL_RUNS, MODEL_SCORES, read_accidents, read_table, table_path,
)
from severitas.streaming import jobs
from severitas.streaming.runner import stream_paths

# Bumped when a job's output layout changes, so old checkpoints are not reused.
LAYOUT = "v2"


def _paths(spark: SparkSession, job: str, source: str):
    return stream_paths(spark, f"{job}/{LAYOUT}", source)


def streaming_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records appended as delivered lines stream in."""
    source = table_path(tables_dir, ACCIDENT_LINES)
    return jobs.run_csv_ingest(spark, source, _paths(spark, "csv_ingest", source))


STREAMING_CSV_INGEST_SQL = ACCIDENT_CSV_INGEST_SQL


def streaming_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running level counts of the folding columns as records stream in."""
    source = table_path(tables_dir, ACCIDENTS)
    rules, _ = fold_rules(spark, tables_dir)
    columns = [r.column_name for r in rules]
    job = "level_counts_" + "_".join(columns)
    return jobs.run_level_counts(spark, source, columns, _paths(spark, job, source))


STREAMING_LEVEL_COUNTS_SQL = LEVEL_COUNTS_SQL


def streaming_non_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The present-value profile of the candidate columns, updated per batch."""
    source = table_path(tables_dir, ACCIDENTS)
    return jobs.run_non_null_profile(spark, source, _paths(spark, "non_null_profile", source))


STREAMING_NON_NULL_PROFILE_SQL = NON_NULL_PROFILE_SQL


def streaming_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows appended as complete records stream in."""
    source = table_path(tables_dir, ACCIDENTS)
    return jobs.run_feature_table(spark, source, _paths(spark, "feature_table", source))


STREAMING_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL


def streaming_severe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe accidents by road side and day/night, updated per batch."""
    source = table_path(tables_dir, ACCIDENTS)
    return jobs.run_severe_counts(spark, source, _paths(spark, "severe_counts", source))


STREAMING_SEVERE_COUNTS_SQL = PIVOT_SUM_SQL


def streaming_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's evaluation figures, updated as scores stream in."""
    source = table_path(tables_dir, MODEL_SCORES)
    records = read_accidents(spark, tables_dir)
    runs = read_table(spark, tables_dir, MODEL_RUNS)
    paths = _paths(spark, "run_metrics_by_counts", source)
    return jobs.run_run_metrics(spark, source, records, runs, paths)


STREAMING_RUN_METRICS_SQL = RUN_METRICS_SQL
