"""Streaming jobs: ingestion, level counts, profile, feature rows, severe counts, run metrics.

Every function named ``*_stream`` builds the streaming DataFrame from a stream
of input rows; ``run_*`` starts it against checkpoint and sink folders, runs it
over what is available and returns the sink's current contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.operators import encode, levels, metrics, profile
from severitas.schema import CANDIDATE_COLUMNS, LABEL, RECORD_COLUMNS, RECORD_SCHEMA
from severitas.session import add_part, checkpointed, finished_parts, path_exists
from severitas.sources import delivered_csv
from severitas.streaming.runner import (
    StreamPaths, append_files, parquet_stream, replace_each_batch, run_available,
)

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
SCORES_SCHEMA = "score_id bigint, run_id bigint, id string, score double, scored_at timestamp"

def _read_sink(spark: SparkSession, paths: StreamPaths, schema) -> DataFrame:
    """The sink's rows; no rows before the first batch has written it."""
    if not path_exists(spark, paths.sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.sink)


# Ingestion ---------------------------------------------------------------

def csv_ingest_stream(lines: DataFrame) -> DataFrame:
    """Typed records from a stream of delivered lines; each line stands alone."""
    return delivered_csv.typed_records(lines)


def run_csv_ingest(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    lines = parquet_stream(spark, source, LINES_SCHEMA)
    run_available(append_files(csv_ingest_stream(lines), paths))
    return _read_sink(spark, paths, RECORD_SCHEMA).select(*RECORD_COLUMNS)


# Level counts ------------------------------------------------------------

def level_counts_stream(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Running counts per (column, level); no time window, late rows count alike."""
    return levels.level_counts(records, columns)


def run_level_counts(
    spark: SparkSession, source: str, columns: Sequence[str], paths: StreamPaths
) -> DataFrame:
    records = parquet_stream(spark, source, RECORD_SCHEMA)
    run_available(replace_each_batch(level_counts_stream(records, columns), paths))
    return _read_sink(spark, paths, "column_name string, level string, n bigint")


# Present-value profile ---------------------------------------------------

def non_null_profile_stream(records: DataFrame) -> DataFrame:
    return profile.non_null_profile(records, CANDIDATE_COLUMNS)


def run_non_null_profile(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    records = parquet_stream(spark, source, RECORD_SCHEMA)
    run_available(replace_each_batch(non_null_profile_stream(records), paths))
    schema = ", ".join(f"{c} bigint" for c in CANDIDATE_COLUMNS)
    current = _read_sink(spark, paths, schema)
    # Before any batch the profile of no rows is all zeros.
    empty = spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in CANDIDATE_COLUMNS])
    return current if current.take(1) else empty


# Feature rows ------------------------------------------------------------

def feature_table_stream(records: DataFrame) -> DataFrame:
    """Complete records encoded as feature rows; each row depends only on itself."""
    return encode.feature_table(records)


def run_feature_table(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    records = parquet_stream(spark, source, RECORD_SCHEMA)
    stream = feature_table_stream(records)
    run_available(append_files(stream, paths))
    return _read_sink(spark, paths, stream.schema)


# Severe counts by side and daylight -------------------------------------

def severe_counts_stream(records: DataFrame) -> DataFrame:
    """Sum of the label by road side (rows) and day/night (columns 0 and 1)."""
    rows = encode.labelled(encode.feature_table(records))
    return rows.groupBy("side_r_int").agg(
        F.sum(F.when(F.col("sunrise_sunset_int") == 0, F.col(LABEL))).cast("bigint").alias("day_0"),
        F.sum(F.when(F.col("sunrise_sunset_int") == 1, F.col(LABEL))).cast("bigint").alias("day_1"),
    )


def run_severe_counts(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    records = parquet_stream(spark, source, RECORD_SCHEMA)
    run_available(replace_each_batch(severe_counts_stream(records), paths))
    return _read_sink(spark, paths, "side_r_int int, day_0 bigint, day_1 bigint")


# Run metrics -------------------------------------------------------------

def usable_scores_stream(scores: DataFrame) -> DataFrame:
    """The scores that can count, from a stream of scores."""
    return metrics.usable_scores(scores).select("run_id", "id", "score")


COUNTS_SCHEMA = "run_id bigint, score double, pos bigint, neg bigint"


def _count_new_scores(spark: SparkSession, labels: DataFrame, scores_dir: str, counts_dir: str) -> DataFrame:
    """Count the batches of scores that are not counted yet; returns all counts."""
    scores, counted = finished_parts(spark, scores_dir), finished_parts(spark, counts_dir)
    new = [path for batch, path in scores.items() if batch > max(counted, default=-1)]
    if new:
        pairs = metrics.score_pairs(spark.read.parquet(*new), labels)
        add_part(metrics.score_counts(pairs, ["run_id"]), counts_dir, max(scores))
        counted = finished_parts(spark, counts_dir)
    if not counted:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(*counted.values())


def run_run_metrics(
    spark: SparkSession, source: str, records: DataFrame, runs: DataFrame, paths: StreamPaths
) -> DataFrame:
    """Every run's evaluation row over all scores that have arrived.

    Each batch adds its positives and negatives per run and score to the counts
    kept so far and brings the figures up to date from these (``figures`` in the
    sink folder); earlier scores are not read again. Counts hold for one set of
    labels. Once accidents arrive that change a label, the stored scores are
    counted anew, so a score counts whichever came first.
    """
    labels = checkpointed(metrics.record_labels(records))
    known = labels.agg(F.count("*"), F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()
    scores_dir, counts_dir = f"{paths.sink}/scores", f"{paths.sink}/counts/{known[0]}_{known[1] or 0}"

    def update(batch: DataFrame, number: int) -> None:
        if number not in finished_parts(spark, scores_dir):  # a batch redone after a stop may be there
            add_part(batch, scores_dir, number)
        counts = _count_new_scores(spark, labels, scores_dir, counts_dir)
        add_part(metrics.evaluate_run_counts(counts, runs), f"{paths.sink}/figures", number)

    stream = usable_scores_stream(parquet_stream(spark, source, SCORES_SCHEMA))
    run_available(stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(update))
    return metrics.evaluate_run_counts(_count_new_scores(spark, labels, scores_dir, counts_dir), runs)
