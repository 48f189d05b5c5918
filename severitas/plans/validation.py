"""Choosing the forest's settings, checking it year by year, and scoring new deliveries with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.functions.flags import is_missing
from severitas.operators import encode, model, validation
from severitas.plans.ingest import well_formed_lines
from severitas.plans.model import THRESHOLD, fitted_forest, labelled_split
from severitas.schema import ANALYSIS_COLUMNS, DOUBLE_COLUMNS, FEATURE_COLUMNS, FEATURE_MEASURES, ID, LABEL, SEVERITY
from severitas.session import checkpointed, run_dir
from severitas.sources.tables import ACCIDENT_LINES, MODEL_RUNS, read_accidents, read_table, table_path

FOREST_KIND = "forest_regression"


def forest_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the forest's size by cross-validation on training rows, then measure it on held-out rows.

    The settings are those of the stored forest runs. Held-out rows are read only
    once the choice is made.
    """
    runs = read_table(spark, tables_dir, MODEL_RUNS).filter(F.col("model_kind") == FOREST_KIND)
    settings = sorted(tuple(r) for r in runs.select("num_trees", "max_depth").distinct().collect())
    schema = "num_trees int, max_depth int, cv_rmse double, chosen boolean, test_rmse double"
    if not settings:
        return spark.createDataFrame([], schema)
    rows = checkpointed(validation.with_fold(labelled_split(spark, tables_dir)))
    train, test = (rows.filter(F.col("split") == side) for side in ("train", "test"))
    errors = validation.cross_validate(train, settings)
    best = validation.best_setting(errors)
    test_error = validation.forest_error(train, test, *best)
    return spark.createDataFrame(
        [(*s, errors[s], s == best, test_error if s == best else None) for s in settings], schema
    )


def forest_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year: how well a forest that knows only earlier years scores its accidents."""
    features = encode.labelled(encode.feature_table(read_accidents(spark, tables_dir), also=["start_time"]))
    year = F.substring("start_time", 1, 4)
    dated = features.filter(year.rlike("^[0-9]{4}$")).withColumn("year", year.cast("int")).drop("start_time")
    return validation.backtest(checkpointed(dated), "year")


def scored_records(fitted, records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the severity ``score`` of each record and its own 0/1 label.

    The score is NULL where a column behind the features is missing. Severity is
    not one of them, so it never changes a score.
    """
    complete = F.lit(True)
    for column in ANALYSIS_COLUMNS:
        if column != SEVERITY:
            complete = complete & ~is_missing(column, column in DOUBLE_COLUMNS)
    encoded = records.select(*keep, complete.alias("complete"), *FEATURE_MEASURES, *encode.indicator_columns())
    # The model takes whole vectors only; what it makes of the others is dropped below.
    whole = [F.when(F.col("complete"), F.col(c)).otherwise(0).alias(c) for c in FEATURE_COLUMNS]
    scored = model.score(fitted, encoded.select(*keep, "complete", LABEL, *whole), keep=(*keep, "complete", LABEL))
    return scored.select(*keep, F.when(F.col("complete"), F.col("prediction")).alias("score"), LABEL)


def delivery_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the newly delivered records with the stored forest and write the scores as a table."""
    fitted = fitted_forest(spark, tables_dir)
    keep = ["file_name", "line_no", ID]
    scored = scored_records(fitted, well_formed_lines(spark, tables_dir), keep)
    severe = (F.col("score") >= THRESHOLD).cast("int").alias("predicted_severe")
    path = run_dir(spark, "delivery_scores", table_path(tables_dir, ACCIDENT_LINES))
    scored.select(*keep, "score", severe, LABEL).write.parquet(path)
    return spark.read.parquet(path)
