"""Evaluation of stored model runs: severity scores matched to accident labels.

A score pairs with the label of its accident id when the id has exactly one
parseable label among its records; an id scored twice counts twice. Scores that
are NULL or NaN are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.operators import calibration, encode, metrics
from severitas.operators.model import feature_array
from severitas.plans.sql_parts import FEATURE_TABLE_SQL, run_pairs_sql
from severitas.schema import FEATURE_COLUMNS, LABEL
from severitas.session import checkpointed
from severitas.sources.tables import MODEL_RUNS, MODEL_SCORES, read_accidents, read_table

# The run the single-run reports describe, and their classification threshold.
REPORT_RUN = 1
THRESHOLD = 0.5


def run_pairs(spark: SparkSession, tables_dir: str, run_id: int | None = REPORT_RUN) -> DataFrame:
    """(run_id, score, label) pairs of one run (all runs when ``run_id`` is None)."""
    scores = read_table(spark, tables_dir, MODEL_SCORES)
    if run_id is not None:
        scores = scores.filter(F.col("run_id") == run_id)
    # Stored, so that the join reads both sides straight from a shuffle: only then
    # can Spark split an id that holds a large share of the scores.
    labels = checkpointed(metrics.record_labels(read_accidents(spark, tables_dir)))
    return metrics.score_pairs(scores, labels)


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluation figure of the reported run at the report threshold, one row."""
    return metrics.evaluate(run_pairs(spark, tables_dir), threshold=THRESHOLD)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fn, tn, fp of run 1 at threshold 0.5 (a score of exactly 0.5 is positive)."""
    pairs = run_pairs(spark, tables_dir)
    return pairs.agg(*metrics.confusion_cells(pairs, THRESHOLD))


_PAIRS = run_pairs_sql()
_CELLS = (
    "count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, "
    "count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, "
    "count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn, "
    "count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp"
)
CONFUSION_MATRIX_SQL = f"SELECT {_CELLS} FROM ({_PAIRS})"


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of run 1's pairs classified correctly at 0.5; NULL without pairs."""
    pairs = run_pairs(spark, tables_dir)
    return pairs.agg(*metrics.confusion_cells(pairs, THRESHOLD)).select(
        metrics.ratio_columns()[0]
    )


_RATIOS = (
    "CAST(tp + tn AS DOUBLE) / NULLIF(tp + fn + tn + fp, 0) AS accuracy, "
    "CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall, "
    "CAST(tp AS DOUBLE) / NULLIF(tp + tn, 0) AS tp_share_of_correct"
)
ACCURACY_SQL = (
    "SELECT CAST(tp + tn AS DOUBLE) / NULLIF(tp + fn + tn + fp, 0) AS accuracy "
    f"FROM ({CONFUSION_MATRIX_SQL})"
)


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall tp / (tp + fn), next to tp_share_of_correct = tp / (tp + tn), the share of
    true positives among correct classifications, which is easily mistaken for recall."""
    pairs = run_pairs(spark, tables_dir)
    return pairs.agg(*metrics.confusion_cells(pairs, THRESHOLD)).select(
        *metrics.ratio_columns()[1:]
    )


RECALL_SQL = (
    "SELECT CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall, "
    "CAST(tp AS DOUBLE) / NULLIF(tp + tn, 0) AS tp_share_of_correct "
    f"FROM ({CONFUSION_MATRIX_SQL})"
)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of run 1's scores, ties counting half."""
    return _report(spark, tables_dir).select("roc_auc")


def _auc_sql(pairs_sql: str, groups: str = "run_id") -> str:
    return (
        f"WITH g AS (SELECT {groups}, score, count(*) FILTER (WHERE label = 1) AS pos, "
        f"count(*) FILTER (WHERE label = 0) AS neg FROM ({pairs_sql}) GROUP BY {groups}, score), "
        f"r AS (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY {groups} ORDER BY score "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g) "
        f"SELECT {groups}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN "
        "CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) "
        f"END AS roc_auc FROM r GROUP BY {groups}"
    )


ROC_AUC_SQL = (
    f"SELECT a.roc_auc FROM (SELECT 1 AS run_id) o LEFT JOIN ({_auc_sql(_PAIRS)}) a ON a.run_id = o.run_id"
)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve from about 1,000 score bins."""
    by_score = checkpointed(metrics.score_counts(run_pairs(spark, tables_dir), []))
    value = metrics.roc_auc_binned(by_score)
    return spark.createDataFrame([(value,)], "roc_auc double")


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of run 1's scores against the 0/1 label."""
    pairs = run_pairs(spark, tables_dir)
    return pairs.agg(
        F.sqrt(F.avg((F.col("score") - F.col("label")) * (F.col("score") - F.col("label")))).alias("rmse")
    )


RMSE_SQL = f"SELECT sqrt(avg((score - label) * (score - label))) AS rmse FROM ({_PAIRS})"


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of run 1 in one row: pairs, cells, ratios, exact AUC and RMSE."""
    report = _report(spark, tables_dir)
    return report.select(F.lit(REPORT_RUN).cast("bigint").alias("run_id"), *metrics.METRIC_COLUMNS)


EVALUATION_REPORT_SQL = (
    "SELECT CAST(1 AS BIGINT) AS run_id, c.tp + c.fn + c.tn + c.fp AS pairs, c.tp, c.fn, c.tn, c.fp, "
    f"{_RATIOS}, "
    "a.roc_auc, m.rmse "
    f"FROM ({CONFUSION_MATRIX_SQL}) c CROSS JOIN ({ROC_AUC_SQL}) a CROSS JOIN ({RMSE_SQL}) m"
)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation row of every run in model_runs, each at its own threshold."""
    runs = read_table(spark, tables_dir, MODEL_RUNS)
    return metrics.evaluate_runs(run_pairs(spark, tables_dir, run_id=None), runs)


_ALL_PAIRS = (
    "SELECT p.run_id, p.score, p.label, r.threshold FROM "
    f"({run_pairs_sql('TRUE')}) p JOIN model_runs r ON p.run_id = r.run_id"
)
RUN_METRICS_SQL = (
    f"WITH c AS (SELECT run_id, count(*) AS pairs, "
    "count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp, "
    "count(*) FILTER (WHERE score < threshold AND label = 1) AS fn, "
    "count(*) FILTER (WHERE score < threshold AND label = 0) AS tn, "
    "count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp, "
    f"sqrt(avg((score - label) * (score - label))) AS rmse FROM ({_ALL_PAIRS}) GROUP BY run_id), "
    f"a AS ({_auc_sql(_ALL_PAIRS)}) "
    "SELECT CAST(r.run_id AS BIGINT) AS run_id, COALESCE(c.pairs, 0) AS pairs, COALESCE(c.tp, 0) AS tp, "
    "COALESCE(c.fn, 0) AS fn, COALESCE(c.tn, 0) AS tn, COALESCE(c.fp, 0) AS fp, "
    "CAST(c.tp + c.tn AS DOUBLE) / NULLIF(c.pairs, 0) AS accuracy, "
    "CAST(c.tp AS DOUBLE) / NULLIF(c.tp + c.fn, 0) AS recall, "
    "CAST(c.tp AS DOUBLE) / NULLIF(c.tp + c.tn, 0) AS tp_share_of_correct, a.roc_auc, c.rmse "
    "FROM model_runs r LEFT JOIN c ON r.run_id = c.run_id LEFT JOIN a ON r.run_id = a.run_id"
)


def score_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's scores as chances that agree with how often the scored accidents were severe."""
    return calibration.calibrate(metrics.score_counts(run_pairs(spark, tables_dir, run_id=None), ["run_id"]))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion cells and rates of every run at each possible threshold."""
    return metrics.roc_curve(metrics.score_counts(run_pairs(spark, tables_dir, run_id=None), ["run_id"]), ["run_id"])


_CURVE = "PARTITION BY run_id ORDER BY score DESC"
ROC_CURVE_SQL = (
    "SELECT run_id, score AS threshold, tp, p - tp AS fn, n - fp AS tn, fp, "
    "CAST(tp AS DOUBLE) / NULLIF(p, 0) AS true_positive_rate, CAST(fp AS DOUBLE) / NULLIF(n, 0) AS false_positive_rate "
    f"FROM (SELECT *, CAST(sum(pos) OVER ({_CURVE}) AS BIGINT) AS tp, CAST(sum(neg) OVER ({_CURVE}) AS BIGINT) AS fp, "
    "CAST(sum(pos) OVER (PARTITION BY run_id) AS BIGINT) AS p, CAST(sum(neg) OVER (PARTITION BY run_id) AS BIGINT) AS n "
    "FROM (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
    f"FROM ({run_pairs_sql('TRUE')}) GROUP BY run_id, score))"
)


def distinct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (score, label, feature vector) combinations of run 1's scored accidents.

    Only records that were scored are encoded. Both sides are made distinct per
    id before the join, so repeated scores and records never multiply.
    """
    scores = metrics.usable_scores(
        read_table(spark, tables_dir, MODEL_SCORES).filter(F.col("run_id") == REPORT_RUN)
    ).select("id", F.col("score").alias("prediction")).distinct()
    records = read_accidents(spark, tables_dir).join(scores.select("id").distinct(), "id", "left_semi")
    features = encode.feature_table(records).select(
        "id", LABEL, feature_array().alias("features")
    ).distinct()
    return scores.join(features, "id").select("prediction", LABEL, "features").distinct()


DISTINCT_PREDICTIONS_SQL = (
    f"SELECT DISTINCT s.score AS prediction, f.{LABEL}, "
    f"[{', '.join(f'CAST(f.{c} AS DOUBLE)' for c in FEATURE_COLUMNS)}] AS features "
    f"FROM model_scores s JOIN ({FEATURE_TABLE_SQL}) f ON s.id = f.id "
    "WHERE s.run_id = 1 AND s.score IS NOT NULL AND NOT isnan(s.score)"
)
