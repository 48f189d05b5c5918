"""Evaluation of severity scores against the 0/1 label.

Scores are reduced to one row per (group, distinct score) with positive and
negative counts before anything else, so every metric, the exact ROC AUC
included, is an aggregate over that table. The AUC needs, for each score, the
negatives scored below it: a running total computed in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from severitas.functions.flags import ordinal_label
from severitas.operators.running import running_totals

METRIC_COLUMNS = [
    "pairs", "tp", "fn", "tn", "fp", "accuracy", "recall",
    "tp_share_of_correct", "roc_auc", "rmse",
]


def record_labels(records: DataFrame, id_col: str = "id", severity: str = "severity") -> DataFrame:
    """(id, label): the 0/1 severity label of each id that has exactly one.

    Ids whose rows carry no parseable severity, or both labels, are left out.
    Min and max are combined map-side, so an id repeated in many rows costs one
    partial row per task.
    """
    labelled = records.select(
        F.col(id_col).alias("id"), ordinal_label(severity).cast("int").alias("label")
    ).filter(F.col("label").isNotNull())
    per_id = labelled.groupBy("id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    return per_id.filter(F.col("lo") == F.col("hi")).select("id", F.col("lo").alias("label"))


def usable_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))


def score_pairs(scores: DataFrame, labels: DataFrame, keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """(keep..., score, label): one row per usable score whose id has a label."""
    return usable_scores(scores).select(*keep, "id", "score").join(labels, "id").select(
        *keep, "score", "label"
    )


def confusion_cells(pairs: DataFrame, threshold: float | Column) -> list[Column]:
    """tp, fn, tn, fp as aggregate columns; a score at the threshold is positive."""
    cut = threshold if isinstance(threshold, Column) else F.lit(threshold)
    positive = F.col("score") >= cut
    return [
        F.count_if(positive & (F.col("label") == 1)).alias("tp"),
        F.count_if(~positive & (F.col("label") == 1)).alias("fn"),
        F.count_if(~positive & (F.col("label") == 0)).alias("tn"),
        F.count_if(positive & (F.col("label") == 0)).alias("fp"),
    ]


def ratio_columns() -> list[Column]:
    tp, fn, tn, fp = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    return [
        F.try_divide(tp + tn, tp + fn + tn + fp).alias("accuracy"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tp, tp + tn).alias("tp_share_of_correct"),
    ]


def score_counts(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., score, pos, neg): positives and negatives per distinct score.

    This small table is all the metrics need; it is also the state a stream of
    scores keeps.
    """
    return pairs.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def evaluate_counts(
    by_score: DataFrame, groups: Sequence[str], threshold: float | Column = 0.5
) -> DataFrame:
    """One row per group with METRIC_COLUMNS, from per-score counts.

    ``threshold`` may be a column of ``by_score`` (one threshold per group).
    """
    cut = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    ranked = running_totals(
        by_score.withColumn("_cut", cut), list(groups), [F.col("score").asc()], "neg"
    )
    score = F.col("score")
    positive = score >= F.col("_cut")
    per_group = ranked.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("pairs"),
        F.sum(F.when(positive, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(~positive, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~positive, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(positive, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        # Pairs won by a positive, a tie counting half: negatives scored
        # strictly below plus half the negatives at the same score.
        F.sum(
            F.col("pos") * ((F.col("running_sum") - F.col("neg")) + F.col("neg") / 2.0)
        ).alias("_won"),
        F.sum(
            F.col("pos") * (score - 1) * (score - 1) + F.col("neg") * score * score
        ).alias("_sq"),
    )
    return per_group.select(
        *groups, "pairs", "tp", "fn", "tn", "fp", *ratio_columns(),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_won") / F.col("_p").cast("double") / F.col("_n"))
        .alias("roc_auc"),
        F.sqrt(F.try_divide(F.col("_sq"), F.col("pairs"))).alias("rmse"),
    )


def roc_curve(by_score: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Confusion cells and rates of each group with each of its scores as the threshold.

    ``by_score`` has the counts of ``score_counts``.
    """
    counted = running_totals(by_score, list(groups), [F.col("score").desc()], "pos", also=["neg"])
    tp, fp = F.col("running_sum"), F.col("running_neg")
    positives, negatives = F.col("group_total"), F.col("total_neg")
    return counted.select(
        *groups,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
        fp.alias("fp"),
        F.try_divide(tp, positives).alias("true_positive_rate"),
        F.try_divide(fp, negatives).alias("false_positive_rate"),
    )


def with_every_group(keys: DataFrame, per_group: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One row per row of ``keys``: groups without pairs get zero cells and NULL ratios."""
    joined = keys.join(per_group, list(groups), "left")
    return joined.select(
        *groups,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "tp", "fn", "tn", "fp")],
        *METRIC_COLUMNS[5:],
    )


def evaluate(
    pairs: DataFrame, groups: Sequence[str] = (), threshold: float | Column = 0.5
) -> DataFrame:
    """One row per group (one row overall without groups) with METRIC_COLUMNS.

    ``threshold`` may be a column of ``pairs`` (a per-row threshold, constant
    within a group). Without pairs the overall row has pairs 0, zero cells and
    NULL ratios, AUC and RMSE; the AUC is also NULL when one label is absent.
    """
    groups = list(groups)
    cut = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    by_score = score_counts(pairs.withColumn("_cut", cut), [*groups, "_cut"])
    per_group = evaluate_counts(by_score, groups, F.col("_cut"))
    if groups:
        return per_group
    # A global aggregate has exactly one row; sums over no pairs are NULL.
    return per_group.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "tp", "fn", "tn", "fp")],
        *METRIC_COLUMNS[5:],
    )


def evaluate_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The evaluation row of every row of ``runs`` (run_id, threshold), without pairs too."""
    runs = runs.select(F.col("run_id").cast("bigint"), "threshold")
    per_run = evaluate(pairs.join(runs, "run_id"), ["run_id"], threshold=F.col("threshold"))
    return with_every_group(runs.select("run_id"), per_run, ["run_id"])


def evaluate_run_counts(by_score: DataFrame, runs: DataFrame) -> DataFrame:
    """Like ``evaluate_runs``, from counts per run and score that several rows may hold parts of."""
    runs = runs.select(F.col("run_id").cast("bigint"), "threshold")
    summed = by_score.groupBy("run_id", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    per_run = evaluate_counts(summed.join(runs, "run_id"), ["run_id"], F.col("threshold"))
    return with_every_group(runs.select("run_id"), per_run, ["run_id"])


def roc_auc_binned(by_score: DataFrame, bins: int = 1000) -> float | None:
    """Area under the ROC curve with scores grouped into about ``bins`` bins.

    ``by_score`` has the counts of ``score_counts``. Scores that share a bin hold
    at most 2 / ``bins`` of the positives and of the negatives, but for the last
    one, so the area is within about 2 / ``bins`` of the exact one however the
    scores are spread. Only the bins reach the driver. NULL (None) when one
    label is absent.
    """
    totals = by_score.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not totals["p"] or not totals["n"]:
        return None
    weight = F.col("pos") / totals["p"] + F.col("neg") / totals["n"]
    ranked = running_totals(by_score.withColumn("weight", weight), [], [F.col("score").asc()], "weight")
    start = F.col("running_sum") - F.col("weight")
    binned = ranked.groupBy(F.floor(start * bins / 2 + 1e-9).alias("bin")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    won, below = 0.0, 0
    for row in sorted(binned.collect()):
        won += row["pos"] * (below + row["neg"] / 2)
        below += row["neg"]
    return won / totals["p"] / totals["n"]
