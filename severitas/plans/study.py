"""The whole accident study, run once from delivered files to model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.operators import encode, levels, pivot
from severitas.plans.features import run_feature_job
from severitas.plans.ingest import SAMPLE_COLUMNS, SAMPLE_FOLD_RULES
from severitas.plans.model import forest_report
from severitas.plans.pivots import REPORT_PIVOTS
from severitas.schema import RECORD_COLUMNS
from severitas.session import run_dir
from severitas.sources import delivered_csv
from severitas.sources.dictionary import store_dictionary
from severitas.sources.tables import ACCIDENT_LINES, read_accidents, read_table, table_path

STUDY_SCHEMA = "stage string, item string, value double"


def run_study(
    records: DataFrame, lines: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Ingest delivered lines next to typed records, then profile, clean, encode,
    summarise, fit the level dictionary and the forest, and evaluate.

    Writes the delivered lines (typed, malformed ones apart), the feature table
    and the level dictionary under ``out_dir`` (``mode`` as in Spark's writer). Returns the study's figures as long rows
    (stage, item, value); every figure is a small aggregate.
    """
    spark = records.sparkSession
    delivered_csv.write_classified(lines, f"{out_dir}/delivered", mode)
    delivered = delivered_csv.read_classified(spark, f"{out_dir}/delivered")
    ingested, quarantined = delivered.filter("well_formed"), delivered.filter("not well_formed")

    all_records = records.unionByName(ingested.select(*RECORD_COLUMNS))
    present, features = run_feature_job(all_records, f"{out_dir}/features", mode)
    figures = [
        ("ingest", "clean_records", float(ingested.count())),
        ("ingest", "quarantined_lines", float(quarantined.count())),
        ("features", "rows", float(features.count())),
    ]
    figures += [("profile", c, float(v)) for c, v in present.first().asDict().items()]

    report = pivot.pivot_report(encode.labelled(features), REPORT_PIVOTS).collect()
    figures += [
        (f"pivot:{r['pivot']}", f"{r['row_value']}/{r['column_value']}", r["value"]) for r in report
    ]

    rules = levels.rules_table(SAMPLE_FOLD_RULES, spark)
    counts = levels.level_counts(delivered.select(*RECORD_COLUMNS), SAMPLE_COLUMNS)
    store_dictionary(levels.fit_level_dictionary(counts, rules), f"{out_dir}/level_dictionary", mode)
    stored = spark.read.parquet(f"{out_dir}/level_dictionary")
    kept = stored.groupBy("column_name").agg(F.count_if("kept").alias("k")).collect()
    figures += [("levels", f"{r['column_name']}_kept", float(r["k"])) for r in kept]

    model_row = forest_report(features).first().asDict()
    figures += [("model", k, None if v is None else float(v)) for k, v in model_row.items()]
    return spark.createDataFrame(figures, STUDY_SCHEMA)


def accident_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole study once over the folder's records and delivered lines."""
    lines_path = table_path(tables_dir, ACCIDENT_LINES)
    out = run_dir(spark, "accident_study", lines_path, table_path(tables_dir, "accidents"))
    return run_study(
        read_accidents(spark, tables_dir), read_table(spark, tables_dir, ACCIDENT_LINES), out
    )
