"""The model's feature table and the preprocessing job that writes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from severitas.operators import encode, profile
from severitas.plans.sql_parts import FEATURE_TABLE_SQL
from severitas.schema import CANDIDATE_COLUMNS, FEATURE_MEASURES, FEATURE_TABLE_COLUMNS, ID
from severitas.session import run_dir
from severitas.sources.tables import read_accidents, table_path

PREVIEW_ROWS = 20


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, five measures, 21 indicators (0/1) and the 0/1 severity label of complete records."""
    return encode.feature_table(read_accidents(spark, tables_dir))



def flags_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, the 21 indicators and the label of complete records, as 0/1 integers."""
    return encode.flags_to_int(read_accidents(spark, tables_dir))


FLAGS_TO_INT_SQL = (
    "SELECT " + ", ".join(c for c in FEATURE_TABLE_COLUMNS if c not in FEATURE_MEASURES)
    + f" FROM ({FEATURE_TABLE_SQL})"
)


def preview_order(df: DataFrame) -> list:
    """id first (byte order), then every other column ascending with NULLs first."""
    return [F.col(ID).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c != ID
    ]


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 feature rows in a repeatable order (a top-k, not a full sort)."""
    features = encode.feature_table(read_accidents(spark, tables_dir))
    return features.orderBy(*preview_order(features)).limit(PREVIEW_ROWS)


PREVIEW_ROWS_SQL = (
    f"SELECT * FROM ({FEATURE_TABLE_SQL}) ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in FEATURE_TABLE_COLUMNS)
    + f" LIMIT {PREVIEW_ROWS}"
)


def run_feature_job(
    records: DataFrame, out_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Profile, clean, encode and write the feature table to ``out_path``.

    Returns (profile row, written feature table read back). The present-value
    profile of all records is observed while the feature table is written, so
    the records are scanned once for both.
    """
    spark = records.sparkSession
    counts = profile.non_null_profile(records, CANDIDATE_COLUMNS)
    observed = Observation("present_values")
    watched = records.observe(
        observed, *[profile.present_count(records, c) for c in CANDIDATE_COLUMNS]
    )
    encode.feature_table(watched).write.mode(mode).parquet(out_path)
    values = observed.get
    present = spark.createDataFrame([tuple(values[c] for c in CANDIDATE_COLUMNS)], counts.schema)
    return present, spark.read.parquet(out_path)


def accident_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preprocessing job; returns the written feature table.

    The present-value profile of all records, observed while the table is
    written, is stored next to it as a one-row table (``profile``).
    """
    base = run_dir(spark, "feature_job", table_path(tables_dir, "accidents"))
    present, table = run_feature_job(
        read_accidents(spark, tables_dir), f"{base}/features"
    )
    present.write.parquet(f"{base}/profile")
    return table.select(*FEATURE_TABLE_COLUMNS)


ACCIDENT_FEATURE_JOB_SQL = FEATURE_TABLE_SQL
