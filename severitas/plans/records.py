"""Record-level analyses: projection, profiles, sparseness, completeness, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.operators import clean, encode, profile
from severitas.plans.sql_parts import CANDIDATES_SQL, COMPLETE_SQL, label_sql, missing_sql
from severitas.schema import (
    ANALYSIS_COLUMNS, CANDIDATE_COLUMNS, DAYLIGHT_COLUMNS, ID, RECORD_COLUMNS, ROAD_FLAGS,
)
from severitas.sources.tables import read_accidents


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id and the 29 candidate analysis columns of every record, unchanged."""
    return clean.select_columns(read_accidents(spark, tables_dir), [ID, *CANDIDATE_COLUMNS])


SELECT_COLUMNS_SQL = f"SELECT id, {CANDIDATES_SQL} FROM accidents"


def non_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values per candidate column in one pass; NaN counts as present."""
    return profile.non_null_profile(read_accidents(spark, tables_dir), CANDIDATE_COLUMNS)


NON_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count({c}) AS BIGINT) AS {c}" for c in CANDIDATE_COLUMNS
) + " FROM accidents"


def non_null_profile_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values per candidate column, NaN in a measure counting as missing."""
    return profile.non_null_profile(
        read_accidents(spark, tables_dir), CANDIDATE_COLUMNS, nan_as_missing=True
    )


NON_NULL_PROFILE_NAN_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE NOT {missing_sql(c)}) AS BIGINT) AS {c}"
    for c in CANDIDATE_COLUMNS
) + " FROM accidents"


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per candidate column; more than half missing means dropped."""
    return profile.missing_shares(read_accidents(spark, tables_dir), CANDIDATE_COLUMNS)


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {missing_sql(c)}) AS DOUBLE) / count(*) AS missing_share, "
    f"COALESCE(CAST(count(*) FILTER (WHERE {missing_sql(c)}) AS DOUBLE) / NULLIF(count(*), 0) > 0.5, false) AS dropped "
    "FROM accidents"
    for c in CANDIDATE_COLUMNS
)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records complete in the 27 analysis columns (no NULL, no NaN measure)."""
    return encode.complete_records(read_accidents(spark, tables_dir))


DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT id, {', '.join(ANALYSIS_COLUMNS)} FROM accidents WHERE {COMPLETE_SQL}"
)


def ordinal_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe (3 and 4) or not, from the severity text; NULL when it is not a whole number."""
    return encode.severity_label(read_accidents(spark, tables_dir))


ORDINAL_LABEL_SQL = f"SELECT id, severity, {label_sql()} AS severe FROM accidents"


def threshold_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air pressure strictly above 30 inches; NULL for a NULL or NaN reading."""
    return encode.pressure_flag(read_accidents(spark, tables_dir))


THRESHOLD_FLAG_SQL = (
    "SELECT id, pressure_in, CASE WHEN NOT isnan(pressure_in) THEN pressure_in > 30 END "
    "AS higher_pressure FROM accidents"
)


def level_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right side of road, state CA and time zone US/Pacific, matched exactly."""
    return encode.level_flags(read_accidents(spark, tables_dir))


LEVEL_FLAGS_SQL = (
    "SELECT id, side = 'R' AS side_r, state = 'CA' AS is_ca, "
    "timezone = 'US/Pacific' AS is_us_pacific FROM accidents"
)


def text_boolean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 road-feature columns as booleans; only the exact text TRUE is true."""
    return encode.road_flags(read_accidents(spark, tables_dir))


TEXT_BOOLEAN_FLAGS_SQL = "SELECT id, " + ", ".join(
    f"{c} = 'TRUE' AS {c}" for c in ROAD_FLAGS
) + " FROM accidents"


def daylight_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four day/night columns as booleans; only the exact text Day is true."""
    return encode.daylight_flags(read_accidents(spark, tables_dir))


DAYLIGHT_FLAGS_SQL = "SELECT id, " + ", ".join(
    f"{c} = 'Day' AS {c}" for c in DAYLIGHT_COLUMNS
) + " FROM accidents"


def approx_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every record column, from HLL sketches."""
    return profile.distinct_estimates(read_accidents(spark, tables_dir), RECORD_COLUMNS)


EXACT_DISTINCT_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS DOUBLE) AS distinct_estimate FROM accidents"
    for c in RECORD_COLUMNS
)
