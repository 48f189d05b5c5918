"""Two-way summaries of the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.functions.flags import hour_of
from severitas.operators import encode, pivot
from severitas.plans.sql_parts import LABELLED_FEATURES_SQL, label_sql
from severitas.schema import INDICATOR_COLUMNS, LABEL
from severitas.sources.tables import read_accidents

# The five summaries of the analysis: (name, rows, columns, statistic, value).
REPORT_PIVOTS = [
    ("daylight_severity_visibility", "sunrise_sunset_int", LABEL, "mean", "visibility_mi"),
    ("timezone_severity_visibility", "is_us_pacific_int", LABEL, "mean", "visibility_mi"),
    ("side_severity_visibility", "side_r_int", LABEL, "mean", "visibility_mi"),
    ("side_daylight_severe_count", "side_r_int", "sunrise_sunset_int", "sum", LABEL),
    ("daylight_severity_wind", "sunrise_sunset_int", LABEL, "mean", "wind_speed_mph"),
]


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of complete records whose severity label is known."""
    return encode.labelled(encode.feature_table(read_accidents(spark, tables_dir)))


def _mean_sql(rows: str, value: str) -> str:
    return (
        f"SELECT {rows}, avg({value}) FILTER (WHERE {LABEL} = 0) AS severe_0, "
        f"avg({value}) FILTER (WHERE {LABEL} = 1) AS severe_1 "
        f"FROM ({LABELLED_FEATURES_SQL}) GROUP BY {rows}"
    )


def pivot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visibility by day/night (rows) and severity label (columns)."""
    return pivot.pivot_mean(
        labelled_features(spark, tables_dir), "sunrise_sunset_int", LABEL, "visibility_mi",
        prefix="severe_",
    )


PIVOT_MEAN_SQL = _mean_sql("sunrise_sunset_int", "visibility_mi")


def pivot_mean_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visibility by Pacific time zone or not (rows) and severity label (columns)."""
    return pivot.pivot_mean(
        labelled_features(spark, tables_dir), "is_us_pacific_int", LABEL, "visibility_mi",
        prefix="severe_",
    )


PIVOT_MEAN_TIMEZONE_SQL = _mean_sql("is_us_pacific_int", "visibility_mi")


def pivot_mean_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visibility by right side of road or not (rows) and severity label (columns)."""
    return pivot.pivot_mean(
        labelled_features(spark, tables_dir), "side_r_int", LABEL, "visibility_mi",
        prefix="severe_",
    )


PIVOT_MEAN_SIDE_SQL = _mean_sql("side_r_int", "visibility_mi")


def pivot_mean_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed by day/night (rows) and severity label (columns)."""
    return pivot.pivot_mean(
        labelled_features(spark, tables_dir), "sunrise_sunset_int", LABEL, "wind_speed_mph",
        prefix="severe_",
    )


PIVOT_MEAN_WIND_SQL = _mean_sql("sunrise_sunset_int", "wind_speed_mph")


def pivot_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe accidents by road side (rows) and day/night (columns): a sum of the 0/1 label."""
    return pivot.pivot_sum(
        labelled_features(spark, tables_dir), "side_r_int", "sunrise_sunset_int", LABEL,
        prefix="day_",
    )


PIVOT_SUM_SQL = (
    f"SELECT side_r_int, CAST(sum({LABEL}) FILTER (WHERE sunrise_sunset_int = 0) AS BIGINT) AS day_0, "
    f"CAST(sum({LABEL}) FILTER (WHERE sunrise_sunset_int = 1) AS BIGINT) AS day_1 "
    f"FROM ({LABELLED_FEATURES_SQL}) GROUP BY side_r_int"
)


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of day/night against the severity label; empty cells are 0."""
    return pivot.contingency_table(
        labelled_features(spark, tables_dir), "sunrise_sunset_int", LABEL, prefix="severe_"
    )


CONTINGENCY_TABLE_SQL = (
    f"SELECT sunrise_sunset_int, count(*) FILTER (WHERE {LABEL} = 0) AS severe_0, "
    f"count(*) FILTER (WHERE {LABEL} = 1) AS severe_1 "
    f"FROM ({LABELLED_FEATURES_SQL}) GROUP BY sunrise_sunset_int"
)


def accident_pivot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five summaries as long rows (pivot, row_value, column_value, value), one scan."""
    return pivot.pivot_report(labelled_features(spark, tables_dir), REPORT_PIVOTS)


ACCIDENT_PIVOT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS pivot, CAST({rows} AS INTEGER) AS row_value, "
    f"CAST({cols} AS INTEGER) AS column_value, "
    f"CAST({'avg' if how == 'mean' else 'sum'}({value}) AS DOUBLE) AS value "
    f"FROM ({LABELLED_FEATURES_SQL}) GROUP BY {rows}, {cols}"
    for name, rows, cols, how, value in REPORT_PIVOTS
)


def severity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents with a severity label by hour of their start time: not severe, severe, share severe.

    The hour is read from the delivered start-time text; rows whose start time
    is not in the delivered time format form the NULL hour.
    """
    records = read_accidents(spark, tables_dir)
    rows = records.select(
        hour_of("start_time").alias("hour"), encode.label_column()
    ).filter(F.col(LABEL).isNotNull())
    return rows.groupBy("hour").agg(
        F.count_if(F.col(LABEL) == 0).alias("severe_0"),
        F.count_if(F.col(LABEL) == 1).alias("severe_1"),
        F.avg(LABEL).alias("severe_share"),
    )


SEVERITY_BY_HOUR_SQL = (
    "SELECT CAST(NULLIF(regexp_extract(start_time, "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}):[0-9]{2}:[0-9]{2}', 1), '') AS INTEGER) AS hour, "
    "count(*) FILTER (WHERE lab = 0) AS severe_0, count(*) FILTER (WHERE lab = 1) AS severe_1, "
    f"avg(lab) AS severe_share FROM (SELECT start_time, CAST({label_sql()} AS INTEGER) AS lab "
    "FROM accidents) WHERE lab IS NOT NULL GROUP BY 1"
)


def severity_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the 21 indicators against severity: the four counts, chi-square and direction."""
    return pivot.associations(labelled_features(spark, tables_dir), INDICATOR_COLUMNS, LABEL)


_INDICATORS = ", ".join(INDICATOR_COLUMNS)
SEVERITY_ASSOCIATION_SQL = (
    "WITH x AS (SELECT i.indicator, "
    f"count(*) FILTER (WHERE flag = 1 AND {LABEL} = 1) AS a, count(*) FILTER (WHERE flag = 1 AND {LABEL} = 0) AS b, "
    f"count(*) FILTER (WHERE flag = 0 AND {LABEL} = 1) AS c, count(*) FILTER (WHERE flag = 0 AND {LABEL} = 0) AS d "
    f"FROM (SELECT unnest(string_split('{_INDICATORS}', ', ')) AS indicator) i LEFT JOIN "
    f"(UNPIVOT (SELECT {LABEL}, {_INDICATORS} FROM ({LABELLED_FEATURES_SQL})) ON {_INDICATORS} INTO NAME indicator VALUE flag) u "
    "ON i.indicator = u.indicator GROUP BY i.indicator), "
    "e AS (SELECT *, CAST(a + b AS DOUBLE) AS r1, CAST(c + d AS DOUBLE) AS r2, CAST(a + c AS DOUBLE) AS c1, "
    "CAST(b + d AS DOUBLE) AS c2, CAST(a + b + c + d AS DOUBLE) AS n FROM x) "
    "SELECT indicator, a AS on_severe, b AS on_not_severe, c AS off_severe, d AS off_not_severe, "
    "CASE WHEN r1 * r2 * c1 * c2 > 0 THEN "
    + " + ".join(f"power({v} - {r} * {k} / n, 2) / ({r} * {k} / n)" for v, r, k in (("a", "r1", "c1"), ("b", "r1", "c2"), ("c", "r2", "c1"), ("d", "r2", "c2")))
    + " END AS chi_square, CASE WHEN r1 * r2 * c1 * c2 > 0 THEN "
    "(CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c) / sqrt(r1 * r2 * c1 * c2) END AS phi FROM e"
)
