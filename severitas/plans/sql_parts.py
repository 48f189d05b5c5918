"""Shared DuckDB SQL fragments for the reference SQL of the plans."""

from __future__ import annotations

from severitas.schema import (
    ANALYSIS_COLUMNS, CANDIDATE_COLUMNS, DAYLIGHT_COLUMNS, DOUBLE_COLUMNS,
    FEATURE_MEASURES, ROAD_FLAGS,
)


def label_sql(c: str = "severity") -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
        f"THEN COALESCE(TRY_CAST({t} AS DECIMAL(38,0)) > 2, NOT starts_with({t}, '-')) END"
    )


def missing_sql(c: str, nan_as_missing: bool = True) -> str:
    if c in DOUBLE_COLUMNS and nan_as_missing:
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


COMPLETE_SQL = " AND ".join(f"NOT {missing_sql(c)}" for c in ANALYSIS_COLUMNS)

INDICATORS_SQL = ",\n  ".join(
    ["CAST(amenity = 'TRUE' AS INTEGER) AS amenity_int",
     "CAST(CASE WHEN NOT isnan(pressure_in) THEN pressure_in > 30 END AS INTEGER) AS higher_pressure_int",
     "CAST(side = 'R' AS INTEGER) AS side_r_int",
     "CAST(timezone = 'US/Pacific' AS INTEGER) AS is_us_pacific_int",
     "CAST(state = 'CA' AS INTEGER) AS is_ca_int"]
    + [f"CAST({c} = 'TRUE' AS INTEGER) AS {c}_int" for c in ROAD_FLAGS if c != "amenity"]
    + [f"CAST({c} = 'Day' AS INTEGER) AS {c}_int" for c in DAYLIGHT_COLUMNS]
    + [f"CAST({label_sql()} AS INTEGER) AS severe_condition_int"]
)

FEATURE_TABLE_SQL = (
    f"SELECT id, {', '.join(FEATURE_MEASURES)},\n  {INDICATORS_SQL}\n"
    f"FROM accidents WHERE {COMPLETE_SQL}"
)

LABELLED_FEATURES_SQL = f"SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE severe_condition_int IS NOT NULL"

CANDIDATES_SQL = ", ".join(CANDIDATE_COLUMNS)

# Per-id label for evaluation: ids with exactly one non-NULL label.
RECORD_LABELS_SQL = (
    f"SELECT id, min(lab) AS label FROM (SELECT id, CAST({label_sql()} AS INTEGER) AS lab "
    "FROM accidents) WHERE lab IS NOT NULL GROUP BY id HAVING min(lab) = max(lab)"
)


def run_pairs_sql(run_filter: str = "s.run_id = 1") -> str:
    return (
        "SELECT s.run_id, s.score, l.label FROM model_scores s "
        f"JOIN ({RECORD_LABELS_SQL}) l ON s.id = l.id "
        f"WHERE {run_filter} AND s.score IS NOT NULL AND NOT isnan(s.score)"
    )
