"""Weather measures of accident records, completed from earlier reports of their stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.functions.times import clock_seconds
from severitas.operators.fill import fill_from_earlier
from severitas.schema import ID, WEATHER_MEASURES
from severitas.sources.tables import read_accidents

STATION, REPORTED = "airport_code", "weather_timestamp"
# A report may stand in for a missing one for a day.
MAX_AGE = 24 * 3_600


def station_weather_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's weather, with gaps filled by its station's latest report of the last 24 hours.

    The feature table drops records with a gap, so filling keeps more of them.
    """
    records = read_accidents(spark, tables_dir).select(ID, STATION, REPORTED, *WEATHER_MEASURES)
    timed = records.withColumn("seconds", clock_seconds(REPORTED))
    filled = fill_from_earlier(timed, STATION, "seconds", WEATHER_MEASURES, MAX_AGE)
    return filled.select(ID, STATION, REPORTED, *WEATHER_MEASURES, "filled_cells")


_TIMED = (
    f"SELECT *, TRY_CAST(CASE WHEN regexp_full_match({REPORTED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
    f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]*)?') THEN substr({REPORTED}, 1, 19) END AS TIMESTAMP) AS reported_at FROM accidents"
)
_MISSING = {c: f"(r.{c} IS NULL OR isnan(r.{c}))" for c in WEATHER_MEASURES}
_REPORTS = ", ".join(
    f"{c}_reports AS (SELECT {STATION}, reported_at, max({c}) AS value FROM timed "
    f"WHERE {STATION} IS NOT NULL AND reported_at IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c}) GROUP BY ALL)"
    for c in WEATHER_MEASURES
)
_LATEST = " ".join(
    f"ASOF LEFT JOIN {c}_reports {c}_r ON r.{STATION} = {c}_r.{STATION} AND r.reported_at >= {c}_r.reported_at"
    for c in WEATHER_MEASURES
)
_USABLE = {c: f"({_MISSING[c]} AND COALESCE({c}_r.reported_at >= r.reported_at - INTERVAL 24 HOUR, false))" for c in WEATHER_MEASURES}
STATION_WEATHER_FILL_SQL = (
    f"WITH timed AS ({_TIMED}), {_REPORTS} SELECT r.{ID}, r.{STATION}, r.{REPORTED}, "
    + ", ".join(f"CASE WHEN {u} THEN {c}_r.value ELSE r.{c} END AS {c}" for c, u in _USABLE.items())
    + ", CAST(" + " + ".join(f"CAST({u} AS INTEGER)" for u in _USABLE.values()) + " AS INTEGER) AS filled_cells "
    f"FROM timed r {_LATEST}"
)
