"""Indicator encoding: the severity label and the 0/1 features of the model.

The whole feature table is a single projection over complete records, so the
scan, the filter and every derived column run in one codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from severitas.functions.flags import (
    above, as_int, daytime, equals_level, ordinal_label, text_true,
)
from severitas.operators.clean import complete_rows
from severitas.schema import (
    ANALYSIS_COLUMNS, DAYLIGHT_COLUMNS, FEATURE_MEASURES, ID, LABEL, ROAD_FLAGS,
)

# Constants of the analysis: severity above this is severe, pressure above
# this (inches of mercury) is high, and the levels flagged one against the rest.
SEVERITY_CUTOFF = 2
PRESSURE_CUTOFF = 30.0
RIGHT_SIDE = "R"
FOCUS_STATE = "CA"
FOCUS_TIMEZONE = "US/Pacific"


def severity_label(df: DataFrame, source: str = "severity") -> DataFrame:
    return df.select(ID, source, ordinal_label(source, SEVERITY_CUTOFF).alias("severe"))


def pressure_flag(df: DataFrame) -> DataFrame:
    return df.select(
        ID, "pressure_in", above("pressure_in", PRESSURE_CUTOFF).alias("higher_pressure")
    )


def level_flags(df: DataFrame) -> DataFrame:
    return df.select(
        ID,
        equals_level("side", RIGHT_SIDE).alias("side_r"),
        equals_level("state", FOCUS_STATE).alias("is_ca"),
        equals_level("timezone", FOCUS_TIMEZONE).alias("is_us_pacific"),
    )


def road_flags(df: DataFrame) -> DataFrame:
    return df.select(ID, *[text_true(c).alias(c) for c in ROAD_FLAGS])


def daylight_flags(df: DataFrame) -> DataFrame:
    return df.select(ID, *[daytime(c).alias(c) for c in DAYLIGHT_COLUMNS])


def indicator_columns() -> list[Column]:
    """The 21 indicators and the label as 0/1 integers, in feature order."""
    return (
        [
            as_int(text_true("amenity")).alias("amenity_int"),
            as_int(above("pressure_in", PRESSURE_CUTOFF)).alias("higher_pressure_int"),
            as_int(equals_level("side", RIGHT_SIDE)).alias("side_r_int"),
            as_int(equals_level("timezone", FOCUS_TIMEZONE)).alias("is_us_pacific_int"),
            as_int(equals_level("state", FOCUS_STATE)).alias("is_ca_int"),
        ]
        + [as_int(text_true(c)).alias(f"{c}_int") for c in ROAD_FLAGS if c != "amenity"]
        + [as_int(daytime(c)).alias(f"{c}_int") for c in DAYLIGHT_COLUMNS]
        + [label_column()]
    )


def label_column() -> Column:
    """The 0/1 severity label as an integer column named like the feature table's."""
    return as_int(ordinal_label("severity", SEVERITY_CUTOFF)).alias(LABEL)


def complete_records(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Records complete in the 27 analysis columns, projected to id, those columns and ``also``."""
    others = [c for c in also if c not in ANALYSIS_COLUMNS]
    return complete_rows(records.select(ID, *ANALYSIS_COLUMNS, *others), ANALYSIS_COLUMNS)


def flags_to_int(records: DataFrame) -> DataFrame:
    """id, the 21 indicators and the label of complete records, as 0/1 integers."""
    return complete_records(records).select(ID, *indicator_columns())


def feature_table(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """id, five measures, 21 indicators and the label of every complete record.

    ``also`` names further columns to keep as they are.
    """
    return complete_records(records, also).select(ID, *FEATURE_MEASURES, *indicator_columns(), *also)


def labelled(features: DataFrame) -> DataFrame:
    """Feature rows whose label is known."""
    return features.filter(F.col(LABEL).isNotNull())
