"""The declared accident-record layout and the column groups the analysis uses."""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 delivered column names, in declared (positional) order, as spelled in
# a correct file header.
DECLARED_NAMES = [
    "ID", "Source", "TMC", "Severity", "Start_Time", "End_Time",
    "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance_mi",
    "Description", "Number", "Street", "Side", "City", "County", "State",
    "Zipcode", "Country", "Timezone", "Airport_Code", "Weather_Timestamp",
    "Temperature_F", "Wind_Chill_F", "Humidity", "Pressure_in",
    "Visibility_mi", "Wind_Direction", "Wind_Speed_mph", "Precipitation_in",
    "Weather_Condition", "Amenity", "Bump", "Crossing", "Give_Way",
    "Junction", "No_Exit", "Railway", "Roundabout", "Station", "Stop",
    "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset",
    "Civil_Twilight", "Nautical_Twilight", "Astronomical_Twilight",
]

# Declared columns holding doubles; every other declared column is text.
DOUBLE_NAMES = {
    "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance_mi",
    "Temperature_F", "Wind_Chill_F", "Humidity", "Pressure_in",
    "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
}

# Table column names are the declared names in lower case.
RECORD_COLUMNS = [name.lower() for name in DECLARED_NAMES]
DOUBLE_COLUMNS = [name.lower() for name in DECLARED_NAMES if name in DOUBLE_NAMES]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            name.lower(),
            T.DoubleType() if name in DOUBLE_NAMES else T.StringType(),
            True,
        )
        for name in DECLARED_NAMES
    ]
)

ID = "id"
SEVERITY = "severity"

# Road-feature columns written as TRUE/FALSE text.
ROAD_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit",
    "railway", "roundabout", "station", "stop", "traffic_calming",
    "traffic_signal", "turning_loop",
]

# Day/night columns written as Day/Night text, by four definitions of dusk.
DAYLIGHT_COLUMNS = [
    "sunrise_sunset", "civil_twilight", "nautical_twilight",
    "astronomical_twilight",
]

WEATHER_MEASURES = [
    "temperature_f", "wind_chill_f", "humidity", "pressure_in",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
]

# The 29 candidate analysis columns, in analysis order.
CANDIDATE_COLUMNS = (
    ["severity", "distance_mi", "side", "state", "timezone"]
    + WEATHER_MEASURES
    + ROAD_FLAGS
    + DAYLIGHT_COLUMNS
)

# Weather columns too sparse to keep in the analysis.
SPARSE_COLUMNS = ["wind_chill_f", "precipitation_in"]

# The 27 columns a record must have complete to enter the feature table.
ANALYSIS_COLUMNS = [c for c in CANDIDATE_COLUMNS if c not in SPARSE_COLUMNS]

# The five measures passed through to the feature table unchanged.
FEATURE_MEASURES = [
    "distance_mi", "temperature_f", "humidity", "visibility_mi", "wind_speed_mph",
]

LABEL = "severe_condition_int"

# The 26 model features, in vector order: measures, then 0/1 indicators.
FEATURE_COLUMNS = (
    FEATURE_MEASURES
    + ["amenity_int", "higher_pressure_int", "side_r_int", "is_us_pacific_int", "is_ca_int"]
    + [f"{c}_int" for c in ROAD_FLAGS if c != "amenity"]
    + [f"{c}_int" for c in DAYLIGHT_COLUMNS]
)

FEATURE_TABLE_COLUMNS = [ID] + FEATURE_COLUMNS + [LABEL]
INDICATOR_COLUMNS = FEATURE_COLUMNS[len(FEATURE_MEASURES):]
