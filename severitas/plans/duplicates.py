"""Accidents that were reported several times under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.functions.times import clock_seconds
from severitas.operators.components import components
from severitas.operators.nearby import close_links
from severitas.schema import ID
from severitas.session import checkpointed
from severitas.sources.tables import read_accidents

# Reports of one accident start at most this far apart.
METRES = 250.0
SECONDS = 600


def grouped_reports(records: DataFrame, metres: float = METRES, seconds: int = SECONDS) -> DataFrame:
    """``id``, ``accident_id`` (the smallest id of its accident) and ``reports`` (how many ids it has).

    Reports that are close in time and place belong to one accident, and so on
    through chains; so do all records of one id. Records without a valid time or
    place match no others.
    """
    ids = checkpointed(records.select(ID).distinct().withColumn("node", F.monotonically_increasing_id()))
    # NaN is larger than any number, so it is out of range too.
    valid = (F.abs("start_lat") <= 90) & (F.abs("start_lng") <= 180) & F.col("seconds").isNotNull()
    reports = (
        records.withColumn("seconds", clock_seconds("start_time"))
        .filter(valid)
        .select(ID, "seconds", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"))
        .distinct()
        .join(ids, ID)
    )
    linked = components(close_links(checkpointed(reports.select("node", "seconds", "lat", "lng")), metres, seconds))
    named = checkpointed(ids.join(linked, "node", "left").select(ID, F.coalesce("component", "node").alias("component")))
    accidents = named.groupBy("component").agg(F.min(ID).alias("accident_id"), F.count("*").alias("reports"))
    return named.join(accidents, "component").select(ID, "accident_id", "reports")


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's accident, so that the study can count each accident once."""
    return grouped_reports(read_accidents(spark, tables_dir).select(ID, "start_time", "start_lat", "start_lng"))
