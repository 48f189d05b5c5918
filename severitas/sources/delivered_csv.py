"""Delivered accident CSV: typed records from lines held as text, or from files.

A delivered file is a header line and record lines. Lines are handled one at a
time: the header is recognised by its line number, so lines of one file may be
spread over any number of tasks or stream batches and nothing needs the whole
file in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.functions import csv as C
from severitas.schema import DECLARED_NAMES, RECORD_COLUMNS, RECORD_SCHEMA

MALFORMED_FIELD_COUNT = "field_count"
MALFORMED_NUMBER = "bad_number"


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines (not line 1 of a file, not blank), with ``text`` (CR removed)
    and ``fields`` (split into ``f0`` .. ``f49``)."""
    text = C.without_cr(F.col("line"))
    return (
        lines.withColumn("text", text)
        .filter(~F.col("line_no").eqNullSafe(F.lit(1)) & ~C.is_blank(F.col("text")))
        .withColumn("fields", C.split_fields(F.col("text")))
    )


def typed_records(lines: DataFrame) -> DataFrame:
    """One typed 49-column record per record line; fields bound by position.

    Missing trailing fields are NULL, extra fields are ignored, an empty field
    is NULL, a double field is NaN for 'NaN', its value for a decimal number and
    NULL otherwise; text fields are kept exactly.
    """
    return record_lines(lines).select(*C.typed_record(F.col("fields")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Record lines with a ``reason``: NULL when well formed, else why not.

    The split fields are bound once through a one-element array, so a filter
    on the reason does not split the line again for every inspected field.
    """
    recs = record_lines(lines)

    def why(fields):
        return F.when(
            C.field_count(F.col("text")) != len(DECLARED_NAMES), F.lit(MALFORMED_FIELD_COUNT)
        ).when(C.any_bad_number(fields), F.lit(MALFORMED_NUMBER))

    reason = F.transform(F.array(F.col("fields")), why)[0]
    return recs.withColumn("reason", reason)


def well_formed_records(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and the typed record of every well-formed record line."""
    clean = classify_lines(lines).filter(F.col("reason").isNull())
    return clean.select("file_name", "line_no", *C.typed_record(F.col("fields")))


def write_classified(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parse delivered lines once and write them as one table of typed records.

    It is partitioned by ``well_formed``, so the clean records and the malformed
    lines are each read without the other. Malformed lines keep their text.
    """
    classified = classify_lines(lines)
    well_formed = F.col("reason").isNull()
    classified.select(
        "file_name", "line_no", "reason", F.when(~well_formed, F.col("line")).alias("line"),
        *C.typed_record(F.col("fields")), well_formed.alias("well_formed"),
    ).write.mode(mode).partitionBy("well_formed").parquet(path)


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """All record lines of ``write_classified``, malformed ones included."""
    fields = "file_name string, line_no bigint, reason string, line string, "
    return spark.read.schema(fields + RECORD_SCHEMA.toDDL() + ", well_formed boolean").parquet(path)


def quarantined(classified: DataFrame) -> DataFrame:
    """The malformed lines among classified ones."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def header_report(lines: DataFrame) -> DataFrame:
    """(file_name, header_matches, record_lines) per delivered file.

    One aggregate grouped by file: each line contributes either its header
    header check (line 1) or a 0/1 record-line count, combined map-side.
    """
    text = C.without_cr(F.col("line"))
    is_header = F.col("line_no") == 1
    fields = C.split_fields(text)
    header_ok = F.when(is_header, C.header_matches(fields, C.field_count(text)))
    return lines.groupBy("file_name").agg(
        F.coalesce(F.bool_and(header_ok), F.lit(False)).alias("header_matches"),
        F.count_if(~is_header & ~C.is_blank(text)).alias("record_lines"),
    )


def read_csv_files(spark: SparkSession, paths: str | list[str], header: bool = True) -> DataFrame:
    """Typed records from delivered CSV files, against the declared schema.

    Records end at line feeds alone. With ``header``, the first line of each file
    that is not blank is skipped whatever it says; without, it is a record.
    Spark hands over whole lines, which are parsed like those of a table of
    lines, so both give identical records.
    """
    lines = (
        spark.read.schema("line string")
        .option("header", header)
        .option("lineSep", "\n")
        .option("quote", "")
        .option("sep", "\x01")  # a control character, so that a line stays whole
        .csv(paths)
    )
    return typed_records(lines.withColumn("line_no", F.lit(None).cast("bigint")))


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed records as a Parquet table (``mode`` as in Spark's writer)."""
    records.select(*RECORD_COLUMNS).write.mode(mode).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)
