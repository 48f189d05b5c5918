"""A stored table of accident records in which every record stands once.

Each record carries a digest of all its columns. A load compares digests alone,
which is far less than the records, and appends those that are new. A load that
broke off has added some of its records or none; loading again adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from severitas.schema import DOUBLE_COLUMNS, RECORD_COLUMNS
from severitas.session import checkpointed, path_exists

DIGEST = "record_digest"


def record_digest() -> Column:
    """A digest that two records share exactly if all 49 columns are equal.

    NULL equals NULL, NaN equals NaN, and -0.0 equals 0.0; text counts as it is.
    """
    values = [F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in RECORD_COLUMNS]
    # Names keep the values apart, also where a neighbour is missing.
    return F.sha2(F.to_json(F.struct(*values)), 256)


def add_records(records: DataFrame, path: str) -> int:
    """Append the records that the table at ``path`` lacks, each once; returns how many.

    One load at a time may write to a table.
    """
    spark = records.sparkSession
    new = records.select(*RECORD_COLUMNS, record_digest().alias(DIGEST)).dropDuplicates([DIGEST])
    if path_exists(spark, path):
        new = new.join(spark.read.schema(f"{DIGEST} string").parquet(path), DIGEST, "left_anti")
    new = checkpointed(new.select(*RECORD_COLUMNS, DIGEST))
    added = new.count()
    if added or not path_exists(spark, path):
        new.write.mode("append").parquet(path)
    return added
