"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. ``run`` writes every stage as a
Parquet table in the shared folder, so a lost executor costs one stage's tasks
at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from severitas.llm import language, near_duplicates, packing, quality, secrets
from severitas.session import shared_dir

STAGES = [
    ("language_id", language.keep_known_languages),
    ("quality_rules", quality.keep_good_documents),
    ("near_duplicates", near_duplicates.keep_one_of_each_group),
    ("secrets", secrets.mask_secrets),
    ("packing", packing.packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    folder = f"{shared_dir(spark)}/severitas/corpus/{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
