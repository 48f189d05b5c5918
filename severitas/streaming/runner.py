"""Starting streaming jobs over table files and running them to completion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from severitas.session import file_listing, output_dir, path_exists


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    sink: str


def stream_paths(spark: SparkSession, job: str, source: str) -> StreamPaths:
    """Checkpoint and sink folders for ``job`` reading ``source``.

    Progress is kept by file name. So the files present at each start are
    remembered with their sizes and times, and once one of them was replaced or
    removed, the job starts anew in the next folder. New files change nothing.
    """
    base, number = output_dir(spark, f"stream/{job}", source), 0
    present = file_listing(spark, source)
    while path_exists(spark, f"{base}/{number}/files"):
        if not spark.read.parquet(f"{base}/{number}/files").subtract(present).take(1):
            break
        number += 1
    present.write.mode("append").parquet(f"{base}/{number}/files")
    return StreamPaths(checkpoint=f"{base}/{number}/checkpoint", sink=f"{base}/{number}/sink")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, bytes_per_batch: int = 100 << 30
) -> DataFrame:
    """Stream Parquet files: every file landing in folder ``path`` (or matching the
    glob ``path``), or the one file ``path``. A batch takes files up to ``bytes_per_batch``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def append_files(df: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Append rows to a Parquet sink; the file sink's log makes each batch land once."""
    return (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint).option("path", paths.sink)
    )


def replace_each_batch(df: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Complete-mode aggregate whose whole current result replaces the sink each batch.

    The sink folder belongs to this job: each batch rewrites it with the full
    current result, which is idempotent, so a batch redone after a failure
    leaves the same table.
    """

    def batch(out: DataFrame, _epoch: int) -> None:
        out.write.mode("overwrite").parquet(paths.sink)

    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint).foreachBatch(batch)
    )


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
