"""Session-level helpers: where durable intermediate results live.

Jobs that cut lineage, store a table for later jobs or keep streaming progress
write under the shared folder that the session names in ``spark.checkpoint.dir``.
On a cluster that folder is a shared file system (HDFS, object store), so a
lost executor never takes a stored intermediate with it.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session with neither set gets a fresh folder of its own; a
    cluster session must name one, because a machine-local folder would not be
    visible to the other machines.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "jobs that store intermediate tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="severitas-"))
        path = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the shared folder for ``job`` over ``inputs``.

    The folder name carries a digest of the input locations, so runs over
    different inputs never share outputs or streaming progress, while a rerun
    over the same inputs finds its earlier state.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/severitas/{job}/{digest}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds more than one branch of a plan and must be the
    same rows in each, even if an executor is lost and work is redone.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of ``job`` over ``inputs``.

    Results are read lazily, so a later run never writes where an earlier one did.
    """
    return f"{output_dir(spark, job, *inputs)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, job: str, *inputs: str, marker: str = "_SUCCESS") -> str | None:
    """The folder of the latest run of ``job`` over ``inputs`` that holds ``marker``."""
    fs, parent = _hadoop_fs(spark, output_dir(spark, job, *inputs))
    runs = fs.listStatus(parent) if fs.exists(parent) else []
    done = [p for run in runs if path_exists(spark, f"{(p := run.getPath().toString())}/{marker}")]
    return max(done, default=None)


def add_part(df: DataFrame, folder: str, number: int) -> None:
    """Write ``df`` as part ``number`` of a table that grows by whole parts."""
    df.write.parquet(f"{folder}/{number:010d}-{uuid.uuid4().hex[:8]}")


def finished_parts(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and path of the parts in ``folder`` whose writes were completed."""
    fs, parent = _hadoop_fs(spark, folder)
    parts = [p.getPath() for p in fs.listStatus(parent)] if fs.exists(parent) else []
    return {int(p.getName().split("-")[0]): p.toString() for p in parts if path_exists(spark, f"{p.toString()}/_SUCCESS")}


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave an empty file ``_complete``, written last, in a folder that took several writes."""
    fs, hpath = _hadoop_fs(spark, f"{path}/_complete")
    fs.create(hpath).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_complete")


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file under ``path``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "length", "modificationTime")


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times.

    Stored results derived from a table (a fitted model) are keyed by it, so a
    changed table never reuses a stale result. Spark lists and hashes the files.
    """
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = file_listing(spark, path).agg(F.count("*"), F.sum(file)).first()
    return hashlib.sha1(repr(tuple(row)).encode("utf-8")).hexdigest()[:16]
