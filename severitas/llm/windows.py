"""Pack token streams without padding: concatenate all documents and cut.

The documents, in the order in which tasks read them, make one long stream of
tokens. A first pass encodes them and stores each document with its place within
its task; the totals of the tasks, summed up, tell where each task's tokens begin
in the stream. A second pass cuts the stream into windows of a fixed size. A
document that crosses an edge becomes several pieces, each with its place.

The rest of the stream, shorter than a window, is cut at powers of two, since a
sequence of such a length needs no padding either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from severitas.llm.rows import kept_in_worker, table
from severitas.llm.tokens import read_definition, text_encoder, tokenizer_path
from severitas.operators.joins import sized_lookup
from severitas.session import run_dir

CAPACITY = 2048
END_ID = 1
# Bytes of ids that a task holds before it hands them on.
BATCH_BYTES = 8 << 20


def token_streams(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> DataFrame:
    """``id``, ``ids`` (binary, little-endian 32-bit), their number ``length``, ``block`` and ``before``.

    ``block`` is the task that read the document and ``before`` the number of
    tokens of the documents ahead of it there. Every document ends with
    ``end_id``; a null or empty text is its end alone. Repeated rows stay.
    """
    definition = read_definition(tokenizer_file)
    name = f"text encoder {hashlib.sha256(definition.encode()).hexdigest()}"
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = kept_in_worker(name, lambda: text_encoder(definition))
        total = 0
        for batch in batches:
            keys, ids, size = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                ids.append(ids_of(text.as_py() or "").astype("<u4", copy=False).tobytes() + end)
                size += len(ids[-1])
                if size >= BATCH_BYTES:
                    yield placed(keys, ids, total)
                    total += size // 4
                    keys, ids, size = [], [], 0
            yield placed(keys, ids, total)
            total += size // 4

    def placed(keys: list[int], ids: list[bytes], total: int) -> pa.RecordBatch:
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        columns = [pa.array(keys, pa.int64()), pa.array(ids, pa.binary()), pa.array(lengths)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(total + np.cumsum(lengths) - lengths)], ["id", "ids", "length", "before"]
        )

    source = docs.select(F.col(f"`{id_column}`").cast("bigint"), F.col(f"`{text_column}`").cast("string"))
    encoded = source.mapInArrow(encode, "id bigint, ids binary, length bigint, before bigint")
    return encoded.withColumn("block", F.spark_partition_id())


def tail_starts(total: int, capacity: int) -> list[int]:
    """Where the sequences after the last full window begin: each as long as a power of two."""
    at, starts = total - total % capacity, []
    while at < total:
        starts.append(at)
        at += 1 << (total - at).bit_length() - 1
    return starts


def cut(streams: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of stored ``token_streams``: ``id``, ``doc_tokens``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``.

    Every sequence but the last few holds exactly ``capacity`` tokens, and every
    token lies in one piece. An empty table gives no pieces.
    """
    totals = streams.groupBy("block").agg(F.sum("length").alias("tokens"))
    # One row for each task that read documents.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts, _ = sized_lookup(totals.select("block", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead")))
    total = starts.agg(F.sum("tokens")).first()[0] or 0
    full = total // capacity
    tail = F.array(*map(F.lit, tail_starts(total, capacity))).cast("array<bigint>")

    first, end = F.col("first"), F.col("first") + F.col("length")
    window = F.expr(f"first div {capacity}")
    last_window = F.expr(f"(first + length - 1) div {capacity}")
    edges = F.when(
        last_window > window, F.transform(F.sequence(window + 1, last_window), lambda w: w * capacity)
    ).otherwise(F.array().cast("array<bigint>"))
    # The first of the tail's sequences begins at the edge of a window.
    tail_edges = F.filter(tail, lambda at: (at > first) & (at < end) & (at % capacity != 0))
    placed = streams.join(starts.select("block", "ahead"), "block").withColumn("first", F.col("ahead") + F.col("before"))
    cuts = placed.withColumn("cuts", F.concat(F.array(first), edges, tail_edges))

    def piece(at, number):
        until = F.coalesce(F.get("cuts", number + 1), end)
        ahead = F.filter(tail, lambda t: t <= at)
        in_tail = at >= full * capacity
        return F.struct(
            (at - first).alias("start"),
            (until - at).alias("length"),
            F.substr("ids", (4 * (at - first) + 1).cast("int"), (4 * (until - at)).cast("int")).alias("ids"),
            F.when(in_tail, full + F.size(ahead) - 1).otherwise(F.floor(at / capacity)).cast("bigint").alias("sequence_id"),
            F.when(in_tail, at - F.array_max(ahead)).otherwise(at % capacity).alias("offset"),
        )

    pieces = F.explode(F.transform("cuts", piece)).alias("piece")
    return cuts.select("id", F.col("length").alias("doc_tokens"), pieces).select("id", "doc_tokens", "piece.*")


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as one stream of tokens, cut into sequences of 2,048, with a checksum of each piece."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    path = run_dir(spark, "token_streams", tables_dir)
    token_streams(docs, tokenizer_path("byte_bpe_50k.json")).write.option("compression", "zstd").parquet(path)
    return cut(spark.read.parquet(path)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
