"""Pack token sequences of a fixed size with best-two-fit.

A bin is filled greedily, largest document first. If a gap is left, the bin's
smallest document makes room for two unpacked ones that fit the wider gap more
tightly. What counts is how many documents there are of each length, so whole
tables are planned at once from that small table: one count per length, never
more than the capacity. A bin is repeated for as long as its lengths last.
Documents then look up their place by length and number.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from severitas.llm.rows import kept_in_worker, table
from severitas.llm.tokens import read_definition, text_encoder, tokenizer_path
from severitas.session import checkpointed

CAPACITY = 4096
END_ID = 1
# Bytes of ids that a task holds before it hands them on.
BATCH_BYTES = 8 << 20


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids`` (binary, little-endian 32-bit).

    Every document ends with ``end_id``; one of more than ``capacity`` ids is
    cut into pieces of that size. A null or empty text is its end alone.
    """
    definition = read_definition(tokenizer_file)
    name = f"text encoder {hashlib.sha256(definition.encode()).hexdigest()}"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = kept_in_worker(name, lambda: text_encoder(definition))
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                key, ids = key.as_py(), ids_of(text.as_py() or "").astype("<u4", copy=False).tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut_out = ids[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(cut_out) // 4, cut_out))
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    source = docs.select(F.col(f"`{id_column}`").cast("bigint"), F.col(f"`{text_column}`").cast("string"))
    return source.mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        ["id", "piece", "start", "length", "ids"],
    )


def _tightest_pair(lengths: list[int], left: Mapping[int, int], room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum that ``room`` holds."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    while low <= high:
        both = lengths[low] + lengths[high]
        if both > room or (low == high and left[lengths[low]] < 2):
            high -= 1
            continue
        if best is None or both > sum(best):
            best = lengths[low], lengths[high]
            if both == room:
                break
        low += 1
    return best


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all documents, given how many there are of each length.

    One row per length and kind of bin: length, number of the first document,
    first sequence, documents of this length in each sequence, offset of the
    first of them. Sorted by length and number.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths, taken, places, sequence = sorted(left), Counter(), [], 0
    while lengths:
        content, gap, at = Counter(), capacity, len(lengths)
        while gap and (at := bisect_right(lengths, gap, 0, at)):
            length = lengths[at - 1]
            content[length] = min(gap // length, left[length])
            gap -= length * content[length]
            at -= 1
        if gap:
            smallest = min(content)
            rest = {n: left[n] - content[n] for n in lengths}
            pair = _tightest_pair([n for n in lengths if rest[n]], rest, gap + smallest)
            if pair and sum(pair) > smallest:
                content[smallest] -= 1
                content.update(pair)
                content = +content
        times = min(left[n] // c for n, c in content.items())
        offset = 0
        for length, count in content.items():
            places.append((length, taken[length], sequence, count, offset))
            offset += length * count
            taken[length] += count * times
            left[length] -= count * times
            if not left[length]:
                lengths.remove(length)
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences have no gaps between pieces. An empty table stays empty.
    """
    columns = [F.col(f"piece.{c}") for c in pieces.columns]
    stored = checkpointed(
        pieces.select(F.struct("*").alias("piece"), "length", F.spark_partition_id().alias("block"))
    )
    # Documents of a length are numbered within blocks, so a frequent length is split.
    blocks = checkpointed(stored.groupBy("length", "block").count())
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("length")) - 1
    numbered = (
        stored.withColumn("within", within)
        .join(before, ["length", "block"])
        .select("piece", "length", (F.col("before") + F.col("within")).alias("number"))
    )

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = (np.asarray(x, np.int64) for x in (lengths, numbers))
        table = places.value
        # Numbers stay below 2^50, so length and number make one sorted key.
        at = np.searchsorted((table[:, 0] << 50) + table[:, 1], (length << 50) + number, "right") - 1
        _, first, sequence, count, offset = table[at].T
        turn, slot = np.divmod(number - first, count)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + turn), pa.array(offset + slot * length)], ["sequence_id", "offset"]
        )

    return numbered.withColumn("place", place("length", "number")).select(*columns, "place.*")


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its sequence, offset and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json")).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_documents(spark, table(spark, tables_dir, "documents", "doc_id", "text"), tables_dir)
