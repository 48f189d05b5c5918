"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint holds, bit by bit, the majority of its shingles' hashes;
similar texts differ in few bits. The index has a table for each half of the
fingerprints. Two fingerprints within two bits differ in at most one bit of the
lower half, or not at all in the upper one. So each looks up the small Hamming ball
of its lower half and its upper half as it is, and verifies the complete distance to
what it finds there.

Copies of a much-edited text can crowd one bucket of a table. Their pairs are not
compared. There the other half joins the key: fingerprints within two bits of each
other are both at most one bit away from a common number, at which they meet, and
no number has more than 65 fingerprints next to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from severitas.operators.components import components
from severitas.llm.rows import carried, table
from severitas.operators.joins import sized_lookup
from severitas.session import checkpointed

BITS = 64
SEGMENTS = 2
MAX_BITS = 2
# Fingerprints in a bucket that are compared one by one.
CROWD = 64
SEED = 42
# Hashes whose bits are counted at once, so a very long text needs little memory.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all shingles, repeats included.

    A-Z are lower-cased and words stand between spaces, tabs and line ends. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends])[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    edges = [*range(0, len(starts), BLOCK), len(starts)]
    for i, j in pairwise(edges):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:j], ends[i:j])]
        rows = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return of(text.cast("binary"))


def _flips(bits: int) -> Column:
    """What to flip in a number of so many bits: nothing, or one of them."""
    flips = [0, *(1 << bit for bit in range(bits))]
    return F.array(*[F.lit(f - (f >> 63 << 64)) for f in flips])


def _segments(fingerprint: Column) -> Column:
    width = BITS // SEGMENTS
    return F.array(
        *[
            F.struct(
                F.lit(n).alias("segment"),
                F.shiftrightunsigned(fingerprint, n * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"),
            )
            for n in range(SEGMENTS)
        ]
    )


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within MAX_BITS of each other."""
    tables = nodes.select("fingerprint", F.explode(_segments(F.col("fingerprint"))).alias("s")).select(
        F.col("fingerprint").alias("b"), "s.segment", "s.value"
    )
    crowded, _ = sized_lookup(
        tables.groupBy("segment", "value").count().filter(F.col("count") > CROWD).select("segment", "value", F.lit(True).alias("crowded"))
    )
    # Of two values one bit apart, only the one without that bit looks up the other.
    ball = F.when(F.col("segment") == 0, _flips(BITS // SEGMENTS)).otherwise(F.array(F.lit(0)))
    probes = (
        tables.withColumn("flip", F.explode(ball))
        .filter(F.col("value").bitwiseAND(F.col("flip")) == 0)
        .select(F.col("b").alias("a"), "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        .join(crowded, ["segment", "value"], "left")
    )
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    compared = (
        probes.filter("crowded is null").join(tables, ["segment", "value"]).filter((F.col("a") != F.col("b")) & (apart <= MAX_BITS))
    )
    # Whoever looks into a crowded bucket, those in it included, meets the others at whole numbers.
    meeting = probes.filter("crowded").select("a").distinct().withColumn("flip", F.explode(_flips(BITS)))
    keys = meeting.select(F.col("a").alias("b"), F.col("a").bitwiseXOR(F.col("flip")).alias("key"))
    met = keys.select(F.min("b").over(Window.partitionBy("key")).alias("a"), "b").filter("a < b")
    return compared.select("a", "b").union(met)


def link(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    also: Sequence[str] = (),
) -> DataFrame:
    """``id``, ``fingerprint`` (bigint) and ``component`` of every row, and its columns named in ``also``.

    Rows link when their fingerprints differ in two bits or fewer; a component
    is named by its smallest id. Equal fingerprints are one node, however many
    rows share them. Null and empty texts have fingerprint 0 and link to each
    other. A row without an id links like any other, but its component is null
    when no row in it has an id.
    """
    texts = carried(docs, text_column)
    marked = checkpointed(
        texts.select(
            F.col("row")[id_column].cast("bigint").alias("id"),
            fingerprints(F.col("text"), shingle_words).alias("fingerprint"),
            *[F.col("row")[c].alias(c) for c in also],
        )
    )
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    linked = components(close_fingerprints(nodes)).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    roots = checkpointed(
        nodes.join(linked, "fingerprint", "left").select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    )
    names = roots.groupBy("root").agg(F.min("smallest").alias("component"))
    found = checkpointed(roots.join(names, "root").select("fingerprint", "component"))
    # Both sides come from storage, so Spark can split a fingerprint that most rows share.
    return marked.join(found, "fingerprint").select("id", "fingerprint", "component", *also)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    linked = link(table(spark, tables_dir, "documents", "doc_id", "text"))
    return linked.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group: one with the group's smallest id, or any if no row in it has an id."""
    # Ids may repeat or be missing, so each row gets a key, stored with it to stay the same.
    keyed = checkpointed(
        docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    )
    linked = link(keyed.select("key", "row.doc_id", "row.text"), "key", also=["doc_id"])
    # The smallest of each task goes on, so a group of any size costs little.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("id").alias("key")))
    kept, _ = sized_lookup(linked.groupBy("component").agg(first.alias("first")).select("first.key"))
    return keyed.join(kept, "key", "left_semi").select("row.*")
