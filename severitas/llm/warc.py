"""Web archives: write captures as WARC records, read them back, index them.

Spark's text writer stores the records, one file a task, so a lost executor
leaves no half archive. Record ids begin with an id that is new for each run;
no payload can contain it, and so it marks where the next record begins, also
for readers that start in the middle of a file.

The index is an external merge. Each archive is a run of captures sorted by url
key and time; each range of url keys merges its runs with a loser tree, and the
ranges in order hold all capture histories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.rows import ascii_lower, table
from severitas.operators.joins import sized_lookup
from severitas.session import checkpointed, shared_dir

END = "\r\n"
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
# Captures that one task merges, on average; more captures make more ranges.
RANGE = 100_000
# Pages without a capture time are dated so.
UNDATED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _start(run: str) -> str:
    return f"WARC/1.1{END}WARC-Record-ID: <urn:capture:{run}:"


def write(
    pages: DataFrame,
    folder: str,
    run: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: Column | None = None,
) -> None:
    """Write one record per row to a new ``folder``.

    Of equal payloads of at least LEAST_REVISIT bytes, the one with the smallest
    id becomes a response and the others revisits of it, without a payload. A
    null payload is empty; a null url becomes ``about:blank``, and line ends in
    urls become spaces. Repeated rows become records of their own.
    """
    payload = F.coalesce(F.col(f"`{payload_column}`"), F.lit(""))
    captures = pages.select(
        F.col(f"`{id_column}`").cast("bigint").alias("id"),
        F.regexp_replace(F.coalesce(F.col(f"`{url_column}`"), F.lit("about:blank")), "[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload, 256).alias("digest"),
        F.coalesce(date if date is not None else F.lit(None), F.lit(UNDATED)).alias("date"),
    )
    copied = (
        captures.filter(F.col("bytes") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    lookup, _ = sized_lookup(copied.select("digest", "first"))
    first = F.when(F.col("id") != F.col("first"), F.col("first"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "bytes", F.lit(END * 2))
    block = F.when(first.isNull(), F.concat(head, "payload")).otherwise(head)
    fields = {
        "WARC-Type": F.when(first.isNull(), "response").otherwise("revisit"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": F.col("date"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(first.isNotNull(), REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit(f"<urn:capture:{run}:"), first, F.lit(">")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    # A field without a value is left out.
    lines = F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in fields.items()])
    record = F.concat(F.lit(_start(run)), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(f">{END}"), lines, F.lit(END), block)
    captures.join(lookup, "digest", "left").select(record.alias("value")).write.option("lineSep", END * 2).text(folder)


def read(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The records of archives written in ``run``: header fields, payload and its digest.

    ``payload`` is null for revisits; ``digest`` is computed anew for responses.
    ``archive`` is the file.
    """
    records = spark.read.option("lineSep", _start(run)).text(folder).select(
        "value", F.col("_metadata.file_path").alias("archive")
    ).filter(F.length("value") > 0)
    header = F.substring_index("value", END * 2, 1)

    def value_of(name: str) -> Column:
        return F.regexp_extract("header", f"\r\n{name}: ([^\r\n]*)", 1)

    parts = records.select("archive", header.alias("header"), F.col("value").cast("binary").alias("bytes"))
    placed = parts.select(
        "archive",
        "header",
        F.substring("bytes", F.octet_length("header") + 5, value_of("Content-Length").cast("int")).alias("block"),
    )
    http = F.substring_index(F.col("block").cast("string"), END * 2, 1)
    size = F.regexp_extract(http, "Content-Length: ([0-9]+)", 1).cast("bigint")
    body = F.substring("block", F.octet_length(http) + 5, size.cast("int"))
    response = value_of("WARC-Type") == "response"
    return placed.select(
        "archive",
        F.regexp_extract("header", "^([0-9-]+)>", 1).try_cast("bigint").alias("id"),
        value_of("WARC-Target-URI").alias("url"),
        value_of("WARC-Date").alias("date"),
        value_of("WARC-Type").alias("type"),
        F.regexp_extract(value_of("WARC-Refers-To"), ":([0-9-]+)>", 1).try_cast("bigint").alias("refers_to"),
        size.alias("payload_bytes"),
        F.when(response, F.sha2(body, 256)).otherwise(F.substring_index(value_of("WARC-Payload-Digest"), ":", -1)).alias("digest"),
        F.when(response, body).alias("payload"),
    )


def url_key(url: Column) -> Column:
    """Host labels from the right, then the rest: a site's pages sort next to each other."""
    host = ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    rest = F.regexp_extract(url, "://[^/?#]*(.*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), rest)


def merge_runs(runs: Iterable[Iterator]) -> Iterator:
    """Merge sorted runs with a loser tree.

    Each inner node remembers the run that lost there. After a run's item is
    taken, its next one only plays the losers on its way up.
    """
    runs = list(runs)
    size = len(runs)
    if not size:
        return
    done = (1,)
    heads = [next(((0, item) for item in run), done) for run in runs]
    losers, winner = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winner[1] if size > 1 else 0
    while heads[best] != done:
        yield heads[best][1]
        heads[best] = next(((0, item) for item in runs[best]), done)
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def index(records: DataFrame) -> DataFrame:
    """Captures in order of ``url_key``, ``date`` and id, over all archives.

    Partitions follow each other in order, and a url with very many captures
    may span several. Payloads are left in the archives, which are read once.
    """
    columns = ["url_key", "date", "id", "archive", "type", "refers_to", "payload_bytes", "digest"]
    keys = checkpointed(records.withColumn("url_key", url_key(F.col("url"))).select(*columns))
    order = ["url_key", "date", "id"]
    ranges = -(-keys.count() // RANGE) or 1
    runs = keys.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    names = runs.schema.names

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        # A null id sorts first; the row number makes items unique.
        ids = [(i is not None, i or 0) for i in table["id"].to_pylist()]
        items = zip(table["url_key"].to_pylist(), table["date"].to_pylist(), ids, range(len(table)))
        archives = table["archive"].to_pylist()
        by_archive = [list(run) for _, run in groupby(items, key=lambda item: archives[item[3]])]
        merged = table.take([item[3] for item in merge_runs(map(iter, by_archive))])
        yield from merged.select(names).combine_chunks().to_batches(max_chunksize=10_000)

    return runs.mapInArrow(merge, runs.schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back, in index order."""
    run = str(uuid.uuid4())
    folder = f"{shared_dir(spark)}/severitas/archives/{run}"
    write(table(spark, tables_dir, "pages", "page_id", "url", "html"), folder, run)
    return index(read(spark, folder, run)).select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
        "url_key",
    )
