"""How far the sources of a corpus differ in the words they use, language by language.

A translation table lower-cases the letters of a text and turns every separator
into a blank in one pass; splitting at blanks gives its words. Each task adds up
the counts of its documents before anything is sent, so what travels grows with
the number of different words, not with the text.

Frequencies are smoothed parts per thousand million. All arithmetic is on whole
numbers, so results are the same under any partitioning.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from severitas.llm.rows import table
from severitas.operators.joins import sized_lookup
from severitas.session import checkpointed

# Letters and all bytes of characters beyond ASCII stay; A-Z become a-z, the rest blanks.
WORD_BYTES = bytes(
    b + 32 if chr(b) in string.ascii_uppercase else b if chr(b) in string.ascii_lowercase or b > 0x7F else 0x20
    for b in range(256)
)
MIN_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# Bytes of text whose words are held as a list at once.
CHUNK = 1 << 20
# Different words that a task counts before it hands the counts on (about 200 MB).
HELD_WORDS = 800_000
ROWS_A_BATCH = 50_000
# Cells of the arrays that compare sources.
CELLS = 1 << 20


def word_counts(text: bytes) -> Counter[bytes]:
    """How often each word stands in a UTF-8 text."""
    blanked, counts, at = text.translate(WORD_BYTES), Counter(), 0
    while at < len(blanked):
        end = blanked.find(b" ", at + CHUNK)
        end = len(blanked) if end < 0 else end
        counts.update(blanked[at:end].split())
        at = end
    return counts


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            uses, documents = groups[lang.as_py(), source.as_py()]
            counts = word_counts(text.as_py())
            held -= len(uses)
            uses.update(counts)
            documents.update(counts.keys())
            held += len(uses)
            if held > HELD_WORDS:
                yield from _count_rows(groups)
                groups.clear()
                held = 0
    yield from _count_rows(groups)


def _count_rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The counts as rows; each group also has one for the empty word, so that none is lost."""
    rows = (
        (lang, source, term, n, documents[term])
        for (lang, source), (uses, documents) in groups.items()
        for term, n in [(b"", 0), *uses.items()]
    )
    kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
    while part := list(islice(rows, ROWS_A_BATCH)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*part), kinds)], ["lang", "source", "term", "n", "docs"]
        )


def _frequencies(counts: np.ndarray, totals: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + UNIT * (count + 2) / (total + 2 * terms), rounded down.

    Divided three digits at a time, since counts of a large corpus times UNIT exceed 64 bits.
    """
    whole = totals + 2 * terms
    found, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        found = found * 1000 + digits
    return 1 + found


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """For each source: its distances to all sources of the language, summed over the
    terms of this task, and the terms that set it apart most in each batch.

    Holds one number for each pair of sources, as the result does.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            size = len(rows.column("counts")[0])
            step = max(1, CELLS // size)
            for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                column = lambda name: part.column(name).to_numpy().reshape(-1, 1)
                table = lambda name: part.column(name).flatten().to_numpy().reshape(-1, size)
                own = _frequencies(table("counts"), table("totals"), column("terms"))
                usual = _frequencies(column("n"), column("total"), column("terms"))
                found = sums.setdefault(lang, np.zeros((size, size), np.int64))
                for i in range(size):
                    found[i] += _distances(own, own[:, i : i + 1]).sum(axis=0)
                yield from _typical(lang, part.column("term"), table("counts"), own, usual, top)
    for lang, found in sums.items():
        yield _compared(lang, [(i, None, values.tolist()) for i, values in enumerate(found)])


def _typical(lang: str, terms: pa.Array, counts: np.ndarray, own: np.ndarray, usual: np.ndarray, top: int):
    value = np.where((counts > 0) & (own > usual), _distances(own, usual), -1)
    words = np.array([t.encode() for t in terms.to_pylist()], object)
    place = np.empty(len(words), np.int64)
    place[np.argsort(words)] = np.arange(len(words))
    rows = []
    for i in range(value.shape[1]):
        best = np.lexsort((place, -value[:, i]))[:top]
        rows += [(i, words[at].decode(), [int(value[at, i])]) for at in best if value[at, i] >= 0]
    if rows:
        yield _compared(lang, rows)


def _compared(lang: str, rows: list[tuple[int, str | None, list[int]]]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), pa.list_(pa.int64()))
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), *columns], ["lang", "a", "item", "values"])


def audit(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Terms found in ``min_documents`` documents of a language count there. Rows of
    part ``pair`` give the distance to each other source of the language, rows of
    part ``term`` the ``top_terms`` terms that the source uses more than the
    language does, by their share of that distance. The largest value has rank 1;
    equal values go by item.

    Nulls count as empty strings, repeated rows each time. A source without any
    such term has no terms but its distances, which are 0 where a language has
    no terms at all. An empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    columns = [text(lang_column).alias("lang"), text(source_column).alias("source")]
    counted = docs.select(*columns, text(text_column).cast("binary").alias("text")).mapInArrow(
        _add_up, "lang string, source string, term binary, n bigint, docs bigint"
    )
    # Tasks have added up their documents, so one shuffle by term serves both sums.
    by_source = (
        counted.repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    # One entry for each source that uses the term, however many documents do.
    terms = checkpointed(
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .filter((F.col("docs") >= min_documents) | (F.length("term") == 0))
        .select("lang", F.col("term").cast("string").alias("term"), "n", "uses")
    )
    totals = (
        terms.select("lang", F.explode("uses").alias("use"))
        .groupBy("lang", "use.source")
        .agg(F.sum("use.n").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
    )
    sizes = terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    langs, _ = sized_lookup(totals.join(sizes, "lang"))

    own = F.map_from_entries("uses")
    counts = F.transform("sources.source", lambda s: F.coalesce(F.try_element_at(own, s), F.lit(0)))
    compared = checkpointed(
        terms.filter("term != ''")
        .join(langs, "lang")
        .select("lang", "term", "n", "total", "terms", counts.alias("counts"), F.col("sources.total").alias("totals"))
        .mapInArrow(lambda batches: _compare(batches, top_terms), "lang string, a int, item string, values array<bigint>")
    )
    names = langs.select("lang", "sources.source", F.posexplode("sources.source").alias("a", "name"))
    sums = (
        compared.filter("item is null")
        .select("lang", "a", F.posexplode("values").alias("b", "value"))
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    pairs = names.select("lang", "a", "name", F.posexplode("source").alias("b", "item")).filter("a != b")
    distances = pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", F.col("name").alias("source"), F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    typical = compared.filter("item is not null").join(names.select("lang", "a", "name"), ["lang", "a"]).select(
        "lang", F.col("name").alias("source"), F.lit("term").alias("part"), "item", F.col("values")[0].alias("value")
    )
    # Each task passes on its first terms only, so no source's terms meet in one.
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return distances.withColumn("rank", rank).union(typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents: distances between sources, and the terms that set each apart."""
    return audit(table(spark, tables_dir, "documents", "text", "lang", "source"))
