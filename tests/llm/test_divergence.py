"""Distances between sources and their typical terms against a plain computation."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from severitas.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, item string, value string, n string"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return WORD.findall(lowered)


def plain_audit(rows, min_documents=10, top=10):
    rows = [tuple(v or "" for v in r[:3]) for r in rows]
    out = []
    for lang in {r[1] for r in rows}:
        own = [(Counter(words(t)), s) for t, l, s in rows if l == lang]
        documents = Counter(w for counts, _ in own for w in counts)
        kept = sorted(w for w, n in documents.items() if n >= min_documents)

        def shares(texts):
            counts = sum(texts, Counter())
            total = sum(counts[w] for w in kept)
            return {w: (counts[w], 1 + 10**9 * (counts[w] + 2) // (total + 2 * len(kept))) for w in kept}

        distance = lambda p, q: (p - q) * (p - q) // (p + q)
        everywhere = shares([c for c, _ in own])
        each = {s: shares([c for c, t in own if t == s]) for s in {s for _, s in own}}
        for source, mine in each.items():
            pairs = [
                (-sum(distance(mine[w][1], other[w][1]) for w in kept), item.encode(), item)
                for item, other in each.items()
                if item != source
            ]
            terms = [
                (-distance(p, everywhere[w][1]), w.encode(), w) for w, (n, p) in mine.items() if n and p > everywhere[w][1]
            ]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


@given(st.text(st.sampled_from("aBZé@[`{z \n\x7f\x0019ß日"), max_size=60))
def test_words_of_a_text(text):
    assert {w.decode(): n for w, n in divergence.word_counts(text.encode()).items()} == Counter(words(text))


def test_words_across_chunks(monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", 7)
    assert divergence.word_counts(b"one Two three " * 50 + b"x" * 40) == {b"one": 50, b"two": 50, b"three": 50, b"x" * 40: 1}


def test_frequencies_of_huge_counts():
    draw = random.Random(3)
    for _ in range(300):
        terms, total = draw.randint(1, 10**6), draw.randint(0, 10 ** draw.randint(1, 15))
        count = draw.randint(0, total)
        found = divergence._frequencies(*(np.array([x], np.int64) for x in (count, total, terms)))
        assert found.tolist() == [1 + 10**9 * (count + 2) // (total + 2 * terms)]


def test_audit_equals_a_plain_computation(spark):
    draw = random.Random(8)
    vocabulary = ["the", "The", "of", "éa", "Éa", "x1y", "rare", "日本", "end.", "zz"]
    rows = [
        (" ".join(draw.choices(vocabulary, range(1, 11), k=draw.randint(0, 25))), draw.choice(["en", "en", "de"]), draw.choice("abcd"))
        for _ in range(300)
    ]
    rows += [(None, "en", "silent"), ("", None, None), ("few words here", "fr", "one"), ("other", "fr", "two"), (None, None, "b")]
    rows += rows[:20]
    table = spark.createDataFrame([(*r, "i", "v", "n") for r in rows], SCHEMA).repartition(6)
    found = divergence.audit(table)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows)
    assert divergence.audit(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents_of_a_folder(spark, scale, request):
    folder = request.getfixturevalue("odd" if scale == "odd" else "sf0001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, divergence.source_divergence(spark, folder).collect())) == plain_audit(rows)


def test_counts_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_WORDS", 3)
    texts = [b"a b c", b"d e", b"a", b"f"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 4), pa.array(["s"] * 4), pa.array(texts)], ["lang", "source", "text"])
    total = Counter()
    for part in divergence._add_up(iter([batch])):
        for row in part.to_pylist():
            total[row["term"]] += row["n"]
    assert +total == {b"a": 2, b"b": 1, b"c": 1, b"d": 1, b"e": 1, b"f": 1}
