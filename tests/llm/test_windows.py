"""Fast token ids equal the tokenizers' own; concatenated documents lose no token and need no padding."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from severitas.llm import tokens, windows

BYTES = tokens.tokenizer_path("byte_bpe_50k.json")
WORDS = tokens.tokenizer_path("word_bpe_49k.json")
PAIRS = [(Tokenizer.from_file(p), tokens.text_encoder(tokens.read_definition(p))) for p in (BYTES, WORDS)]
SCHEMA = "doc_id bigint, text string, ids string, length string, block string"


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aethTH  \n's1.,\x01Σİ²")), max_size=40))
def test_ids_equal_the_tokenizers(text):
    for reference, encode in PAIRS:
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 50_000, " " * 300_000 + "x", "." * 50_000, "<|endoftext|> it's<|startoftext|>"])
def test_ids_of_odd_texts(text):
    for reference, encode in PAIRS:
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_tail_sequences_are_powers_of_two():
    for total in range(0, 600):
        starts = [*windows.tail_starts(total, 64), total]
        lengths = np.diff(starts).tolist()
        assert starts[0] == total // 64 * 64 and all(n & (n - 1) == 0 and 0 < n < 64 for n in lengths)


def sequences(rows):
    """Pieces by sequence, in order, after checking that they leave no gap."""
    found = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        pieces = found.setdefault(r["sequence_id"], [])
        assert r["offset"] == sum(p["length"] for p in pieces)
        pieces.append(r)
    return found


@pytest.mark.parametrize("capacity", [7, 64, 100_000])
def test_every_token_lies_in_one_piece(spark, scratch, capacity):
    draw = random.Random(capacity)
    texts = [None, "", "word " * 3000, *(" ".join(draw.choices(["one", "two,", "zéro", "\n"], k=draw.randint(0, 60))) for _ in range(150))]
    rows = [(i, t, "i", "l", "b") for i, t in enumerate(texts)] + [(None, "no id", "i", "l", "b"), (5, texts[5], "i", "l", "b")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    windows.token_streams(table, BYTES).write.parquet(f"{scratch}/streams")
    found = windows.cut(spark.read.parquet(f"{scratch}/streams"), capacity).collect()
    parts = {}
    for r in found:
        parts.setdefault(r["id"], []).append(r)
    for key, text, *_ in rows:
        expected = [*PAIRS[0][0].encode(text or "", add_special_tokens=False).ids, 1]
        copies = 2 if key == 5 else 1
        own = sorted(parts[key], key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == copies * len(expected) == copies * own[0]["doc_tokens"]
        for r in own:
            assert np.frombuffer(r["ids"], "<u4").tolist() == expected[r["start"] : r["start"] + r["length"]]
    lengths = [sum(p["length"] for p in pieces) for _, pieces in sorted(sequences(found).items())]
    full = sum(lengths) // capacity
    assert lengths[:full] == [capacity] * full and all(n & (n - 1) == 0 for n in lengths[full:])


def test_documents_of_a_folder(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = windows.document_windows(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        ids = np.array([*PAIRS[0][0].encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1], "<u4")
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    lengths = [sum(p["length"] for p in pieces) for pieces in sequences(rows).values()]
    assert all(n == windows.CAPACITY or n & (n - 1) == 0 for n in lengths)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert windows.document_windows(spark, scratch).count() == 0
