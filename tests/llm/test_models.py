"""Tokens, packing, languages, near copies, neighbours and archives against brute force."""

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from severitas.llm import bpe, language, near_duplicates, neighbors, packing, tokens, warc
from severitas.operators.components import components
from tests.executed import rows_made

TEXTS = [None, "", "a", " \n ", "Hello  world's é", "<|endoftext|> x", "word " * 20000, "x" * 5000]
SCHEMA = "doc_id bigint, text string, row string, ids string, length string"
VOCABULARY = bpe.read_vocabulary(tokens.tokenizer_path("byte_bpe_50k.json"))
REFERENCE = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
PIECES = Tokenizer.from_file(tokens.tokenizer_path("word_bpe_49k.json"))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "r", "i", "l") for i, t in enumerate(texts)], SCHEMA)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aeth  \n's1\x1c²")), max_size=40))
def test_encoding_equals_the_tokenizer(text):
    ids = np.frombuffer(next(bpe.Encoder(VOCABULARY).encode([text])), "<u4").tolist()
    assert ids == REFERENCE.encode(text, add_special_tokens=False).ids


def test_whole_texts_round_trip(spark):
    rows = bpe.decode(bpe.encode(frame(spark, TEXTS), VOCABULARY), VOCABULARY).collect()
    for r in rows:
        text = r["row"]["text"] or ""
        assert (r["ids"], r["decoded"]) == (REFERENCE.encode(text, add_special_tokens=False).ids, text)
    assert len(rows) == len(TEXTS) and bpe.encode(frame(spark, []), VOCABULARY).count() == 0


def test_memory_grows_with_a_word_not_its_square():
    word = "".join(random.Random(6).choices("abcdefgh", k=300_000))
    tracemalloc.start()
    ids = np.frombuffer(next(bpe.Encoder(VOCABULARY).encode([word])), "<u4").tolist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == tokens.text_encoder(tokens.read_definition(tokens.tokenizer_path("byte_bpe_50k.json")))(word).tolist()
    assert peak < 200 * len(word)


def test_digests_of_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = bpe.document_tokens(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        ids = REFERENCE.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = REFERENCE.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(decoded))


def test_pieces_hold_all_tokens(spark):
    rows = packing.token_pieces(frame(spark, TEXTS), tokens.tokenizer_path("word_bpe_49k.json")).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["id"] == i), key=lambda r: r["piece"])
        ids = [n for r in own for n in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == PIECES.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r["length"] == 4096 for r in own[:-1])


def test_packing_has_no_gaps_and_few_sequences(spark):
    draw = random.Random(3)
    lengths = [draw.choice([10, 10, draw.randint(1, 100), 100]) for _ in range(3000)]
    table = spark.createDataFrame([(n, "s") for n in lengths], "length bigint, piece string").repartition(7)
    filled = {}
    for r in packing.pack(table, 100).collect():
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted(n for s in filled.values() for _, n in s) == sorted(lengths)
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.01 * sum(lengths) / 100 + 1
    assert packing.pack(table.limit(0), 100).count() == 0


def test_sequences_of_documents_hold_every_token(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in documents:
        ids = np.array(PIECES.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packing.document_sequences(spark, odd).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected, key=str)
    filled = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in filled.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_two_documents_replace_the_smallest():
    # Greedy takes 6 + 3 of 10; 2 + 2 fill the gap that 3 leaves.
    sequences = {(length, sequence) for length, _, sequence, *_ in packing.plan({6: 1, 3: 1, 2: 2}, 10).tolist()}
    assert sequences == {(6, 0), (2, 0), (3, 1)}


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}
    text = lambda kind: " ".join("".join(draw.choices(syllables[kind], k=3)) for _ in range(draw.randint(3, 200)))
    rows = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    network = language.fit(table.filter("doc_id < 200"), "text", "lang", "doc_id")
    found = language.identify(table.filter("doc_id >= 200"), network).collect()
    assert sum(r["language"] == r["row"]["lang"] for r in found) >= 97
    odd = language.identify(frame(spark, [None, "", "12 !", "ka" * 9000]), network).collect()
    assert [(r["language"], r["score"] > 0) for r in odd] == [("und", False)] * 3 + [("aa", True)]
    assert language.fit(table.limit(0), "text", "lang", "doc_id") is None
    assert {r["language"] for r in language.identify(frame(spark, ["a"]), None).collect()} == {"und"}


def test_documents_without_a_likely_language_go(spark, scratch):
    draw = random.Random(7)
    word = lambda kind: "".join(draw.choices({"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}[kind], k=3))
    rows = [(i, " ".join(word(k) for _ in range(80)), k) for i, k in enumerate(["aa", "bb", "aa"] * 200)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.createDataFrame([*rows, (900, "12 !", "aa"), (901, None, None)], "doc_id bigint, text string, lang string")
    kept = language.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(600))
    network = language.fit_on_documents(spark, scratch)
    scores = {r["row"]["doc_id"]: r["score"] for r in language.identify(docs, network).collect()}
    language_limit = sorted(scores.values())[300]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "LEAST_SCORE", language_limit)
        kept = {r["doc_id"] for r in language.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {i for i, score in scores.items() if score >= language_limit}


def test_training_sample_stays_bounded_without_ids(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, labels: labels)
    rows = [(None, "the same text", "aa")] * 3000 + [(None, f"text {i}", "bb") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = language.fit(table, "text", "lang", "doc_id", sample=300)
    assert labels.count("aa") <= 1 and 200 < labels.count("bb") < 400


def brute_components(pairs):
    name = {n: n for pair in pairs for n in pair}
    for _ in name:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    order = draw.sample(range(60), 60)
    pairs = list(zip(order, order[1:])) + [(100, n) for n in range(101, 130)] + [(200, 201), (7, 7)]
    found = components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == brute_components(pairs)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(pair):
        computed.add(1)
        return pair

    pairs = [(1, 2), (2, 1), (3, 2), (4, 4), (None, 5), (6, 7), (6, 7)]
    links = spark.createDataFrame(spark.sparkContext.parallelize(pairs, 2).map(seen), "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {1: 1, 2: 1, 3: 1, 6: 6, 7: 6}
    assert computed.value == len(pairs)


def test_near_copies_link_within_two_bits(spark):
    draw = random.Random(4)
    base = [f"w{draw.randint(0, 9999)}" for _ in range(400)]
    texts = [None, "", "one", "one", " ".join(base)]
    for _ in range(40):
        copy = list(base)
        copy[draw.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    table = frame(spark, texts)
    table = table.union(table.limit(1)).union(table.filter("doc_id = 2").selectExpr("null", "text", "row", "ids", "length"))
    rows = near_duplicates.link(table).collect()
    prints = [(r["id"], r["fingerprint"] % (1 << 64)) for r in rows]
    pairs = [(a, b) for a, x in prints for b, y in prints if a is not None and b is not None and (x ^ y).bit_count() <= 2]
    expected = brute_components(pairs)
    assert all(r["component"] == expected[2 if r["id"] is None else r["id"]] for r in rows) and len(rows) == len(texts) + 2
    kept = near_duplicates.keep_one_of_each_group(spark, table, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    texts = {i: " ".join(f"w{i}x{j}" for j in range(50)) for i in range(4)}
    # Group 0 was loaded twice, group 1 has some ids, groups 2 and 3 have none.
    rows = [(7, 0), (7, 0), (9, 0), (None, 1), (5, 1), (None, 1), (None, 2), (None, 2), (None, 3)]
    table = spark.createDataFrame([(i, texts[t], "k") for i, t in rows], "doc_id bigint, text string, key string")
    kept = near_duplicates.keep_one_of_each_group(spark, table.repartition(3), "")
    assert kept.columns == table.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == list(zip(texts.values(), [7, 5, None, None]))


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_close_fingerprints_are_connected(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    draw = random.Random(9)
    prints = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        base = draw.getrandbits(64)
        for _ in range(12):
            copy = base
            for bit in draw.sample(range(64), draw.randint(0, 3)):
                copy ^= 1 << bit
            prints.add(copy)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    close = [(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 2]
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == brute_components(close)


def test_few_buckets_are_looked_up(spark):
    draw = random.Random(10)
    prints = {draw.getrandbits(63) for _ in range(500)}
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"))
    assert rows_made(links, "FilterExec") < 50 * len(prints)


def test_groups_of_the_largest_ids(spark):
    ids = [2**62 - 1, 2**62, 2**63 - 1, 2**63 - 2, -(2**63)]
    texts = ["one two three four", "one two three four", "other words", "other words", "alone"]
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    found = {r["id"]: r["component"] for r in near_duplicates.link(table).collect()}
    assert found == dict(zip(ids, [2**62 - 1, 2**62 - 1, 2**63 - 2, 2**63 - 2, -(2**63)]))


def test_fingerprints_are_majorities_of_hashes(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in near_duplicates.document_groups(spark, odd).collect():
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r["doc_id"]])
        words = re.findall("[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["fingerprint"] == f"{bits:016x}"


def test_neighbors_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    points = np.round(draw.normal(size=(1500, 8)), 3)
    points[100:900] = points[50]  # one very common vector
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [None] * 8), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbors.nearest(table, "id % 50 = 0").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["id"]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    assert set(found) == set(range(0, 1500, 50))
    for q, ranks in found.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        assert [ranks[i] for i in range(1, 6)] == np.lexsort((np.arange(1500), -score))[:5].tolist()
    few = neighbors.nearest(table.filter("vec_id < 3"), "id = 0").collect()
    assert len(few) == 2 and neighbors.nearest(table.limit(0), "id = 0").count() == 0


def test_neighbors_of_mixed_lengths_and_sizes(spark):
    rows = [(0, [1e200, 2e200]), (1, [1.0, 2.0]), (2, [1e-200, 2.1e-200]), (3, [1.0, 2.0, 0.0]), (50, [3.0, 1.0, 1.0]), (51, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = [(r["query_id"], r["id"], round(r["score"], 3)) for r in neighbors.nearest(table, "id % 50 = 0").orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1.0), (0, 2, 1.0), (50, 3, 0.674)]


def test_neighbors_recall_at_a_relaxed_factor(spark, sf001):
    found = {(r["query_id"], r["vec_id"]) for r in neighbors.embedding_neighbors(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").orderBy("vec_id").collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    exact = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[q]
        score[q] = -2
        exact |= {(int(ids[q]), int(ids[i])) for i in np.argsort(-score)[:5]}
    assert len(found) == len(exact) and len(found & exact) >= 0.95 * len(exact)


def test_shards_and_batches_do_not_change_the_neighbors(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=4 + i % 2)]) for i in range(1200)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = neighbors.nearest(table, "id % 7 = 0").collect()
    monkeypatch.setattr(neighbors, "SHARD", 100)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        parts = neighbors.nearest(table, "id % 7 = 0").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    ranked = lambda found: sorted((r["query_id"], r["rank"], r["id"]) for r in found)
    assert ranked(parts) == ranked(whole) and len(whole) == 5 * 172


def test_neighbors_at_equal_angles_go_by_id(spark):
    # Scaled copies of one direction, then directions at one angle to the query, in mixed order.
    copies = [(i, [0.1 * (i * 7 % 41 + 1), 0.3 * (i * 7 % 41 + 1), 0.0, 0.0]) for i in range(1, 41)]
    around = [(i, [1.0, 0.0, float(np.cos(i * 7)), float(np.sin(i * 7))]) for i in range(1, 41)]
    for rows, query in ((copies, [0.2, 0.5, 0.0, 0.0]), (around, [1.0, 0.0, 0.0, 0.0])):
        table = spark.createDataFrame([*rows[::-1], (0, query)], "vec_id bigint, embedding array<double>")
        found = neighbors.nearest(table, "id = 0").orderBy("rank").collect()
        assert [r["id"] for r in found] == [1, 2, 3, 4, 5]


def test_loser_tree_merges_sorted_runs():
    draw = random.Random(5)
    runs = [sorted(draw.choices(range(30), k=draw.randint(0, 9))) for _ in range(11)]
    for n in range(12):
        assert list(warc.merge_runs(map(iter, runs[:n]))) == sorted(x for run in runs[:n] for x in run)


def test_archives_give_back_all_pages(spark, scratch):
    long = "é" * 60
    # The last page is made up to look like an archive itself.
    html = [None, "", "short", "short", long, long, long, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9]
    urls = [None, "http://b.org/1", "http://a.org/\r\n2", "", *["http://www.a.org/"] * 4]
    table = spark.createDataFrame([(i, u, h, "t") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id bigint, url string, html string, type string").repartition(3)
    warc.write(table, f"{scratch}/archives", "run1")
    records = warc.read(spark, f"{scratch}/archives", "run1")
    found = {r["id"]: r for r in records.collect()}
    assert {i: r["refers_to"] for i, r in found.items() if r["type"] == "revisit"} == {5: 4, 6: 4}
    for i, text in enumerate(html):
        assert found[i]["payload_bytes"] == len((text or "").encode())
        assert found[i]["type"] == "revisit" or bytes(found[i]["payload"]) == (text or "").encode()
    keys = [(r["url_key"], r["date"], r["id"]) for r in warc.index(records).collect()]
    assert keys == sorted(keys) and len(keys) == len(html)


def test_archived_pages_against_plain_digests(spark, odd, monkeypatch):
    monkeypatch.setattr(warc, "RANGE", 50)
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    first, expected = {}, []
    for p in pages:
        payload = (p["html"] or "").encode()
        if len(payload) >= 100 and p["page_id"] is not None:
            first[payload] = min(p["page_id"], first.get(payload, p["page_id"]))
    for p in pages:
        payload = (p["html"] or "").encode()
        refers_to = first.get(payload)
        refers_to = None if refers_to == p["page_id"] else refers_to
        kind = "response" if refers_to is None else "revisit"
        expected.append((p["page_id"], len(payload), hashlib.sha256(payload).hexdigest(), kind, refers_to))
    found = warc.archived_pages(spark, odd)
    rows = found.collect()
    assert found.rdd.getNumPartitions() == -(-len(pages) // 50)
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)


def test_archives_without_pages(spark, scratch):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write(table, f"{scratch}/archives", "run1")
    assert warc.index(warc.read(spark, f"{scratch}/archives", "run1")).count() == 0
