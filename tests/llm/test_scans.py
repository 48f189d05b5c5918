"""Licences, secrets, quality rules and urls on small texts, odd ones included."""

import hashlib
import itertools
import math
import re

import pytest

from severitas.llm import licenses, quality, secrets, urls

# Column names that the operators use themselves must not get in their way.
CLASHING = "doc_id bigint, text string, row string, words string, findings string, n_words string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "r", "w", "f", "n") for i, t in enumerate(texts)], CLASHING)


def test_licenses_finds_phrases_and_notices(spark):
    mit = next(t for t in licenses.NOTICES if t.label == "mit")
    opening = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [
        None, "", "All rights reserved. ALL-RIGHTS reserved", "cc x by, CC BY", f"Copyright X\n{mit.notice.upper()}",
        "rights reserved all", "by", "General  Public\nLicense " + "word " * 30000 + "cc by", opening,
    ]
    found = {r["row"]["doc_id"]: r for r in licenses.scan(frame(spark, texts)).collect()}
    places = {i: sorted((p["label"], p["word"]) for p in r["places"]) for i, r in found.items()}
    assert places == {
        0: [], 1: [], 2: [("reserved", 0), ("reserved", 3)], 3: [("cc-by", 3)], 4: [("mit", 2)],
        5: [], 6: [], 7: [("cc-by", 30003), ("gpl", 0)], 8: [("mit", 0)],
    }
    assert found[4]["places"][0]["agreement"] == 1.0 and found[7]["n_words"] == 30005
    assert 0 < found[8]["places"][0]["agreement"] < 0.5
    assert licenses.scan(frame(spark, [])).count() == 0


def test_each_notice_is_found_in_its_own_words(spark):
    found = licenses.scan(frame(spark, [t.notice for t in licenses.NOTICES])).collect()
    for r in found:
        whole = {p["label"] for p in r["places"] if p["agreement"] == 1.0}
        assert licenses.NOTICES[r["row"]["doc_id"]].label in whole


def test_a_template_only_counts_with_all_its_phrases(spark):
    template = licenses.Template("two", "first part stands here and last part there", ("first part", "last part"))
    texts = ["first part stands here and last part there", "and last part there", "first part only", "x part last part",
             "first part was here and last part there", "first part is some words off the last part"]
    found = licenses.scan(frame(spark, texts), templates=[template]).collect()
    assert sorted(r["row"]["doc_id"] for r in found if r["places"]) == [0, 4]


def test_hundreds_of_templates(spark):
    many = [licenses.Template(f"t{i}", f"word{i} of licence {i}", (f"word{i} of licence {i}",)) for i in range(300)]
    scanned = licenses.scan(frame(spark, ["word7 of licence 7, word299 of licence 299", "word8 of licence 9"]), templates=many)
    assert [sorted(p["label"] for p in r["places"]) for r in scanned.sort("row.doc_id").collect()] == [["t299", "t7"], []]


def test_licenses_of_documents_against_plain_search(spark, odd):
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, label) for i in range(len(words)) for label, phrase in phrases.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        expected.append(
            (doc["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in places})))
        )
    found = licenses.document_licenses(spark, odd).collect()
    by_text = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:6] for r in found), key=by_text) == sorted(expected, key=by_text)
    for r in found:
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1
    assert any(n for _, _, n, *_ in expected)


# Keys and passwords here are made up for the test.
KEY, TOKEN = "AKIA" + "Z7" * 8, "0123456789abcdef0123"


def spans(row):
    return [(f["kind"], f["start"], f["end"]) for f in row["findings"]]


def test_secrets_counts_code_points_and_shares_copies(spark):
    texts = [None, "", f"é{KEY}", f"é{KEY}", f'Token = "{TOKEN}" end', "token=short", "token=secret: abcdefghijklmnop"]
    found, _ = secrets.scan(frame(spark, texts))
    by_id = {r["row"]["doc_id"]: spans(r) for r in found.collect()}
    assert by_id == {
        0: [], 1: [], 2: [("access", 1, 21)], 3: [("access", 1, 21)], 4: [("assign", 0, 29), ("hex", 9, 29)], 5: [], 6: [],
    }
    masked = secrets.mask_secrets(spark, frame(spark, texts), "").collect()
    assert {r["text"] for r in masked if r["doc_id"] in (2, 4, 5)} == {"é[secret]", '[secret]" end', "token=short"}
    assert {r["findings"] for r in masked} == {"f"}


def test_private_keys_are_masked_whole(spark):
    # Key bodies here are made up for the test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIE" + "aB3/" * 15, "x+Yz" * 16, "Qw9=="]
    body, headers = "\n".join(lines), f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    whole = [
        f"{begin}\n{body}\n{end}", f"{begin}\r\n{headers}{body}\r\n{end}", f"{begin} {' '.join(lines)} {end}",
        f"{begin}\\n{'\\n'.join(lines)}\\n{end}", f'{begin}\\n" +\n  "{lines[0]}\\n" +\n  "{lines[2]}\\n" +\n  "{end}',
        f"{begin}\n{'\n'.join(lines[:2] * 20000)}\n{end}",
        f"{begin}\n{lines[0]}\n# {'a long comment stands here ' * 9}\n{lines[1]}\n{lines[2]}\n{end}",
        f"{begin}\n{body}", f"{begin}\n{headers}{body}", f"{begin}\n> {lines[0]}\n> {lines[2]}", begin,
    ]
    texts = [f"é before {key}\nand after it" for key in whole]
    prose = f"{begin} opens a key, " + "and many words follow here " * 20 + end
    masked = secrets.mask_secrets(spark, frame(spark, [*texts, prose, f"{whole[0]}\n{whole[0]}"]), "").collect()
    found = {r["doc_id"]: r["text"] for r in masked}
    assert [found[i] for i in range(len(texts))] == ["é before [secret]\nand after it"] * len(texts)
    assert found[len(texts)] == prose.replace(begin, "[secret]")
    assert found[len(texts) + 1] == "[secret]\n[secret]"


def test_secrets_of_documents_against_plain_patterns(spark, odd):
    patterns = {
        "assign": ("(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 0, 18),
        "hex": ("[0-9a-f]+", 0, 0, 16),
    }
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    total = 0
    for r in secrets.document_secrets(spark, odd).collect():
        spans = {
            kind: [m.span() for m in re.finditer(p, texts[r["doc_id"]], flags) if len(m[group]) >= least]
            for kind, (p, flags, group, least) in patterns.items()
        }
        listed = sorted((start, order, end, kind) for order, kind in enumerate(spans) for start, end in spans[kind])
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in listed)
        assert [r[f"n_{kind}"] for kind in spans] == [len(found) for found in spans.values()]
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        total += len(listed)
    assert total > 0


def test_stored_ledger_spares_known_contents(spark, scratch):
    # Made-up secrets.
    table, path = frame(spark, [KEY, KEY, "clean", None]), f"{scratch}/ledger"
    access, hexadecimal = secrets.BASE_RULES[1:]
    rows = lambda found: sorted((r["row"]["doc_id"], r["findings"]) for r in found.collect())
    first, scanned = secrets.scan_with_ledger(table, path, rules=[access])
    assert scanned == 3
    again, scanned = secrets.scan_with_ledger(table, path, rules=[access])
    assert scanned == 0 and rows(again) == rows(first)
    _, scanned = secrets.scan_with_ledger(frame(spark, [KEY, TOKEN]), path, rules=[access])
    assert scanned == 1
    both, scanned = secrets.scan_with_ledger(table, path, rules=[access, hexadecimal])
    assert scanned == 3 and rows(both) == rows(secrets.scan(table, rules=[access, hexadecimal])[0])


def test_secret_ledger_reads_only_new_contents_and_rules(spark):
    old, new = frame(spark, [KEY, "clean"]), frame(spark, [KEY, "clean", TOKEN])
    access, hexadecimal = secrets.BASE_RULES[1:]
    _, ledger = secrets.scan(old, rules=[access])
    found, added = secrets.scan(new, ledger=ledger, rules=[access])
    assert [r["blob"] for r in added.collect()] == [hashlib.sha256(TOKEN.encode()).hexdigest()]
    assert {r["row"]["doc_id"]: spans(r) for r in found.collect()} == {0: [("access", 0, 20)], 1: [], 2: []}
    found, added = secrets.scan(new, ledger=ledger.union(added), rules=[access, hexadecimal])
    assert {tuple(r["rules"]) for r in added.collect()} == {("hex@1",)} and added.count() == 3
    assert {r["row"]["doc_id"]: spans(r) for r in found.collect()} == {0: [("access", 0, 20)], 1: [], 2: [("hex", 0, 20)]}


def brute_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_measures_match_brute_force(spark):
    ten = [f"w{i}" for i in range(10)]
    texts = [None, "", " \n\t", "a b", " ".join(ten * 3), " ".join(ten + ["x"] + ten), " ".join(["a"] * 12),
             "a\nb\na\n\n\na", "é#$ |<>\x0bz", " ".join(ten[:8])]
    rows = {r["row"]["doc_id"]: r for r in quality.measure(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        expected = (len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
                    len(lines) - len(set(lines)), brute_repeats(words))
        assert tuple(rows[i][m] for m in quality.MEASURES) == expected, text


def test_rule_accuracies_are_found_without_labels():
    # Nine good texts in ten; each bad one fails two of three rules.
    patterns = [((1, 1, 1), 900), ((-1, -1, 1), 50), ((1, -1, -1), 50)]
    model = quality.estimate(patterns, 3)
    assert model.probability((1, 1, 1)) > 0.9 > 0.1 > model.probability((-1, -1, 1))
    assert quality.estimate([], 3).good == 0.8


def test_a_rule_that_fails_good_texts_does_not_decide_alone():
    # Nine good texts in ten; the shares of good and of bad texts that each rule fails.
    fails = [(0.05, 0.5)] + [(0.002, 0.3)] * 5
    patterns = []
    for pattern in itertools.product((1, -1), repeat=6):
        good, bad = (math.prod(f[k] if v < 0 else 1 - f[k] for v, f in zip(pattern, fails)) for k in (0, 1))
        patterns.append((pattern, round(100_000 * (0.9 * good + 0.1 * bad))))
    model = quality.estimate(patterns, 6)
    assert abs(model.on_good[0] - 0.95) < 0.005 and abs(model.on_bad[0] - 0.5) < 0.05
    assert model.probability((-1, 1, 1, 1, 1, 1)) > 0.8 > 0.1 > model.probability((-1, -1, 1, 1, 1, 1))


def test_a_fault_that_no_other_rule_sees_still_counts():
    patterns = [((1, 1, 1), 850), ((-1, 1, 1), 80), ((1, -1, -1), 70)]
    model = quality.estimate(patterns, 3)
    assert model.probability((1, 1, 1)) > 0.5 > model.probability((-1, 1, 1))


def test_quality_keeps_good_documents(spark):
    good = [" ".join(f"word{i * 100 + j}" for j in range(80)) for i in range(40)]
    bad = [" ".join(f"w{i}{j}###" for j in range(80)) for i in range(5)]
    kept = quality.keep_good_documents(spark, frame(spark, good + bad), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    assert quality.keep_good_documents(spark, frame(spark, []), "").count() == 0


@pytest.mark.parametrize(("url", "expected"), [
    (None, ("", "", None, "allow")),
    ("no scheme.net/", ("", "", None, "allow")),
    ("http://A.Example.NET/en/1?x", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://example.net/en", ("example.net", "/en", "net/", "block")),
    ("http://example.net", ("example.net", "", None, "allow")),
    ("x://badexample.com/de/", ("badexample.com", "/de/", None, "allow")),
    ("x://example.com/de/#f", ("example.com", "/de/", "example.com/de/", "block")),
])
def test_urls_longest_rule_wins(spark, url, expected):
    table = spark.createDataFrame([(url, "x")], "url string, verdict string")
    assert urls.judge(table, urls.RULES).select("host", "path", "rule", "verdict").first() == expected


def test_equal_url_rules_block():
    both = [urls.Rule("block", "a.b", "/x"), urls.Rule("allow", "a.b", "/x")]
    assert urls.longest_rule(urls.build_trie(both), "a.b", "/xyz")[2] == "block"


def test_verdicts_of_pages_against_plain_rules(spark, odd):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    expected = []
    for page_id, url in pages:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        rule = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
        expected.append((page_id, host, path, rule and "".join(rule), rules.get(rule)))
    found = [tuple(r)[:5] for r in urls.page_verdicts(spark, odd).collect()]
    # Without a rule the verdict is the filter's own.
    assert {v for *_, rule, v in found if rule is None} <= {"allow", "block"}
    decided = [(*r[:4], r[4] if r[3] else None) for r in found]
    assert sorted(decided, key=str) == sorted(expected, key=str) and any(r[3] for r in expected)


def test_quality_of_documents_against_plain_measures(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in documents:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        repeats = brute_repeats(words)
        expected.append(
            (doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
             len(lines) - len(set(lines)), repeats, len(words) < 20 or 100 * repeats > 30 * len(words))
        )
    found = quality.document_quality(spark, odd).collect()
    assert sorted((tuple(r)[:7] for r in found), key=str) == sorted(expected, key=str)
    assert not any(r["kept"] for r in found if r["base_failed"]) and any(r["kept"] for r in found)
