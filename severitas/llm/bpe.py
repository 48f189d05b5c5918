"""Byte-level BPE encoding over a trie of words, and its decoding.

Whatever follows a prefix, the encoding of the prefix itself ends in one token,
and that token is fixed by the token before it: two neighbours are right if no
merge could have joined them earlier. So a word's encoding is known from the
last token of each of its prefixes. New words are sorted, which walks their
trie depth-first: a word keeps the last tokens of the prefix that it shares
with the word before, and only computes the rest.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from severitas.llm.rows import carried, kept_in_worker, table
from severitas.llm.tokens import byte_letters, tokenizer_path

# How the tokenizer splits a text into words: English endings, then letters, digits
# or other characters with at most one space before them, then white space. This
# form holds for the PLAIN characters, Latin letters and signs; texts with others
# are split by the tokenizer's own splitter.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
PLAIN = r"[\x00-\x1B\x20-\x7F\xA0-\xB1\xB4-\xB8\xBA\xBB\xBF-\u0241\u2010-\u2027\u20AC]*"
# No word crosses the edges of these stretches. Where every space has a word right
# after it, they are simply what begins at each space.
STRETCHES = r" ?[\S\x1C-\x1F]+|[^\S\x1C-\x1F]+(?![\S\x1C-\x1F])|[^\S\x1C-\x1F]+"
WIDE_SPACE = r" (?:\s|$)|\0"
# Bytes of stretches and their ids that a task remembers, each with about as much for the entry.
REMEMBERED = 60 << 20
ENTRY = 150
# Characters of text whose new words are learned together.
GROUP = 2_000_000
# Pairs of tokens that a task remembers as apart or not (about 50 MB).
REMEMBERED_PAIRS = 500_000


class Vocabulary:
    """Tokens and merges of a byte-level BPE definition in JSON."""

    def __init__(self, definition: str):
        self.digest = hashlib.sha256(definition.encode()).hexdigest()
        parts = json.loads(definition)
        letters = byte_letters()
        model = parts["model"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in plain.items()}
        self.ids = {b: i for i, b in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # token -> left, right, rank of their merge
        for rank, (left, right) in enumerate(model["merges"]):
            pair = plain[left], plain[right]
            self.ranks[pair] = rank
            self.halves.setdefault(plain[left + right], (*pair, rank))
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[int, bool] = {}
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens on the way from the outermost byte to ``token``, each with the rank that ends it."""
        if (token, side) not in self.edges:
            steps, ends, at = [], float("inf"), token
            while True:
                steps.append((at, ends))
                if at not in self.halves:
                    break
                ends, at = self.halves[at][2], self.halves[at][side]
            self.edges[token, side] = steps[::-1]
        return self.edges[token, side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging would leave the two tokens as they are, side by side."""
        pair = left << 20 | right
        if pair not in self.apart:
            self.apart[pair] = self._stay_apart(self.edge(left, 1), self.edge(right, 0))
        return self.apart[pair]

    def _stay_apart(self, lefts: list[tuple[int, float]], rights: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            joined = self.ranks.get((a, b), float("inf"))
            # Of merges of one rank, the leftmost comes first.
            if joined < a_ends and joined <= b_ends and joined != float("inf"):
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word and its packed ids, in the order of a depth-first walk of their trie."""
        ids, apart, packed, longest = self.ids, self.apart, self.packed, self.longest
        # For each prefix of the word at hand: its last token and where that begins.
        last, begins, before = [-1], [0], b""
        for text in sorted(words):  # the order of their bytes too
            if len(apart) > REMEMBERED_PAIRS:
                apart.clear()
            word, shared = text.encode(), 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token can end here; it is found soonest among the short ones.
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    left = last[start]
                    fits = left < 0 or apart.get(left << 20 | token)
                    if fits or fits is None and self.stay_apart(left, token):
                        last.append(token)
                        begins.append(start)
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")
            found, at = [], len(word)
            while at:
                found.append(packed[last[at]])
                at = begins[at]
            yield text, b"".join(reversed(found))
            before = word


class Encoder:
    """Encodes texts; remembers stretches of text up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.plain, self.words = re.compile(PLAIN), re.compile(WORDS)
        self.stretches, self.wide = re.compile(STRETCHES), re.compile(WIDE_SPACE)
        special = map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        self.special = re.compile(f"({'|'.join(special)})") if vocabulary.special else None

    def split_words(self, stretch: str) -> list[str]:
        if stretch in self.vocabulary.special:
            return [stretch]
        if self.plain.fullmatch(stretch):
            return self.words.findall(stretch)
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return [stretch[a:b] for _, (a, b) in splitter.pre_tokenize_str(stretch)]

    def split(self, text: str) -> list[str]:
        """Stretches that begin at a space or special token; no word crosses their edges."""
        parts = self.special.split(text) if self.special else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            elif self.wide.search(part):
                found += self.stretches.findall(part)
            else:
                found += part.replace(" ", "\0 ").split("\0")
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers.

        Texts are taken in groups, whose new words make one trie.
        """
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split).difference(self.known))
        known = self.known
        for stretches in split:
            yield b"".join([known[s] for s in stretches])
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0

    def learn(self, stretches: set[str]) -> None:
        known, special, packed = self.known, self.vocabulary.special, self.vocabulary.packed
        # Letters after at most one space are a word by themselves.
        single = {s for s in stretches if s.isascii() and s.lstrip(" ").isalpha()}
        split = {s: self.split_words(s) for s in stretches.difference(single)}
        words = single.union(*split.values())
        ids = {w: packed[special[w]] if w in special else known[w] for w in words if w in special or w in known}
        ids.update(self.vocabulary.encode_words(words.difference(ids)))
        known.update((s, ids[s]) for s in single)
        known.update((s, b"".join([ids[w] for w in parts])) for s, parts in split.items())
        self.held += sum(len(s) + len(known[s]) + ENTRY for s in stretches)


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    with open(tokenizer_file, encoding="utf-8") as file:
        return Vocabulary(file.read())


def small_parts(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that results do not pile up in memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _ids_array(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))


def _texts(tokens: dict[int, bytes], ids: pa.Array) -> pa.Array:
    # Through numpy, as Arrow turns numbers into Python's ten times slower.
    lists = (i.values.to_numpy().tolist() if i.is_valid else () for i in ids)
    texts = (b"".join([tokens[i] for i in one]) for one in lists)
    return pa.array([t.decode(errors="replace") for t in texts], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``row`` and ``ids`` (array of int) of its whole text; null counts as empty.

    The strings of special tokens become these tokens wherever they stand. With
    ``decoded`` the ids are turned back as well, in the same task.
    """
    name = f"encoder {vocabulary.digest}"
    kind = "struct<ids:array<int>,decoded:string>" if decoded else "struct<ids:array<int>>"

    @F.arrow_udf(kind)
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_in_worker(name, lambda: Encoder(vocabulary))
        for part in small_parts(batches):
            ids = _ids_array(list(encoder.encode(t.as_py() for t in part)))
            if decoded:
                yield pa.StructArray.from_arrays([ids, _texts(encoder.vocabulary.bytes, ids)], ["ids", "decoded"])
            else:
                yield pa.StructArray.from_arrays([ids], ["ids"])

    # Marked as not repeatable, so that Spark encodes a text once, not once for each use.
    encoded = carried(docs, text_column).select("row", ids_of.asNondeterministic()("text").alias("encoded"))
    return encoded.select("row", "encoded.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids; bytes that are no UTF-8 become U+FFFD."""
    tokens = vocabulary.bytes

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in small_parts(batches):
            yield _texts(tokens, part)

    return encoded.select("*", text_of(ids_column).alias("decoded"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_50k.json"))
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    return encode(docs, vocabulary, decoded=True).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
