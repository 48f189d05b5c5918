"""Token ids of whole texts, from the JSON definitions of public BPE tokenizers.

A definition's merges run in tiktoken, several times faster than in the
tokenizers library, and give the same ids: both join the pair of lowest rank
first. Texts that the two libraries could split in different ways are left to
the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Byte-level text in pieces: English endings, then letters, digits or signs with at
# most one space before them, then white space.
BYTE_LEVEL_PIECES = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lower-case words of tokenizers that drop white space: endings, letters, single digits, signs.
WORDS = r"""'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+"""
# Latin letters, digits and common signs, which this pattern splits as the tokenizer does.
PLAIN = r"[\t\n\r\x20-\x7E\xA1-\xA9\xAB-\xB1\xB4-\xB8\xBB\xBF-Ɂ‐-‧€]*"
# Stands for the end of a word; no plain text holds it.
WORD_END = "\x01"


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    are the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (unsigned 32-bit), no special tokens added.

    The strings of special tokens in a text become these tokens.
    """
    parts = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    suffix, letters = parts["model"]["end_of_word_suffix"] or "", byte_letters()
    end = WORD_END.encode() if suffix else b""

    def raw(token: str) -> bytes:
        word = token.removesuffix(suffix) if suffix else token
        return bytes(letters[c] for c in word) + (end if word != token else b"")

    ranks = {raw(t): i for t, i in parts["model"]["vocab"].items() if t not in special}

    def exactly(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    if not suffix:
        merges = tiktoken.Encoding(
            "byte level", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=special
        )

        def by_bytes(text: str) -> np.ndarray:
            try:
                return merges.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space too long for the splitter
                return exactly(text)

        return by_bytes

    merges = tiktoken.Encoding(
        "words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}
    )
    words, plain = re.compile(WORDS), re.compile(PLAIN)

    def by_words(text: str) -> np.ndarray:
        if not plain.fullmatch(text) or any(s in text for s in special):
            return exactly(text)
        found = words.findall(text.lower())
        return merges.encode_to_numpy(WORD_END.join([*found, ""]))

    return by_words
