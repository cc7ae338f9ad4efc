"""Byte-level BPE ids of many texts, each distinct word encoded once.

The tokenizers handled here split a text into words before merging, and a
space always belongs to the word that follows it.  So a text can be cut before
every space that a word follows without changing its ids, and the ids of the
pieces, kept by word, are joined.  Added tokens of the tokenizer file, such as
an end-of-text mark, are recognised inside texts before anything else.

A tokenizer is given as the JSON text of a ``tokenizers`` file.  Its vocabulary
is handed to ``tiktoken``, which gives the same ids in a fraction of the time.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

#: Words whose ids a process remembers at most.
REMEMBERED_WORDS = 100_000

BEFORE_WORD = re.compile(r"(?= \S)")

#: How the tokenizer cuts a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The ids of the byte strings that a byte-level tokenizer file lists.

    Such files write printable bytes as themselves and the others, in order,
    as the characters from U+0100 on.  Special tokens are left out.
    """
    tokenizer = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, word)): i
            for word, i in tokenizer["model"]["vocab"].items() if word not in special}


class WordIds(dict):
    """Ids of ``prefix + word`` as unsigned 32-bit bytes; None for a word whose
    space belongs to the white space around it."""

    def __init__(self, encoding: tiktoken.Encoding, prefix: str) -> None:
        super().__init__()
        self.encode, self.prefix = encoding.encode_ordinary, prefix

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        apart = self.prefix and (not word or word[0].isspace())
        self[word] = ids = None if apart else array("I", self.encode(self.prefix + word)).tobytes()
        return ids


def added_ids(tokenizer_json: str) -> dict[str, bytes]:
    """The tokens that a tokenizer file adds to its vocabulary, with their ids."""
    added = json.loads(tokenizer_json)["added_tokens"]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: array("I", [t["id"]]).tobytes() for t in added}


class TextEncoder:
    """Encodes whole texts, with the ids of added tokens that stand in them."""

    def __init__(self, tokenizer_json: str) -> None:
        self.added = added_ids(tokenizer_json)
        # Of two that begin alike, the longer one counts.
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        encoding = tiktoken.Encoding("words", pat_str=WORD_PATTERN, special_tokens={},
                                     mergeable_ranks=vocabulary(tokenizer_json))
        self.first, self.following = WordIds(encoding, ""), WordIds(encoding, " ")

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers."""
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += [self.encode_plain(text[at:mark.start()]), self.added[mark[0]]]
            at = mark.end()
        return b"".join([*ids, self.encode_plain(text[at:])])

    def encode_plain(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = [self.following[w] for w in words]
        if None in ids:
            first, *pieces = BEFORE_WORD.split(text)
            ids = [self.following[piece[1:]] for piece in pieces]
        return self.first[first] + b"".join(ids)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The process's encoder, which keeps its words from task to task."""
    return TextEncoder(tokenizer_json)
