"""Token ids of texts by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a process remembers; others are encoded each time.
REMEMBERED = 400_000


class _Uneven(Exception):
    """White space that is more than a single space or line end between two words."""


class _Words(dict):
    """Ids by word, as bytes; ``lead`` is what stands before each word."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        ids = np.array(self.encode(self.lead + word), "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes texts with the vocabulary in ``folder``.

    No token spans the start of a word that follows a single space, so such
    words are looked up one by one; other texts are encoded whole. Names of
    special tokens in a text are ordinary text.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.first, self.next = _Words(self.encode, ""), _Words(self.encode, " ")
        self.line_end = np.array(self.encode("\n"), "<u4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian 32-bit numbers."""
        parts: list[bytes] = []
        try:
            for line in text.split("\n"):
                words = line.split(" ")
                parts.append(self.first[words[0]])
                parts.extend(map(self.next.__getitem__, words[1:]))
                parts.append(self.line_end)
        except _Uneven:
            return np.array(self.encode(text), "<u4")
        return np.frombuffer(b"".join(parts[:-1]), "<u4")


@cache
def tokenizer(folder: str) -> Tokenizer:
    """The process's tokenizer for a folder, loaded once."""
    return Tokenizer(folder)
