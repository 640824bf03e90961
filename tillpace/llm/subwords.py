"""Token ids of whole texts by a public byte-level vocabulary, as packed bytes.

The split pattern of the vocabulary never joins characters across a lone space, so a text
is the sequence of its space-led parts, and each distinct part is encoded once and kept.
"""

from __future__ import annotations

import base64
import os
import re
from functools import partial

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ADDED = {"<|endoftext|>": 50256}  # tokens beside the ranks, each one id wherever it stands in a text
_SPACE_RUN = re.compile(r" \s|\s ")
_known: dict[bytes, "ByteVocabulary"] = {}


def read_vocabulary(path: str | None = None) -> bytes:
    """The ranks file of the vocabulary; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class ByteVocabulary:
    """Encodes texts to little-endian 32-bit ids; keeps up to ``most`` parts."""

    def __init__(self, ranks: bytes, most: int = 250_000):
        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self._encode = partial(tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=ADDED).encode, allowed_special="all")
        self._parts: dict[str, bytes] = {}
        self._most = most

    @staticmethod
    def shared(ranks: bytes) -> "ByteVocabulary":
        """One for each Python process, so that tasks reuse what earlier ones encoded."""
        if ranks not in _known:
            _known[ranks] = ByteVocabulary(ranks)
        return _known[ranks]

    def _fresh(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._fresh(text)
        first, *parts = text.split(" ")
        known = self._parts
        out = [self._fresh(first)] if first else []
        try:
            out += map(known.__getitem__, parts)
        except KeyError:
            if len(known) > self._most:
                known.clear()
            for part in set(parts).difference(known):
                known[part] = self._fresh(" " + part)
            out = out[:bool(first)] + [known[part] for part in parts]
        return b"".join(out)
