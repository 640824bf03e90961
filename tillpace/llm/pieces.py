"""Encoding and decoding by a merge-type SentencePiece vocabulary.

Adjacent symbols wait in an agenda ordered by the score of the piece they would form, the
leftmost first among equals; merging a pair puts its new neighbours on the agenda. No
piece of the vocabulary joins a letter with a following word mark, so a text is encoded
word by word, and each distinct word once. Every new word is checked against the library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import struct

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from tillpace.llm.blocks import annotate, unpacked

MARK = "▁"  # stands for a space
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_INNER_MARK = re.compile(f"[^{MARK}]{MARK}")
_known: dict[bytes, "PieceVocabulary"] = {}


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceVocabulary:
    """Encodes texts as ``sentencepiece`` does; keeps up to ``most`` words."""

    def __init__(self, model: bytes, most: int = 800_000):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        reserved = {i for i in range(len(self.text)) if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)}
        self.ids = {piece: i for i, piece in enumerate(self.text) if i not in reserved}
        self.score = [sp.get_score(i) for i in range(len(self.text))]
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.by_word = not any(_INNER_MARK.search(piece) for piece in self.ids)
        self._words: dict[str, tuple[bytes, bytes]] = {}
        self._most = most

    @staticmethod
    def shared(model: bytes) -> "PieceVocabulary":
        """One for each Python process, so that tasks reuse what earlier ones encoded."""
        if model not in _known:
            _known[model] = PieceVocabulary(model)
        return _known[model]

    def merge(self, word: str) -> list[int]:
        """Ids of a text whose spaces are marks, by repeated merging of the best pair."""
        symbols: list[str | None] = list(word)
        n, ids, score = len(symbols), self.ids, self.score
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(left, ids.get(symbols[left] + symbols[left + 1])) for left in range(n - 1)]
        agenda = [(-score[i], left, left + 1, self.text[i]) for left, i in pairs if i is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = joined, None
            right = after[left] = after[right]
            if right < n:
                before[right] = left
                if (i := ids.get(joined + symbols[right])) is not None:
                    heapq.heappush(agenda, (-score[i], left, right, self.text[i]))
            left = before[left]
            if left >= 0 and (i := ids.get(symbols[left] + joined)) is not None:
                heapq.heappush(agenda, (-score[i], left, after[left], self.text[i]))
        out: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                i = ids.get(symbol)
                out += [i] if i is not None else [self.bytes[b] for b in symbol.encode("utf-8", "surrogatepass")]
        return out

    def join(self, ids: list[int]) -> str:
        """The text of ids, spaces still as marks made plain; broken bytes become U+FFFD."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.text[i] for i in ids]).replace(MARK, " ")
        out = bytearray()
        for i in ids:
            out += bytes([self.byte_of[i]]) if i in self.byte_of else self.text[i].replace(MARK, " ").encode()
        return out.decode("utf-8", "replace")

    def _learn(self, words: set[str]) -> None:
        if len(self._words) > self._most:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        for word, expected in zip(new, self.library.encode([w[1:].replace(MARK, " ") for w in new], num_threads=1)):
            ids = self.merge(word)
            if ids != expected and word != MARK:  # the library encodes an empty text as nothing
                raise ValueError(f"pieces of {word[:80]!r} differ from the library's")
            self._words[word] = struct.pack(f"<{len(ids)}I", *ids), self.join(ids).encode()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Little-endian 32-bit ids of each text, and the texts decoded from them."""
        split = []
        for text in texts:
            whole = MARK + text.replace(" ", MARK) if text else ""
            split.append(_WORD.findall(whole) if self.by_word else [whole] if whole else [])
        words = set().union(*split)
        if not words <= self._words.keys():
            self._learn(words)
            if not words <= self._words.keys():
                self._learn(words)
        known = self._words
        ids, plain = [], []
        for parts in split:
            found = [known[p] for p in parts]
            ids.append(b"".join([x[0] for x in found]))
            plain.append(b"".join([x[1] for x in found])[1:])
        return ids, plain


FIELDS = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]


def piece_digests(docs: DataFrame, model: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds the number of ids of each text, with begin and end ids, and digests of the ids
    and of the text decoded from them.

    A null text counts as empty, which has the begin and end ids alone. Repeated rows get
    equal results; a column of the input that has the name of a new one is replaced.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def make():
        pieces = PieceVocabulary.shared(data.value)
        begin, end = (struct.pack("<I", i) for i in (pieces.library.bos_id(), pieces.library.eos_id()))

        def run(texts: pa.Array) -> dict[str, object]:
            ids, plain = pieces.encode([t or "" for t in texts.to_pylist()])
            return {"n_tokens": pa.array([len(x) // 4 + 2 for x in ids], pa.int64()),
                    "ids_sha256": [hashlib.sha256(begin + x + end).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in plain]}

        return run

    return unpacked(annotate(docs, make, FIELDS, keep))
