"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary, bytes
included, so that any word can be segmented. A forward pass adds up all segmentations of
a word at once for all languages; expectation-maximisation learns the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tillpace.llm.blocks import TextBlock, annotate, unpacked
from tillpace.llm.pieces import MARK, PieceVocabulary, read_model

SLICE_BYTES = 1 << 18  # bytes of distinct words whose segmentations are summed together
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_pieces(model: bytes) -> list[bytes]:
    """The single bytes, then the vocabulary's pieces that can lie in a word."""
    plain = {p.replace(MARK, "").lower().encode() for p in PieceVocabulary(model).ids}
    return [bytes([b]) for b in range(256)] + sorted(p for p in plain if len(p) > 1 and not _NO_LETTER[list(p)].any())


class PieceIndex:
    """Numbers of the pieces of each length, by their sorted hashes."""

    def __init__(self, pieces: list[bytes]):
        block = TextBlock.of(pa.array(pieces, pa.binary()))
        keys, size = block.hashes(block.offsets[:-1], block.offsets[1:]), np.diff(block.offsets)
        self.by_size = {}
        for n in np.unique(size[256:]).tolist():
            own = np.flatnonzero(size == n)
            own = own[np.argsort(keys[own])]
            self.by_size[n] = keys[own], own


class Lattice:
    """Every way to put pieces together to some distinct words.

    A border that no longer piece crosses lies in every segmentation, so words are split
    there, and the sum over a word's segmentations is the product of its parts' sums. All
    parts advance together, one byte a step. Sums are kept as logarithms, for any length.
    """

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray, pieces: PieceIndex):
        size = ends - starts
        self.n, first = len(size), np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(first - starts, size)
        left = np.repeat(ends, size) - at
        begins, sizes, numbers = [np.arange(len(at))], [np.ones(len(at), np.int64)], [block.data[at].astype(np.int64)]
        crossed = np.zeros(len(at) + 1, np.int64)
        for n, (keys, own) in pieces.by_size.items():
            rows = np.flatnonzero(left >= n)
            found = block.hashes(at[rows], at[rows] + n)
            place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[place] == found
            rows = rows[hit]
            begins.append(rows)
            sizes.append(np.full(len(rows), n))
            numbers.append(own[place[hit]])
            crossed[rows + 1] += 1
            crossed[rows + n] -= 1
        border = np.cumsum(crossed)[:-1] == 0
        border[first] = True
        part, heads = np.cumsum(border) - 1, np.flatnonzero(border)
        # A part of n bytes has n + 1 nodes, one before each byte and one at its end.
        begin, n = np.concatenate(begins), np.concatenate(sizes)
        node = begin + part[begin]
        step = begin + n - heads[part[begin]]
        order = np.lexsort((node + n, step))
        self.end, self.start, self.piece = (node + n)[order], node[order], np.concatenate(numbers)[order]
        self.nodes = len(at) + len(heads)
        self.last = np.append(heads[1:], len(at)) + np.arange(len(heads))
        self.word = np.repeat(np.arange(self.n), size)[heads]
        self.steps = np.searchsorted(step[order], np.arange(1, int(step.max(initial=0)) + 2)).tolist()

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability up to each node; log_p: piece by language."""
        total = np.zeros((self.nodes, log_p.shape[1]))
        new = np.flatnonzero(np.diff(self.end, prepend=-1))  # each end's first piece
        cuts = np.searchsorted(new, self.steps).tolist()
        for at, to, a, b in zip(self.steps, self.steps[1:], cuts, cuts[1:]):
            ways = total[self.start[at:to]] + log_p[self.piece[at:to]]
            total[self.end[new[a:b]]] = np.logaddexp.reduceat(ways, new[a:b] - at, axis=0)
        return total

    def totals(self, log_p: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        parts = self.forward(log_p)[self.last]
        return np.stack([np.bincount(self.word, x, self.n) for x in parts.T], axis=1)

    def expected(self, log_p: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur ``count`` times, for one language."""
        total = self.forward(log_p)[:, 0]
        share = np.exp(total[self.start] + log_p[self.piece, 0] - total[self.end])
        through = np.zeros(self.nodes)
        through[self.last] = count[self.word]
        for at, to in zip(self.steps[-2::-1], self.steps[:0:-1]):
            share[at:to] *= through[self.end[at:to]]
            through[self.start[at:to]] += share[at:to]  # pieces with one end start at different nodes
        return np.bincount(self.piece, share, len(log_p))


def _distinct_words(texts: pa.Array, pieces: PieceIndex) -> tuple[Iterator[Lattice], np.ndarray, np.ndarray]:
    """Lattices of the distinct words in order, the number of each occurrence's word and its text."""
    block = TextBlock.of(texts).lowered()
    starts, ends, doc = block.words(_NO_LETTER)
    _, first, word = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    group = np.cumsum(ends - starts) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, np.int64)
    return (Lattice(block, starts[at:to], ends[at:to], pieces) for at, to in zip(cuts, cuts[1:])), word, doc


def train(texts: list[str], pieces: list[bytes], rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language."""
    lattices, word, _ = _distinct_words(pa.array(texts, pa.string()), PieceIndex(pieces))
    lattices = list(lattices)
    counts = np.split(np.bincount(word, minlength=sum(x.n for x in lattices)).astype(float), np.cumsum([x.n for x in lattices])[:-1])
    p = np.full(len(pieces), 1 / len(pieces))
    for _ in range(rounds):
        uses = sum((x.expected(np.log(p)[:, None], n) for x, n in zip(lattices, counts)), np.full(len(pieces), 0.01))
        p = uses / uses.sum()
    return p


def language_predictions(docs: DataFrame, examples: DataFrame, sample_docs: int = 2_000, model: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to each row of ``docs``.

    ``examples`` (text, lang) are learned from: about ``sample_docs`` different texts in all,
    at most, spread evenly over the languages; copies count once. ``score`` is the probability of the language given the
    whole text. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no examples. Repeated rows get equal results; a column of the input
    that has the name of a new one is replaced.
    """
    data = read_model(model)
    pieces = word_pieces(data)
    examples = examples.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}  # one row a language
    langs = sorted(counts)
    if langs:
        share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, sample_docs / len(langs) / counts[lang])])[F.col("lang")]
        sample = examples.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct().collect()  # sample_docs rows
        table = np.log(np.stack([train([r.text for r in sample if r.lang == lang], pieces) for lang in langs], axis=1))
    shared = docs.sparkSession.sparkContext.broadcast((PieceIndex(pieces), table if langs else None))

    def make():
        index, log_p = shared.value

        def run(texts: pa.Array) -> dict[str, object]:
            lattices, word, doc = _distinct_words(texts, index)
            own = np.concatenate([np.zeros((0, len(langs))), *(x.totals(log_p) for x in lattices)])
            total = np.stack([np.bincount(doc, own[word, k], len(texts)) for k in range(len(langs))], axis=1)
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            score, best = chance.max(axis=1) / chance.sum(axis=1), total.argmax(axis=1)
            seen = np.bincount(doc, minlength=len(texts)) > 0
            named = [langs[b] if s and (t := texts[i].as_py()) and (t[:1].isalpha() or any(map(str.isalpha, t))) else "und" for i, (b, s) in enumerate(zip(best, seen))]
            return {"lang_pred": pa.array(named, pa.string()), "score": np.where([x == "und" for x in named], 0.0, score)}

        return run if langs else lambda texts: {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return unpacked(annotate(docs, make, fields, keep, block_bytes=4 << 20))
