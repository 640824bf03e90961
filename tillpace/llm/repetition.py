"""Quality rules on how much of a text repeats itself.

Rolling hashes of several n-gram lengths mark the characters that lie inside n-grams or
lines found more than once; a text with too large a share of them, or with too many
markup symbols, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from tillpace.llm.blocks import TextBlock, annotate, join_hashes, mix, unpacked


@dataclass(frozen=True)
class RepetitionRules:
    """Largest shares of a text's word characters that may repeat earlier parts of it.

    The first occurrence of an n-gram or line doesn't count, so a short text that states
    one line twice stays below the limits.
    """

    ngram_shares: tuple[tuple[int, float], ...] = ((3, 0.35), (5, 0.30), (8, 0.30))
    line_share: float = 0.30
    symbols_per_word: float = 0.10
    min_words: int = 50
    repeat_window: int = 3
    repeat_words_percent: int = 50


FIELDS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("repeat_share", DoubleType()), StructField("line_share", DoubleType()),
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks keys that equal an earlier one, and those that equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    every = later.copy()
    every[order[:-1]] |= same
    return later, every


def _covered(marked: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the ``n`` words that have a marked window of ``length`` words over them."""
    inside = np.zeros(n, bool)
    for shift in range(length):
        inside[shift:shift + len(marked)] |= marked
    return inside


def measure(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The columns of ``FIELDS`` for some whole texts."""
    block = TextBlock.of(texts)
    docs = len(block)
    starts, ends, doc = block.words()
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = letters[ends] - letters[starts]
    total = np.bincount(doc, chars, docs)
    n_words = np.bincount(doc, minlength=docs)

    breaks = np.flatnonzero(block.data == 10)
    line_start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(block.data)]
    line_end = np.append(line_start[1:], len(block.data))
    line_end = line_end - ((line_end > line_start) & (block.data[line_end - 1] == 10))
    first, last = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    full = last > first
    line_start, line_end, first, last = line_start[full], line_end[full], first[full], last[full]
    line_doc = np.searchsorted(block.offsets, line_start, "right") - 1
    again = _repeats(mix(block.hashes(line_start, line_end) + line_doc.astype(np.uint64)))[0]
    word_chars = np.concatenate([[0], np.cumsum(chars)])
    line_chars = np.bincount(line_doc, (word_chars[last] - word_chars[first]) * again, docs)

    words = block.hashes(starts, ends)
    rolling, length = mix(words + doc.astype(np.uint64)), 1
    share, over, n_repeat = np.zeros(docs), np.zeros(docs, bool), np.zeros(docs, np.int64)
    most = np.maximum(total, 1)
    limits = dict(rules.ngram_shares)
    for length in range(2, max(rules.repeat_window, *limits) + 1):
        rolling = join_hashes(rolling[:-1], words[length - 1:]) if len(rolling) else rolling
        if length not in limits and length != rules.repeat_window:
            continue
        within = np.flatnonzero(doc[:len(rolling)] == doc[length - 1:])
        later, every = np.zeros(len(rolling), bool), np.zeros(len(rolling), bool)
        later[within], every[within] = _repeats(rolling[within])
        if length == rules.repeat_window:
            n_repeat = np.bincount(doc, _covered(every, length, len(words)), docs).astype(np.int64)
        if length in limits:
            found = np.bincount(doc, chars * _covered(later, length, len(words)), docs) / most
            share, over = np.maximum(share, found), over | (found > limits[length])
    n_symbols = block.count(_SYMBOL[block.data])
    failed = (n_words < rules.min_words) | (100 * n_repeat > rules.repeat_words_percent * n_words)
    over |= (line_chars / most > rules.line_share) | (n_symbols > rules.symbols_per_word * n_words)
    return {"n_words": n_words, "word_chars": total.astype(np.int64), "n_symbols": n_symbols, "n_dup_lines": np.bincount(line_doc, again, docs).astype(np.int64),
            "n_repeat_words": n_repeat, "repeat_share": share, "line_share": line_chars / most, "base_failed": failed, "kept": ~failed & ~over}


def repetition_quality(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), keep: list[str] | None = None) -> DataFrame:
    """Adds word, symbol, line and repetition figures and the verdict ``kept`` to each row.

    A null or empty text has no words, so it fails ``min_words``. Repeated rows are each
    measured alone; only repetition inside one text counts. A column of the input that
    has the name of a new one is replaced.
    """
    return unpacked(annotate(docs, lambda: lambda texts: measure(texts, rules), FIELDS, keep))
