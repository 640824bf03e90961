"""Documents that hold passages of a benchmark, found with suffix arrays.

Each block of documents is a shard with a suffix array over its words. Every suffix of a
benchmark item is looked up there by binary search, as far as a window of it reaches;
neighbouring finds join into the longest verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillpace.llm.blocks import TextBlock, annotate, join_hashes, stored

# Words consist of digits, letters and everything beyond ASCII.
_BETWEEN = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
HIT = StructType([StructField("start", LongType()), StructField("end", LongType())])
MATCH = StructType([StructField("item_id", StringType()), StructField("item_word", LongType()), StructField("word", LongType()), StructField("words", LongType())])
FIELDS = [StructField("n_words", LongType()), StructField("hits", ArrayType(HIT)), StructField("matches", ArrayType(MATCH))]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and where each text's words begin."""
    block = TextBlock.of(texts).lowered()
    starts, ends, owner = block.words(_BETWEEN)
    return block.hashes(starts, ends), np.searchsorted(owner, np.arange(len(block) + 1))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass(frozen=True)
class Passages:
    """The windows of some benchmark items, each distinct one once.

    ``codes`` numbers the items' words by ``vocabulary``, from 1. Window k begins at
    ``first[k]`` and has ``length[k]`` words; it stands at ``places[at[k]:at[k + 1]]``.
    """

    item_ids: np.ndarray
    edges: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    length: np.ndarray
    places: np.ndarray
    at: np.ndarray

    @staticmethod
    def of(item_ids: list[str | None], texts: pa.Array, window: int) -> "Passages":
        hashes, edges = _words(texts)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        counts = np.diff(edges)
        lengths = np.minimum(counts, window)
        places = _ranges(edges[:-1], np.where(counts > 0, counts - lengths + 1, 0))
        lengths = np.repeat(lengths, np.where(counts > 0, counts - lengths + 1, 0))
        content = np.zeros(len(places), np.uint64)
        for j in range(window):
            more = lengths > j
            content[more] = join_hashes(content[more], hashes[places[more] + j])
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        return Passages(np.array(item_ids, object), edges, vocabulary, codes + 1, places[first], lengths[first],
                        places[np.argsort(same, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(same, minlength=len(first)))]))


def suffix_array(key: np.ndarray, span: int, depth: int) -> np.ndarray:
    """Places of all suffixes in the order of their first ``depth`` words at least.

    ``key`` orders them by their first ``span`` words; each step doubles the span.
    """
    order = np.argsort(key)
    while span < depth:
        ranked = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        later = np.zeros_like(rank)
        later[:-span] = rank[span:]
        key = rank * (len(key) + 1) + later
        order = np.argsort(key)
        span *= 2
    return order


def _lookup(codes: np.ndarray, passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, window) of every occurrence in ``codes``, which end with ``window`` zeros."""
    bits = int(len(passages.vocabulary)).bit_length()
    span = min(window, 62 // bits)

    def packed(words: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(words[0]), np.int64)
        for w in words:
            key = key << bits | w
        return key

    n = len(codes) - window
    key = packed([codes[j:j + n] for j in range(span)])
    order = suffix_array(key, span, window)
    known = [np.where(passages.length > j, passages.codes[np.minimum(passages.first + j, len(passages.codes) - 1)], 0) for j in range(span)]
    last = [np.where(passages.length > j, w, (1 << bits) - 1) for j, w in enumerate(known)]
    ranked = key[order]
    low, high = np.searchsorted(ranked, packed(known)), np.searchsorted(ranked, packed(last), "right")

    def border(low: np.ndarray, high: np.ndarray, j: int, word: np.ndarray) -> np.ndarray:
        # The first suffix of each range whose word j isn't less than the given one.
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = codes[order[np.minimum(middle, n - 1)] + j] < word
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    found = np.flatnonzero(low < high)
    low, high = low[found], high[found]
    for j in range(span, window):
        longer = np.flatnonzero(passages.length[found] > j)
        word = passages.codes[passages.first[found[longer]] + j]
        start = border(low[longer], high[longer], j, word)
        low[longer], high[longer] = start, border(start, high[longer], j, word + 1)
        left = low < high
        found, low, high = found[left], low[left], high[left]
    return order[_ranges(low, high - low)], np.repeat(found, high - low)


def _lists(owner: np.ndarray, n: int, columns: list[pa.Array], kind: StructType) -> pa.Array:
    """A list of structs for each of ``n`` texts from rows sorted by their text."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, kind.names))


def _joined(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of every run; ``breaks`` marks the rows that begin one."""
    first = np.flatnonzero(breaks)
    return first, np.append(first[1:], len(breaks))[:len(first)] - 1


def find_passages(texts: pa.Array, passages: Passages, window: int) -> dict[str, object]:
    """Columns ``n_words``, ``hits`` and ``matches`` of each text."""
    hashes, edges = _words(texts)
    n, counts = len(texts), np.diff(edges)
    owner = np.repeat(np.arange(n), counts)
    # One unknown word parts neighbouring texts, so that no find reaches across.
    codes = np.zeros(len(hashes) + n + window, np.int64)
    if len(passages.vocabulary) and len(hashes):
        near = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
        codes[np.arange(len(hashes)) + owner] = np.where(passages.vocabulary[near] == hashes, near + 1, 0)
    place, which = _lookup(codes, passages, window) if codes.any() else (np.zeros(0, np.int64),) * 2
    doc = np.searchsorted(edges[:-1] + np.arange(n), place, "right") - 1
    word = place - doc - edges[doc]

    order = np.lexsort((word, doc))
    d, start, end = doc[order], word[order], word[order] + passages.length[which[order]]
    reach = np.maximum.accumulate(end + d * (len(hashes) + 1)) - d * (len(hashes) + 1)
    breaks = np.ones(len(d), bool)
    breaks[1:] = (d[1:] != d[:-1]) | (start[1:] > reach[:-1])
    first, last = _joined(breaks)
    hits = _lists(d[first], n, [pa.array(start[first], pa.int64()), pa.array(reach[last], pa.int64())], HIT)

    # Finds of one item on one diagonal, each a word after the other, are one match.
    copies = passages.at[which + 1] - passages.at[which]
    at = passages.places[_ranges(passages.at[which], copies)]
    doc, word, length = [np.repeat(c, copies) for c in (doc, word, passages.length[which])]
    item = np.searchsorted(passages.edges, at, "right") - 1
    order = np.lexsort((word, word - at, item, doc))
    doc, word, length, at, item = [c[order] for c in (doc, word, length, at, item)]
    breaks = np.ones(len(doc), bool)
    breaks[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (word[1:] - at[1:] != word[:-1] - at[:-1]) | (word[1:] != word[:-1] + 1)
    first, last = _joined(breaks)
    total = word[last] + length[last] - word[first]
    # The longest match of each text with each item, the first of equal ones.
    best = np.lexsort((word[first], -total, item[first], doc[first]))
    first, total = first[best], total[best]
    new = np.ones(len(first), bool)
    new[1:] = (doc[first][1:] != doc[first][:-1]) | (item[first][1:] != item[first][:-1])
    first, total = first[new], total[new]
    columns = [pa.array(passages.item_ids[item[first]], pa.string()), *[pa.array(c, pa.int64()) for c in (at[first] - passages.edges[item[first]], word[first], total)]]
    return {"n_words": counts.astype(np.int64), "hits": hits, "matches": _lists(doc[first], n, columns, MATCH)}


def _parts(benchmark: DataFrame, window: int, part_bytes: int) -> Iterator[Passages]:
    """The benchmark in parts of about ``part_bytes``, so that only one is held at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield Passages.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with the benchmark passages that its text holds.

    ``benchmark`` has item_id and text. A passage is ``window`` consecutive words of an item,
    or all words of a shorter one; letter case and punctuation don't count. ``n_words`` is the
    number of words of the text. ``hits`` are the stretches of words inside passages; those of
    different parts of the benchmark may overlap. ``matches`` holds the longest verbatim match
    with each item: item_id (as text), its first word there and here, and its length.

    Null texts have no words. Items without words occur nowhere, repeated rows of an item count
    once, and an item without item_id has a null one in its matches.

    Tasks hold one part of the benchmark; a larger benchmark takes a pass for each part.
    """
    found = None
    for passages in _parts(benchmark, window, part_bytes):
        make = lambda passages=passages: lambda texts: find_passages(texts, passages, window)
        if found is None:
            found = annotate(docs, make, FIELDS)
        else:
            before = stored(found, "contamination").select("row", "hits", "matches", F.col("row.text").cast("string").alias("text"))
            both = [F.concat(f"row.{c}", c).alias(c) for c in ("hits", "matches")]
            found = annotate(before, make, FIELDS).select("row.row", "n_words", *both)
    return found


def words_hit(hits) -> F.Column:
    """Words inside any of the stretches ``hits``."""
    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen, hit):
        end = F.greatest(seen["end"], hit["end"])
        return F.struct(end.alias("end"), (seen["words"] + end - F.least(end, F.greatest(seen["end"], hit["start"]))).alias("words"))

    return F.aggregate(F.array_sort(hits), begin, add, lambda seen: seen["words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark."""
    return contamination(docs, benchmark, window).where(F.size("hits") == 0).select("row.*")
