"""Packing of documents into training sequences of a fixed length.

All decisions depend on how many pieces there are of each length, a table no longer than
a sequence. Combinations of up to four lengths that fill a sequence exactly are consumed
first, found through indexes of single, pair and triple sums; best fit packs the rest.
The combinations are then dealt to the pieces by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tillpace.llm.blocks import annotate, stored
from tillpace.llm.subwords import ByteVocabulary, read_vocabulary

CELLS = 64  # ranks among equal lengths are taken in so many cells at least
CELL_ROWS = 1_000_000


class LengthSums:
    """Indexes from a sum to the available lengths that make it up.

    For one, two and three lengths: the count of each length, and for each sum the longest
    first length with which a pair or a triple is still there. Counts only fall, so an entry
    only moves down, and a sum found impossible stays so.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.left = [counts.get(length, 0) for length in range(size + 1)]
        self.pairs = [total - 1 for total in range(size + 1)]
        self.triples = [total - 2 for total in range(size + 1)]

    def _there(self, *lengths: int) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)

    def pair(self, total: int, most: int, *used: int) -> list[int] | None:
        """Two lengths of at most ``most``, besides those that are ``used``."""
        a, least = self.pairs[total], (total + 1) // 2
        while a >= least and not self._there(a, total - a):
            a -= 1
        self.pairs[total] = a
        a = min(a, most)
        while a >= least and not (self.left[a] and self._there(a, total - a, *used)):
            a -= 1
        return [a, total - a] if a >= least else None

    def triple(self, total: int, *used: int) -> list[int] | None:
        a = self.triples[total]
        while 3 * a >= total and not (self.left[a] and self.pair(total - a, a, a)):
            a -= 1
        self.triples[total] = a
        while 3 * a >= total:
            if self.left[a] and self._there(a, *used) and (found := self.pair(total - a, a, a, *used)):
                return [a, *found]
            a -= 1
        return None

    def complement(self, gap: int, used: int) -> list[int] | None:
        """One, two or three lengths that add up to ``gap``, the longest first."""
        return [gap] if self._there(gap, used) else self.pair(gap, gap, used) or self.triple(gap, used)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) for pieces of given lengths."""
    sums, out = LengthSums(counts, size), []
    left = sums.left

    def consume(lengths: list[int]) -> None:
        uses = Counter(lengths)
        times = min(left[x] // n for x, n in uses.items())
        for x, n in uses.items():
            left[x] -= n * times
        out.append((lengths, times))

    for length in range(size, 0, -1):
        while left[length] > 0:
            found = [] if length == size else sums.complement(size - length, length)
            if found is None:
                break
            consume([length, *found])
    for length in range(size, 0, -1):
        while left[length] > 0:
            lengths, gap = [length], size - length
            while gap > 0:
                taken = Counter(lengths)
                best = next((x for x in range(gap, 0, -1) if left[x] > taken[x]), 0)
                if not best:
                    break
                n = min(left[best] - taken[best], gap // best)
                lengths += [best] * n
                gap -= n * best
            consume(lengths)
    return out


def _ranges(plan: list[tuple[list[int], int]], size: int) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, first offset), by rank."""
    used, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for lengths, times in plan:
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut(texts: pa.Array, encode, size: int) -> dict[str, object]:
    totals, sums = [], []
    for text in texts.to_pylist():
        ids = encode(text or "") + b"\0\0\0\0"
        first = (len(ids) // 4 - 1) % size + 1
        totals.append(len(ids) // 4)
        sums.append([zlib.crc32(ids[:4 * first]), *(zlib.crc32(ids[at:at + 4 * size]) for at in range(4 * first, len(ids), 4 * size))])
    return {"n_tokens": pa.array(totals, pa.int64()), "sums": pa.array(sums, pa.list_(pa.int64()))}


def pack_documents(docs: DataFrame, size: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Assigns every piece of every document to a place in a sequence of ``size`` tokens.

    A document is its ids and a closing id 0; only a longer one is cut, and its first
    piece may be shorter than ``size``. Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, one row for each piece. A null or empty text is the closing id
    alone. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    fields = [StructField("n_tokens", LongType()), StructField("sums", ArrayType(LongType()))]
    made = annotate(docs, lambda: lambda texts: _cut(texts, ByteVocabulary.shared(ranks.value).encode, size), fields, ["doc_id"])
    first = (F.col("n_tokens") - 1) % size + 1
    rows = made.select("row.doc_id", first.alias("first"), F.posexplode("sums").alias("piece", "ids_crc32"))
    rows = stored(rows.select(
        "doc_id", "piece", F.when(F.col("piece") > 0, F.col("first") + (F.col("piece").cast("long") - 1) * size).otherwise(F.lit(0)).cast("long").alias("start"),
        F.when(F.col("piece") > 0, F.lit(size)).otherwise(F.col("first")).cast("long").alias("length"), "ids_crc32"), "pieces")

    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # ``size`` rows at most
    ranges = spark.sparkContext.broadcast(_ranges(plan_sequences(counts, size), size))
    cells = max(CELLS, sum(counts.values()) // CELL_ROWS)
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("length", "cell").count().select("length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece")) - 1
    ranked = rows.withColumn("rank", rank).join(bases, ["length", "cell"]).withColumn("rank", F.col("rank") + F.col("base"))
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranges.value
        begins = [np.searchsorted(table[:, 0], x) for x in range(size + 2)]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.zeros(len(length), np.int64)
            for x in np.unique(length):
                own = length == x
                row[own] = begins[x] + np.searchsorted(table[begins[x]:begins[x + 1], 1], rank[own], "right") - 1
            _, low, n, sequence, offset = table[row].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - low) // n), pa.array(offset + (rank - low) % n * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)
