"""Hard negatives of labelled vectors: rows of another label nearly as close as a positive.

Vectors are rounded to whole numbers and compared by inner product, every anchor with every
row. The products come from tables instead of multiplications: for each group of eight
dimensions, a table holds the sum of every subset of an anchor's components. A row is kept
as bit planes; eight bits of a plane form a byte, which is the place of their sum in the
table. Adding the sums of all groups and shifting from plane to plane gives the exact score.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpace.llm.blocks import stored

GROUP = 8
TOGETHER = 64  # anchors scored at once
SLICE = 2048  # rows looked up at once
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): the sum of the components that the bits of a byte stand for."""
    parts = np.ascontiguousarray(anchors.T).reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(parts), 1 << GROUP, len(anchors)), anchors.dtype)
    for j in range(GROUP):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + parts[:, j:j + 1]
    return sums


def bit_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """(planes, groups, rows) bytes: the lowest ``planes`` bits of whole numbers, eight a byte."""
    return np.stack([np.packbits((x >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)])


def exact_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(anchors, rows) inner products; the highest plane holds the signs."""
    out = np.empty((sums.shape[2], planes.shape[2]), sums.dtype)
    for at in range(0, planes.shape[2], SLICE):
        part = planes[:, :, at:at + SLICE]
        total = np.zeros((part.shape[2], sums.shape[2]), sums.dtype)
        found = np.empty_like(total)
        for p in reversed(range(len(part))):
            total <<= 1
            for table, place in zip(sums, part[p]):
                np.take(table, place, axis=0, out=found, mode="clip")
                if p == len(part) - 1:
                    total -= found
                else:
                    total += found
        out[:, at:at + SLICE] = total.T
    return out


def _best(scores: np.ndarray, k: int, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of the ``k`` highest in each line; of equal ones the first."""
    lines, out = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        value = scores[lines, at]
        out.append((lines[value > none], at[value > none], value[value > none]))
        scores[lines, at] = none
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (lines[:0],) * 3


def _search(table: pa.Table, positives: int, negatives: int, percent: tuple[int, int]) -> pa.Table:
    """The nearest of a chunk's rows for a part of the anchors.

    An anchor without known positives gets its nearest rows of the same label; one with
    them, for each, the nearest rows of other labels in the range that the positive sets.
    """
    asks = table["asks"].to_numpy()
    ids, labels = table["vec_id"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % GROUP)))
    largest = int(np.abs(x).max(initial=0))
    wide = largest * largest * x.shape[1] * 4 >= 1 << 31
    x = x.astype(np.int64 if wide else np.int32)
    none = np.iinfo(x.dtype).min

    def ordered(chosen: np.ndarray) -> np.ndarray:
        # By id; of rows that repeat one, that of the least label and vector counts.
        at = np.flatnonzero(chosen)
        at = at[np.argsort(ids[at], kind="stable")]
        twice = np.flatnonzero(ids[at][1:] == ids[at][:-1])
        if len(twice):
            names = table["label"].to_pylist()
            at = np.array(sorted(at.tolist(), key=lambda i: (ids[i], names[i], x[i].tolist())))
            at = at[np.concatenate([[True], ids[at][1:] != ids[at][:-1]])]
        return at

    anchors, rows = ordered(asks), ordered(~asks)
    known = table["positives"].take(pa.array(anchors)).to_pylist() if positives == 0 else None
    planes = bit_planes(x[rows], largest.bit_length() + 1)
    out: list[tuple[np.ndarray, ...]] = []
    if known is None:
        for label in np.unique(labels[anchors]):
            same, mine = np.flatnonzero(labels[rows] == label), anchors[labels[anchors] == label]
            own = np.ascontiguousarray(planes[:, :, same])
            for at in range(0, len(mine), TOGETHER):
                group = mine[at:at + TOGETHER]
                scores = exact_scores(subset_sums(x[group]), own)
                scores[ids[group][:, None] == ids[rows[same]][None, :]] = none
                a, r, s = _best(scores, positives, none)
                out.append((ids[group[a]], np.zeros_like(a), np.zeros_like(a), ids[rows[same[r]]], s))
    else:
        for at in range(0, len(anchors), TOGETHER):
            group, near = anchors[at:at + TOGETHER], known[at:at + TOGETHER]
            scores = exact_scores(subset_sums(x[group]), planes)
            scores[labels[group][:, None] == labels[rows][None, :]] = none
            for k in range(max(map(len, near), default=0)):
                having = [i for i, p in enumerate(near) if len(p) > k]
                of = [near[i][k] for i in having]
                # Whole-number bounds, rounded into the range.
                low, high = [np.array(b, x.dtype)[:, None] for b in ([-(-percent[0] * p["score"] // 100) for p in of], [percent[1] * p["score"] // 100 for p in of])]
                inside = scores[having]
                inside[(inside < low) | (inside > high)] = none
                a, r, s = _best(inside, negatives, none)
                out.append((ids[group[np.array(having)[a]]], np.array([p["vec_id"] for p in of])[a], np.array([p["score"] for p in of])[a], ids[rows[r]], s))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def hard_negatives(
    vectors: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    chunk_rows: int = 16_384,
    least_chunks: int = 12,
    anchor_rows: int = 32_768,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on them. A
    score is the inner product of components times ``scale``, rounded down. An anchor's
    positives are its nearest other rows of the same label; for each, its negatives are the
    nearest rows of another label that score between ``percent[0]`` and ``percent[1]``
    percent of the positive. Ties go to the smaller vec_id; with too few rows, all come.

    Rows take no part that lack vec_id, label or vector, whose vector holds a null or
    non-finite component or has another length than most, or whose components are so large
    that scores could leave 64 bits. Of rows repeating a vec_id one counts. Other columns
    are ignored, and an empty table gives an empty result.

    Chunks of rows meet parts of the anchors, so a task's memory doesn't grow with the table.
    """
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = x.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & (F.size("x") > 0))
    main = x.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asks")).orderBy(F.desc("n"), "length").first()
    length, n, asks = main or (1, 0, 0)
    limit = isqrt((1 << 62) // length) // 16
    x = x.where((F.size("x") == length) & F.forall("x", lambda v: F.abs(v) * scale < limit))
    x = x.withColumn("x", F.transform("x", lambda v: F.floor(v * scale)))

    chunks, parts = max(least_chunks, -(-n // chunk_rows)), max(1, -(-asks // anchor_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    known = "array<struct<vec_id:long,score:long>>"
    rows = x.select(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), every(parts).alias("part"), F.lit(False).alias("asks"), "vec_id", "label", "x", F.lit(None).cast(known).alias("positives"))

    def search(anchors: DataFrame, positives: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
        asked = anchors.select(every(chunks).alias("chunk"), part.alias("part"), F.lit(True).alias("asks"), "vec_id", "label", "x", "positives")
        return rows.unionByName(asked).groupBy("chunk", "part").applyInArrow(lambda table: _search(table, positives, negatives, percent), FOUND)

    def best(found: DataFrame, k: int, *of: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    anchors = x.where("asks").withColumn("positives", F.lit(None).cast(known))
    near = best(search(anchors, positives), positives, "anchor_id")
    near = stored(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")
    found = best(search(anchors.drop("positives").join(near, "vec_id"), 0), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
