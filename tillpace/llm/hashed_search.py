"""Nearest vectors by inner product through multi-index hashing.

A learned rotation turns vectors into binary codes. The codes of each shard are indexed by
each of their substrings; if two codes differ in at most r bits, some substring differs in
at most its share of them, so probing those entries retrieves every code within r bits.
The vectors found are ranked by their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSTRINGS = 8  # of 8 bits each
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class BinaryCodes:
    """Codes of 64 bits. ``norm`` is the largest of any vector: shorter vectors get the rest
    of it as one more component, so that nearness in angle is that in inner product."""

    rotation: np.ndarray
    norm: float
    radius: int

    def encode(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of 8 bytes for each vector."""
        if query:
            x = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])
        else:
            x = x / self.norm
            x = np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])
        return np.packbits(x @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, norm: float, k: int, recall: float, rounds: int = 30, seed: int = 3) -> BinaryCodes:
    """The rotation that loses least by rounding to signs, and the radius at which the codes
    of ``recall`` of the true neighbours lie, both on the sample."""
    bits = 8 * SUBSTRINGS
    x = BinaryCodes(np.eye(sample.shape[1] + 1), norm, 0)
    scaled = sample / norm
    scaled = np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))])
    rng = np.random.default_rng(seed)
    _, vectors = np.linalg.eigh(scaled.T @ scaled)
    main = vectors[:, ::-1][:, :bits]
    if main.shape[1] < bits:  # more bits than dimensions: some directions are used again, turned
        main = np.concatenate([main, *[np.linalg.qr(rng.normal(size=(len(main), len(main))))[0] for _ in range(-(-bits // len(main)))]], axis=1)[:, :bits]
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    projected = scaled @ main
    for _ in range(rounds):
        u, _, v = np.linalg.svd(projected.T @ np.sign(projected @ turn))
        turn = u @ v
    x = BinaryCodes(main @ turn, norm, bits)
    queries = sample[:500]
    score = queries @ sample.T
    np.fill_diagonal(score, -np.inf)
    best = np.argsort(-score, axis=1)[:, :k]
    codes = x.encode(sample)
    apart = np.bitwise_count(codes[best] ^ x.encode(queries, True)[:, None, :]).sum(axis=2)
    return BinaryCodes(x.rotation, norm, int(np.quantile(apart, recall, method="higher")))


def search_shard(codes: BinaryCodes, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The best ``k`` (ids, scores) of each query among the vectors of one shard.

    A query with fewer than ``k`` codes in the radius looks at the whole shard.
    """
    own = codes.encode(x)
    order = np.argsort(own, axis=0, kind="stable")
    sizes = [np.bincount(own[:, j], minlength=256) for j in range(SUBSTRINGS)]
    share, rest = divmod(codes.radius, SUBSTRINGS)
    out = []
    for q, vector, code in zip(query_ids, queries, codes.encode(queries, True)):
        seen = np.zeros(len(x), bool)
        for j in range(SUBSTRINGS):
            near = _NEAR[code[j]] <= share - (j > rest)
            seen[order[np.repeat(near, sizes[j]), j]] = True
        seen &= ids != q
        found = np.flatnonzero(seen)
        found = found[np.bitwise_count(own[found] ^ code).sum(axis=1) <= codes.radius]
        if len(found) < k:
            found = np.flatnonzero(ids != q)
        score = (x[found] * vector).sum(axis=1)
        if len(found) > k:
            close = score >= np.partition(score, -k)[-k]
            found, score = found[close], score[close]
        best = np.lexsort((ids[found], -score))[:k]
        out.append((ids[found][best], score[best]))
    return out


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, sample_rows: int = 10_000, shard_rows: int = 50_000, least_shards: int = 12) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them. Every row but
    the query's own is a candidate; ties go to the smaller vec_id. Vectors that are null,
    zero, of another length than most, or hold a null or non-finite component take no part,
    nor do rows without vec_id. Rows repeating a vec_id count once. The codes are learned from about ``sample_rows`` rows; all
    rows are indexed. An empty table gives an empty result.

    Shards of the index and blocks of queries are even in size whatever the vectors are.
    """
    shape = "query_id long, vec_id long, score double"
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    x = x.where(F.col("vec_id").isNotNull() & sound)
    lengths = x.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asks"), F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v)).alias("square"))
    main = lengths.orderBy(F.desc("n"), "length").first()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if main is None:
        return vectors.sparkSession.createDataFrame([], shape).select("query_id", rank.alias("rank"), "vec_id", "score")
    x = x.where(F.size("x") == main.length)
    spread = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1_000_000))
    sample = np.array([r.x for r in x.where(spread < sample_rows / main.n * 1_000_000).select("x").collect()]).reshape(-1, main.length)  # sample_rows rows
    if len(sample) <= k:
        sample = np.array([r.x for r in x.limit(sample_rows).select("x").collect()])
    codes = learn_codes(sample, float(np.sqrt(main.square)), min(k, max(1, len(sample) - 1)), recall)

    shards = max(least_shards, -(-main.n // shard_rows))
    blocks = max(1, -(-(main.asks or 0) // shard_rows))
    key = F.xxhash64("vec_id")
    index = x.select(F.pmod(key, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("asks"), "vec_id", "x")
    asked = x.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), "asks", "vec_id", "x")

    def run(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        rows = table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((asks, ids))
        repeated = order[1:][(ids[order[1:]] == ids[order[:-1]]) & (asks[order[1:]] == asks[order[:-1]])]
        if len(repeated):
            # Rows repeating a vec_id count once, by their least vector.
            order = np.lexsort((*rows.T[::-1], asks, ids))
            first = np.append(True, (ids[order[1:]] != ids[order[:-1]]) | (asks[order[1:]] != asks[order[:-1]]))
            ids, asks, rows = ids[order[first]], asks[order[first]], rows[order[first]]
        found = search_shard(codes, ids[~asks], rows[~asks], ids[asks], rows[asks], k)
        near = [np.concatenate([f[i] for f in found]) if found else [] for i in (0, 1)]
        return pa.table({"query_id": pa.array(np.repeat(ids[asks], [len(f[0]) for f in found]) if found else [], pa.int64()), "vec_id": pa.array(near[0], pa.int64()), "score": pa.array(near[1], pa.float64())})

    found = index.unionByName(asked).groupBy("shard", "block").applyInArrow(run, shape)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
