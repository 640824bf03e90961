"""Near-duplicate documents by circulant MinHash, banding and exact verification.

One permutation scatters the shingles, a second one, shifted circularly by k, gives
signature coordinate k. Bands of the signature propose candidates; links are confirmed
on full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tillpace.llm.blocks import TextBlock, annotate, join_hashes, mix, stored
from tillpace.llm.graphs import components
from tillpace.llm.key_filters import with_keys


@dataclass(frozen=True)
class NearCopies:
    """What counts as a near copy, and how candidates are found and compared.

    At the threshold of 85 percent, 25 bands of 6 coordinates miss a link with a
    probability of 7e-6; documents that share a third of their shingles meet in 3 % of
    cases. ``chunk`` members of a candidate cluster are compared with each other at once.
    """

    words: int = 5
    percent: int = 85
    bands: int = 25
    rows: int = 6
    chunk: int = 512
    chunk_shingles: int = 1_000_000
    hubs: int = 32


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    block = TextBlock.of(texts).lowered()
    starts, ends, doc = block.words()
    single = block.hashes(starts, ends)
    edges = np.searchsorted(doc, np.arange(len(block) + 1))
    rolling = {1: single}
    for length in range(2, words + 1):
        before = rolling[length - 1]
        rolling[length] = join_hashes(before[:-1], single[length - 1:]) if len(before) else before
    out = []
    for at, to in zip(edges[:-1], edges[1:]):
        length = min(words, to - at)
        out.append(np.unique(rolling[length][at:to - length + 1]) if length else single[:0])
    return out


# Odd factors of the two permutations; each with its own shifts makes a bijection.
SCATTER = (0x85EBCA6B, 0xC2B2AE35)
COORDINATES = (0x7FEB352D, 0x846CA68B)


def _permuted(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(factors[0])
    x = (x ^ (x >> np.uint32(15))) * np.uint32(factors[1])
    return x ^ (x >> np.uint32(16))


def circulant_signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` minima for each non-empty set."""
    full = [s for s in sets if len(s)]
    if not full:
        return np.zeros((0, coordinates), np.uint32)
    first = _permuted((np.concatenate(full) >> np.uint64(32)).astype(np.uint32), SCATTER)
    at = np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
    return np.stack([np.minimum.reduceat(_permuted(first + np.uint32(k), COORDINATES), at) for k in range(coordinates)], axis=1)


FIELDS = [StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
          StructField("bands", ArrayType(LongType()))]


def _sign(texts: pa.Array, rule: NearCopies) -> dict[str, object]:
    sets = shingle_sets(texts, rule.words)
    full = np.array([len(s) > 0 for s in sets])
    signatures = circulant_signatures(sets, rule.bands * rule.rows).astype(np.uint64)
    bands = np.zeros((len(sets), rule.bands), np.uint64)
    for k in range(rule.rows):
        bands[full] = join_hashes(bands[full], signatures[:, k::rule.rows])
    sums = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, rule.bands, dtype=np.int32)), pa.array(bands.view(np.int64).ravel()))
    return {"n_shingles": np.array([len(s) for s in sets], np.int64), "set_a": sums[0], "set_b": sums[1], "bands": lists}


def _forest(ids: np.ndarray, texts: pa.Array, rule: NearCopies) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text to the least id of those it is joined with, by exact similarity."""
    sets = shingle_sets(texts, rule.words)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    rank = np.cumsum(shared) - 1
    owner, shingle = owner[shared[shingle]], rank[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)))
    width = 8192
    for low in range(0, int(shared.sum()), width):
        at, to = np.searchsorted(shingle, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[at:to], shingle[at:to] - low] = 1
        common += has @ has.T
    linked = 100 * common >= rule.percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    least = ids.copy()
    while True:
        now = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (now == least).all():
            break
        least = now
    joined = least != ids
    return ids[joined], least[joined]


def _confirm(members: DataFrame, rule: NearCopies) -> DataFrame:
    """Links (a, b) within every (cluster, chunk, part) of ``members`` (doc_id, text)."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        a, b = _forest(ids, table["text"].combine_chunks(), rule)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.select("cluster", "chunk", "part", "doc_id", "text").groupBy("cluster", "chunk", "part").applyInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, rule: NearCopies = NearCopies()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of lower-cased word shingles agree by
    ``percent``; ``component_id`` is the least doc_id that links lead to, and only that
    document is kept. Null and empty texts, and rows without doc_id, are linked with
    nothing and kept. Repeated rows share a component. Other columns are ignored.

    Equal sets are compared once. Clusters of candidates are split into chunks of bounded
    size: members meet those of their own chunk and the cluster's hubs first; whatever is
    then outside the cluster's largest group meets every other chunk. So no pair of
    candidates in different groups stays unchecked, and no task holds a whole cluster.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(annotate(docs, lambda: lambda texts: _sign(texts, rule), FIELDS, ["doc_id"]).select("row.doc_id", *[f.name for f in FIELDS]), "signatures")
    real = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(real.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands")), "classes")

    rows = classes.select("first_id", F.posexplode("bands").alias("band", "value"))
    meeting = rows.groupBy("band", "value").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(rows.join(meeting, ["band", "value"]).select(F.col("first_id").alias("a"), "b"))

    members = clusters.select(F.col("node").alias("first_id"), F.col("component").alias("cluster")).join(classes.select("first_id", "n_shingles"), "first_id")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("total"))
    chunks = F.greatest(F.ceil(F.col("size") / rule.chunk), F.ceil(F.col("total") / rule.chunk_shingles)).cast("int")
    members = members.join(sizes.select("cluster", "size", chunks.alias("chunks")), "cluster")
    # A class is compared by one text, also if rows of its document are repeated.
    members = stored(members.select(F.col("first_id").alias("doc_id"), "cluster", "size", "chunks"), "members")
    texts = with_keys(docs, members, "doc_id").groupBy("doc_id", "cluster", "size", "chunks").agg(F.min("text").alias("text"))
    texts = stored(texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")), "candidates")
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    hub = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("size")) < rule.hubs
    hubs = texts.where((F.col("chunks") > 1) & hub).withColumn("home", F.col("chunk")).withColumn("chunk", every_chunk).where("chunk != home").drop("home")
    links = stored(_confirm(texts.unionByName(hubs).withColumn("part", F.lit(0)), rule), "confirmed")

    large = texts.where("chunks > 1")
    if not large.isEmpty():
        groups = components(links).select(F.col("node").alias("doc_id"), "component")
        large = large.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        counted = large.groupBy("cluster", "component").count()
        main = counted.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("of"), F.max("count").alias("in_main"))
        main = main.where("of > in_main").select("cluster", "main", F.ceil((F.col("of") - F.col("in_main")) / rule.chunk).cast("int").alias("parts"))
        large = large.join(main, "cluster")
        guests = large.where("component != main").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")).cast("int"))
        guests = guests.withColumn("home", F.col("chunk")).withColumn("chunk", every_chunk).where("chunk != home").drop("home")
        hosts = large.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        links = links.unionByName(_confirm(hosts.unionByName(guests), rule))

    joined = components(links).select(F.col("node").alias("first_id"), "component")
    named = classes.join(joined, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    out = signed.join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
