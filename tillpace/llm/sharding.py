"""Deals rows to shards on a consistent-hash ring with virtual nodes and bounded loads.

A key belongs to the next virtual node clockwise. A shard takes as many keys as its even
share; keys that meet a full shard go on clockwise, so row counts differ by one at most
and most keys stay in place when shards are added.
"""

from __future__ import annotations

import zlib
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 16


def ring_nodes(shards: int, virtual_nodes: int) -> dict[int, list[int]]:
    """Shards by the ring cell that their virtual nodes stand on."""
    out: dict[int, list[int]] = {}
    for shard in range(shards):
        for copy in range(virtual_nodes):
            out.setdefault(zlib.crc32(f"{shard}/{copy}".encode()) >> (32 - RING_BITS), []).append(shard)
    return out


def deal_cells(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot) for the keys counted in each cell."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, nodes, waiting, out = [0] * shards, ring_nodes(shards, virtual_nodes), deque(), []
    for step in range(2 << RING_BITS):
        cell = step % (1 << RING_BITS)
        if step == cell and counts.get(cell):
            waiting.append((cell, 0, counts[cell]))
        for shard in nodes.get(cell, ()):
            while waiting and used[shard] < room[shard]:
                home, low, high = waiting.popleft()
                end = min(high, low + room[shard] - used[shard])
                out.append((home, low, end, shard, used[shard]))
                used[shard] += end - low
                if end < high:
                    waiting.appendleft((home, end, high))
    return out


def ring_shards(docs: DataFrame, shards: int = 24, virtual_nodes: int = 128) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the UTF-8 length of the text plus 8; a null text counts as empty. Slots
    number the rows of a shard from 0. Rows without doc_id are placed by their text.
    Repeated rows each take a slot. Other columns are ignored, an empty table gives none.

    Only the number of keys in each of the ring's 65,536 cells reaches the driver.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    keyed = docs.withColumn("key", key)
    cell = F.shiftrightunsigned("key", 64 - RING_BITS).cast("int").alias("cell")
    counts = {r["cell"]: r["count"] for r in keyed.select(cell).groupBy("cell").count().collect()}
    dealt = docs.sparkSession.createDataFrame(deal_cells(counts, shards, virtual_nodes), "cell int, low int, high int, shard int, first_slot long")
    rows = keyed.select("doc_id", "key", cell, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("key", "doc_id", "text_crc32", "size")) - 1)
    rows = rows.join(F.broadcast(dealt), "cell").where("rank >= low and rank < high")
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))
