"""Joins of a large table with the keys of some of its rows that shuffle only those rows.

A bitmap of hashed keys, about two bytes a key, goes to every task. Rows whose bit isn't
set have no partner and stay where they are; the few others are joined exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
LARGEST_BITMAP = 1 << 29  # bits: 64 MB to every task


def _flagged(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: whether their key can be among ``keys``.

    With more keys than the largest bitmap serves, more rows are flagged for nothing, and
    the exact join that follows moves them.
    """
    count = keys.count()
    bits = min(LARGEST_BITMAP, 1 << max(15, (BITS_PER_KEY * count).bit_length()))
    place = lambda: F.pmod(F.xxhash64(F.col(key)), F.lit(bits)) + 1
    bitmaps = keys.select(place().alias("p")).groupBy(F.bitmap_bucket_number("p").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_bitmap"))
    at = F.bitmap_bit_position(place())
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(_byte, _bit) & 1 = 1")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place())).join(F.broadcast(bitmaps), "_bucket", "left")
    found = found.withColumn("_byte", byte).withColumn("_bit", (at % 8).cast("int")).withColumn("_maybe", F.coalesce(bit, F.lit(False)))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], "_maybe")


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with the smaller table ``keys`` on the column ``key``."""
    return _flagged(rows, keys, key).where("_maybe").drop("_maybe").join(keys, key)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` isn't among ``keys``; those with a null one stay."""
    flagged = _flagged(rows, keys, key)
    return flagged.where("not _maybe").drop("_maybe").unionByName(flagged.where("_maybe").drop("_maybe").join(keys.select(key), key, "left_anti"))
