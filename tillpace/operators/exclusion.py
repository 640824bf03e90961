"""Removal of former staff by exact match of normalised names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.functions import normalize_name


def drop_excluded(df: DataFrame, names: DataFrame, staff_col: str = "staff") -> DataFrame:
    """Rows whose normalised staff name is not one of ``names.name``.

    ``names`` comes from exploding a single list version, so it is bounded by what one row
    holds and is broadcast.
    """
    key = "_norm_staff"
    return (
        df.withColumn(key, normalize_name(F.col(staff_col)))
        .join(F.broadcast(names.select(F.col("name").alias(key)).distinct()), key, "left_anti")
        .drop(key)
    )


def mark_excluded(df: DataFrame, names: DataFrame, staff_col: str = "staff") -> DataFrame:
    """Add ``excluded``: the normalised staff name is one of ``names.name``."""
    key = "_norm_staff"
    listed = names.select(F.col("name").alias(key)).distinct().withColumn("excluded", F.lit(True))
    return (
        df.withColumn(key, normalize_name(F.col(staff_col)))
        .join(F.broadcast(listed), key, "left")
        .withColumn("excluded", F.coalesce(F.col("excluded"), F.lit(False)))
        .drop(key)
    )
