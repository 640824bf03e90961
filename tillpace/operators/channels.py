"""Channel rules: drop deliveries and non-stop orders, then prefer in-store sales.

The in-store preference is a whole-table test: if any surviving row is in-store, only
in-store rows count; otherwise all rows count. It runs before former staff are removed,
so one in-store row of a former employee decides it for everybody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import ScorecardConfig
from tillpace.functions import contains_text, matches_nonstop


def with_channel_flags(df: DataFrame, config: ScorecardConfig | None = None) -> DataFrame:
    """Add ``is_delivery``, ``is_nonstop`` and ``in_store`` from the three channel columns."""
    config = config or ScorecardConfig()
    return df.select(
        "*",
        contains_text(F.col("order_type"), config.delivery_text).alias("is_delivery"),
        (
            matches_nonstop(F.col("order_source"))
            | matches_nonstop(F.col("order_type"))
            | matches_nonstop(F.col("order_method"))
        ).alias("is_nonstop"),
        contains_text(F.col("order_type"), config.in_store_text).alias("in_store"),
    )


def drop_delivery_and_nonstop(df: DataFrame, config: ScorecardConfig | None = None) -> DataFrame:
    """Rows that are neither deliveries nor non-stop orders, flagged ``in_store``."""
    flagged = with_channel_flags(df, config)
    return flagged.where(~F.col("is_delivery") & ~F.col("is_nonstop")).drop("is_delivery", "is_nonstop")


def any_in_store(channel_rows: DataFrame, rows_col: str | None = None) -> DataFrame:
    """One row: ``any_in_store``, ``in_store_rows`` and ``other_rows``.

    ``channel_rows`` holds rows after the delivery and non-stop rules with an ``in_store``
    flag; pass ``rows_col`` when each row stands for a count of rows (pre-aggregated).
    A global aggregate always yields exactly one row, also over no input.
    """
    weight = F.col(rows_col) if rows_col else F.lit(1)
    agg = channel_rows.agg(
        F.coalesce(F.sum(F.when(F.col("in_store"), weight).otherwise(0)), F.lit(0)).cast("long").alias("in_store_rows"),
        F.coalesce(F.sum(F.when(~F.col("in_store"), weight).otherwise(0)), F.lit(0)).cast("long").alias("other_rows"),
    )
    return agg.select((F.col("in_store_rows") > 0).alias("any_in_store"), "in_store_rows", "other_rows")


def prefer_in_store(channel_rows: DataFrame, flag: DataFrame) -> DataFrame:
    """Keep in-store rows if ``flag`` says any exist, else keep every row.

    ``flag`` is the one-row result of :func:`any_in_store`; joining a single row is a
    broadcast of a proven size.
    """
    return (
        channel_rows.crossJoin(F.broadcast(flag.select("any_in_store")))
        .where(F.col("in_store") | ~F.col("any_in_store"))
        .drop("any_in_store")
    )
