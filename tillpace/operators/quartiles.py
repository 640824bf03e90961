"""Quartiles of the acquisition rate over eligible staff.

The exact form first counts staff per distinct rounded rate (a shuffle aggregate), then
takes a frequency-weighted percentile over those distinct values. The percentile buffer
therefore holds one entry per distinct three-decimal rate, a set bounded by the rate's
range and precision, never one entry per staff member or per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value_col: str, probs, names=("p25", "p75"), keys=()) -> DataFrame:
    """Linearly interpolated quantiles at position (n-1)q; 0.0 when there are no values.

    Without ``keys`` the result is exactly one row; with ``keys`` one row per key group.
    Also returns ``eligible_staff``, the number of values.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    agg = counted.groupBy(*keys).agg(
        F.percentile(F.col(value_col), F.array(*[F.lit(float(p)) for p in probs]), F.col("_n")).alias("_q"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("eligible_staff"),
    )
    return agg.select(
        *keys,
        *[F.coalesce(F.col("_q")[i], F.lit(0.0)).alias(name) for i, name in enumerate(names)],
        "eligible_staff",
    )


def approx_quantiles(df: DataFrame, value_col: str, probs, names=("p25_est", "p75_est"), accuracy: int = 10000) -> DataFrame:
    """Quantile estimates from a mergeable sketch: each is a value of the input whose rank
    is within about n / ``accuracy`` of the exact position. One row; 0.0 when empty."""
    agg = df.agg(
        F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy).alias("_q"),
        F.count(F.col(value_col)).alias("eligible_staff"),
    )
    return agg.select(
        *[F.coalesce(F.col("_q")[i], F.lit(0.0)).alias(name) for i, name in enumerate(names)],
        "eligible_staff",
    )
