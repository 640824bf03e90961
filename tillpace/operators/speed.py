"""Service-speed aggregation in two steps: mergeable partial sums, then finished metrics.

Partials (row count, timed rows, exact seconds sum, rows within target) can be summed in
any grouping and any order, so one pass over the transactions serves the overall view,
the peak view, the in-store test and incremental refreshes. Seconds are summed exactly, so the mean, and the
tiers cut on it, do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.config import GRAY, GREEN, RED, YELLOW, ScorecardConfig
from tillpace.functions import stable_sum, format_mmss, mean_of_sum, merged_sums, round_half_even


def speed_partial_aggs(config: ScorecardConfig, extra_targets=(), time_span: str | None = None) -> list[Column]:
    """Aggregate expressions of the speed partials over rows with ``txn_seconds``.

    With ``time_span``, also the earliest and latest value of that time column.
    """
    secs = F.col("txn_seconds")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(secs).alias("timed_rows"),
        stable_sum(secs).alias("seconds_sum"),
        F.count_if(secs <= config.target_seconds).alias("within_target"),
    ]
    aggs += [F.count_if(secs <= float(t)).alias(f"within_{int(t)}") for t in extra_targets]
    if time_span:
        aggs += [F.min(time_span).alias("first_at"), F.max(time_span).alias("last_at")]
    return aggs


def speed_partials(
    df: DataFrame, keys, config: ScorecardConfig | None = None, extra_targets=(), time_span: str | None = None
) -> DataFrame:
    """Group ``df`` by ``keys`` into speed partial sums."""
    config = config or ScorecardConfig()
    return df.groupBy(*keys).agg(*speed_partial_aggs(config, extra_targets, time_span))


def merge_partials(partials: DataFrame, keys, extra_targets=()) -> DataFrame:
    """Sum speed partials up to ``keys``; time spans merge as min and max when present."""
    cols = ["rows", "timed_rows", "within_target"] + [f"within_{int(t)}" for t in extra_targets]
    aggs = [F.sum(c).alias(c) for c in cols] + [merged_sums(F.col("seconds_sum")).alias("seconds_sum")]
    if "first_at" in partials.columns:
        aggs += [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    return partials.groupBy(*keys).agg(*aggs)


def speed_tier(txns: Column, avg_seconds: Column, pct: Column, config: ScorecardConfig) -> Column:
    """First match on unrounded values: Gray, Green, Yellow, else Red. NULL never compares."""
    green = (avg_seconds <= config.target_seconds) | (pct >= config.green_pct)
    yellow = ((avg_seconds > config.target_seconds) & (avg_seconds <= config.yellow_seconds)) | (
        (pct >= config.yellow_pct) & (pct < config.green_pct)
    )
    return (
        F.when(txns < config.min_txns, F.lit(GRAY))
        .when(green, F.lit(GREEN))
        .when(yellow, F.lit(YELLOW))
        .otherwise(F.lit(RED))
    )


def finish_speed(partials: DataFrame, keys, config: ScorecardConfig | None = None) -> DataFrame:
    """Speed metrics from summed partials: one row per ``keys``.

    Columns: keys, txns, avg_seconds, avg_mmss, pct_within_target, speed_tier.
    """
    config = config or ScorecardConfig()
    avg = mean_of_sum(F.col("seconds_sum"), F.col("timed_rows"))
    raw_pct = F.try_divide(F.col("within_target").cast("double") * 100.0, F.col("rows").cast("double"))
    return partials.select(
        *keys,
        F.col("rows").cast("long").alias("txns"),
        avg.alias("avg_seconds"),
        raw_pct.alias("_raw_pct"),
    ).select(
        *keys,
        "txns",
        "avg_seconds",
        format_mmss(F.col("avg_seconds")).alias("avg_mmss"),
        round_half_even(F.col("_raw_pct"), 1).alias("pct_within_target"),
        speed_tier(F.col("txns"), F.col("avg_seconds"), F.col("_raw_pct"), config).alias("speed_tier"),
    )
