"""Loyalty-programme sign-ups per staff member, counted as distinct receipts.

All fee metrics come from one two-step plan: lines are first rolled up to one row per
(staff, receipt), which shuffles on a well-spread key and makes repeated lines and
overlapping files collapse; the roll-up is then summed per staff member with map-side
combining, so a staff member holding a large share of the lines does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.functions import stable_sum, merged_sums, sum_to_double


def receipt_rollup(fee_lines: DataFrame) -> DataFrame:
    """One row per (staff, receipt) of parsed fee lines with ``is_ff`` and ``is_peak``.

    Carries loyalty line counts, their exact cash sum and time span, and whether the
    receipt has a peak loyalty line or a peak line of any fee. NULL receipts form one
    row per staff member, so their cash still counts.
    """
    ff = F.col("is_ff")
    peak = F.col("is_peak")
    return fee_lines.groupBy("staff", "receipt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ff).alias("ff_lines"),
        stable_sum(F.when(ff, F.col("cash_value"))).alias("ff_cash"),
        F.min(F.when(ff, F.col("fee_at"))).alias("ff_first"),
        F.max(F.when(ff, F.col("fee_at"))).alias("ff_last"),
        F.count_if(ff & peak).alias("ff_peak_lines"),
        F.count_if(peak).alias("peak_lines"),
    )


def merge_receipt_rollup(rollups: DataFrame) -> DataFrame:
    """Combine roll-ups of separate batches of lines into one row per (staff, receipt)."""
    return rollups.groupBy("staff", "receipt").agg(
        F.sum("lines").alias("lines"),
        F.sum("ff_lines").alias("ff_lines"),
        merged_sums(F.col("ff_cash")).alias("ff_cash"),
        F.min("ff_first").alias("ff_first"),
        F.max("ff_last").alias("ff_last"),
        F.sum("ff_peak_lines").alias("ff_peak_lines"),
        F.sum("peak_lines").alias("peak_lines"),
    )


def staff_fee_metrics(rollup: DataFrame) -> DataFrame:
    """Per staff member, from :func:`receipt_rollup`: every fee count the scorecards use."""
    has_receipt = F.col("receipt").isNotNull()
    return rollup.groupBy("staff").agg(
        F.sum("ff_lines").alias("ff_lines"),
        F.count_if(has_receipt & (F.col("ff_lines") > 0)).alias("acquisitions"),
        sum_to_double(merged_sums(F.col("ff_cash"))).alias("fee_total"),
        F.min("ff_first").alias("first_fee_at"),
        F.max("ff_last").alias("last_fee_at"),
        F.sum("ff_peak_lines").alias("ff_peak_lines"),
        F.count_if(has_receipt & (F.col("ff_peak_lines") > 0)).alias("peak_acquisitions"),
        F.sum("peak_lines").alias("peak_lines"),
        F.count_if(has_receipt & (F.col("peak_lines") > 0)).alias("peak_receipts"),
    )


def acquisition_summary(metrics: DataFrame) -> DataFrame:
    """Staff with at least one loyalty line: acquisitions, fee total, first and last fee."""
    return metrics.where(F.col("ff_lines") > 0).select(
        "staff", "acquisitions", "fee_total", "first_fee_at", "last_fee_at"
    )


def peak_acquisitions(metrics: DataFrame) -> DataFrame:
    """Staff with a loyalty line in the peak hours: distinct such receipts."""
    return metrics.where(F.col("ff_peak_lines") > 0).select("staff", "peak_acquisitions")


def peak_receipts_any_fee(metrics: DataFrame) -> DataFrame:
    """Staff with a peak line of any fee name: distinct such receipts (legacy count)."""
    return metrics.where(F.col("peak_lines") > 0).select("staff", "peak_receipts")
