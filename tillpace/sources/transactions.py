"""Typed transactions from raw export lines.

Each export file has its own header. The completion time may sit under one of several
names, padded with spaces, or be absent; rows of an export without a usable completion
column get no time at all, even if the text field is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.config import COMPLETION_HEADERS, EXPECTED_TX_COLUMNS, ScorecardConfig
from tillpace.functions import hour_in, parse_plain_number, parse_wallclock, trim_ws


def _trimmed_header() -> Column:
    return F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")), trim_ws)


def export_completion_column(tx_exports: DataFrame) -> DataFrame:
    """Per export: the header that supplies the completion time and the missing columns.

    ``completion_header`` is the first of the accepted completion names present among the
    trimmed header entries (case counts), NULL if none; ``missing_columns`` lists the
    expected columns absent from the trimmed header, in a fixed order.
    """
    trimmed = _trimmed_header()
    completion = F.coalesce(
        *[F.when(F.array_contains(trimmed, name), F.lit(name)) for name in COMPLETION_HEADERS]
    )
    expected = F.array(*[F.lit(c) for c in EXPECTED_TX_COLUMNS])
    return tx_exports.select(
        "export_id",
        completion.alias("completion_header"),
        F.filter(expected, lambda c: ~F.array_contains(trimmed, c)).alias("missing_columns"),
    )


def parse_transactions(
    tx_exports: DataFrame, txn_times: DataFrame, config: ScorecardConfig | None = None
) -> DataFrame:
    """One typed row per raw transaction line, repeats kept.

    Missing staff becomes the text 'nan'; durations that are not plain decimal numbers
    become NULL; completion times parse only when the export has a completion header.
    """
    config = config or ScorecardConfig()
    has_time = export_completion_column(tx_exports).select(
        "export_id", F.col("completion_header").isNotNull().alias("_has_time")
    )
    # Trim once in its own projection; the parser then reads the trimmed text.
    texts = txn_times.select(
        "export_id",
        "receipt_id",
        "transaction_by",
        trim_ws(F.col("transaction_time")).alias("_dur_text"),
        "transaction_completed",
        "order_type",
        "order_source",
        "order_method",
    )
    typed = texts.join(has_time, "export_id", "left").select(
        "export_id",
        "receipt_id",
        F.coalesce(F.col("transaction_by"), F.lit(config.missing_staff)).alias("staff"),
        parse_plain_number(F.col("_dur_text"), trimmed=True).alias("duration_min"),
        F.when(F.col("_has_time"), parse_wallclock(F.col("transaction_completed"))).alias("completed_at"),
        "order_type",
        "order_source",
        "order_method",
    )
    return typed.select(
        "export_id",
        "receipt_id",
        "staff",
        "duration_min",
        (F.col("duration_min") * 60.0).alias("txn_seconds"),
        F.col("completed_at").cast("timestamp_ntz").alias("completed_at"),
        F.hour("completed_at").alias("hour"),
        "order_type",
        "order_source",
        "order_method",
    )
