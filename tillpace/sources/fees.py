"""Fee and donation workbooks: which files can be used, and their typed lines.

A delivered workbook is skipped whole when it is not a real workbook, has no sheet
'Report', or its Report header lacks a column the report needs. Skipped files are kept
as a side table with the reason, and every job ignores all of their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import (
    DEFAULT_FEE_PATTERN,
    DOCUMENTED_FEE_PATTERN,
    REQUIRED_FEE_COLUMNS,
    WORKBOOK_MAGIC_HEX,
    ScorecardConfig,
)
from tillpace.functions import contains_text, finite_or_null, glob_to_regex, hour_in, trim_ws


def _fee_file_reason(config: ScorecardConfig):
    header = F.coalesce(F.col("report_header"), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in REQUIRED_FEE_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(header, c))
    unreadable = ~F.coalesce(F.col("head_hex") == WORKBOOK_MAGIC_HEX, F.lit(False)) | (
        F.coalesce(F.col("bytes"), F.lit(0)) == 0
    )
    no_sheet = ~F.coalesce(F.array_contains(F.col("sheets"), config.report_sheet), F.lit(False))
    reason = (
        F.when(unreadable, F.lit("unreadable"))
        .when(no_sheet, F.lit("no_report_sheet"))
        .when(F.size(missing) > 0, F.lit("missing_column"))
    )
    return reason, missing


def fee_file_quarantine(fee_files: DataFrame, config: ScorecardConfig | None = None) -> DataFrame:
    """One row per rejected fee file: the first reason that applies and the missing columns.

    Reasons, in order: 'unreadable' (not a zip-based workbook, or empty), 'no_report_sheet'
    and 'missing_column'. Headers are compared exactly: ' CashValue' does not count.
    """
    config = config or ScorecardConfig()
    reason, missing = _fee_file_reason(config)
    return (
        fee_files.select("file_id", "file_name", reason.alias("reason"), missing.alias("_missing"))
        .where(F.col("reason").isNotNull())
        .select(
            "file_id",
            "file_name",
            "reason",
            F.when(F.col("reason") == "missing_column", F.col("_missing"))
            .otherwise(F.array().cast("array<string>"))
            .alias("missing"),
        )
    )


def accepted_fee_files(fee_files: DataFrame, config: ScorecardConfig | None = None) -> DataFrame:
    """The fee files whose lines the report may use, with their arrival time."""
    config = config or ScorecardConfig()
    reason, _ = _fee_file_reason(config)
    return fee_files.where(reason.isNull()).select("file_id", "file_name", "received_at")


def parse_fee_lines(
    fee_files: DataFrame, fee_lines: DataFrame, config: ScorecardConfig | None = None
) -> DataFrame:
    """Typed lines of the accepted workbooks' Report sheets, repeats kept.

    Receipt keys are trimmed and lose one trailing '.0'; non-finite cash becomes NULL;
    missing staff becomes 'nan'; ``is_ff`` marks loyalty-programme fees.
    """
    config = config or ScorecardConfig()
    accepted = accepted_fee_files(fee_files, config).select("file_id")
    receipt = F.regexp_replace(trim_ws(F.col("receipt_id")), r"\.0$", "")
    return (
        fee_lines.where(F.col("sheet") == config.report_sheet)
        .join(accepted, "file_id", "left_semi")
        .select(
            "file_id",
            receipt.alias("receipt"),
            F.col("fee_donation_name").alias("fee_name"),
            F.col("transaction_date").alias("fee_at"),
            finite_or_null(F.col("cash_value")).alias("cash_value"),
            F.coalesce(F.col("budtender"), F.lit(config.missing_staff)).alias("staff"),
            contains_text(F.col("fee_donation_name"), config.loyalty_fee_text).alias("is_ff"),
            F.hour("transaction_date").alias("hour"),
        )
    )


def with_fee_peak_flag(fee_df: DataFrame, hours) -> DataFrame:
    """Add ``is_peak`` for fee lines: fee hour in ``hours``; NULL times are never peak."""
    return fee_df.withColumn("is_peak", hour_in(F.col("fee_at"), hours))


def fee_file_selection(fee_files: DataFrame, config: ScorecardConfig | None = None) -> DataFrame:
    """Per fee file: which name patterns select it, and whether it is accepted.

    The default pattern and the documented file name disagree, so this shows which
    deliveries a run with either pattern would have read.
    """
    config = config or ScorecardConfig()
    reason, _ = _fee_file_reason(config)
    name = F.col("file_name")
    return fee_files.select(
        "file_id",
        "file_name",
        F.coalesce(name.rlike(glob_to_regex(DEFAULT_FEE_PATTERN)), F.lit(False)).alias("default_pattern"),
        F.coalesce(name.rlike(glob_to_regex(DOCUMENTED_FEE_PATTERN)), F.lit(False)).alias("documented_pattern"),
        reason.isNull().alias("accepted"),
    )
