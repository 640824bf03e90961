"""One history of sales, and one of fee lines, from overlapping deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import ScorecardConfig
from tillpace.sources.fees import accepted_fee_files, parse_fee_lines
from tillpace.sources.tables import RawTables
from tillpace.sources.transactions import parse_transactions

MERGED = ("staff", "txn_seconds", "completed_at", "order_type", "order_source", "order_method")


def transaction_history(tables: RawTables, config: ScorecardConfig | None = None) -> DataFrame:
    """One row per receipt; each value comes from the newest export that has one.

    An export that lacks a column, or holds an unreadable value, so erases nothing. Exports
    are ordered by arrival, then by id; unknown ones come first. Which rows arrive twice and
    in which order they are read doesn't matter: every value is a maximum by that order.
    Rows are moved once, by receipt, after those read together have been merged.
    """
    rows = parse_transactions(tables.tx_exports, tables.txn_times, replace(config or ScorecardConfig(), missing_staff=None))
    arrivals = tables.tx_exports.select("export_id", "received_at")
    rows = rows.join(arrivals, "export_id", "left").select("receipt_id", "received_at", "export_id", *MERGED)
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", "export_id", c)))[c].alias(c) for c in MERGED]
    return rows.groupBy("receipt_id").agg(
        *newest,
        F.size(F.collect_set("export_id")).cast("long").alias("deliveries"),
        F.max(F.struct("received_at", "export_id"))["export_id"].alias("last_export_id"),
    )


def fee_history(tables: RawTables, config: ScorecardConfig | None = None) -> DataFrame:
    """One row per distinct fee line, with how often the fee was really charged.

    Repeats inside a workbook are separate fees, repeats in other workbooks the same fee
    delivered again; so ``charges`` is the largest number of copies in any one file.
    """
    config = replace(config or ScorecardConfig(), missing_staff=None)
    line = ["receipt", "fee_name", "fee_at", "cash_value", "staff", "is_ff"]
    per_file = parse_fee_lines(tables.fee_files, tables.fee_lines, config).groupBy(*line, "file_id").agg(F.count(F.lit(1)).alias("copies"))
    files = accepted_fee_files(tables.fee_files, config).select("file_id", "received_at")
    return per_file.join(files, "file_id").groupBy(*line).agg(
        F.max("copies").alias("charges"), F.count(F.lit(1)).alias("files"), F.min(F.struct("received_at", "file_id"))["file_id"].alias("first_file_id")
    )
