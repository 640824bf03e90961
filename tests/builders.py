"""Small raw tables built in the tests, with the library's fixed schemas.

All staff names, receipts and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillpace.sources.tables import (
    EXCLUSION_LISTS_SCHEMA,
    FEE_FILES_SCHEMA,
    FEE_LINES_SCHEMA,
    TX_EXPORTS_SCHEMA,
    TXN_TIMES_SCHEMA,
    RawTables,
)

HEADER = ["ReceiptID", "TransactionBy", "TransactionTime", "TransactionCompleted", "OrderType", "OrderSource", "OrderMethod"]
FEE_HEADER = ["ReceiptID", "FeeDonationName", "TransactionDate", "CashValue", "Budtender"]
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def tx_row(staff, minutes, completed="2026-03-02 10:00:00", order_type="In-Store", source="Walk In",
           method="Register", receipt="1", export_id=1):
    """One raw transaction line; minutes may be a number or raw text."""
    text = None if minutes is None else (minutes if isinstance(minutes, str) else repr(float(minutes)))
    return (export_id, receipt, staff, text, completed, order_type, source, method)


def fee_row(staff, receipt, name="Frequent Flyer Fee", at=T0, cash=25.0, file_id=10, sheet="Report"):
    return (file_id, sheet, receipt, name, at, cash, staff)


def good_fee_file(file_id=10, received=T0):
    return (file_id, f"Fee_Donation_Transactions_{file_id}.xlsx", received, 1000, "504b0304", ["Report"], FEE_HEADER)


def tables(spark: SparkSession, tx, fees=(), files=None, lists=None, exports=None) -> RawTables:
    """Raw tables from row tuples; defaults give one export with a completion column,
    one good fee file and an empty former-staff list."""
    exports = exports if exports is not None else [(1, "export_1.csv", T0, HEADER)]
    files = files if files is not None else [good_fee_file()]
    lists = lists if lists is not None else [(1, T0, [])]
    return RawTables(
        tx_exports=spark.createDataFrame(exports, TX_EXPORTS_SCHEMA),
        txn_times=spark.createDataFrame(list(tx), TXN_TIMES_SCHEMA),
        fee_files=spark.createDataFrame(files, FEE_FILES_SCHEMA),
        fee_lines=spark.createDataFrame(list(fees), FEE_LINES_SCHEMA),
        exclusion_lists=spark.createDataFrame(lists, EXCLUSION_LISTS_SCHEMA),
    )


def rows_by(df, key="staff"):
    return {r[key]: r.asDict() for r in df.collect()}
