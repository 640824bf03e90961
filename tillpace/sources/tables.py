"""Fixed schemas of the raw scorecard inputs and a loader for a folder of them.

Every raw field of a transaction export is text; nothing is inferred. Reading with a
fixed schema keeps the jobs stable when a delivery adds, drops or retypes a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TX_EXPORTS_SCHEMA = StructType([
    StructField("export_id", LongType()),
    StructField("file_name", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("header", ArrayType(StringType())),
])

TXN_TIMES_SCHEMA = StructType([
    StructField("export_id", LongType()),
    StructField("receipt_id", StringType()),
    StructField("transaction_by", StringType()),
    StructField("transaction_time", StringType()),
    StructField("transaction_completed", StringType()),
    StructField("order_type", StringType()),
    StructField("order_source", StringType()),
    StructField("order_method", StringType()),
])

FEE_FILES_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("file_name", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("bytes", LongType()),
    StructField("head_hex", StringType()),
    StructField("sheets", ArrayType(StringType())),
    StructField("report_header", ArrayType(StringType())),
])

FEE_LINES_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("sheet", StringType()),
    StructField("receipt_id", StringType()),
    StructField("fee_donation_name", StringType()),
    StructField("transaction_date", TimestampNTZType()),
    StructField("cash_value", DoubleType()),
    StructField("budtender", StringType()),
])

EXCLUSION_LISTS_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("committed_at", TimestampNTZType()),
    StructField("former_staff", ArrayType(StringType())),
])

SCHEMAS = {
    "tx_exports": TX_EXPORTS_SCHEMA,
    "txn_times": TXN_TIMES_SCHEMA,
    "fee_files": FEE_FILES_SCHEMA,
    "fee_lines": FEE_LINES_SCHEMA,
    "exclusion_lists": EXCLUSION_LISTS_SCHEMA,
}


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of a scorecard run."""

    tx_exports: DataFrame
    txn_times: DataFrame
    fee_files: DataFrame
    fee_lines: DataFrame
    exclusion_lists: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> RawTables:
    """Lazily bind the five raw tables stored as Parquet under ``folder``."""
    return RawTables(**{name: read_table(spark, folder, name) for name in SCHEMAS})
