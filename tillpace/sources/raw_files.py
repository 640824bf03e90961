"""The scorecard's inputs from files as delivered, held as a table of paths and bytes.

Exports and workbooks are decoded on the executors, one file at a time, since neither
format can be split; parallelism is per file. The former-staff list is a small JSON file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import COMPLETION_HEADERS, EXPECTED_TX_COLUMNS, REQUIRED_FEE_COLUMNS, WORKBOOK_MAGIC_HEX
from tillpace.session import snapshot
from tillpace.sources.tables import TXN_TIMES_SCHEMA, RawTables
from tillpace.sources.workbooks import decode_contents

# Raw columns of a transaction line and the header names that supply them; the completion
# time has several.
HEADER_TO_COLUMN = {
    "ReceiptID": "receipt_id",
    "TransactionBy": "transaction_by",
    "TransactionTime": "transaction_time",
    "OrderType": "order_type",
    "OrderSource": "order_source",
    "OrderMethod": "order_method",
}
RAW_COLUMNS = [f.name for f in TXN_TIMES_SCHEMA.fields if f.name != "export_id"]
CHUNK_LINES = 50_000


def export_columns(content: bytes) -> Iterator[pa.RecordBatch]:
    """The lines below the header of a CSV export as text, in the columns ``RAW_COLUMNS``.

    Columns are found by trimmed header name; one that the header lacks, and an empty
    field, are null. A quoted field may hold commas, doubled quotes and line breaks. A line
    with too few fields lacks the last columns, and surplus fields are ignored; such lines
    come after the others.
    """
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        content = content.decode("utf-8", "replace").encode()
    content = content.removeprefix("\ufeff".encode())
    csv.field_size_limit(2**31 - 1)
    header = [h.strip() for h in next(csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8", newline="")), [])]
    if not header:
        return
    completion = next((h for h in COMPLETION_HEADERS if h in header), None)
    names = {column: name for name, column in HEADER_TO_COLUMN.items()} | {"transaction_completed": completion}
    places = [header.index(names[c]) if names[c] in header else None for c in RAW_COLUMNS]
    uneven: list[str] = []

    def put_aside(row: arrow_csv.InvalidRow) -> str:
        uneven.append(row.text)
        return "skip"

    fields = [str(i) for i in range(len(header))]
    # One block holds the whole file, so that no quoted field can reach across two.
    table = arrow_csv.read_csv(
        io.BytesIO(content),
        arrow_csv.ReadOptions(use_threads=False, block_size=len(content) + 1, column_names=fields, skip_rows_after_names=1),
        arrow_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=put_aside),
        arrow_csv.ConvertOptions(column_types={f: pa.string() for f in fields}, null_values=[""], strings_can_be_null=True, include_columns=[str(i) for i in sorted({i for i in places if i is not None})]),
    )
    lines = pa.table([pa.nulls(table.num_rows, pa.string()) if i is None else table[str(i)] for i in places], RAW_COLUMNS)
    yield from lines.to_batches(max_chunksize=CHUNK_LINES)
    rest = [record for text in uneven for record in csv.reader(io.StringIO(text, newline="")) if record]
    if rest:
        yield pa.record_batch([pa.array([r[i] or None if i is not None and i < len(r) else None for r in rest], pa.string()) for i in places], RAW_COLUMNS)


def transaction_lines(files: DataFrame) -> DataFrame:
    """Raw transaction lines of every export among ``files`` (file_id, path, content)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                for lines in export_columns(content.as_py()):
                    ids = pa.array([file_id], pa.int64()).take(pa.array(np.zeros(len(lines), np.int64)))
                    yield pa.RecordBatch.from_arrays([ids, *lines.columns], ["export_id", *RAW_COLUMNS])

    exports = files.where(F.col("path").endswith(".csv")).select("file_id", "content")
    return exports.mapInArrow(run, "export_id long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))


def decoded_workbooks(files: DataFrame) -> DataFrame:
    """Decoded rows of every workbook among ``files``, by file_id; see ``decode_contents``."""
    books = files.where(F.col("path").endswith(".xlsx")).select(F.col("file_id").cast("string").alias("path"), "content")
    return decode_contents(books).withColumn("file_id", F.col("path").cast("long")).drop("path")


def former_staff_file(files: DataFrame) -> DataFrame:
    """The former-staff list received last: file_id, received_at and former_staff, or no row."""
    lists = files.where(F.col("path").endswith(".json"))
    last = lists.agg(F.max_by(F.struct("file_id", "received_at", "content"), F.struct("received_at", "file_id")).alias("f")).where("f is not null")
    text = F.regexp_replace(F.col("f.content").cast("string"), "^\uFEFF", "")
    return last.select("f.file_id", "f.received_at", F.from_json(text, "former_staff array<string>")["former_staff"].alias("former_staff"))


def raw_tables(files: DataFrame) -> tuple[RawTables, DataFrame]:
    """The scorecard's input tables from ``files`` (file_id, path, received_at, content),
    and the decoded workbook rows with the reasons for rejected ones. Each file is decoded once."""
    decoded = snapshot(decoded_workbooks(files))
    strings = lambda values: F.array(*[F.lit(v) for v in values])
    exports = files.where(F.col("path").endswith(".csv"))
    # The lines come by column name already, so every export counts as having all columns.
    exports = exports.select(F.col("file_id").alias("export_id"), F.col("path").alias("file_name"), "received_at", strings([*EXPECTED_TX_COLUMNS, COMPLETION_HEADERS[0]]).alias("header"))
    used = decoded.groupBy("file_id").agg(F.max("error").alias("error")).where("error is null").select("file_id")
    books = files.where(F.col("path").endswith(".xlsx")).join(used, "file_id", "left_semi")
    books = books.select("file_id", F.col("path").alias("file_name"), "received_at", F.octet_length("content").cast("long").alias("bytes"),
                         F.lit(WORKBOOK_MAGIC_HEX).alias("head_hex"), strings(["Report"]).alias("sheets"), strings(REQUIRED_FEE_COLUMNS).alias("report_header"))
    fees = decoded.where("error is null").select("file_id", "sheet", "receipt_id", "fee_donation_name", "transaction_date", "cash_value", "budtender")
    lists = former_staff_file(files).select(F.lit(1).cast("long").alias("version"), F.col("received_at").alias("committed_at"), "former_staff")
    return RawTables(tx_exports=exports, txn_times=snapshot(transaction_lines(files)), fee_files=books, fee_lines=fees, exclusion_lists=lists), decoded


def file_intake(files: DataFrame, tables: RawTables, decoded: DataFrame, parsed: DataFrame) -> DataFrame:
    """What was taken from each file: file_id, path, kind, reason, rows, first_at, last_at.

    ``parsed`` holds the typed transactions of ``tables``. A reason tells why nothing was.
    """
    sales = parsed.groupBy(F.col("export_id").alias("file_id")).agg(F.count("*").alias("rows"), F.min("completed_at").alias("first_at"), F.max("completed_at").alias("last_at"))
    sales = sales.withColumn("error", F.lit(None).cast("string"))
    fees = decoded.groupBy("file_id").agg(F.count("sheet").alias("rows"), F.min("transaction_date").alias("first_at"), F.max("transaction_date").alias("last_at"), F.max("error").alias("error"))
    names = former_staff_file(files).select("file_id", F.coalesce(F.size("former_staff"), F.lit(0)).cast("long").alias("names"))
    path = F.col("path")
    kind = F.when(path.endswith(".csv"), "transactions").when(path.endswith(".xlsx"), "fees").when(path.endswith(".json"), "former_staff").otherwise("other")
    found = files.select("file_id", "path", kind.alias("kind")).join(sales.unionByName(fees), "file_id", "left").join(names, "file_id", "left")
    reason = (F.when(F.col("kind") == "fees", F.split("error", ":")[0]).when((F.col("kind") == "former_staff") & F.col("names").isNull(), "superseded")
              .when(F.col("kind") == "other", "not_an_input"))
    rows = F.when(reason.isNotNull(), 0).otherwise(F.coalesce("rows", F.greatest("names", F.lit(0)), F.lit(0))).cast("long")
    return found.select("file_id", "path", "kind", reason.alias("reason"), rows.alias("rows"), "first_at", "last_at")
