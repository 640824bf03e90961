"""Fee and donation workbooks read as binary spreadsheet files, in parallel.

Spark has no spreadsheet source, so files are loaded with the ``binaryFile`` source and
decoded inside ``mapInArrow``: each task decodes whole files (a workbook is a zip archive
and cannot be split), so parallelism is per file. The sheet ``Report`` is found through
the workbook relationships; its first row is the header, matched by exact name.

A file's rows are emitted only after all of it has decoded. A file that is not a
workbook, lacks the sheet or lacks a required column yields one reject row with the
reason instead, so the job goes on with the readable, complete files. Spark lists no
zero-length files, so an empty download yields no row here; the delivery manifest's
byte count (see :func:`tillpace.sources.fees.fee_file_quarantine`) rejects it.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.config import REQUIRED_FEE_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Fee columns read from the sheet, by header name, and their output columns.
FEE_COLUMNS = {
    "ReceiptID": "receipt_id",
    "FeeDonationName": "fee_donation_name",
    "TransactionDate": "transaction_date",
    "CashValue": "cash_value",
    "Budtender": "budtender",
}

DECODED_SCHEMA = (
    "path string, sheet string, row long, receipt_id string, fee_donation_name string, "
    "transaction_date timestamp_ntz, cash_value double, budtender string, error string"
)
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet", pa.string()), ("row", pa.int64()), ("receipt_id", pa.string()),
    ("fee_donation_name", pa.string()), ("transaction_date", pa.timestamp("us")), ("cash_value", pa.float64()),
    ("budtender", pa.string()), ("error", pa.string()),
])

BATCH_ROWS = 20_000
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_CELL_REF = re.compile(r"([A-Z]+)")


# What reading a file that is cut short, damaged inside, encrypted or no workbook can raise.
DAMAGE = (ArithmeticError, AttributeError, EOFError, LookupError, NotImplementedError, OSError, RuntimeError, TypeError,
          ValueError, ET.ParseError, zipfile.BadZipFile, zlib.error)


class RejectedFile(Exception):
    """A workbook that cannot be used, with the reason."""


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> tuple[str, bool]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rel_id = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
    if rel_id is None:
        raise RejectedFile("no_report_sheet")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            return (target.lstrip("/") if target.startswith("/") else f"xl/{target}"), date1904
    raise RejectedFile("unreadable")


def _ended(zf: zipfile.ZipFile, path: str, tag: str):
    """Each element ``tag`` of a part once it is complete; it is dropped again afterwards."""
    with zf.open(path) as part:
        open_elements = []
        for event, node in ET.iterparse(part, ("start", "end")):
            if event == "start":
                open_elements.append(node)
                continue
            open_elements.pop()
            if node.tag == tag:
                yield node
                if open_elements:
                    open_elements[-1].remove(node)


def _cells(zf: zipfile.ZipFile, path: str, shared: list[str]):
    """(row number, cell values) per sheet row; values are str, float, bool or None, with
    missing cells filled, and row numbers taken from the sheet (empty rows are absent)."""
    for seq, row in enumerate(_ended(zf, path, f"{_MAIN}row"), start=1):
        number = int(row.get("r")) if row.get("r") else seq
        values: dict[int, object] = {}
        for i, c in enumerate(row.iter(f"{_MAIN}c")):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                values[idx] = _text(c)
            elif kind == "s":
                values[idx] = shared[int(v.text)] if v is not None else None
            elif kind in ("str", "d"):
                values[idx] = v.text if v is not None else None
            elif kind == "b":
                values[idx] = (v.text == "1") if v is not None else None
            elif kind == "e":
                values[idx] = None
            else:
                values[idx] = float(v.text) if v is not None and v.text not in (None, "") else None
        width = max(values) + 1 if values else 0
        yield number, [values.get(j) for j in range(width)]


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _as_time(v, date1904: bool):
    if v is None:
        return None
    if isinstance(v, float):
        # Serial days hold about 15 digits, so finer parts than milliseconds are noise.
        if v < 0:
            return None
        try:
            return (_EPOCH_1904 if date1904 else _EPOCH_1900) + dt.timedelta(milliseconds=round(v * 86_400_000))
        except (OverflowError, ValueError):
            return None
    text = str(v).strip()
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def _as_number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return v
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def decode_workbook(path: str, content: bytes, sheet: str = "Report") -> list[pa.RecordBatch]:
    """All rows of ``sheet`` as fee lines; raises RejectedFile when unusable.

    The sheet is read event by event and its rows are kept as columns, so the memory is that
    of the values; they are given out only when the whole file has proved good.
    """
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        raise RejectedFile("unreadable")
    done, rows = [], []

    def flush() -> None:
        columns = zip(*rows)
        done.append(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA))
        rows.clear()

    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        part, date1904 = _sheet_path(zf, sheet)
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in _ended(zf, "xl/sharedStrings.xml", f"{_MAIN}si")]
        cells = _cells(zf, part, shared)
        header = [h if isinstance(h, str) else _as_text(h) for h in next(cells, (1, []))[1]]
        where = [header.index(name) if name in header else None for name in FEE_COLUMNS]
        for number, values in cells:
            receipt, fee, at, cash, staff = [values[i] if i is not None and i < len(values) else None for i in where]
            rows.append((path, sheet, number, _as_text(receipt), _as_text(fee), _as_time(at, date1904), _as_number(cash), _as_text(staff), None))
            if len(rows) == BATCH_ROWS:
                flush()
        if rows:
            flush()
    except RejectedFile:
        raise
    except DAMAGE as exc:
        raise RejectedFile("unreadable") from exc
    missing = [c for c in REQUIRED_FEE_COLUMNS if c not in header]
    if missing:
        raise RejectedFile("missing_column:" + ",".join(missing))
    return done


def _decode_batches(batches, sheet: str):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                yield from decode_workbook(path, content.as_py(), sheet)
            except RejectedFile as exc:
                yield pa.RecordBatch.from_pylist([{"path": path, "error": str(exc)}], schema=_ARROW_SCHEMA)


def decode_fee_workbooks(spark: SparkSession, folder: str, sheet: str = "Report", glob: str | None = None) -> DataFrame:
    """Decoded rows of every workbook under ``folder`` (matching ``glob`` if given).

    Columns: path, sheet, row (1-based sheet row), the five fee columns as typed fields,
    and ``error``, which is set on the single reject row of an unusable file.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return decode_contents(reader.load(folder), sheet)


def decode_contents(files: DataFrame, sheet: str = "Report") -> DataFrame:
    """As :func:`decode_fee_workbooks`, for a table of files with ``path`` and ``content``."""
    return files.select("path", "content").mapInArrow(lambda it: _decode_batches(it, sheet), DECODED_SCHEMA)


def workbook_lines(decoded: DataFrame) -> DataFrame:
    """The fee lines of the usable files."""
    return decoded.where(F.col("error").isNull()).drop("error")


def workbook_rejects(decoded: DataFrame) -> DataFrame:
    """One row per unusable file: path and reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
