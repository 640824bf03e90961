"""The scorecard from delivered files; the files and names are made up for the tests."""

import datetime as dt
import io
import json
import zipfile

from tillpace.plans.scorecard import Scorecard
from tillpace.sources.raw_files import export_columns, file_intake, raw_tables
from tillpace.sources.workbooks import _as_time

EXPORT = (
    '\ufeff TransactionBy ,ReceiptID,Transaction Completed,TransactionTime,OrderType,OrderMethod\r\n'
    '"Ann ""AJ"", B",1,2026-03-02 15:00:00,1.5,In-Store,Register\r\n'
    '"Two\nlines",2,2026-03-02 20:00:00,,In-Store,""\r\n'
).encode()


def _workbook(header, serial):
    cells = lambda values, n: f'<row r="{n}">' + "".join(
        f'<c r="{chr(65 + i)}{n}"><v>{v}</v></c>' if isinstance(v, float) else f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{v}</t></is></c>'
        for i, v in enumerate(values)) + "</row>"
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="Report" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        rows = cells(header, 1) + cells([1001.0, "Frequent Flyer Fee", serial, 25.0, 'Ann "AJ", B'], 2) + cells(["1002", "Frequent Flyer Fee", 9e9, 5.0, "Bo"], 3)
        z.writestr("xl/worksheets/s.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def lines(content):
    return [list(r.values()) for batch in export_columns(content) for r in batch.to_pylist()]


def test_quoted_fields_and_named_columns():
    assert lines(EXPORT) == [
        ["1", 'Ann "AJ", B', "1.5", "2026-03-02 15:00:00", "In-Store", None, "Register"],
        ["2", "Two\nlines", None, "2026-03-02 20:00:00", "In-Store", None, None]]
    assert lines(b"") == [] and lines(b"ReceiptID,TransactionBy\n") == []


def test_uneven_lines_damaged_letters_and_long_fields():
    long = "x" * 3_000_000
    content = b'"Receipt\nID",TransactionBy,OrderType\n1,Ann\n2,"B, o",In-Store,more\n\n3,C\xff,"' + long.encode() + b'\r\n"\n   \n'
    assert lines(content) == [[None, "C\ufffd", None, None, long + "\r\n", None, None], [None, "Ann", None, None, None, None, None],
                              [None, "B, o", None, None, "In-Store", None, None], [None] * 7]


def test_serial_times_are_whole_and_impossible_ones_missing():
    assert _as_time(46083.8333333333, False) == dt.datetime(2026, 3, 2, 20)
    assert _as_time(9e9, False) is None and _as_time(float("nan"), False) is None


def test_one_run_from_mixed_deliveries(spark):
    at = dt.datetime(2026, 3, 3)
    header = ["ReceiptID", "FeeDonationName", "TransactionDate", "CashValue", "Budtender"]
    good = _workbook(header, 46083.625)
    damaged = bytearray(good)
    damaged[good.index(b"s.xml") + 5:good.index(b"s.xml") + 60] = b"?" * 55
    files = [(1, "a.csv", at, EXPORT), (2, "a.xlsx", at, good), (3, "b.xlsx", at, bytes(damaged)), (4, "c.xlsx", at, b""),
             (5, "d.xlsx", at, _workbook([*header[:3], "Cash Value", header[4]], 46083.625)), (6, "x.json", at, json.dumps({"former_staff": ["Two lines"]}).encode()),
             (7, "x.json", at - dt.timedelta(1), b"{}"), (8, "notes.txt", at, b"")]
    df = spark.createDataFrame(files, "file_id long, path string, received_at timestamp_ntz, content binary")
    tables, decoded = raw_tables(df)
    sc = Scorecard(tables)
    intake = {r.file_id: (r.reason, r.rows) for r in file_intake(df, tables, decoded, sc.parsed_transactions).collect()}
    assert intake == {1: (None, 2), 2: (None, 2), 3: ("unreadable", 0), 4: ("unreadable", 0), 5: ("missing_column", 0), 6: (None, 1), 7: ("superseded", 0), 8: ("not_an_input", 0)}
    assert [(r.staff, r.txns, r.avg_mmss, r.acquisitions) for r in sc.overall_scorecard.collect()] == [('Ann "AJ", B', 1, "1:30", 1)]
