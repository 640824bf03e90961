"""Workbook decoding on small hand-built files (made-up fee lines and corrupted files)."""

import datetime as dt
import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest

from tillpace.sources.workbooks import RejectedFile, decode_fee_workbooks, decode_workbook, workbook_lines, workbook_rejects

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(sheets, date1904=False, shared=()):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        zf.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>" + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 7}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 7}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
                    + "</Relationships>")
        if shared:
            zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(
                f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def _s(ref, idx):
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def _n(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


def test_decoder_reads_good_files_and_rejects_bad_ones(spark):
    shared = ["ReceiptID", "FeeDonationName", "TransactionDate", "CashValue", "Budtender", "Frequent Flyer Fee", "Ann B"]
    header = '<row r="1">' + "".join(_s(f"{c}1", i) for i, c in enumerate("ABCDE")) + "</row>"
    # Row 2: numeric receipt, serial date for 2026-03-04 15:00:00 in the 1900 system.
    row2 = f'<row r="2">{_n("A2", 1001)}{_s("B2", 5)}{_n("C2", 46085.625)}{_n("D2", 25)}{_s("E2", 6)}</row>'
    # Row 4 is sparse: only the receipt and the staff name; the error cell reads as missing.
    row4 = f'<row r="4">{_n("A4", 1002.0)}<c r="D4" t="e"><v>#NUM!</v></c>{_s("E4", 6)}</row>'
    good = _book({"Summary": "", "Report": header + row2 + row4}, shared=shared)
    good1904 = _book({"Report": header + f'<row r="2">{_n("A2", 7)}{_n("C2", 44623.625)}</row>'}, True, shared)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "good.xlsx": good,
        "good1904.xlsx": good1904,
        "html.xlsx": b"<!DOCTYPE html><html>error</html>",
        "empty.xlsx": b"",
        "nosheet.xlsx": _book({"Sheet1": header}, shared=shared),
        "nocash.xlsx": _book({"Report": '<row r="1">' + _s("A1", 0) + _s("B1", 4) + "</row>"}, shared=shared),
        "truncated.xlsx": good[: len(good) // 2],
    }
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    decoded = decode_fee_workbooks(spark, folder)
    lines = {(os.path.basename(r.path), r.row): r for r in workbook_lines(decoded).collect()}
    assert set(lines) == {("good.xlsx", 2), ("good.xlsx", 4), ("good1904.xlsx", 2)}
    r = lines[("good.xlsx", 2)]
    assert (r.receipt_id, r.fee_donation_name, r.cash_value, r.budtender) == ("1001", "Frequent Flyer Fee", 25.0, "Ann B")
    assert r.transaction_date == dt.datetime(2026, 3, 4, 15, 0, 0)
    sparse = lines[("good.xlsx", 4)]
    assert (sparse.receipt_id, sparse.fee_donation_name, sparse.cash_value, sparse.budtender) == ("1002", None, None, "Ann B")
    assert lines[("good1904.xlsx", 2)].transaction_date == dt.datetime(2026, 3, 4, 15, 0, 0)
    rejects = {os.path.basename(r.path): r.reason for r in workbook_rejects(decoded).collect()}
    # Spark lists no zero-length files, so an empty download yields no row at all; the
    # file manifest's byte count rejects it instead.
    assert rejects == {
        "html.xlsx": "unreadable",
        "truncated.xlsx": "unreadable",
        "nosheet.xlsx": "no_report_sheet",
        "nocash.xlsx": "missing_column:TransactionDate,CashValue",
    }


def test_memory_stays_that_of_the_values_and_a_damaged_end_rejects_all():
    header = "".join(f'<c t="inlineStr"><is><t>{h}</t></is></c>' for h in ["ReceiptID", "TransactionDate", "CashValue", "Budtender"])
    row = f'<row>{_n("A2", 7)}{_n("B2", 46085.5)}{_n("C2", 25)}<c r="D2" t="inlineStr"><is><t>Ann</t></is></c></row>'
    body = f"<row>{header}</row>" + row * 60_000
    tracemalloc.start()
    batches = decode_workbook("a", _book({"Report": body}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(b) for b in batches) == 60_000 and peak < 4 * len(body)
    with pytest.raises(RejectedFile, match="unreadable"):
        decode_workbook("a", _book({"Report": body + "<row><c"}))
