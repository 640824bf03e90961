"""Reports with expected values worked out by hand (all names and receipts are made up)."""

import datetime as dt

from builders import HEADER, T0, tables, tx_row

from tillpace import scorecard
from tillpace.plans.audits import exclusion_matches, transaction_validation
from tillpace.plans.history import transaction_history
from tillpace.plans.reports import workbook_vs_pages

DAY = dt.timedelta(days=1)
WEEK_1, WEEK_2, WEEK_3, WEEK_5 = (dt.date(2026, 3, d) for d in (2, 9, 16, 30))


def sales(staff, seconds, n=30, day=WEEK_1):
    return [tx_row(staff, seconds / 60, completed=f"{day} 10:00:00", receipt=f"{staff}-{day}-{i}") for i in range(n)]


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_history_keeps_the_newest_known_values(spark):
    """Export 2 arrives last and has no completion column; export 9 isn't listed."""
    exports = [(2, "b.csv", T0 + DAY, [h for h in HEADER if h != "TransactionCompleted"]), (1, "a.csv", T0, HEADER)]
    tx = [
        tx_row("Ann", 1, receipt="r", export_id=1),
        tx_row(None, "N/A", completed="2026-03-05 10:00:00", order_type="", source=None, receipt="r", export_id=2),
        tx_row("Old", 5, method="Express Lane", receipt="r", export_id=9),
        tx_row(None, None, completed=None, receipt="s", export_id=9),
    ]
    expected = [
        ("r", "Ann", 60.0, T0, "", "Walk In", "Register", 3, 2),
        ("s", None, None, None, "In-Store", "Walk In", "Register", 1, 9),
    ]
    assert found(transaction_history(tables(spark, tx, exports=exports))) == expected
    merged = transaction_history(tables(spark, tx[::-1] + tx, exports=exports))
    assert merged._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(receipt_id") == 1  # rows move once
    assert found(merged) == expected


def test_rows_are_validated_per_export(spark):
    exports = [(1, "a.csv", T0, HEADER), (2, "b.csv", T0, ["Completed"]), (3, "c.csv", T0, HEADER)]
    tx = [tx_row(None, "1,5", completed="N/A")] * 2 + [tx_row("ann", None), tx_row("ann", "", completed=None)]
    tx += [tx_row("bob", "1e0", completed="N/A", export_id=2)]
    assert found(transaction_validation(tables(spark, tx, exports=exports))) == [
        (1, 4, 2, 1, 3, 2, False, 1), (2, 1, 0, 0, 0, 0, True, 0), (3, 0, 0, 0, 0, 0, False, 0),
    ]


def test_validation_groups_no_texts_but_receipts(spark):
    """A NULL and the same text in another column are different rows."""
    tx = [(1, "1", "ann", "1", None, None, "Web", None), (1, "1", "ann", "1", None, "Web", None, None)]
    report = transaction_validation(tables(spark, tx))
    assert found(report) == [(1, 2, 0, 0, 0, 0, False, 0)]
    exchanges = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
    assert exchanges and not any("transaction_" in line or "order_" in line for line in exchanges)
