"""Audits and trends with expected values worked out by hand (all names and receipts are made up)."""

import datetime as dt

import pytest
from builders import HEADER, T0, fee_row, good_fee_file, tables, tx_row

from tillpace import scorecard
from tillpace.plans import audits

DAY = dt.timedelta(days=1)
FF = "Frequent Flyer Fee"


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def fees(spark):
    """Three workbooks; Dan has left. One line came three times, in two of them."""
    line = dict(receipt="1", at=T0 + DAY)
    rows = [
        fee_row("ann", **line), fee_row("ann", **line), fee_row("dan", "2", cash=-5.0),
        fee_row("ann", **line, file_id=11), fee_row("bob", "1", at=T0 - DAY, cash=-25.0, file_id=11),
        fee_row(None, None, name=None, at=None, cash=float("nan"), file_id=11),
        fee_row("cid", "9", name="Bag Fee", cash=0.5, file_id=11), fee_row("ann", "TOTAL", sheet="Summary", file_id=11),
    ]
    files = [good_fee_file(10), good_fee_file(11, T0 + 2 * DAY), good_fee_file(12, T0 + 3 * DAY)]
    lists = [(1, T0, ["Dan", " dan ", "Eve"]), (3, T0 + DAY, ["Fay", "DAN"])]
    return scorecard(tables(spark, [tx_row("ann", 1)], rows, files=files, lists=lists))


def test_fee_lines_are_validated_per_workbook(fees):
    assert found(audits.fee_line_validation(fees.tables)) == [
        (10, 3, 0, 0, 0, 0, 0, 0, 1, 3, 1), (11, 4, 1, 1, 1, 1, 1, 1, 1, 2, 0), (12, *[0] * 10),
    ]


def test_late_and_repeated_fee_lines(fees):
    assert found(audits.late_fee_lines(fees)) == [
        (10, T0, 3, T0, T0 + DAY, 0), (11, T0 + 2 * DAY, 4, T0 - DAY, T0 + DAY, 1), (12, T0 + 3 * DAY, 0, None, None, 0),
    ]
    assert found(audits.repeated_fee_lines(fees)) == [("1", FF, T0 + DAY, 25.0, "ann", 3, 2)]


def test_fee_names_refunds_and_receipts(fees):
    assert found(audits.fee_name_audit(fees)) == [("Bag Fee", False, 1, 1, 0.5), (FF, True, 5, 2, 45.0), (None, False, 1, 0, 0.0)]
    assert found(audits.ff_refund_lines(fees)) == [("bob", 1, -25.0, 1)]
    assert found(audits.shared_receipts(fees)) == [("1", 2, ["ann", "bob"])]
    assert found(audits.unmatched_fee_receipts(fees)) == [("2", "dan", 1, T0)]


def test_changes_between_lists_of_former_staff(fees):
    assert found(audits.exclusion_list_changes(fees.tables)) == [
        (1, "dan", "added", T0), (1, "eve", "added", T0), (3, "eve", "removed", T0 + DAY), (3, "fay", "added", T0 + DAY),
    ]


def test_transaction_audits(spark):
    """Receipt 1 came twice alike, receipt 2 with another duration the second time."""
    early, noon = T0.replace(hour=9), T0.replace(hour=12) + DAY
    exports = [(k + 1, f"{k}.csv", T0 + k * DAY, HEADER) for k in range(3)]
    tx = [tx_row("Ann", 1, completed=str(early), receipt="1", export_id=k) for k in (1, 2)]
    tx += [tx_row("ann ", k, completed=str(noon), receipt="2", export_id=k) for k in (1, 2)]
    tx += [
        tx_row("cid", 1, receipt="3"),
        tx_row("bob", 1, order_type="Delivery", completed=None, receipt="4", export_id=2),
        tx_row("bob", 1, order_type="Pickup", completed=str(early), receipt="5", export_id=2),
        tx_row("bob", 1, source="Express Non Stop", receipt="6", export_id=2),
    ]
    sc = scorecard(tables(spark, tx, exports=exports, lists=[(1, T0, ["ANN"])]))
    repeated = audits.repeated_transactions(sc.tables)
    assert found(repeated) == [("1", 2, 2, True), ("2", 2, 2, False)]
    assert "SortAggregate" not in repeated._jdf.queryExecution().executedPlan().toString()  # no texts are carried along
    assert found(audits.late_transaction_rows(sc)) == [
        (1, T0, 3, early, noon, 0), (2, T0 + DAY, 5, early, noon, 2), (3, T0 + 2 * DAY, 0, None, None, 0),
    ]
    assert found(audits.name_variant_groups(sc.tables)) == [("ann", 2, 4, 0, "Ann")]
    assert found(audits.staff_activity(sc)) == [
        ("Ann", early, early, 1, 2, True), ("ann ", noon, noon, 1, 2, True), ("cid", T0, T0, 1, 1, False),
    ]
    assert found(audits.channel_audit(sc)) == [
        ("Delivery", "Walk In", "Register", "delivery", 1, False),
        ("In-Store", "Express Non Stop", "Register", "nonstop", 1, False),
        ("In-Store", "Walk In", "Register", "in_store", 5, True),
        ("Pickup", "Walk In", "Register", "other", 1, False),
    ]
