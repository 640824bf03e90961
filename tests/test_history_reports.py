"""Past reports, shifts and near names with values worked out by hand (all names are made up)."""

import datetime as dt

from builders import FEE_HEADER, HEADER, T0, fee_row, tables, tx_row
from test_worked_examples import found, sales

from tillpace import scorecard
from tillpace.plans.history import fee_history
from tillpace.plans.past_reports import published_reports
from tillpace.plans.scorecard import SCORECARD_COLUMNS
from tillpace.plans.shifts import shift_summary, signup_time_cost

DAY = dt.timedelta(days=1)
MONDAY = dt.datetime(2026, 3, 2)


def _file(file_id, at):
    return (file_id, "f.xlsx", at, 100, "504b0304", ["Report"], FEE_HEADER)


def test_past_reports_use_only_what_had_arrived(spark):
    """Exports arrive in weeks 1 and 3, a workbook in week 2 and a list on Monday of week 4."""
    exports = [(1, "a", MONDAY, HEADER), (2, "b", MONDAY + 14 * DAY, HEADER)]
    pickup = [(1, f"p{i}", "ann", "1", None, "Pickup", None, None) for i in range(30)]
    tx = pickup + [(2, *r[1:]) for r in sales("bob", 60)] + [(9, "x", "cid", "3", None, "Pickup", None, None)]
    fees = [fee_row("ann", "1"), fee_row("ann", "1", file_id=11), fee_row("bob", "2", file_id=11)]
    t = tables(spark, tx, fees, files=[_file(10, MONDAY + 9 * DAY), _file(11, MONDAY + 15 * DAY)], exports=exports, lists=[(5, MONDAY + 21 * DAY, ["Bob"])])
    rows = found(published_reports(scorecard(t, exclusions=None)), "report_date", "staff", "txns", "acquisitions", "acq_tier")
    day = lambda n: dt.date(2026, 3, 2) + n * DAY
    assert rows == [(day(14), "ann", 30, 1, "High"), (day(14), "cid", 1, 0, "Low"), (day(21), "bob", 30, 1, "High"),
                    (day(7), "ann", 30, 0, "High"), (day(7), "cid", 1, 0, "High")]
    last = tables(spark, tx, fees, files=[_file(10, MONDAY), _file(11, MONDAY)], exports=exports, lists=[(5, MONDAY, ["ann"])])
    reports = published_reports(scorecard(last))
    assert found(reports.where("report_date = '2026-03-23'"), *SCORECARD_COLUMNS) == found(scorecard(last).overall_scorecard)


def test_fees_delivered_again_are_charged_once(spark):
    fees = [fee_row("ann", "1"), fee_row("ann", "1.0"), fee_row("ann", "1", file_id=11), fee_row(None, None, cash=float("nan"), file_id=11)]
    t = tables(spark, [], fees, files=[_file(10, T0 + DAY), _file(11, T0)])
    expected = [("1", "Frequent Flyer Fee", T0, 25.0, "ann", True, 2, 2, 11), (None, "Frequent Flyer Fee", T0, None, None, True, 1, 1, 11)]
    assert found(fee_history(t)) == expected


def test_shifts_end_after_more_than_four_hours(spark):
    at = lambda h, s=0: f"2026-03-02 {h:02d}:00:{s:02d}"
    tx = [tx_row("ann", 1, at(8)), tx_row("ann", None, at(12)), tx_row("ann", 2, at(16, 1)), tx_row("ann", 2, None)]
    fees = [fee_row("ann", "1", at=dt.datetime(2026, 3, 2, 20)), fee_row("ann", "1", at=dt.datetime(2026, 3, 3, 0)), fee_row("bob", None, at=T0)]
    t = lambda h, s=0, d=2: dt.datetime(2026, 3, d, h, 0, s)
    assert found(shift_summary(scorecard(tables(spark, tx, fees)))) == [
        ("ann", t(16, 1), t(0, 0, 3), 1, 120.0, 1), ("ann", t(8), t(12), 2, 60.0, 0), ("bob", T0, T0, 0, None, 0)]


def test_signup_sales_are_told_by_their_receipts(spark):
    tx = sales("ann", 60, n=30) + [tx_row("ann", 10, receipt=" 77 "), tx_row("ann", 20, receipt="77"), tx_row("bob", 1, receipt="77")]
    fees = [fee_row("zoe", "77"), fee_row("ann", "77"), fee_row("ann", "ann-2026-03-02-0", name="Donation")]
    assert found(signup_time_cost(scorecard(tables(spark, tx, fees)))) == [
        ("ann", 2, 30, 900.0, 60.0, 840.0, "Green", "Green"), ("bob", 1, 0, 60.0, None, None, "Gray", "Gray")]
