"""Scorecard rules on small hand-built tables (all names and receipts are made up)."""

import datetime as dt

from builders import HEADER, T0, fee_row, good_fee_file, rows_by, tables, tx_row

from tillpace import ScorecardConfig, scorecard
from tillpace.plans.reports import report_order
from tillpace.sources.fees import fee_file_quarantine


def speed_rows(staff, seconds):
    return [tx_row(staff, None if s is None else s / 60.0, receipt=f"{staff}-{i}") for i, s in enumerate(seconds)]


def test_speed_tiers_and_display(spark):
    groups = {
        "a": [60] * 29,
        "b": [90] * 30,
        "c": [60] * 21 + [600] * 9,
        "d": [90.6] * 30,
        "e": [120] * 30,
        "f": [60] * 15 + [600] * 15,
        "g": [120.6] * 30,
        "h": [60] * 10 + [None] * 20,
        "i": [None] * 30,
    }
    tx = [r for staff, secs in groups.items() for r in speed_rows(staff, secs)]
    got = rows_by(scorecard(tables(spark, tx)).speed_summary)
    expected = {
        "a": (29, "1:00", 100.0, "Gray"),
        "b": (30, "1:30", 100.0, "Green"),
        "c": (30, "3:42", 70.0, "Green"),
        "d": (30, "1:30", 0.0, "Yellow"),
        "e": (30, "2:00", 0.0, "Yellow"),
        "f": (30, "5:30", 50.0, "Yellow"),
        "g": (30, "2:00", 0.0, "Red"),
        "h": (30, "1:00", 33.3, "Green"),
        "i": (30, "", 0.0, "Red"),
    }
    for staff, (txns, mmss, pct, tier) in expected.items():
        row = got[staff]
        assert (row["txns"], row["avg_mmss"], row["pct_within_target"], row["speed_tier"]) == (txns, mmss, pct, tier), staff
    assert got["i"]["avg_seconds"] is None


def test_channel_rules(spark):
    tx = [
        tx_row("s", 1, order_type="Home DELIVERY", receipt="1"),
        tx_row("s", 1, source="NONSTOP", receipt="2"),
        tx_row("s", 1, method="non  stop", receipt="3"),
        tx_row("s", 1, method="Non-Stop", receipt="4"),
        tx_row("s", 1, order_type="In Store", receipt="5"),
        tx_row("s", 1, order_type="IN-STORE ", receipt="6"),
        tx_row("s", 1, order_type=None, receipt="7"),
    ]
    kept = sorted(r.receipt_id for r in scorecard(tables(spark, tx)).filtered_transactions.collect())
    assert kept == ["4", "6"]


def test_no_in_store_rows_keeps_everything(spark):
    tx = [tx_row("s", 1, order_type="Pickup", receipt=str(i)) for i in range(3)]
    tx.append(tx_row("s", 1, order_type="In-Store", source="TTA Non Stop", receipt="9"))
    sc = scorecard(tables(spark, tx))
    assert sc.speed_summary.collect()[0].txns == 3
    flag = sc.in_store_test.collect()[0]
    assert (flag.any_in_store, flag.in_store_rows, flag.other_rows) == (False, 0, 3)


def test_in_store_test_runs_before_exclusions(spark):
    tx = [tx_row("Former Person", 1, receipt="1"), tx_row("Kept Person", 1, order_type="Pickup", receipt="2")]
    lists = [(1, T0, ["former person."])]
    sc = scorecard(tables(spark, tx, lists=lists))
    assert sc.overall_scorecard.count() == 0


def test_exclusions_use_latest_version_and_exact_normal_form(spark):
    tx = [tx_row(name, 1, receipt=name) for name in ["Ana B", "Ana B .", "ZED", "Other"]]
    lists = [(1, T0, ["Other"]), (2, T0, ["  ana b   ", "zed!", None])]
    got = sorted(r.staff for r in scorecard(tables(spark, tx, lists=lists)).speed_summary.collect())
    assert got == ["Ana B .", "Other"]


def test_null_list_excludes_nobody(spark):
    tx = [tx_row("Ana", 1)]
    got = scorecard(tables(spark, tx, lists=[(1, T0, ["Ana"]), (2, T0, None)])).speed_summary.count()
    assert got == 1


def test_acquisitions_count_distinct_receipts(spark):
    tx = [tx_row("Ann B", 1, receipt=str(i)) for i in range(4)] + [tx_row(None, 1, receipt="n")]
    fees = [
        fee_row("Ann B", "1", cash=10.0), fee_row("Ann B", "1", cash=10.0), fee_row("Ann B", None, cash=5.0),
        fee_row("Ann B", "2.0", name="FREQUENT FLYER FEE"), fee_row("Ann B", "2", name="Frequent Flyer Renewal"),
        fee_row("Ann B", "3", name="frequent  flyer fee"), fee_row("Ann B", "4", name="Frequent-Flyer Fee"),
        fee_row("ann b", "5"),
        fee_row(None, "6"),
    ]
    sc = scorecard(tables(spark, tx, fees))
    acq = rows_by(sc.acquisition_summary)
    assert acq["Ann B"]["acquisitions"] == 2
    assert acq["Ann B"]["fee_total"] == 75.0
    assert acq["ann b"]["acquisitions"] == 1
    overall = rows_by(sc.overall_scorecard)
    assert overall["Ann B"]["acquisitions"] == 2
    assert overall["nan"]["acquisitions"] == 1
    assert "ann b" not in overall


def test_quartiles_and_tiers(spark):
    rates = {"w": 0, "x": 1, "y": 2, "z": 10}
    tx, fees = [], []
    for staff, acq in rates.items():
        tx += [tx_row(staff, 1, receipt=f"{staff}{i}") for i in range(100)]
        fees += [fee_row(staff, f"{staff}{i}") for i in range(acq)]
    sc = scorecard(tables(spark, tx, fees))
    t = sc.thresholds.collect()[0]
    assert (t.p25, t.p75, t.eligible_staff) == (0.75, 4.0, 4)
    tiers = {r.staff: r.acq_tier for r in sc.overall_scorecard.collect()}
    assert tiers == {"w": "Low", "x": "Mid", "y": "Mid", "z": "High"}


def test_no_fee_files_makes_everyone_high(spark):
    tx = [tx_row("a", 1, receipt=str(i)) for i in range(40)]
    bad = [(10, "Fee_x.xlsx", T0, 0, "504b0304", ["Report"], None)]
    sc = scorecard(tables(spark, tx, [fee_row("a", "1")], files=bad))
    t = sc.scorecard_thresholds.collect()[0]
    assert (t.p25, t.p75) == (0.0, 0.0)
    row = sc.overall_scorecard.collect()[0]
    assert (row.acquisitions, row.acq_tier, row.recommendation) == (0, "High", "mentor")


def test_rates_round_half_even_and_exceed_100(spark):
    tx = [tx_row("a", 1, receipt=f"a{i}") for i in range(64)] + [tx_row("b", 1, receipt=f"b{i}") for i in range(20)]
    fees = [fee_row("a", "a0")] + [fee_row("b", f"x{i}") for i in range(40)]
    got = rows_by(scorecard(tables(spark, tx, fees)).overall_scorecard)
    assert got["a"]["acq_per_100"] == 1.562
    assert (got["b"]["acq_per_100"], got["b"]["conversion_rate"]) == (200.0, 2.0)


def test_peak_hours_and_legacy_counts(spark):
    times = ["2026-03-02 14:59:59", "2026-03-02 15:00:00", "2026-03-02 19:59:59", "2026-03-02 20:00:00", None]
    tx = [tx_row("a", 1, completed=c, receipt=str(i)) for i, c in enumerate(times)]
    tx += [tx_row("b", 1, completed="2026-03-02 16:00:00", receipt="b1")]
    fees = [
        fee_row("a", "ff-off", at=dt.datetime(2026, 3, 2, 11, 0)),
        fee_row("a", "don1", name="Round-Up Donation", at=dt.datetime(2026, 3, 2, 16, 0)),
        fee_row("a", "don2", name="Round-Up Donation", at=dt.datetime(2026, 3, 2, 17, 0)),
        fee_row("b", "don3", name="Round-Up Donation", at=dt.datetime(2026, 3, 2, 17, 0)),
        fee_row("b", "don4", name="Round-Up Donation", at=dt.datetime(2026, 3, 2, 18, 0)),
    ]
    t = tables(spark, tx, fees)
    peak = rows_by(scorecard(t).peak_scorecard)
    assert peak["a"]["txns"] == 2 and peak["a"]["acquisitions"] == 0
    legacy = rows_by(scorecard(t, ScorecardConfig().legacy_peak()).peak_scorecard)
    assert legacy["a"]["acquisitions"] == 2
    assert legacy["b"]["acquisitions"] == 0
    any_fee = ScorecardConfig(peak_fee_scope="all")
    assert rows_by(scorecard(t, any_fee).peak_scorecard)["b"]["acquisitions"] == 2


def test_export_without_completion_column_gives_empty_peak(spark):
    header = [h if h != "TransactionCompleted" else "Completed" for h in HEADER]
    tx = [tx_row("a", 1, completed="2026-03-02 16:00:00", receipt=str(i)) for i in range(3)]
    sc = scorecard(tables(spark, tx, exports=[(1, "e.csv", T0, header)]))
    assert sc.speed_summary.count() == 1
    assert sc.peak_scorecard.count() == 0
    assert sc.peak_scorecard.columns[0] == "staff"


def test_padded_completed_at_header_is_used(spark):
    header = [" CompletedAt " if h == "TransactionCompleted" else h for h in HEADER]
    tx = [tx_row("a", 1, completed="2026-03-02 16:00:00")]
    sc = scorecard(tables(spark, tx, exports=[(1, "e.csv", T0, header)]))
    assert sc.peak_scorecard.count() == 1


def test_fee_file_quarantine_reasons(spark):
    files = [
        good_fee_file(1),
        (2, "Fee_2.xlsx", T0, 1200, "3c21444f", ["Report"], None),
        (3, "Fee_3.xlsx", T0, 0, "504b0304", ["Report"], None),
        (4, "Fee_4.xlsx", T0, 1200, "504b0304", ["Sheet1"], None),
        (5, "Fee_5.xlsx", T0, 1200, "504b0304", ["Report"], ["ReceiptID", "Cash Value", " CashValue", "Budtender"]),
    ]
    t = tables(spark, [tx_row("a", 1)], [fee_row("a", "1", file_id=5)], files=files)
    got = {r.file_id: (r.reason, r.missing) for r in fee_file_quarantine(t.fee_files).collect()}
    assert got == {
        2: ("unreadable", []),
        3: ("unreadable", []),
        4: ("no_report_sheet", []),
        5: ("missing_column", ["TransactionDate", "CashValue"]),
    }
    assert scorecard(t).acquisition_summary.count() == 0


def test_report_order_positions(spark):
    tx = []
    for staff, n in [("b", 40), ("a", 40), ("c", 10), ("d", 40)]:
        tx += [tx_row(staff, 1 if staff != "d" else 3, receipt=f"{staff}{i}") for i in range(n)]
    fees = [fee_row("a", "a1"), fee_row("b", "b1"), fee_row("b", "b2")]
    got = [(r.position, r.staff) for r in report_order(scorecard(tables(spark, tx, fees))).orderBy("position").collect()]
    assert got == [(1, "c"), (2, "b"), (3, "a"), (4, "d")]
