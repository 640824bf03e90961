"""Properties of the scorecard on the smallest given table set."""

import os

from pyspark.sql import functions as F

from tillpace import load_tables, scorecard
from tillpace.sources.tables import RawTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_result_ignores_row_order_and_partitioning(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    shuffled = RawTables(
        tx_exports=t.tx_exports,
        txn_times=t.txn_times.repartition(7, F.rand(3)),
        fee_files=t.fee_files,
        fee_lines=t.fee_lines.repartition(5, F.rand(4)),
        exclusion_lists=t.exclusion_lists,
    )
    assert _rows(scorecard(t).overall_scorecard) == _rows(scorecard(shuffled).overall_scorecard)
    assert _rows(scorecard(t).peak_scorecard) == _rows(scorecard(shuffled).peak_scorecard)


def test_repeating_a_fee_file_leaves_sign_ups_unchanged(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    doubled = RawTables(t.tx_exports, t.txn_times, t.fee_files, t.fee_lines.unionByName(t.fee_lines), t.exclusion_lists)
    base = {r.staff: r.acquisitions for r in scorecard(t).acquisition_summary.collect()}
    again = {r.staff: r.acquisitions for r in scorecard(doubled).acquisition_summary.collect()}
    assert base == again


def test_peak_never_exceeds_overall(spark, data_root):
    sc = scorecard(load_tables(spark, os.path.join(data_root, "sf0.001")))
    overall = {r.staff: r.txns for r in sc.speed_summary.collect()}
    for r in sc.peak_speed_summary.collect():
        assert r.txns <= overall[r.staff]


def test_no_python_evaluation_in_scorecard_plan(spark, data_root):
    sc = scorecard(load_tables(spark, os.path.join(data_root, "sf0.001")))
    plan = sc.overall_scorecard._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
