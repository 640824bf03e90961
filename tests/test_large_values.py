"""Sums over values far beyond ordinary ones, and inputs that change between runs."""

import tempfile

import pytest
from builders import HEADER, T0, fee_row, good_fee_file, rows_by, tables, tx_row

from tillpace import scorecard
from tillpace.sources.tables import SCHEMAS, load_tables


def test_large_durations_and_amounts_count_in_full(spark):
    lines = [tx_row("Ann", 1.0, receipt=str(i)) for i in range(30)] + [tx_row("Ann", 1e12, receipt="big")]
    lines += [tx_row("Bo", 1e11, receipt=f"b{i}") for i in range(3)]
    fees = [fee_row("Ann", "1", cash=5e13), fee_row("Ann", "2", cash=0.25)]
    sc = scorecard(tables(spark, lines, fees))
    speed = rows_by(sc.speed_for_hours(None))
    seconds = (30 * 60 + 6e13) / 31
    assert speed["Ann"]["avg_mmss"] == f"{int(seconds // 60)}:{int(seconds % 60):02d}"
    assert speed["Ann"]["speed_tier"] == "Green"  # 30 of 31 are within the target
    assert speed["Bo"]["avg_mmss"] == "100000000000:00"
    assert rows_by(sc.acquisition_summary)["Ann"]["fee_total"] == pytest.approx(5e13 + 0.25, abs=1e-2)


def test_a_new_run_reads_replaced_inputs_and_leaves_nothing_cached(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(count):
        data = {"tx_exports": [(1, "e.csv", T0, HEADER)], "txn_times": [tx_row("Ann", 1, receipt=str(i)) for i in range(count)],
                "fee_files": [good_fee_file()], "fee_lines": [fee_row("Ann", "1")], "exclusion_lists": [(1, T0, [])]}
        for name, rows in data.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    spark.catalog.clearCache()
    for count in (40, 35):
        write(count)
        assert rows_by(scorecard(load_tables(spark, folder)).overall_scorecard)["Ann"]["txns"] == count
        assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
