"""Incremental refresh against the batch scorecard (made-up deliveries)."""

import datetime as dt
import os
import tempfile
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from builders import FEE_HEADER, HEADER, fee_row, tx_row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillpace import scorecard
from tillpace.sources.tables import SCHEMAS, RawTables
from tillpace.streaming import RefreshFolders, ScorecardRefresh
from tillpace.streaming.refresh import StateStore

DAY = dt.datetime(2026, 3, 2, 9, 0)


def _deliveries():
    exports, lines, files, fees = [], [], [], []
    for e in range(4):
        exports.append((e, f"export_{e}.csv", DAY + dt.timedelta(days=7 * e), HEADER))
        for i in range(25):
            staff = ["Ann", "Bo", "Cy"][i % 3]
            done = (DAY + dt.timedelta(days=7 * e - 9, hours=i % 10)).strftime("%Y-%m-%d %H:%M:%S")
            lines.append(tx_row(staff, 0.5 + (i % 5) * 0.4, completed=done, receipt=f"{e}-{i}", export_id=e,
                                order_type="In-Store" if i % 4 else "Pickup"))
        lines.append(tx_row("Ann", 1.0, receipt=f"{e}-0", export_id=e))  # repeated line
        files.append((100 + e, f"Fee_{e}.xlsx", DAY + dt.timedelta(days=7 * e), 100, "504b0304", ["Report"], FEE_HEADER))
        fees += [fee_row(["Ann", "Bo"][i % 2], f"{e}-{i}", file_id=100 + e, at=DAY + dt.timedelta(days=7 * e, hours=i))
                 for i in range(6)]
        fees.append(fee_row("Ann", f"{e}-0", file_id=100 + e))  # same receipt again
    lists = [(1, DAY, ["Cy"]), (2, DAY + dt.timedelta(days=20), ["bo ."])]
    return {"tx_exports": exports, "txn_times": lines, "fee_files": files, "fee_lines": fees, "exclusion_lists": lists}


def _land(spark, folders, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(folders.table(name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_equals_batch_across_increments_and_restarts(spark):
    data = _deliveries()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = RefreshFolders(landing=f"{work}/landing", work=f"{work}/work")
    key = {"tx_exports": 0, "txn_times": 0, "fee_files": 0, "fee_lines": 0, "exclusion_lists": 0}
    splits = [
        {"tx_exports": [0, 1], "txn_times": [0, 1], "fee_files": [100], "fee_lines": [100], "exclusion_lists": [1]},
        {"tx_exports": [2, 3], "txn_times": [2, 3], "fee_files": [101, 102, 103], "fee_lines": [101, 102, 103],
         "exclusion_lists": [2]},
    ]
    for part in splits:
        for name, ids in part.items():
            _land(spark, folders, name, [r for r in data[name] if r[key[name]] in ids])
        ScorecardRefresh(spark, folders, files_per_batch=2, compact_after=2).refresh()  # a new run each time
    batch = scorecard(RawTables(**{n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in data.items()}))
    refresh = ScorecardRefresh(spark, folders)
    published = lambda: spark.read.parquet(f"{folders.outputs}/_published").count()
    batches = sum(len([f for f in os.listdir(f"{folders.checkpoint(t)}/commits") if f.isdigit()]) for t in ("txn_times", "fee_lines", "exclusion_lists"))
    assert published() == batches  # nothing is published twice
    assert _rows(refresh.refresh()) == _rows(batch.overall_scorecard)
    assert published() == batches + 1
    assert _rows(refresh.scorecard().peak_scorecard) == _rows(batch.peak_scorecard)


def test_batches_follow_the_bytes_delivered_not_the_files(spark):
    lines = [tx_row("Ann", 1.0, receipt=str(i)) for i in range(4)] + [tx_row("Bo", None)]
    seen = []
    for limit in (1 << 30, 1):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        folders = RefreshFolders(landing=f"{work}/landing", work=f"{work}/work")
        _land(spark, folders, "tx_exports", [(1, "export_1.csv", DAY, HEADER)])
        for line in lines:
            _land(spark, folders, "txn_times", [line])
        refresh = ScorecardRefresh(spark, folders, bytes_per_batch=limit)
        refresh.process_transactions(publish=False)
        seen.append(spark.read.parquet(f"{refresh.speed_store.path}/since--1/complete").count())
        # Nobody timed Bo, so there is no sum.
        assert _rows(refresh.speed_partials_view()) == [("Ann", True, False, 4, 4, 240.0, 4), ("Bo", True, False, 1, 0, None, 0)]
    assert seen[0] == 1 and seen[1] >= len(lines)


SCHEMA = StructType([StructField("staff", StringType()), StructField("rows", LongType())])


def _merge(df):
    return df.groupBy("staff").agg(F.sum("rows").alias("rows"))


def _state(store):
    return {r.staff: r.rows for r in _merge(store.read(SCHEMA)).collect()}


def test_retried_batches_count_once_before_and_after_compaction(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _state(store) == {} and not store.compact(SCHEMA, _merge, 1)
    batch = lambda n: spark.createDataFrame([("Ann", n), ("Bo", 1)], SCHEMA)
    for attempt in ("b" * 32, "0" * 32, "f" * 32):
        with patch("tillpace.streaming.refresh.uuid.uuid4", return_value=SimpleNamespace(hex=attempt)):
            store.append(batch(10), 0)
    # An attempt that broke off before it was marked complete changes nothing.
    batch(7).withColumns({"batch_id": F.lit(0), "attempt": F.lit("00")}).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{store.path}/since--1/rows")
    store.append(batch(20), 1)
    assert _state(store) == {"Ann": 30, "Bo": 2}
    assert not store.compact(SCHEMA, _merge, 3) and store.compact(SCHEMA, _merge, 2)
    store.append(batch(20), 1)  # the batch before a crash comes again after it
    store.append(batch(40), 2)
    assert _state(store) == {"Ann": 70, "Bo": 3}
    # A publication reads the snapshot and the batches since, nothing older.
    assert all("since-1/" in f or "merged-1-" in f for f in store.read(SCHEMA).inputFiles())


def test_a_crash_during_compaction_loses_and_repeats_nothing(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for n in range(3):
        store.append(spark.createDataFrame([("Ann", 1)], SCHEMA), n)

    def broken(df):
        # Fails on the executors after some rows were written.
        return _merge(df).union(spark.range(1).select(F.lit("Bo"), F.raise_error(F.lit("lost")).cast("long")))

    with pytest.raises(Exception, match="lost"):
        store.compact(SCHEMA, broken, 1)
    assert _state(store) == {"Ann": 3} and store.current() == (-1, None)
    with patch.object(type(spark), "createDataFrame", side_effect=RuntimeError("stopped before naming it")), pytest.raises(RuntimeError):
        store.compact(SCHEMA, _merge, 1)
    assert _state(store) == {"Ann": 3}
    assert store.compact(SCHEMA, _merge, 1) and _state(store) == {"Ann": 3} and store.current()[0] == 2
