"""Report table publishing and HTML pages (made-up staff names)."""

import tempfile

from builders import fee_row, tables, tx_row
from pyspark.sql import functions as F

from tillpace import scorecard
from tillpace.plans.reports import scorecard_pages
from tillpace.sinks.pages import write_pages
from tillpace.sinks.tables import publish_tables, read_published


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_published_tables_read_back_and_newest_wins(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables(spark, [tx_row("a", 1, receipt=str(i)) for i in range(31)], [fee_row("a", "1")])
    sc = scorecard(t)
    publish_tables({"overall": sc.overall_scorecard, "peak": sc.peak_scorecard}, root)
    assert _rows(read_published(spark, root, "overall")) == _rows(sc.overall_scorecard)
    assert read_published(spark, root, "peak").count() == 0
    assert read_published(spark, root, "peak").columns == sc.peak_scorecard.columns
    newer = sc.overall_scorecard.withColumn("txns", F.lit(7).cast("long"))
    publish_tables({"overall": newer, "peak": sc.peak_scorecard}, root)
    assert {r.txns for r in read_published(spark, root, "overall").collect()} == {7}


def test_pages_are_ordered_escaped_and_complete(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages"
    tx = [tx_row("B <lead>", 1, receipt=f"b{i}") for i in range(40)] + [tx_row("A & co", 1, receipt=f"a{i}") for i in range(40)]
    fees = [fee_row("B <lead>", "b1")]
    rows = scorecard_pages(scorecard(tables(spark, tx, fees), exclusions=None))
    folders = write_pages(rows, out)
    overall = "".join(r.value for r in spark.read.text(folders["overall"]).collect())
    assert overall.startswith("<!DOCTYPE html>") and overall.endswith("</html>")
    assert overall.index("B &lt;lead&gt;") < overall.index("A &amp; co")
    assert "2.50%" in overall and "#d5f5e3" in overall
    peak = "".join(r.value for r in spark.read.text(folders["peak"]).collect())
    assert "<tbody></tbody>" in peak
