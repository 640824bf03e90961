"""Quartile tiers on a saved report's count pairs, and the approximate reports."""

import random

from builders import tables
from pyspark.sql import functions as F

from tillpace import scorecard
from tillpace.operators.quartiles import approx_quantiles, exact_quantiles
from tillpace.operators.tiers import acq_tier, conversion_rate, rate_per_100

# txns:acquisitions pairs of a saved 49-row peak report, grouped by the tier it shows.
GOLDEN = {
    "Low": "14:0 2729:1 1244:0 454:0 63:0 3647:1 2349:0 208:0 3077:1 3444:1 1346:0 179:0 132:0",
    "Mid": "3447:5 2660:2 1505:1 1839:1 1589:4 5673:6 718:2 3732:10 1124:3 2721:7 2734:7 2314:5 "
           "497:1 1148:2 2567:4 2760:4 5018:7 8240:11 2028:2 2190:2 6203:5 3183:2 3681:2 2512:1",
    "High": "6752:69 1201:11 1399:9 1521:6 68:1 445:5 1089:9 664:5 736:5 4981:28 524:2 1758:6",
}


def test_golden_quartiles_and_tiers(spark):
    rows = [(tier, int(p.split(":")[0]), int(p.split(":")[1])) for tier, pairs in GOLDEN.items() for p in pairs.split()]
    df = spark.createDataFrame(rows, "shown string, txns long, acq long").withColumn(
        "acq_per_100", rate_per_100(F.col("acq"), F.col("txns"))
    ).withColumn("conv", conversion_rate(F.col("acq"), F.col("txns")))
    q = exact_quantiles(df.where(F.col("txns") >= 30), "acq_per_100", (0.25, 0.75)).collect()[0]
    assert (round(q.p25, 6), round(q.p75, 6), q.eligible_staff) == (0.03925, 0.2945, 48)
    tiered = df.crossJoin(spark.createDataFrame([(q.p25, q.p75)], "p25 double, p75 double")).withColumn(
        "tier", acq_tier(F.col("acq_per_100"), F.col("p25"), F.col("p75"))
    )
    assert tiered.where(F.col("tier") != F.col("shown")).count() == 0
    conv = {(r.txns, r.acq): r.conv for r in df.where("txns in (3447, 2760)").collect()}
    assert conv == {(3447, 5): 0.0015, (2760, 4): 0.0014}


def test_approx_quantiles_rank_condition(spark):
    rng = random.Random(5)
    values = [round(rng.random() * 20, 3) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = approx_quantiles(df, "v", (0.25, 0.75)).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for est, q in ((r.p25_est, 0.25), (r.p75_est, 0.75)):
        ranks = [i for i, v in enumerate(ordered) if v == est]
        assert ranks, "estimate must be a value of the set"
        target = (n - 1) * q
        assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)
    empty = approx_quantiles(df.where("false"), "v", (0.25, 0.75)).collect()[0]
    assert (empty.p25_est, empty.p75_est, empty.eligible_staff) == (0.0, 0.0, 0)
