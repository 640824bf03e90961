"""Hard negatives against scoring all pairs, over made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillpace.llm.hard_negatives import bit_planes, exact_scores, hard_negatives, subset_sums


def plain(rows, every, scale=256):
    rows = sorted((i, label, [math.floor(scale * float(v)) for v in x]) for i, label, x in rows)
    out = set()
    for i, label, x in rows:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, other, y in rows if j != i)
            for p, j, _ in [s for s in scores if s[2] == label][:5]:
                near = [(n, k) for n, k, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
                out |= {(i, j, r, k, -p, -n) for r, (n, k) in enumerate(near[:3], 1)}
    return out


def test_negatives_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(5, 12))[rng.integers(0, 5, 400)] + rng.normal(size=(400, 12))) / 4
    x[30:60] = x[30]
    rows = [(i, int(rng.integers(0, 4)), v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    odd = [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * 12), (1030, 1, [math.nan] * 12), (1040, 1, [math.inf] * 12), (1050, 1, [1.0]), (None, 1, rows[0][2]), rows[40], rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("a")).repartition(4)
    for sizes in ({}, {"chunk_rows": 50, "anchor_rows": 10}):
        got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, **sizes).collect()]
        assert set(got) == plain(rows, 10) and len(got) == len(set(got))
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_table_scores_are_exact_for_large_and_negative_numbers():
    rng = np.random.default_rng(7)
    for largest, kind in ((1, np.int32), (300, np.int32), (1 << 27, np.int64)):
        x = rng.integers(-largest, largest + 1, (70, 16)).astype(kind)
        assert (exact_scores(subset_sums(x[:9]), bit_planes(x, largest.bit_length() + 1)) == x[:9] @ x.T).all()
