import random

from pyspark.sql import functions as F

from tillpace.llm import graphs
from tillpace.llm.graphs import components
from tillpace.llm.key_filters import with_keys, without_keys


def test_long_chains_take_few_passes(spark, monkeypatch):
    passes, store = [], graphs.stored
    monkeypatch.setattr(graphs, "stored", lambda df, purpose: passes.append(purpose) or store(df, purpose))
    chain = spark.range(10_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components(chain).where("component != 0").count() == 0
    assert passes.count("merges") < 20


def test_components_equal_those_of_merging_links_one_by_one(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    least = {i: i for link in links for i in link}
    for _ in range(300):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    linked = {i: c for i, c in least.items() if any(i in link and link[0] != link[1] for link in links)}
    assert {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == linked


def test_joins_by_filtered_keys_equal_plain_joins(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 11 != 0, F.col("id")).alias("k"), F.lit("x").alias("v"))
    keys = spark.range(0, 5000, 7).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    plain = {tuple(r) for r in rows.join(keys, "k").select("k", "v", "w").collect()}
    assert {tuple(r) for r in with_keys(rows, keys, "k").select("k", "v", "w").collect()} == plain
    left = without_keys(rows, keys, "k")
    assert left.count() == 5000 - len(plain) and left.where("k is null").count() == 455
    assert without_keys(rows, keys.limit(0), "k").count() == 5000 and with_keys(rows, keys.limit(0), "k").count() == 0
