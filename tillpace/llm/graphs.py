"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.llm.blocks import stored


def _followed(merges: DataFrame) -> DataFrame:
    """``merges`` (component, to) with every chain of merges followed to its end.

    Each pass doubles the distance that every merge reaches.
    """
    while True:
        onward = merges.select(F.col("component").alias("to"), F.col("to").alias("end"))
        merges = stored(merges.select("component", "to").join(onward, "to", "left").select("component", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")), "merges")
        if merges.where("moved").isEmpty():
            return merges.select("component", "to")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its least node.

    Each round merges every node into its least neighbour, if that is smaller, and follows
    these merges to their ends, so only nodes less than all their neighbours remain: at most
    half of those still linked. A chain in ascending order takes one round, and as many
    passes within it as its length has binary digits.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _followed(both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("to")).where("to < component"))
        found = stored(found.join(least, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        for end in ("a", "b"):
            links = links.join(least.withColumnRenamed("component", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return found
