"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable), for every node that has a link.

    Each round ties every node's larger neighbours to the smallest node that it
    sees, then does the same for its smaller ones, until all links lead from a
    node straight to its component. The number of rounds grows with the logarithm
    of the longest chain. Links are never gathered by node: rounds use grouped
    minima and joins only, and each round is written to the shared folder.
    """
    tied = lambda df, x, y: df.select(F.greatest(x, y).alias("node"), F.least(x, y).alias("component")).where(
        "node > component").distinct()
    current, before = staged(tied(links, a, b), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return current.unionByName(
                current.select(F.col("component").alias("node"), "component").distinct())
        before = state
        both = current.unionByName(current.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = tied(both.join(least, "node").where("component > node"), "component", "least")
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node")
        current = staged(
            tied(smaller, "component", "least").unionByName(least.select("node", F.col("least").alias("component")))
            .distinct(), "components")
