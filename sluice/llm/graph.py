"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.exchange import saved


def components(links: DataFrame, folder: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, root), from links (a, b) of long nodes.

    Each round moves every neighbour of a node to the smallest node around it, first the larger neighbours and then
    the smaller ones, until only stars are left. Rounds grow with the logarithm of the longest path. A node that a
    third of all links meet costs no more than any other: its minimum is pre-aggregated, and the join that spreads it
    splits. Each round starts from a table in the shared folder, so lineage stays short.
    """
    now = saved(_between(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                f"{folder}/links-0")
    seen, step = None, 0
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not sums[0] or sums == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        seen, step = sums, step + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = _between(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = saved(_between(smaller.union(least.select("a", "least"))), f"{folder}/links-{step}")


def _between(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()
