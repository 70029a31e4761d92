"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of an edge table (a, b).

    Each turn points the larger neighbours of every node, then its smaller ones,
    at the smallest node in reach, until nothing changes; the number of turns
    grows with the logarithm of the longest path. Self-links and edges with a
    null end are ignored; an empty table gives an empty result.

    A node with very many links fills a partition of the joins. The smallest
    neighbours are dealt out anew before them, so that both sides have an
    exchange of their own and adaptive execution may split that partition.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = cut_lineage(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least.hint("rebalance"), "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.hint("rebalance").join(least.hint("rebalance"), "a").where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
