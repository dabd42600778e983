"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach.

    Returns ``node, component``. Each pass lets every node join the neighbour (or
    itself) that comes first in a pass-specific random order and then contracts the
    graph, so even long chains shrink by a constant factor a pass. Neighbour lists
    are never gathered: a pass is one partly pre-aggregated minimum and two joins.
    Self-links and repeated links are harmless; null ends are ignored.
    """
    edges = cut_lineage(links.select("a", "b").where("a is not null and b is not null").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges = cut_lineage(edges.where("a <> b"))
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(passes))
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, seed).alias("o"), F.col(c).alias("n"))
        first = (both.groupBy("a")
                 .agg(F.min(F.xxhash64("b", seed)).alias("o"), F.min_by("b", order("b")).alias("n")))
        step = cut_lineage(first.select(
            F.col("a").alias("node"),
            F.when(F.col("o") < F.xxhash64("a", seed), F.col("n")).otherwise(F.col("a")).alias("to")))
        passes.append(step)
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        edges = cut_lineage(edges.join(to_a, "a").join(to_b, "b")
                            .where("to_a <> to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .distinct())
    roots = nodes.select("node", F.col("node").alias("root"))
    for step in passes:
        roots = (roots.join(step.select(F.col("node").alias("root"), "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    roots = cut_lineage(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
