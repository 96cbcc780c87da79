"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (``a``, ``b``: bigint) to a common node of its component.

    Returns ``node`` and ``root``; nodes without links are absent, links of a node to
    itself are ignored, repeated links change nothing.

    Each round puts the nodes into a new pseudo-random order and replaces every node by
    the first one among itself and its neighbours. That removes a constant share of the
    nodes on average, so the number of rounds grows with the logarithm of the longest
    chain. A node with very many links is combined before the shuffle; the rounds' small
    mappings are then applied one after another.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(rounds))
        order = lambda node: F.struct(F.xxhash64(node, seed).alias("h"), node.alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("m"))
        step = written(first.select(F.col("a").alias("node"),
                                    F.least("m", order(F.col("a")))["node"].alias("root")), "step")
        rounds.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = written(links.join(left, "a").join(right, "b").where("ra <> rb")
                        .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                        .distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("end"))
        roots = rounds.pop().join(later, "root", "left").select(
            "node", F.coalesce("end", "root").alias("root"))
    return roots
