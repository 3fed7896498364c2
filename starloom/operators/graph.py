"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import staged


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node, for undirected ``edges``.

    ``edges`` has two columns of one orderable type; loops, repeats and null
    ends are ignored.  Returns ``node`` and ``root`` for each node that is not
    its own root, so the result holds no isolated nodes.

    Alternating large-star and small-star steps: each node points its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest chain, and every
    step is a grouped minimum (pre-aggregated before the shuffle) joined back
    to the edges, so a node with a huge number of links is never collected in
    one task.  Each round is written to the shared folder, where a lost
    executor cannot take it away.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = staged(pairs.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "component-edges")
    seen = None
    while True:
        mark = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = mark
        pairs = staged(_small_star(_large_star(pairs)), "component-round")


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def linked_components(edges: DataFrame, node_cols: Sequence[str], link_col: str) -> DataFrame:
    """Component of every node, where nodes sharing a link value are connected.

    Every link value ties its nodes to the smallest of them, which keeps the
    number of edges at the number of rows; ``component_roots`` does the rest.

    Returns node columns, ``label`` (the smallest node of the component, as
    a struct ordered like ``node_cols``) and ``component_size``.
    """
    rows = edges.select(F.col(link_col).alias("link"), F.struct(*[F.col(c) for c in node_cols]).alias("node"))
    linked = rows.where(F.col("link").isNotNull()).distinct()
    least = linked.groupBy("link").agg(F.min("node").alias("least"))
    roots = component_roots(linked.join(least, "link").select("node", "least"))
    labels = rows.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    return out.select(*[F.col(f"node.{c}").alias(c) for c in node_cols], "label", "component_size")
