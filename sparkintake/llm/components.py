"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm.shared import keep


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
    return (
        both.where("dst > src").join(least, "src")
        .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    linked = edges.join(least, "src")
    return (
        linked.select("src", F.col("least").alias("dst"))
        .union(linked.where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; a component's name is its smallest node.

    Alternates two star contractions until the edges no longer change, a number
    of rounds that grows with the logarithm of the longest path.  Each round is
    joins and aggregates only and is written to the shared folder.  Edges with a
    null end and loops are ignored; no edges give no rows.
    """
    ends = [F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")]
    current = keep(edges.where("src <> dst").select(*ends).distinct(), "edges")
    state = None
    while True:
        count, total = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if count == 0 or (count, total) == state:
            break
        state = (count, total)
        current = keep(_small_star(_large_star(current)), "edges")
    named = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return named.union(roots)
