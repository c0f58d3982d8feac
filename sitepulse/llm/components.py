"""Connected components of a graph given by its links, with joins and sums only.

Each round ties every node's larger neighbours to its smallest neighbour, then every node to
its smallest one, which keeps what is connected and makes stars of it in few rounds.  No task
holds a component, and a node with very many links is summed before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.corpus import staged

MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the links ``(a, b)``, except roots themselves.

    ``root`` is the smallest node of the component.  Loops, repeated and reversed links do
    no harm; without links the result is empty.
    """
    stars = staged(_directed(links), "links")
    before = None
    for _ in range(MAX_ROUNDS):
        stars = staged(_tie_down(_tie_up(stars)), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _directed(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _tie_up(links: DataFrame) -> DataFrame:
    """Larger neighbours of each node to its smallest neighbour, or to itself if it is smaller."""
    both = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("near")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("near")))).alias("x")).select("x.*")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return both.where(F.col("near") > F.col("node")).join(least, "node").select(
        F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()


def _tie_down(links: DataFrame) -> DataFrame:
    """Smaller neighbours of each node, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
