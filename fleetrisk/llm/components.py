"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.store import discard, saved


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("least"))
    return both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", F.col("least").alias("low")))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself a root.

    ``links`` has two long columns, an undirected link per row; repeated rows,
    self-links and nulls are ignored. ``root`` is the smallest node reachable.
    Alternating star operations halve the distance to the root each time, so a
    chain of n links takes about log n passes; each pass is written to
    ``folder``. Only a row count and a checksum reach the driver.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current = saved(pairs.where("node > low").distinct(), f"{folder}/links-0")
    mark, turn = None, 0
    while True:
        now = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if now == mark or not now[0]:
            return current.select("node", F.col("low").alias("root"))
        mark, turn = now, turn + 1
        current = saved(_small_star(_large_star(current).distinct()).distinct(), f"{folder}/links-{turn}")
        discard(links.sparkSession, f"{folder}/links-{turn - 1}")
