"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``) but the roots.

    Each round every node hands its larger, then its smaller neighbours to the smallest one it knows
    ("large star, small star"), until only stars around the roots are left: a number of rounds that grows
    with the logarithm of the graph. Null ends and links of a node to itself are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where(
        "a is not null and b is not null and a <> b"
    )
    edges, before = checkpointed(edges.distinct()), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("edge")
        )
        edges = checkpointed(smaller.select("edge.*").where("node <> root").distinct())
