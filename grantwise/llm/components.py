"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.llm.corpus import stored

#: The links of one node are spread over so many keys, so that a hub is no single task.
SPREAD = 16


def _with_least(links: DataFrame) -> DataFrame:
    """(a, b, least): every link with the smallest node linked to ``a``, or ``a`` itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    return links.withColumn("part", F.pmod(F.hash("b"), F.lit(SPREAD))).join(least, ["a", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but each component's smallest node.

    ``component`` is that smallest node.  Every pass first links each node's
    larger neighbours to its smallest one, then its smaller neighbours, until
    nothing changes; the number of passes grows with the logarithm of the
    number of nodes.  Links of a node to itself are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger)
        links = stored(
            smaller.where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .distinct()
        )
