"""Connected components of a large graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.llm.stores import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node of its component.

    Returns ``node, root`` for nodes that have a link to another node. Each
    round hangs every node's neighbours on its smallest one, first the larger
    neighbours and then the smaller ones, until all components are stars. The
    rounds grow with the logarithm of a component's width, and a node with
    very many neighbours is one row on one side of each join, so adaptive
    execution can split it. Links of a node to itself and nulls are ignored.
    """
    edges = stored(_downward(links.select("a", "b")), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downward(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))), "components")


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
