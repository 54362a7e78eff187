"""Connected components of a link table that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of links(a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node links to
    the node's smallest neighbour, then every smaller one does. The links end as stars
    around the roots. Each step is a grouped minimum and a join, and the number of links
    never grows. Links with a null end and links of a node to itself are ignored.
    """
    links = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = cut_lineage(links.select("l.*").where("a != b").distinct())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = after
