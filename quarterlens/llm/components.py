"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.scratch import stored


def _attach_min(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node among u and all of u's partners.

    The minimum is pre-aggregated and joined back, so a node with very many
    links is spread by the join's skew handling and never gathered whole.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); component is its smallest node.

    Every pass hangs a node's larger partners on its smallest partner, then
    hangs its smaller ones there too; the number of passes grows with the
    logarithm of the longest chain. Nodes without a link are not returned.
    Links with a null end are ignored; repeated links and self-links are harmless.
    """
    ordered = (links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .where("u > v").distinct())
    current, seen = stored(ordered, "links"), None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_attach_min(both).where("v > u and v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        down = _attach_min(large)
        small = (down.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(down.select("u", F.col("m").alias("v")))
                 .where("u > v").distinct())
        current = stored(small, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
