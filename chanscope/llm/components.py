"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it reaches, as (id, component).

    ``links`` has two ids a row, ``a`` and ``b``, in any order; nulls, repeated links and links
    to oneself are fine.  Every round lets each id join the smallest id around it, in two steps
    that keep the number of links at that of the ids at most, until all links are stars.
    """
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))

    def join_smallest(edges: DataFrame, of: str) -> DataFrame:
        """Link ids to the smallest neighbour: larger neighbours' links (large) or one's own (small)."""
        sides = edges.select(F.explode(both).alias("e")).select("e.u", "e.v") if of == "large" else edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = sides.join(least, "u")
        if of == "large":
            moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = state(edges)
    while True:
        edges = stored(join_smallest(join_smallest(edges, "large"), "small"), "links")
        now = state(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
