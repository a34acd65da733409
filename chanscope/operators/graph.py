"""Distances from the keyword seeds over the channel graph.

:func:`relax_distance` is one hop of the update the collector applies whenever it
sees an edge; :func:`snowball` is the full breadth-first search that the repeated
hops approximate.  The search keeps its frontier on the shared file system: each
level is written as its own table, and the visited set is the union of the levels
written so far, so the lineage never grows with the number of hops and a lost
executor only repeats the current hop.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ["parent_id", "child_id"]


def parent_child_edges(forward: DataFrame, link: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Distinct parent-to-child pairs from forward, resolved link and recommendation edges."""
    f = forward.select(F.col("linking_channel_id").alias("parent_id"), F.col("linked_channel_id").alias("child_id"))
    l = link.where(F.col("linked_channel_id").isNotNull()).select(
        F.col("linking_channel_id").alias("parent_id"), F.col("linked_channel_id").alias("child_id")
    )
    r = recommendations.select(F.col("channel_id").alias("parent_id"), F.col("recommended_id").alias("child_id"))
    return f.unionByName(l).unionByName(r).distinct()


def relax_distance(registry: DataFrame, edge_pairs: DataFrame) -> DataFrame:
    """``least(stored distance, min parent distance + 1)`` over registered parents and children.

    Uses stored distances only, so it is exactly one hop; null distances give nothing.
    """
    parents = registry.select(F.col("id").alias("parent_id"), F.col("distance_from_core").alias("parent_distance"))
    children = registry.select(F.col("id").alias("child_id"))
    offered = (
        edge_pairs.join(parents.where(F.col("parent_distance").isNotNull()), "parent_id")
        .join(children, "child_id", "left_semi")
        .groupBy(F.col("child_id").alias("id"))
        .agg((F.min("parent_distance") + 1).alias("offered"))
    )
    return registry.select("id", "distance_from_core").join(offered, "id", "left").select(
        "id", F.least("distance_from_core", "offered").cast("int").alias("distance_from_core")
    )


@contextmanager
def edges_by_parent(edge_pairs: DataFrame, path: str) -> Iterator[DataFrame]:
    """The edges, stored in buckets by parent, so that joining a frontier to them never shuffles them.

    The table is known to the session's catalog while it is in use; its files stay below ``path``.
    """
    spark = edge_pairs.sparkSession
    name = f"edges_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = edge_pairs.select(*EDGE_COLUMNS).repartition(buckets, "parent_id")
    dealt.write.bucketBy(buckets, "parent_id").sortBy("parent_id").option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def next_level(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The distinct children of the frontier's ids."""
    return frontier.join(edges, frontier["id"] == edges["parent_id"]).select(F.col("child_id").alias("id")).distinct()


def snowball(seeds: DataFrame, edge_pairs: DataFrame, work_dir: str, max_hops: int | None = None) -> DataFrame:
    """Every channel reachable from ``seeds`` with its shortest hop count (seeds at 0).

    Cycles end the search because each level excludes every id already reached.
    ``max_hops`` bounds the search when given; by default it runs to the end.
    """
    spark = seeds.sparkSession
    levels_path = f"{work_dir}/levels"
    seeds.select("id").distinct().write.parquet(f"{levels_path}/distance=0")
    hop = 0
    with edges_by_parent(edge_pairs, f"{work_dir}/edges") as stored_edges:
        while max_hops is None or hop < max_hops:
            frontier = spark.read.parquet(f"{levels_path}/distance={hop}")
            visited = spark.read.parquet(levels_path).select("id")
            reached = next_level(frontier, stored_edges).join(visited, "id", "left_anti")
            hop += 1
            reached.write.parquet(f"{levels_path}/distance={hop}")
            if spark.read.parquet(f"{levels_path}/distance={hop}").isEmpty():
                break
    return spark.read.parquet(levels_path).select("id", F.col("distance").cast("int").alias("distance"))


def settled_distances(nodes: DataFrame, edge_pairs: DataFrame, work_dir: str) -> DataFrame:
    """The least of each node's own distance and any parent's settled distance plus one.

    ``nodes`` has (id, distance), null where unknown; only its ids take part.  Each round offers the distances
    that the last one improved to their children, until nothing improves.  Ids that no distance reaches
    are left out.
    """
    spark = nodes.sparkSession
    rounds, step = f"{work_dir}/rounds", 0
    members = nodes.select("id")
    edge_pairs.select(*EDGE_COLUMNS).join(members.withColumnRenamed("id", "child_id"), "child_id", "left_semi").write.parquet(f"{work_dir}/edges")
    stored_edges = spark.read.parquet(f"{work_dir}/edges")
    nodes.where("distance is not null").select("id", F.col("distance").cast("int").alias("distance")).write.parquet(f"{rounds}/step=0")
    while not (latest := spark.read.parquet(f"{rounds}/step={step}")).isEmpty():
        best = spark.read.parquet(rounds).groupBy("id").agg(F.min("distance").alias("best"))
        offered = (
            latest.join(stored_edges, latest["id"] == stored_edges["parent_id"])
            .groupBy(F.col("child_id").alias("id"))
            .agg((F.min("distance") + 1).alias("distance"))
        )
        step += 1
        improved = offered.join(best, "id", "left").where("best is null or distance < best").select("id", "distance")
        improved.write.parquet(f"{rounds}/step={step}")
    return spark.read.parquet(rounds).groupBy("id").agg(F.min("distance").alias("distance"))


def labelled_reach(seeds: DataFrame, edge_pairs: DataFrame, work_dir: str, max_hops: int) -> DataFrame:
    """Breadth-first search from labelled seed sets, one search per label, all at once.

    ``seeds`` has (label, id).  Returns (label, id, distance) for every channel within
    ``max_hops`` of a seed of that label, seeds at 0.  Every level is written to the
    shared folder, and the visited set of each label excludes what it already reached.
    """
    spark = seeds.sparkSession
    edges_path = f"{work_dir}/edges"
    levels_path = f"{work_dir}/levels"
    edge_pairs.select(*EDGE_COLUMNS).write.parquet(edges_path)
    stored_edges = spark.read.parquet(edges_path)
    seeds.select("label", "id").distinct().write.parquet(f"{levels_path}/distance=0")
    for hop in range(1, max_hops + 1):
        frontier = spark.read.parquet(f"{levels_path}/distance={hop - 1}")
        visited = spark.read.parquet(levels_path).select("label", "id")
        reached = (
            frontier.join(stored_edges, frontier["id"] == stored_edges["parent_id"])
            .select("label", F.col("child_id").alias("id"))
            .distinct()
            .join(visited, ["label", "id"], "left_anti")
        )
        reached.write.parquet(f"{levels_path}/distance={hop}")
        if spark.read.parquet(f"{levels_path}/distance={hop}").isEmpty():
            break
    return spark.read.parquet(levels_path).select("label", "id", F.col("distance").cast("int").alias("distance"))
