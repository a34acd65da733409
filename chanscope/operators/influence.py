"""Influence of channels: PageRank over the forwarding edges, to a given precision.

Influence flows from the forwarding channel to the original.  Channels that forward from nobody pass
theirs on to all channels alike, which only scales every value; so it is left out while walking and the
result is scaled to sum to 1 in the end.  What remains is a sum over walks: each step passes on
``damping`` of what arrived in the one before.  A step touches only channels that something still arrives at,
mostly a shrinking core, and is written to the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_A_JOB = 4


def channel_influence(edges: DataFrame, work_dir: str, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Each channel's influence, exact to a relative error of ``precision``; all values sum to 1.

    ``edges`` has (linking_channel_id, linked_channel_id).  Channels on either end have a row; repeated
    edges count once, edges of a channel to itself not at all.

    Everything that is still to come is less than what arrived last times damping / (1 - damping), in sum.
    Every channel has at least the 1 it starts with, so once this bound is below ``precision`` no value
    can change by more.
    """
    spark = edges.sparkSession
    ends = [F.col("linking_channel_id").alias("source"), F.col("linked_channel_id").alias("target")]
    edges.select(*ends).distinct().write.parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")
    channels = pairs.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    channels.select("id", F.lit(1.0).alias("share"), F.lit(0).alias("part")).write.parquet(f"{work_dir}/walks/step=0")
    others = pairs.where("source != target")
    out = others.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("passed"))
    others.join(out.hint("merge"), "source").write.parquet(f"{work_dir}/passes")
    passes = spark.read.parquet(f"{work_dir}/passes")
    step, latest = 0, spark.read.parquet(f"{work_dir}/walks/step=0")
    while (latest.agg(F.sum("share").alias("s")).first().s or 0) * damping / (1 - damping) > precision / 2:
        # Several steps make one job; each one's shuffle also serves the next.
        steps = []
        for _ in range(STEPS_A_JOB):
            step += 1
            arrived = latest.hint("shuffle_hash").join(passes, latest["id"] == passes["source"]).groupBy(F.col("target").alias("id"))
            latest = arrived.agg(F.sum(F.col("share") * F.col("passed")).alias("share"))
            steps.append(latest.withColumn("part", F.lit(step)))
        reduce(DataFrame.union, steps).write.parquet(f"{work_dir}/walks/step={step}")
        latest = spark.read.parquet(f"{work_dir}/walks/step={step}").where(F.col("part") == step).select("id", "share")
    total = spark.read.parquet(f"{work_dir}/walks").agg(F.sum("share").alias("s")).first().s
    sums = spark.read.parquet(f"{work_dir}/walks").groupBy(F.col("id").alias("channel_id"))
    return sums.agg((F.sum("share") / F.lit(total)).alias("influence"))
