"""Communities of channels: groups with more ties inside than their members' ties would suggest.

Every channel starts alone.  In each round about half of the channels, chosen by a hash, move to the
neighbouring community that raises the modularity most; the others wait, so that two neighbours don't keep
changing places.  When the moves die down, each community becomes one node and the same goes on between
communities, until none joins another.  All sums are of whole numbers and ties go to the smaller id, so
the same ties always give the same communities.

A round shuffles ties by (channel, community), never by channel alone, so a hub's ties are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds of moves on one level, and the share of nodes below which the moves have died down.
ROUNDS = 12
SETTLED = 0.005


def channel_ties(kinds: DataFrame) -> DataFrame:
    """Ties in both directions with their strength: in how many ways one channel names the other or is named.

    ``kinds`` has distinct (parent_id, child_id, kind).  A channel's edges to itself are no ties.
    """
    both = F.array(
        F.struct(F.col("parent_id").alias("source"), F.col("child_id").alias("target")),
        F.struct(F.col("child_id").alias("source"), F.col("parent_id").alias("target")),
    )
    return kinds.where("parent_id != child_id").select(F.inline(both)).groupBy("source", "target").agg(F.count("*").alias("weight"))


def _moved(ties: DataFrame, degrees: DataFrame, labels: DataFrame, total: int, turn: int) -> DataFrame:
    """The labels after one round, with ``moved`` telling which changed."""
    sizes = labels.join(degrees, "id").groupBy("label").agg(F.sum("degree").alias("size"))
    movers = labels.where(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0).join(degrees, "id")
    towards = ties.where("source != target").join(labels.select(F.col("id").alias("target"), "label"), "target").select("source", "label", "weight")
    stay = movers.select(F.col("id").alias("source"), "label", F.lit(0).cast("long").alias("weight"))
    pull = towards.unionByName(stay).groupBy(F.col("source").alias("id"), "label").agg(F.sum("weight").alias("pull"))
    options = pull.join(movers.withColumnRenamed("label", "own"), "id").join(sizes, "label")
    others = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("degree")).otherwise(0)
    gain = F.col("pull").cast("double") * total - F.col("degree").cast("double") * others
    best = options.groupBy("id").agg(F.max(F.struct(gain, F.col("label") == F.col("own"), (-F.col("label")).alias("choice"))).alias("best"))
    new = F.coalesce(-F.col("best.choice"), F.col("label"))
    return labels.join(best, "id", "left").select("id", new.alias("label"), (new != F.col("label")).alias("moved"))


def communities(ties: DataFrame, work_dir: str) -> DataFrame:
    """(id, community) for every node with a tie; a community is named by the smallest id in it.

    ``ties`` has (source, target, weight), each tie in both directions, with ids above the smallest long.
    """
    spark = ties.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    ties = kept(ties, "level=0/ties")
    members = kept(ties.select(F.col("source").alias("id")).distinct().withColumn("label", F.col("id")), "level=0/members")
    total, level = ties.agg(F.sum("weight").alias("s")).first().s or 0, 0
    while True:
        degrees = kept(ties.groupBy(F.col("source").alias("id")).agg(F.sum("weight").alias("degree")), f"level={level}/degrees")
        labels = degrees.select("id", F.col("id").alias("label"))
        nodes, quiet, any_moved = degrees.count(), 0, False
        for turn in range(ROUNDS):
            round_ = kept(_moved(ties, degrees, labels, total, turn), f"level={level}/round={turn}")
            moves, labels = round_.where("moved").count(), round_.select("id", "label")
            any_moved |= moves > 0
            quiet = quiet + 1 if moves <= SETTLED * nodes else 0
            if quiet == 2:
                break
        if not any_moved:
            break
        level += 1
        joined = members.join(labels.select(F.col("id").alias("label"), F.col("label").alias("_label")), "label")
        members = kept(joined.select("id", F.col("_label").alias("label")), f"level={level}/members")
        ends = [labels.select(F.col("id").alias(end), F.col("label").alias(f"_{end}")) for end in ("source", "target")]
        merged = ties.join(ends[0], "source").join(ends[1], "target").groupBy(F.col("_source").alias("source"), F.col("_target").alias("target"))
        ties = kept(merged.agg(F.sum("weight").alias("weight")), f"level={level}/ties")
    names = members.groupBy("label").agg(F.min("id").alias("community"))
    return members.join(names, "label").select("id", "community")


def described(members: DataFrame, ties: DataFrame) -> DataFrame:
    """Each channel's community, its number of channels, and how much of the channel's ties stays inside."""
    sizes = members.groupBy("community").agg(F.count("*").alias("channels"))
    mine = members.select(F.col("id").alias("source"), F.col("community").alias("_mine"))
    theirs = members.select(F.col("id").alias("target"), F.col("community").alias("_theirs"))
    inside = ties.join(mine, "source").join(theirs, "target").groupBy(F.col("source").alias("id")).agg(
        (F.sum(F.when(F.col("_mine") == F.col("_theirs"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("inner_share")
    )
    return members.join(sizes, "community").join(inside, "id").select(F.col("id").alias("channel_id"), F.col("community").alias("community_id"), "channels", "inner_share")
