"""Collecting until no channel is left to serve.

Serving a channel reads its messages, and their forwards, links and the channel's recommendations name
further channels, which are served in turn.  What a channel's messages say does not depend on when it is
served, so the edges of every channel that could be served are computed once, in one pass over the
messages; following the discoveries is then a graph search over these edges, not a reread of messages
for each wave of channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.operators import edges, graph, registry


def channel_states(reg: DataFrame, queue: DataFrame, directory: DataFrame, now: Column) -> DataFrame:
    """Every registered or open channel, and how it would be collected.

    ``is_open`` tells whether the platform lists it as not private.  ``serves`` is true for open channels that
    are queued, stale, never collected or not registered yet; the last are served only if they are discovered.
    """
    due = registry.requeue_stale(queue, registry.stale_channels(reg, now)).withColumn("_due", F.lit(True))
    known = reg.select(
        "id", F.lit(True).alias("registered"), F.coalesce("last_queried_message_id", F.lit(0)).alias("cursor"),
        F.col("messages_last_queried_at").isNull().alias("_never"),
    ).join(due, "id", "left")
    listed = directory.where(~F.col("is_private")).select("id", F.lit(True).alias("is_open"))
    no = F.lit(False)
    return known.join(listed, "id", "full_outer").select(
        "id",
        F.coalesce("registered", no).alias("registered"),
        F.coalesce("is_open", no).alias("is_open"),
        "cursor",
        (F.coalesce("is_open", no) & (F.col("registered").isNull() | F.coalesce("_due", no) | F.coalesce("_never", no))).alias("serves"),
    )


def readable(current: DataFrame, states: DataFrame, now: Column) -> DataFrame:
    """Messages that a campaign reads: all before ``now`` where it serves, else those up to the saved cursor."""
    channels = states.where("serves or registered").select(F.col("id").alias("channel_id"), "serves", "cursor")
    read = F.when(F.col("serves"), F.col("date") < now).otherwise(F.col("id") <= F.col("cursor"))
    return current.join(channels, "channel_id").where(read).select(*current.columns)


def kinds_of_edges(forward: DataFrame, link: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Distinct (parent_id, child_id, kind) over forward, resolved link and recommendation edges."""
    parts = [
        forward.select(F.col("linking_channel_id").alias("parent_id"), F.col("linked_channel_id").alias("child_id"), F.lit("forwarding").alias("kind")),
        link.select("linking_channel_id", "linked_channel_id", F.lit("linking")),
        recommendations.select("channel_id", "recommended_id", F.lit("recommending")),
    ]
    return parts[0].union(parts[1]).union(parts[2]).where("child_id is not null").distinct()


def registered_in_the_end(states: DataFrame, kinds: DataFrame, work_dir: str) -> DataFrame:
    """Ids of all channels that are registered once every discovery is followed.

    Links and recommendations register any channel they name, forwards only open ones.
    """
    open_ids = states.where("is_open").select(F.col("id").alias("child_id"))
    named = kinds.where("kind != 'forwarding'").select(*graph.EDGE_COLUMNS)
    forwarded = kinds.where("kind = 'forwarding'").join(open_ids, "child_id", "left_semi").select(*graph.EDGE_COLUMNS)
    pairs = named.unionByName(forwarded).distinct()
    return graph.snowball(states.where("registered").select("id"), pairs, work_dir).select("id")


def discovered_rows(found: DataFrame, kinds: DataFrame, directory: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Identity of newly found channels: access hash, and the username of those found by a link.

    Channels that the platform does not list have the hash of their latest recommendation.
    """
    sightings = recommendations.groupBy(F.col("recommended_id").alias("id")).agg(
        F.max(F.struct("seen_at", "recommended_access_hash")).alias("_latest")
    )
    linked = kinds.where("kind = 'linking'").select(F.col("child_id").alias("id"), F.lit(True).alias("_linked")).distinct()
    return (
        found.join(directory.select("id", "access_hash", F.lower("username").alias("_name")), "id", "left")
        .join(sightings, "id", "left")
        .join(linked, "id", "left")
        .select(
            "id", F.coalesce("access_hash", "_latest.recommended_access_hash").alias("access_hash"),
            F.when(F.col("_linked"), F.col("_name")).alias("username"), F.lit(None).cast("int").alias("distance_from_core"),
        )
    )


def counted_parents(kinds: DataFrame) -> DataFrame:
    """Per channel, how many distinct channels forward from, link to and recommend it."""
    return kinds.groupBy(F.col("child_id").alias("id")).agg(
        *[F.count_if(F.col("kind") == k).cast("int").alias(f"nr_{k}_channels") for k in ("forwarding", "linking", "recommending")]
    )


def resolved_edges(stats: DataFrame, reg: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forward edges and link edges with resolved names, of combined edge statistics."""
    links = edges.link_part(stats)
    return edges.forward_part(stats), edges.resolved_link_edges(links, edges.resolve_link_targets(links, reg, directory))
