"""The channel graph: forward, link and recommendation edges and their in-degrees.

Edges point from the channel that reposts, links or recommends (the parent) to the
channel it names (the child).  Edge statistics are partial aggregates (count, first
and last date), so they merge associatively: a batch or stream of messages can be
folded into stored statistics with :func:`merge_edge_stats` without re-reading old
messages, and each message is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.functions.links import is_valid_username, linked_names
from chanscope.operators.messages import ordinary

FORWARD_KEY = ["linking_channel_id", "linked_channel_id"]
LINK_KEY = ["linking_channel_id", "linked_channel_username"]


def _edge_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("nr_messages"),
        F.min("date").alias("first_message_date"),
        F.max("date").alias("last_message_date"),
    )


def forwards(current: DataFrame) -> DataFrame:
    """Forwarded ordinary messages as (linking, linked, date); self-edges and unknown sources kept."""
    return ordinary(current).where(F.col("fwd_from_channel_id").isNotNull()).select(
        F.col("channel_id").alias("linking_channel_id"),
        F.col("fwd_from_channel_id").alias("linked_channel_id"),
        "date",
    )


def forward_lag(current: DataFrame) -> DataFrame:
    """Exact median delay in seconds between an original message and its forward, per forwarding edge."""
    delay = F.unix_micros("date") - F.unix_micros("fwd_date")
    forwarded = ordinary(current).where(F.col("fwd_from_channel_id").isNotNull() & F.col("fwd_date").isNotNull())
    return forwarded.groupBy(
        F.col("channel_id").alias("linking_channel_id"), F.col("fwd_from_channel_id").alias("linked_channel_id")
    ).agg(F.count(F.lit(1)).cast("int").alias("nr_messages"), (F.median(delay) / 1e6).alias("median_delay_seconds"))


def forward_edges(current: DataFrame) -> DataFrame:
    """Message count and first and last message date per forwarding edge."""
    return _edge_stats(forwards(current), FORWARD_KEY)


def channel_links(current: DataFrame) -> DataFrame:
    """One row per ordinary message and distinct channel name linked in its text."""
    return (
        ordinary(current)
        .where(F.col("text").isNotNull())
        .select("channel_id", "id", "date", F.explode(linked_names(F.col("text"))).alias("linked_channel_username"))
    )


def resolve_link_targets(names: DataFrame, registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve lower-case names to channel ids: registry first, then directory, then rename check.

    ``resolved_by`` is ``registry`` when a registered username matches (smallest id
    wins), ``renamed`` when a public directory username matches a registered id whose
    stored name is outdated, ``directory`` for an unregistered directory channel, and
    null when the name is invalid or unknown.
    """
    names = names.select("linked_channel_username").distinct()
    by_registry = (
        registry.where(F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("linked_channel_username"))
        .agg(F.min("id").alias("registry_id"))
    )
    by_directory = (
        directory.where(~F.col("is_private") & F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("linked_channel_username"))
        .agg(F.min("id").alias("directory_id"))
    )
    registered = registry.select(F.col("id").alias("directory_id"), F.lit(True).alias("is_registered"))
    valid = is_valid_username(F.col("linked_channel_username"))
    resolved = (
        names.join(by_registry, "linked_channel_username", "left")
        .join(by_directory, "linked_channel_username", "left")
        .join(registered, "directory_id", "left")
    )
    linked_id = F.when(valid, F.coalesce("registry_id", "directory_id"))
    how = (
        F.when(~valid, F.lit(None))
        .when(F.col("registry_id").isNotNull(), F.lit("registry"))
        .when(F.col("directory_id").isNotNull() & F.col("is_registered").isNotNull(), F.lit("renamed"))
        .when(F.col("directory_id").isNotNull(), F.lit("directory"))
    )
    return resolved.select(
        "linked_channel_username",
        linked_id.cast("bigint").alias("linked_channel_id"),
        how.cast("string").alias("resolved_by"),
    )


def link_edges(links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Statistics per (channel, linked name), with the resolved id or null."""
    stats = _edge_stats(
        links.select(F.col("channel_id").alias("linking_channel_id"), "linked_channel_username", "date"),
        LINK_KEY,
    )
    return stats.join(resolved.select("linked_channel_username", "linked_channel_id"), "linked_channel_username", "left").select(
        "linking_channel_id", "linked_channel_username", "linked_channel_id",
        "nr_messages", "first_message_date", "last_message_date",
    )


EDGE_STATS_COLUMNS = [
    "edge_kind", "linking_channel_id", "linked_channel_id", "linked_channel_username",
    "nr_messages", "first_message_date", "last_message_date",
]


def edge_stats(current: DataFrame) -> DataFrame:
    """Forward and link edge statistics of ordinary messages in one pass over the messages.

    Each message yields its forward edge (when forwarded) and one link edge per
    distinct linked name; a single aggregation then computes both edge tables, so
    the message table is read and shuffled once.  ``edge_kind`` is ``forward`` or
    ``link``; forward rows carry ``linked_channel_id``, link rows
    ``linked_channel_username``.
    """
    forward = F.when(
        F.col("fwd_from_channel_id").isNotNull(),
        F.array(F.struct(F.lit("forward").alias("kind"), F.col("fwd_from_channel_id").alias("id"),
                         F.lit(None).cast("string").alias("name"))),
    ).otherwise(F.array())
    links = F.transform(
        linked_names(F.col("text")),
        lambda n: F.struct(F.lit("link").alias("kind"), F.lit(None).cast("bigint").alias("id"), n.alias("name")),
    )
    exploded = ordinary(current).select(
        F.col("channel_id").alias("linking_channel_id"), "date", F.explode(F.concat(forward, links)).alias("e")
    )
    return exploded.groupBy(
        F.col("e.kind").alias("edge_kind"), "linking_channel_id",
        F.col("e.id").alias("linked_channel_id"), F.col("e.name").alias("linked_channel_username"),
    ).agg(
        F.count(F.lit(1)).cast("int").alias("nr_messages"),
        F.min("date").alias("first_message_date"),
        F.max("date").alias("last_message_date"),
    )


def forward_part(stats: DataFrame) -> DataFrame:
    """The forward edges of :func:`edge_stats`."""
    return stats.where(F.col("edge_kind") == "forward").select(
        *FORWARD_KEY, "nr_messages", "first_message_date", "last_message_date"
    )


def link_part(stats: DataFrame) -> DataFrame:
    """The link edges of :func:`edge_stats`, keyed by linking channel and name."""
    return stats.where(F.col("edge_kind") == "link").select(
        *LINK_KEY, "nr_messages", "first_message_date", "last_message_date"
    )


def resolved_link_edges(link_stats: DataFrame, resolved: DataFrame) -> DataFrame:
    """Link edge statistics with the resolved id of each name (null when unresolved)."""
    return link_stats.join(
        resolved.select("linked_channel_username", "linked_channel_id"), "linked_channel_username", "left"
    ).select(
        "linking_channel_id", "linked_channel_username", "linked_channel_id",
        "nr_messages", "first_message_date", "last_message_date",
    )


def merge_edge_stats(stored: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Fold new partial statistics into stored ones: counts add, dates widen."""
    both = stored.unionByName(delta, allowMissingColumns=True)
    others = [c for c in stored.columns if c not in keys and c not in ("nr_messages", "first_message_date", "last_message_date")]
    return both.groupBy(*keys).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in others],
        F.sum("nr_messages").cast("int").alias("nr_messages"),
        F.min("first_message_date").alias("first_message_date"),
        F.max("last_message_date").alias("last_message_date"),
    ).select(*stored.columns)


def forwarding_in_degree(edges: DataFrame) -> DataFrame:
    """Distinct channels forwarding from each channel (edges are unique per pair)."""
    return edges.groupBy(F.col("linked_channel_id").alias("channel_id")).agg(
        F.count_distinct("linking_channel_id").cast("int").alias("nr_forwarding_channels")
    )


def linking_in_degree(edges: DataFrame) -> DataFrame:
    """Distinct channels linking to each resolved channel, under any of its names."""
    return (
        edges.where(F.col("linked_channel_id").isNotNull())
        .groupBy(F.col("linked_channel_id").alias("channel_id"))
        .agg(F.count_distinct("linking_channel_id").cast("int").alias("nr_linking_channels"))
    )


def recommendation_pairs(recommendations: DataFrame) -> DataFrame:
    """Distinct (channel, recommended channel) pairs; repeated sightings count once."""
    return recommendations.select("channel_id", "recommended_id").distinct()


def recommendation_stats(recommendations: DataFrame) -> DataFrame:
    """Each channel's sorted recommended ids and its number of distinct recommenders.

    The list holds one channel's own similar-channel suggestions, which the
    platform shows a few at a time, so it stays small even for hubs.
    """
    pairs = recommendation_pairs(recommendations)
    lists = pairs.groupBy("channel_id").agg(F.sort_array(F.collect_list("recommended_id")).alias("recommended_channels"))
    counts = pairs.groupBy(F.col("recommended_id").alias("channel_id")).agg(
        F.count(F.lit(1)).cast("int").alias("nr_recommending_channels")
    )
    return lists.join(counts, "channel_id", "full_outer").select(
        "channel_id",
        F.coalesce("recommended_channels", F.array().cast("array<bigint>")).alias("recommended_channels"),
        F.coalesce("nr_recommending_channels", F.lit(0)).alias("nr_recommending_channels"),
    )


def most_forwarded(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` channels forwarded by the most other channels, ranked 1..k.

    Ties break on total forwarded messages, then on id.  Only the top ``k`` rows
    reach the final single-partition ranking.
    """
    from pyspark.sql import Window

    per_channel = edges.groupBy(F.col("linked_channel_id").alias("id")).agg(
        F.count(F.lit(1)).cast("int").alias("in_degree"),
        F.sum("nr_messages").cast("bigint").alias("messages"),
    )
    order = [F.col("in_degree").desc(), F.col("messages").desc(), F.col("id").asc()]
    top = per_channel.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "in_degree", "messages"
    )


def approx_forwarder_counts(current: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct forwarding channels per source, from the current message versions.

    HyperLogLog++ sketches are built map-side per source and merged after one small
    shuffle, instead of shuffling every distinct (source, channel) pair.
    """
    return (
        ordinary(current)
        .where(F.col("fwd_from_channel_id").isNotNull())
        .groupBy(F.col("fwd_from_channel_id").alias("channel_id"))
        .agg(F.approx_count_distinct("channel_id", relative_sd).cast("bigint").alias("estimate"))
    )
