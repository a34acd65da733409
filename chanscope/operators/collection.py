"""Incremental message collection: window offsets, cursors, audit rows, running edge totals.

Collection walks each channel's messages in monthly windows from its saved cursor.
These jobs express the state the collector carries from one window to the next
as window functions partitioned by channel (or by edge), so all channels are
processed at once.  Windows are few per channel, so the partitions stay small
even for the busiest channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.hashing import uuid_text
from chanscope.operators.messages import message_starts

_BEFORE = Window.unboundedPreceding

#: Message ids of a channel that are compared in one task.
ID_BLOCK = 100_000


def window_offsets(windows: DataFrame, placed: DataFrame, registry: DataFrame) -> DataFrame:
    """Each window's starting message offset: the cursor left by the earlier windows.

    ``placed`` holds the new messages with their ``window_index``.  Empty windows
    pass the offset on unchanged.
    """
    last_ids = placed.groupBy("channel_id", "window_index").agg(F.max("id").alias("last_id"))
    cursors = message_starts(registry).select("channel_id", "cursor")
    w = Window.partitionBy("channel_id").orderBy("window_index").rowsBetween(_BEFORE, -1)
    return (
        windows.select("channel_id", "window_index")
        .join(last_ids, ["channel_id", "window_index"], "left")
        .join(cursors, "channel_id", "left")
        .select(
            "channel_id",
            "window_index",
            F.greatest(F.coalesce("cursor", F.lit(0)), F.max("last_id").over(w)).cast("int").alias("message_offset_id"),
        )
    )


def advance_cursors(registry: DataFrame, processed: DataFrame, now: Column) -> DataFrame:
    """New cursor (last processed id, service messages included) and collection time per channel.

    Cursors never decrease and are unchanged for channels with nothing processed;
    the collection time is stamped on every channel with a known start.
    """
    last = processed.groupBy(F.col("channel_id").alias("id")).agg(F.max("id").alias("_last"))
    start = F.coalesce("messages_last_queried_at", "created_at")
    return registry.join(last, "id", "left").select(
        "id",
        F.when(F.col("_last").isNull(), F.col("last_queried_message_id"))
        .otherwise(F.greatest(F.coalesce("last_queried_message_id", F.lit(0)), F.col("_last")))
        .cast("int")
        .alias("last_queried_message_id"),
        F.when(start.isNotNull(), now).otherwise(F.col("messages_last_queried_at")).alias("messages_last_queried_at"),
    )


def collection_gaps(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Runs of message ids up to each channel's cursor that were never captured, with the dates around them.

    ``current`` has one row per message (channel_id, id, date).  A busy channel's messages are compared with
    their neighbours in blocks of ids, and blocks with the one before, so no task holds a whole channel.
    """
    cursors = registry.where("last_queried_message_id > 0").groupBy(F.col("id").alias("channel_id")).agg(
        F.max("last_queried_message_id").cast("long").alias("cursor")
    )
    # A message before the first and one behind the last make every gap one between neighbours.
    ends = cursors.select("channel_id", F.explode(F.array(F.lit(0), F.lit(1 << 31))).alias("id"), F.lit(None).cast("timestamp").alias("date"))
    captured = current.where("id > 0").select("channel_id", F.col("id").cast("long").alias("id"), "date")
    seen = F.struct("id", "date")
    blocks = captured.unionByName(ends).join(cursors, "channel_id").withColumn("block", F.floor(F.col("id") / ID_BLOCK))
    in_block = Window.partitionBy("channel_id", "block").orderBy("id")
    inside = blocks.select("channel_id", "cursor", F.lag(seen).over(in_block).alias("a"), seen.alias("b")).where("a is not null")
    edges = blocks.groupBy("channel_id", "cursor", "block").agg(F.min(seen).alias("b"), F.max(seen).alias("last"))
    in_channel = Window.partitionBy("channel_id").orderBy("block")
    between = edges.select("channel_id", "cursor", F.lag("last").over(in_channel).alias("a"), "b").where("a is not null")
    return (
        inside.unionByName(between)
        .select(
            "channel_id",
            (F.col("a.id") + 1).cast("int").alias("first_id"),
            F.least(F.col("b.id") - 1, "cursor").cast("int").alias("last_id"),
            F.col("a.date").alias("date_before"),
            F.col("b.date").alias("date_after"),
        )
        .where("first_id <= last_id")
    )


def query_log(profiled: DataFrame, windows: DataFrame, offsets: DataFrame, owner: str, run_id: str, snapshot_root: str) -> DataFrame:
    """One audit row per profiled chat and per message window.

    Profile rows point at the chat's stored snapshot; window rows carry the
    window's starting message offset.  Every row has its own query id.
    """
    profile_rows = profiled.select(
        F.lit("profile").alias("kind"),
        F.col("id").alias("channel_id"),
        F.lit(None).cast("int").alias("window_index"),
        uuid_text("profile", run_id, F.col("id")).alias("query_id"),
        F.col("channel_last_queried_at").alias("query_date"),
        F.lit(owner).alias("data_owner"),
        F.concat(F.lit(snapshot_root.rstrip("/") + "/"), F.col("id").cast("string"), F.lit(".json")).alias("result_path"),
        F.lit(None).cast("int").alias("message_offset_id"),
    )
    window_rows = windows.join(offsets, ["channel_id", "window_index"], "left").select(
        F.lit("window").alias("kind"),
        "channel_id",
        "window_index",
        uuid_text("window", run_id, F.col("channel_id"), F.col("window_index")).alias("query_id"),
        F.col("window_start").alias("query_date"),
        F.lit(owner).alias("data_owner"),
        F.lit(None).cast("string").alias("result_path"),
        "message_offset_id",
    )
    return profile_rows.unionByName(window_rows)


def running_edge_stats(placed_forwards: DataFrame) -> DataFrame:
    """Each forward edge's cumulative count and date range at the end of every window it appears in.

    Each message counts once: per-window statistics are computed first and then
    accumulated over the edge's earlier windows.
    """
    per_window = placed_forwards.groupBy("linking_channel_id", "linked_channel_id", "window_index").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    w = (
        Window.partitionBy("linking_channel_id", "linked_channel_id")
        .orderBy("window_index")
        .rowsBetween(_BEFORE, Window.currentRow)
    )
    return per_window.select(
        "linking_channel_id",
        "linked_channel_id",
        "window_index",
        F.sum("n").over(w).cast("int").alias("nr_messages"),
        F.min("first").over(w).alias("first_message_date"),
        F.max("last").over(w).alias("last_message_date"),
    )
