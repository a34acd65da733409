"""Discussions rebuilt from replies.

Every reply points to the message above it.  In each step, every reply that doesn't point to its thread's root
yet jumps to where the message above points, so the distance covered doubles: a chain of a million replies takes
twenty steps.  Only replies still under way are joined, and each step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.sources.state import write_snapshot


def reply_links(current: DataFrame, work_dir: str) -> DataFrame:
    """Each reply with the ``root`` of its thread and its ``depth`` below it.

    A message replies to an earlier message of its own channel; any other value counts as no reply.  A root is a
    message that replies to nothing, or one that isn't in ``current``.
    """
    is_reply = (F.col("reply_to_msg_id") > 0) & (F.col("reply_to_msg_id") < F.col("id"))
    links = current.where(is_reply).select(
        "channel_id", "id", F.col("reply_to_msg_id").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moving"), "from_user_id", "date"
    )
    step = 0
    links = write_snapshot(links, f"{work_dir}/links/step=0")
    while not links.where("moving").isEmpty():
        step += 1
        above = links.select(
            "channel_id", F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"), F.col("moving").alias("_moving")
        )
        moved = links.where("moving").join(above, ["channel_id", "root"], "left").select(
            "channel_id", "id", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_moving", F.lit(False)).alias("moving"), "from_user_id", "date",
        )
        links = write_snapshot(links.where("not moving").unionByName(moved), f"{work_dir}/links/step={step}")
    return links.drop("moving")


def reply_threads(current: DataFrame, work_dir: str) -> DataFrame:
    """One row per thread: its messages and posters, how deep it runs, and when it began and ended.

    ``current`` has one row per message.  Roots without replies make no thread.
    """
    replies = reply_links(current, work_dir)
    roots = replies.select("channel_id", F.col("root").alias("id")).distinct()
    captured = current.join(roots, ["channel_id", "id"], "left_semi").select(
        "channel_id", F.col("id").alias("root"), F.lit(0).alias("depth"), "from_user_id", "date"
    )
    members = replies.drop("id").unionByName(captured)
    return members.groupBy("channel_id", F.col("root").alias("root_message_id")).agg(
        (F.min("depth") == 0).alias("root_captured"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("from_user_id").alias("posters"),
        F.max("depth").cast("int").alias("depth"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
