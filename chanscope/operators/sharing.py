"""Channels that spread the same things shortly after each other.

Messages that share an item meet in time slots as long as the allowed gap, so a message is only compared
with those of its own slot and the one before.  Widely shared items are split further: the earlier messages
of a slot are dealt to blocks, and the later ones visit every block, so no task gets a popular item whole.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.operators.messages import ordinary

#: Messages of one item and slot that are compared within one block.
BLOCK = 500


def shared_items(current: DataFrame) -> DataFrame:
    """(kind, source_id, item_id, channel_id, date) for the embedded page and the forwarded original of each message."""
    page = F.struct(F.lit("page").alias("kind"), F.lit(0).cast("long").alias("source_id"), F.col("web_page.page_id").cast("long").alias("item_id"))
    original = F.struct(F.lit("original").alias("kind"), F.col("fwd_from_channel_id").alias("source_id"), F.col("fwd_from_message_id").cast("long").alias("item_id"))
    whole = F.filter(F.array(page, original), lambda i: i["source_id"].isNotNull() & i["item_id"].isNotNull())
    return ordinary(current).select("channel_id", "date", F.inline(whole))


def coordinated_sharing(items: DataFrame, max_gap: timedelta = timedelta(days=1), block: int = BLOCK) -> DataFrame:
    """Pairs of channels that share items within ``max_gap`` of each other, and how closely.

    ``items`` has (kind, source_id, item_id, channel_id, date).  ``shared_items`` counts distinct items and
    ``smallest_gap_seconds`` is the least time between two such messages, one from each channel.
    """
    item = ["kind", "source_id", "item_id"]
    limit = max_gap // timedelta(microseconds=1)
    gap = max(1, limit)
    times = items.select(*item, "channel_id", F.unix_micros("date").alias("at")).distinct()
    times = times.withColumn("slot", F.expr(f"(at - pmod(at, {gap}L)) div {gap}L"))
    # A channel's later message meets earlier ones of its own slot and of the slot before.
    blocks = times.groupBy(*item, "slot").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    earlier = times.join(blocks, [*item, "slot"]).select(
        *item, "slot", F.pmod(F.xxhash64("channel_id", "at"), F.col("blocks")).cast("int").alias("block"), F.col("channel_id").alias("one"), F.col("at").alias("from")
    )
    visits = times.withColumn("slot", F.explode(F.array(F.col("slot"), F.col("slot") - 1))).join(blocks, [*item, "slot"])
    later = visits.select(
        *item, "slot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("channel_id").alias("two"), F.col("at").alias("to")
    )
    apart = F.col("to") - F.col("from")
    ordered = (F.col("from") < F.col("to")) | ((F.col("from") == F.col("to")) & (F.col("one") < F.col("two")))
    met = earlier.join(later, [*item, "slot", "block"]).where((F.col("one") != F.col("two")) & ordered & (apart <= limit))
    pairs = met.groupBy(F.least("one", "two").alias("channel_a"), F.greatest("one", "two").alias("channel_b"), *item).agg(F.min(apart).alias("gap"))
    return pairs.groupBy("channel_a", "channel_b").agg(
        F.count("*").alias("shared_items"), (F.min("gap") / 1e6).alias("smallest_gap_seconds")
    )
