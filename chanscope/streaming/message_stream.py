"""Resumable message processing as a stream.

Messages of registered channels past the channel's stored cursor are reduced to
their newest capture by a streaming aggregation keyed on ``(channel_id, id)``.
Spark keeps one row per message in its state store and, in update mode, hands
each micro-batch only the messages that batch touched, so a batch costs what it
brings, not what came before.  The aggregation also records the first and last
micro-batch that saw each message (``current_timestamp()`` is fixed per
micro-batch): a message whose first and last batch agree is new and is emitted
with that batch's query id; otherwise the batch brought a later capture, written
as an update.  Senders are pseudonymised before the aggregation, so neither the
state store nor any output holds them in clear.  Each batch writes the raw,
service and flat tables, one provenance row per channel and the channels'
advanced cursors, all keyed by batch id so a replay overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.hashing import hmac_sha256_hex, uuid_text
from chanscope.operators.messages import flatten_messages, latest_versions
from chanscope.streaming.batches import read_batches, write_batch
from chanscope.streaming.lake_stream import table_stream


def newest_captures(source: DataFrame, cursors: DataFrame, key: str) -> DataFrame:
    """Streaming aggregation: newest capture per message past its channel's cursor."""
    payload = [c for c in source.columns if c not in ("channel_id", "id", "captured_at", "views")]
    fresh = (
        source.join(cursors, "channel_id")
        .where(F.col("id") > F.col("cursor"))
        .withColumn("from_user_id", hmac_sha256_hex(F.col("from_user_id"), key))
        .withColumn("_batch_ts", F.current_timestamp())
    )
    return fresh.groupBy("channel_id", "id").agg(
        F.max(F.struct("captured_at", "views", *payload)).alias("_v"),
        F.min("_batch_ts").alias("first_batch"),
        F.max("_batch_ts").alias("last_batch"),
    ).select("channel_id", "id", "_v.*", "first_batch", "last_batch")


def message_batch(batch: DataFrame, batch_id: int, out: str, run_id: str, cursors: DataFrame) -> None:
    """Write one micro-batch of updated messages: new ones once, later captures as updates."""
    spark = batch.sparkSession
    query_id = uuid_text("stream", run_id, F.col("first_batch").cast("string"))
    stamped = batch.withColumn("query_id", query_id)
    is_new = F.col("first_batch") == F.col("last_batch")
    write_batch(stamped.where(is_new).drop("first_batch", "last_batch"), out, "messages", batch_id)
    write_batch(stamped.where(~is_new).drop("first_batch", "last_batch"), out, "updates", batch_id)
    written = spark.read.parquet(f"{out}/messages/batch={batch_id}")
    write_batch(written.where(~F.col("is_service")), out, "raw", batch_id)
    write_batch(written.where(F.col("is_service")), out, "raw_service", batch_id)
    flat = flatten_messages(written.where(~F.col("is_service")), run_id).drop("query_id")
    write_batch(flat.join(written.select("channel_id", "id", "query_id"), ["channel_id", "id"]), out, "flat", batch_id)
    provenance = written.groupBy("channel_id", "query_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("id").alias("last_id")
    )
    write_batch(provenance, out, "queries", batch_id)
    reached = provenance.select("channel_id", F.col("last_id").alias("last_queried_message_id"))
    write_batch(advanced_cursors(spark, out, batch_id, reached, cursors), out, "cursors", batch_id)


def advanced_cursors(spark: SparkSession, out: str, batch_id: int, reached: DataFrame, cursors: DataFrame) -> DataFrame:
    """The cursors of this batch's channels: the highest id of the registry, earlier batches and this one.

    Messages may arrive late, so a batch's own highest id can lie below one already reached.
    """
    stored = cursors.select("channel_id", F.col("cursor").alias("last_queried_message_id"))
    earlier = read_batches(spark, out, "cursors", before=batch_id)
    if earlier is not None:
        stored = stored.unionByName(earlier.drop("batch"))
    held = stored.join(reached.select("channel_id"), "channel_id", "left_semi")
    return held.unionByName(reached).groupBy("channel_id").agg(F.max("last_queried_message_id").alias("last_queried_message_id"))


def start_message_stream(source: DataFrame, registry: DataFrame, out: str, key: str, run_id: str, available_now: bool = True):
    cursors = registry.select(
        F.col("id").alias("channel_id"), F.coalesce("last_queried_message_id", F.lit(0)).alias("cursor")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        message_batch(batch, batch_id, out, run_id, cursors)

    writer = (
        newest_captures(source, cursors, key)
        .writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def message_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per emitted message with its newest values and the query id that first emitted it."""
    emitted = read_batches(spark, out, "messages").drop("batch")
    updates = read_batches(spark, out, "updates")
    values = emitted.drop("query_id")
    if updates is not None:
        values = values.unionByName(updates.drop("batch", "query_id"))
    newest = latest_versions(values, ["date", "is_service", "captured_at", "views"])
    return newest.join(emitted.select("channel_id", "id", "query_id"), ["channel_id", "id"]).select(
        "channel_id", "id", "date", "is_service", "query_id"
    )


def run_message_stream(spark: SparkSession, root: str, out: str, key: str, run_id: str) -> DataFrame:
    registry = spark.read.parquet(f"{root.rstrip('/')}/channels_to_query.parquet")
    query = start_message_stream(table_stream(spark, root, "channel_messages"), registry, out, key, run_id)
    query.awaitTermination()
    return message_result(spark, out)
