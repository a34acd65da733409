"""Streaming edge statistics: forward and link edges kept current as messages arrive.

Re-collected messages may change a message's text or forward source, so edge
statistics cannot simply be added up batch by batch.  Each micro-batch instead
records the newest version of the messages it brought, and recomputes the edges
of the channels it touched from the newest versions of all their messages.  The
edge tables keep, per linking channel, the rows of the latest batch that touched
it.  Late messages are counted like any other, and a replayed batch overwrites
its own output, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import edges
from chanscope.operators.messages import latest_versions
from chanscope.streaming.batches import read_batches, write_batch
from chanscope.streaming.lake_stream import table_stream

VERSION_COLUMNS = ["captured_at", "views", "date", "is_service", "fwd_from_channel_id", "text"]


def _edges_of(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    stats = edges.edge_stats(current)
    return edges.forward_part(stats), edges.link_part(stats)


# Newest versions are stored in this many channel buckets, so that a batch reads
# back only the buckets of the channels it touched.
VERSION_BUCKETS = 64


def _bucket(channel_id) -> "F.Column":
    return F.pmod(F.xxhash64(channel_id), F.lit(VERSION_BUCKETS)).cast("int")


def edge_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    newest = latest_versions(batch, VERSION_COLUMNS).withColumn("bucket", _bucket(F.col("channel_id")))
    newest.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/versions/batch={batch_id}")
    touched = spark.read.parquet(f"{out}/versions/batch={batch_id}").select("channel_id", "bucket").distinct()
    write_batch(touched, out, "touched", batch_id)
    touched = spark.read.parquet(f"{out}/touched/batch={batch_id}")
    # The touched buckets are few compared with the channels; they prune the history read.
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    versions = read_batches(spark, out, "versions", before=batch_id + 1).where(F.col("bucket").isin(buckets))
    current = latest_versions(
        versions.drop("batch", "bucket").join(touched.select("channel_id"), "channel_id", "left_semi"), VERSION_COLUMNS
    )
    fwd, lnk = _edges_of(current)
    write_batch(fwd, out, "message_forward_links", batch_id)
    write_batch(lnk, out, "message_url_links", batch_id)


def start_edge_stream(source: DataFrame, out: str, available_now: bool = True):
    def commit(batch: DataFrame, batch_id: int) -> None:
        edge_batch(batch, batch_id, out)

    writer = source.writeStream.foreachBatch(commit).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_edges(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Edges of ``table`` as of the last batch that touched each linking channel."""
    last_touch = (
        read_batches(spark, out, "touched")
        .groupBy(F.col("channel_id").alias("linking_channel_id"))
        .agg(F.max("batch").alias("batch"))
    )
    rows = read_batches(spark, out, table)
    return rows.join(last_touch, ["linking_channel_id", "batch"]).drop("batch")


def edge_result(spark: SparkSession, out: str) -> DataFrame:
    fwd = current_edges(spark, out, "message_forward_links").select(
        F.lit("forward").alias("edge_kind"), "linking_channel_id", "linked_channel_id",
        F.lit(None).cast("string").alias("linked_channel_username"),
        "nr_messages", "first_message_date", "last_message_date",
    )
    lnk = current_edges(spark, out, "message_url_links").select(
        F.lit("link").alias("edge_kind"), "linking_channel_id", F.lit(None).cast("bigint").alias("linked_channel_id"),
        "linked_channel_username", "nr_messages", "first_message_date", "last_message_date",
    )
    return fwd.unionByName(lnk)


def run_edge_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    query = start_edge_stream(table_stream(spark, root, "channel_messages"), out)
    query.awaitTermination()
    return edge_result(spark, out)
