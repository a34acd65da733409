"""Streaming comment triage: routing as comments arrive, and unification of delayed labels.

Routing formats every arriving comment version, matches it against the search
keywords (a curated list read once) and publishes each
(comment, route) pair once through a deduplicating stream into a file sink, which
commits exactly once per micro-batch.

Unification joins the delayed label stream with the thumbnail stream by UUID.
Unmatched records wait in tables, so a partner is found after any delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import comments
from chanscope.streaming.batches import batch_path, read_batches, write_batch
from chanscope.streaming.lake_stream import table_stream


def start_routing_stream(source: DataFrame, keywords: DataFrame, out: str, min_likes: int = 1, available_now: bool = True):
    formatted = comments.format_rows(source)
    routed = comments.route_rows(formatted, keywords, min_likes).dropDuplicates(["comment_id", "route"])
    writer = (
        routed.writeStream.format("parquet")
        .option("path", f"{out}/routes")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .partitionBy("route")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_routing_stream(spark: SparkSession, root: str, out: str, min_likes: int = 1) -> DataFrame:
    keywords = spark.read.parquet(f"{root.rstrip('/')}/search_keywords.parquet")
    query = start_routing_stream(table_stream(spark, root, "video_comments"), keywords, out, min_likes)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/routes").select("comment_id", "route")


UNIFIED = ["uuid", "comment_id", "video_id", "label", "labelled_at", "thumbnail_sha256"]


def unify_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store a micro-batch's labels and thumbnails and write the pairs that it completes.

    Arriving labels meet all thumbnails stored so far, and arriving thumbnails all earlier labels,
    so each pair is written once, by the batch that brings its second half, after any delay.
    """
    spark = batch.sparkSession
    label_columns, thumbnail_columns = UNIFIED[:5], ["uuid", "thumbnail_sha256"]
    write_batch(batch.where("label is not null").select(*label_columns), out, "labels", batch_id)
    write_batch(batch.where("label is null").select(*thumbnail_columns).distinct(), out, "thumbnails", batch_id)
    labels = spark.read.parquet(batch_path(out, "labels", batch_id))
    arrived = spark.read.parquet(batch_path(out, "thumbnails", batch_id))
    thumbnails = read_batches(spark, out, "thumbnails", before=batch_id + 1).drop("batch").distinct()
    pairs = labels.join(thumbnails, "uuid")
    earlier = read_batches(spark, out, "labels", before=batch_id)
    if earlier is not None:
        known = read_batches(spark, out, "thumbnails", before=batch_id).drop("batch")
        pairs = pairs.unionByName(earlier.drop("batch").join(arrived.join(known, thumbnail_columns, "left_anti"), "uuid"))
    write_batch(pairs.select(*UNIFIED), out, "unified", batch_id)


def start_unify_stream(labels: DataFrame, thumbnailed: DataFrame, out: str, available_now: bool = True):
    """Pair labelled and thumbnailed comments by UUID, however long one waits for the other.

    ``labels`` has (uuid, comment_id, video_id, label, labelled_at) and ``thumbnailed`` has
    (uuid, thumbnail_sha256).  Waiting rows lie in tables below ``out``, not in the state store.
    """
    both = labels.where("label is not null").unionByName(thumbnailed.select("uuid", "thumbnail_sha256"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(lambda batch, n: unify_batch(batch, n, out)).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def unified_comments(spark: SparkSession, out: str) -> DataFrame:
    """One row per UUID with both halves: its latest label (ties: smallest label) and the thumbnail."""
    newest = F.min(F.struct((-F.unix_micros("labelled_at")).alias("age"), "label", "comment_id", "video_id", "thumbnail_sha256")).alias("v")
    pairs = read_batches(spark, out, "unified").groupBy("uuid").agg(newest)
    return pairs.select("uuid", "v.comment_id", "v.video_id", "v.label", "v.thumbnail_sha256")


def run_unify_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Unify the label stream with the thumbnail stream of the tables in ``root``."""
    base = root.rstrip("/")
    formatted = comments.format_comments(spark.read.parquet(f"{base}/video_comments.parquet"))
    best = comments.best_thumbnails(spark.read.parquet(f"{base}/video_thumbnails.parquet")).drop("content")
    label_stream = table_stream(spark, root, "comment_labels").join(
        formatted.select("comment_id", "uuid", "video_id"), "comment_id"
    ).select("uuid", "comment_id", "video_id", "label", "labelled_at")
    thumb_stream = table_stream(spark, root, "video_comments").select(
        comments.comment_uuid(F.col("comment_id")).alias("uuid"), "video_id"
    ).join(best, "video_id").select("uuid", "thumbnail_sha256")
    start_unify_stream(label_stream, thumb_stream, out).awaitTermination()
    return unified_comments(spark, out)
