"""Streaming discovery: events to registry inserts, announcements and distance updates.

Each micro-batch decodes the discovery events, rejects undecodable ones and folds
the rest into per-channel summaries (shortest distance, first access hash).
Channels the registry does not hold are inserted and announced once; for known
channels the shorter distance is kept.  All writes are keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators.registry import as_registry_rows
from chanscope.sources import records
from chanscope.streaming.batches import committed_batches, write_batch
from chanscope.streaming.lake_stream import records_stream

DISCOVERY_TOPIC = "telegram.chans_to_query"


def summarise_events(events: DataFrame) -> DataFrame:
    """Per channel id: shortest event distance and the earliest event carrying an access hash."""
    first_hash = F.min(
        F.when(F.col("access_hash").isNotNull(), F.struct("ts", "partition", "offset", "access_hash"))
    )
    return events.groupBy("id").agg(
        F.min("distance_from_core").alias("event_distance"),
        first_hash.alias("first_hash"),
    )


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Combine per-batch summaries: the minimum distance and the earliest hash overall."""
    return summaries.groupBy("id").agg(
        F.min("event_distance").alias("event_distance"), F.min("first_hash").alias("first_hash")
    )


def _state_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The folded summaries as committed by the latest batch before ``batch_id``."""
    earlier = [b for b in committed_batches(spark, out, "state") if b < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{out}/state/batch={earlier[-1]}")


def discovery_batch(batch: DataFrame, batch_id: int, registry: DataFrame, out: str) -> None:
    """Process one micro-batch of bus records into the discovery outputs under ``out``.

    The per-channel state of batch ``n`` folds batch ``n``'s events into the state
    of the batch before it, so each batch reads one state snapshot, not the whole
    history, and a replayed batch recomputes exactly the same state.
    """
    spark = batch.sparkSession
    events = batch.where(F.col("topic") == DISCOVERY_TOPIC)
    good, rejects = records.decode_discovery_events(events, keep=["topic", "partition", "offset", "ts"])
    write_batch(rejects, out, "rejects", batch_id)
    summary = summarise_events(good)
    previous = _state_before(spark, out, batch_id)
    state = fold_summaries(summary if previous is None else previous.unionByName(summary))
    write_batch(state, out, "state", batch_id)
    state = spark.read.parquet(f"{out}/state/batch={batch_id}")

    known = registry.select("id", F.col("distance_from_core").alias("registry_distance"))
    fresh = state.where(F.col("first_hash").isNotNull()).join(known, "id", "left_anti")
    if previous is not None:
        fresh = fresh.join(previous.where(F.col("first_hash").isNotNull()).select("id"), "id", "left_anti")
    new_rows = fresh.select(
        "id", F.col("first_hash.access_hash").alias("access_hash"),
        F.col("event_distance").alias("distance_from_core"),
    )
    write_batch(new_rows, out, "announced", batch_id)
    write_batch(as_registry_rows(new_rows), out, "registry_inserts", batch_id)
    write_batch(new_rows.select(records.lake_value(new_rows).alias("value")), out, "events", batch_id)
    # The state holds the shortest distance of all events so far, so a stored distance never rises again.
    updates = (
        state.join(good.select("id").distinct(), "id", "left_semi")
        .join(known, "id")
        .select("id", F.least("registry_distance", "event_distance").alias("distance_from_core"))
    )
    write_batch(updates, out, "distance_updates", batch_id)


def start_discovery_stream(spark: SparkSession, source: DataFrame, registry: DataFrame, out: str, available_now: bool = True):
    def commit(batch: DataFrame, batch_id: int) -> None:
        discovery_batch(batch, batch_id, registry, out)

    writer = source.writeStream.foreachBatch(commit).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def discovery_result(spark: SparkSession, registry: DataFrame, out: str) -> DataFrame:
    """Every valid channel id seen so far: new or known, access hash and distance."""
    latest = committed_batches(spark, out, "state")[-1]
    folded = spark.read.parquet(f"{out}/state/batch={latest}")
    known = registry.select("id", F.col("access_hash").alias("registry_hash"), F.col("distance_from_core").alias("registry_distance"))
    joined = folded.join(known, "id", "left")
    is_new = F.col("registry_hash").isNull()
    return joined.where(~is_new | F.col("first_hash").isNotNull()).select(
        "id",
        is_new.alias("is_new"),
        F.when(is_new, F.col("first_hash.access_hash")).otherwise(F.col("registry_hash")).alias("access_hash"),
        F.when(is_new, F.col("event_distance"))
        .otherwise(F.least("registry_distance", "event_distance"))
        .cast("int")
        .alias("distance_from_core"),
    )


def run_discovery_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Drain the discovery events of ``root`` through the stream; returns the result."""
    registry = spark.read.parquet(f"{root.rstrip('/')}/channels_to_query.parquet")
    query = start_discovery_stream(spark, records_stream(spark, root), registry, out)
    query.awaitTermination()
    return discovery_result(spark, registry, out)
