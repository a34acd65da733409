"""Streaming lake ingestion: sink topics to evolving lake tables, committed every five minutes.

The stream reads the message-bus records, keeps the sink topics and hands each
micro-batch to :func:`chanscope.sources.lake.ingest_records`.  Everything a batch
writes is keyed by its batch id, and the checkpoint records which batches were
committed, so a restart neither loses nor double-commits a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.sources import lake

COMMIT_INTERVAL = "300000 milliseconds"


def records_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bus records of folder ``root`` as a stream."""
    return table_stream(spark, root, "topic_records", max_files_per_trigger)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of folder ``root`` as a file stream: new files are picked up as they land.

    The table may be a single Parquet file or a folder of Parquet files.
    """
    base = root.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, judged from a listing of what lies below it."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return listing.where(~F.col("path").endswith(path.rstrip("/").rsplit("/", 1)[-1])).limit(1).count() > 0


def start_lake_ingestion(
    spark: SparkSession, source: DataFrame, lake_root: str, checkpoint: str,
    available_now: bool = False, interval: str = COMMIT_INTERVAL,
):
    """Start the ingestion query; commits every ``interval`` unless draining with ``available_now``."""
    sink = source.where(F.col("topic").isin(lake.SINK_TOPICS))

    def commit(batch: DataFrame, batch_id: int) -> None:
        lake.ingest_records(batch, lake_root, batch_id)

    writer = sink.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_lake_ingestion(spark: SparkSession, root: str, lake_root: str, available_now: bool = True) -> DataFrame:
    """Drain the records of ``root`` into the lake at ``lake_root``; returns every record's status."""
    query = start_lake_ingestion(
        spark, records_stream(spark, root), lake_root, f"{lake_root}/_checkpoint", available_now=available_now
    )
    query.awaitTermination()
    return ingestion_status(spark, lake_root)


def ingestion_status(spark: SparkSession, lake_root: str) -> DataFrame:
    """Status of every record committed so far (one row per record and batch)."""
    return spark.read.parquet(f"{lake_root.rstrip('/')}/_status").select(
        "topic", "partition", "offset", "status", "table_name", "reason"
    )
