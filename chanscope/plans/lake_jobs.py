"""Runnable lake jobs: decoding events, exporting records, routing, evolving, compacting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources import lake, records
from chanscope.sources.state import write_json_records, write_snapshot
from chanscope.sources.tables import Tables

DISCOVERY_TOPIC = "telegram.chans_to_query"
TIMER_TOPIC = "timer-topic"
COMMENTS_TABLE = "collected_comments"

ROUTE_RECORDS_TO_TABLES_SQL = """
WITH sink AS (
  SELECT value, try(json_extract(value, '$')) AS doc FROM topic_records
  WHERE topic IN ('collected_metadata', 'collected_comments', 'sync')
),
named AS (
  SELECT CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.table') = 'VARCHAR'
                   AND regexp_full_match(doc ->> '$.table', '[a-z][a-z0-9_]*')
              THEN doc ->> '$.table' END AS destination
  FROM sink
)
SELECT destination, count(*) AS records FROM named GROUP BY 1
"""

RESHAPE_RECORDS_SQL = """
SELECT partition, "offset", epoch_ms(ts) AS "timestamp", 'Hello World' AS message
FROM topic_records WHERE topic = 'timer-topic'
"""


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def decode_discovery_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed discovery events; undecodable records go to a rejects table."""
    t = _t(spark, root)
    out = new_output_dir(spark, "decode_discovery_events")
    events = t.records().where(F.col("topic") == DISCOVERY_TOPIC)
    good, rejects = records.decode_discovery_events(events)
    rejects.write.parquet(f"{out}/rejects")
    return good


def encode_lake_records(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows as lake JSON records; writes them as text files."""
    t = _t(spark, root)
    out = new_output_dir(spark, "encode_lake_records")
    encoded = write_snapshot(records.encode_records(t.registry()), f"{out}/records_table")
    write_json_records(encoded, f"{out}/channels_to_query")
    return encoded


def _sink_records(t: Tables) -> DataFrame:
    return t.records().where(F.col("topic").isin(lake.SINK_TOPICS))


def route_records_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Records routed per destination table (null destination: rejects).

    Appends the routed records to their tables, creating missing ones, and writes
    the rejects with their reason.
    """
    t = _t(spark, root)
    out = new_output_dir(spark, "route_records_to_tables")
    classified = lake.classify(_sink_records(t))
    classified.where(F.col("reason").isNull()).select("table_name", "value").write.partitionBy("table_name").parquet(
        f"{out}/tables"
    )
    classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason").write.parquet(
        f"{out}/_rejects"
    )
    return lake.route_counts(classified)


def ingest_sink_topics(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Route, type-check (nested values too) and evolve all sink records as one batch; returns per-record status."""
    t = _t(spark, root)
    return lake.ingest_records(_sink_records(t), lake_root, 0, nested_conflicts=True)


def append_evolving_table(spark: SparkSession, root: str, table: str = COMMENTS_TABLE) -> DataFrame:
    """Fields of the evolving comments table: type, first time seen, records carrying it."""
    ensure_utc(spark)
    lake_root = new_output_dir(spark, "append_evolving_table")
    status = ingest_sink_topics(spark, root, lake_root)
    t = Tables(spark, root)
    accepted = (
        _sink_records(t)
        .join(status.where((F.col("status") == "accepted") & (F.col("table_name") == table)), ["topic", "partition", "offset"], "left_semi")
    )
    schema = lake.latest_schema(spark, lake_root, table)
    return lake.field_report(accepted, schema)


def lake_compaction_report(spark: SparkSession, lake_tables_root: str, out_root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Compact every table folder under ``lake_tables_root`` into ``out_root``; one report row per table.

    A table's files lie in its folder or in folders for its batches (``<name>/batch=<id>``).
    """
    listing = lake.file_sizes(spark, lake_tables_root)
    names = listing.select(
        F.regexp_extract("path", r"/([^/=]+)(/[^/=]+=[^/]*)*/[^/]*\.parquet$", 1).alias("t")
    ).distinct()
    rows = []
    # One entry per table in the lake: a short list of names.
    for r in names.collect():
        name = r["t"]
        stats = lake.compact_table(spark, f"{lake_tables_root.rstrip('/')}/{name}", f"{out_root}/{name}", target_bytes)
        rows.append((name, stats["row_count"], stats["files_before"], stats["files_after"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before int, files_after int")


def lake_sql_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten rows of the ingested comments table, through SQL."""
    from chanscope.streaming.lake_stream import run_lake_ingestion

    ensure_utc(spark)
    lake_root = new_output_dir(spark, "lake_sql_preview")
    run_lake_ingestion(spark, root, lake_root, available_now=True)
    return lake.query_tables(spark, lake_root, PREVIEW_SQL)


# The documented preview: ten rows of the routed comments table.
PREVIEW_SQL = "SELECT uuid, text, likes, video_id FROM collected_comments LIMIT 10"


def reshape_records(spark: SparkSession, root: str) -> DataFrame:
    """Timer records after the connector's transforms: only timestamp and message remain."""
    t = _t(spark, root)
    timer = t.records().where(F.col("topic") == TIMER_TOPIC).select("partition", "offset", "ts", "value")
    return lake.reshape_timer_records(timer).select("partition", "offset", "timestamp", "message")


def lake_ingestion_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sink topics into the lake; the status of every record."""
    from chanscope.streaming.lake_stream import run_lake_ingestion

    ensure_utc(spark)
    return run_lake_ingestion(spark, root, new_output_dir(spark, "lake_ingestion_stream"), available_now=True)
