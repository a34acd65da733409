"""Runnable streaming jobs, drained once over the tables of a folder.

In production these queries run continuously on their triggers; here each is
started with ``availableNow`` so it processes what has landed and stops, and the
result is read back from what the stream committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanscope.plans.common import DEFAULT_KEY, DEFAULT_RUN_ID
from chanscope.session import ensure_utc, new_output_dir
from chanscope.streaming import comment_stream, discovery_stream, edge_stream, message_stream


def discovery_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Discovery events streamed into the registry: new or known, hash and distance per channel."""
    ensure_utc(spark)
    return discovery_stream.run_discovery_stream(spark, root, new_output_dir(spark, "discovery_stream"))


def edge_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Forward and link edge statistics maintained from the message stream."""
    ensure_utc(spark)
    return edge_stream.run_edge_stream(spark, root, new_output_dir(spark, "edge_stats_stream"))


def message_stream_resume(spark: SparkSession, root: str) -> DataFrame:
    """New messages emitted once each by the resumable message stream."""
    ensure_utc(spark)
    out = new_output_dir(spark, "message_stream_resume")
    return message_stream.run_message_stream(spark, root, out, DEFAULT_KEY, DEFAULT_RUN_ID)


def comment_routing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Routes of every comment version as it arrives, each (comment, route) once."""
    ensure_utc(spark)
    return comment_stream.run_routing_stream(spark, root, new_output_dir(spark, "comment_routing_stream"))


def comment_unify_stream(spark: SparkSession, root: str) -> DataFrame:
    """Delayed labels joined with thumbnails by UUID within the tolerance."""
    ensure_utc(spark)
    return comment_stream.run_unify_stream(spark, root, new_output_dir(spark, "comment_unify_stream"))
