"""Readers for the collector's tables stored as Parquet under one folder.

A folder holds one ``<name>.parquet`` per table.  Readers return lazy DataFrames,
so projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Tables of a collector deployment and what each holds.
TABLES = {
    "search_keywords": "search terms for channel discovery",
    "channel_directory": "the platform's channel listing",
    "channels_to_query": "the registry of known channels",
    "channels_to_requery": "the queue of channels to collect again",
    "channel_messages": "captured messages",
    "channel_recommendations": "sightings of similar-channel lists",
    "channel_participants": "members of groups with a visible member list",
    "topic_records": "raw message-bus records",
    "videos": "chart fetches of video metadata",
    "video_comments": "comments as fetched",
    "comment_labels": "human hate-speech labels for comments",
    "video_thumbnails": "downloaded thumbnails",
    "documents": "texts labelled with their language",
}

# Registry columns and their types, in table order.
REGISTRY_FIELDS = [
    ("id", "bigint"),
    ("access_hash", "bigint"),
    ("username", "string"),
    ("data_owner", "string"),
    ("search_date", "timestamp"),
    ("created_at", "timestamp"),
    ("channel_last_queried_at", "timestamp"),
    ("messages_last_queried_at", "timestamp"),
    ("last_queried_message_id", "int"),
    ("query_id", "string"),
    ("search_keyword", "string"),
    ("search_topic", "string"),
    ("language_code", "string"),
    ("nr_participants", "int"),
    ("nr_messages", "int"),
    ("nr_forwarding_channels", "int"),
    ("nr_recommending_channels", "int"),
    ("nr_linking_channels", "int"),
    ("distance_from_core", "int"),
    ("collection_priority", "decimal(10,9)"),
]

REGISTRY_COLUMNS = [name for name, _ in REGISTRY_FIELDS]
REGISTRY_DDL = ", ".join(f"{name} {typ}" for name, typ in REGISTRY_FIELDS)

# Registry columns that the table declares with a default of 0.
REGISTRY_ZERO_DEFAULTS = [
    "last_queried_message_id",
    "nr_forwarding_channels",
    "nr_recommending_channels",
    "nr_linking_channels",
    "distance_from_core",
]


@dataclass(frozen=True)
class Tables:
    """Access to the tables of one folder, e.g. ``Tables(spark, root).messages()``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def keywords(self) -> DataFrame:
        return self.read("search_keywords")

    def directory(self) -> DataFrame:
        return self.read("channel_directory")

    def registry(self) -> DataFrame:
        return self.read("channels_to_query")

    def queue(self) -> DataFrame:
        return self.read("channels_to_requery")

    def messages(self) -> DataFrame:
        return self.read("channel_messages")

    def recommendations(self) -> DataFrame:
        return self.read("channel_recommendations")

    def participants(self) -> DataFrame:
        return self.read("channel_participants")

    def records(self) -> DataFrame:
        return self.read("topic_records")

    def videos(self) -> DataFrame:
        return self.read("videos")

    def comments(self) -> DataFrame:
        return self.read("video_comments")

    def comment_labels(self) -> DataFrame:
        return self.read("comment_labels")

    def thumbnails(self) -> DataFrame:
        return self.read("video_thumbnails")

    def documents(self) -> DataFrame:
        return self.read("documents")


def read_state_table(
    spark: SparkSession,
    source: str,
    columns: list[str] | None = None,
    where: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a state table with a projection and a predicate.

    ``source`` is a path for file formats, or a table name for ``fmt="jdbc"``
    (with the connection in ``options``; give ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` there to split the scan on ``id``).  The
    projection and predicate are applied as DataFrame operations, so Spark pushes
    them into the Parquet reader or into the database query.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.option("dbtable", source).load() if fmt == "jdbc" else reader.load(source)
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
