"""State tables as immutable Parquet snapshots.

Parquet has no in-place update, so every change to a state table (registry, queue,
edge tables, pseudonym map) is written as a new snapshot folder and read back.
Readers of an older snapshot are never disturbed, a failed write leaves no
partial state behind (the folder is only used once Spark's commit succeeds), and
the read-back DataFrame starts a fresh lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot at ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_records(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Write one JSON record per row (a text column holding JSON) as text files."""
    df.select(value_col).write.mode("errorifexists").text(path)
