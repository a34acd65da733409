"""Batch-keyed outputs for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure.  Every output of batch ``n`` is
written to its own ``batch=n`` folder with overwrite, so a replay replaces what
the failed attempt wrote instead of adding to it, and readers combine the
committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def committed_batches(spark: SparkSession, root: str, table: str) -> list[int]:
    """Batch ids with committed output for ``table``, from a listing of the folder."""
    from pyspark.errors import AnalysisException

    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{table}")
    except AnalysisException:
        return []
    ids = files.select(F.regexp_extract("path", r"/batch=([0-9]+)/", 1).alias("b")).where(F.col("b") != "").distinct()
    # One row per committed batch.
    return sorted(int(r["b"]) for r in ids.collect())


def read_batches(spark: SparkSession, root: str, table: str, before: int | None = None, schema=None) -> DataFrame | None:
    """The committed batches of ``table`` (those before ``before`` when given) with a ``batch`` column."""
    ids = committed_batches(spark, root, table)
    if before is not None:
        ids = [b for b in ids if b < before]
    if not ids:
        return None
    paths = [batch_path(root, table, b) for b in ids]
    reader = spark.read.option("basePath", f"{root.rstrip('/')}/{table}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
