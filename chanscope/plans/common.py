"""Parameters shared by the runnable jobs."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators.messages import latest_versions
from chanscope.operators.privacy import update_anonymisation_map
from chanscope.session import shared_dir
from chanscope.sources.tables import Tables

# Default clock of the jobs: collected data ends before this instant (UTC).
DEFAULT_NOW = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_OWNER = "owner_a"
DEFAULT_RUN_ID = "run-1"
DEFAULT_KEY = "test-key"


def now_col(now: datetime = DEFAULT_NOW) -> Column:
    """A timestamp literal for the job clock; callers pass the clock in explicitly."""
    return F.lit(now).cast("timestamp")


def current_messages(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """The current version of every captured message, restricted to ``columns``."""
    return latest_versions(t.messages(), columns)


def pseudonym_map_path(spark: SparkSession, root: str, key: str) -> str:
    """Where the one lasting pseudonym map of a folder of tables and a key lies, apart from all outputs."""
    name = hashlib.sha256(f"{key}\n{root.rstrip('/')}".encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/chanscope-pseudonyms/{name}"


def extend_pseudonym_map(spark: SparkSession, root: str, originals: DataFrame, key: str) -> DataFrame:
    """Append the originals that the lasting map lacks, and return the whole map.

    Runs that extend the same map must follow each other.
    """
    path, schema = pseudonym_map_path(spark, root, key), "original string, anonymised string"
    try:
        existing = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = spark.createDataFrame([], schema)
    update_anonymisation_map(existing, originals, key).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
