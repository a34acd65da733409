"""Dense 1-based row numbers over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.  Here
the rows are range-partitioned and sorted by Spark, written once to the shared
folder (so the partitioning is fixed even if a task is retried), and numbered as
the row's position inside its partition plus the row counts of all earlier
partitions.  Only the per-partition counts, one row per partition, are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], work_dir: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = position in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    sorted_path = f"{work_dir}/sorted"
    (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        # The id holds the partition in its upper bits and the row's position below.
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_part").cast("bigint") * (1 << 33) + 1)
        .write.parquet(sorted_path)
    )
    stored = spark.read.parquet(sorted_path)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition of the sorted data: bounded by the partition count.
    ranked = stored.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint")
    )
    return ranked.drop("_part", "_pos", "_offset")
