"""Arranging documents over the cluster and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.text import blocks
from chanscope.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs its own tasks and not the steps before.
    """
    spark = df.sparkSession
    folder = new_output_dir(spark, f"llm/{name}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle of whole texts is dealt to: the session's own setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_ranges(df: DataFrame, key: str, n: int) -> tuple[Column, int]:
    """A column that numbers ``n`` or fewer ranges of an integer key, ascending, of like size.

    The bounds are quantiles of the key over all rows; null keys fall into the first range.
    """
    probabilities = [i / n for i in range(1, n)]
    if not probabilities:
        return F.lit(0), 1
    bounds = sorted({int(b) for b in df.approxQuantile(key, probabilities, 1 / (8 * n))})
    held = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<long>")
    # A binary search: steps that halve, each taken while the bound it leads to isn't above the key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))]) if bounds else F.array().cast("array<int>")
    place = F.aggregate(steps, F.lit(0), lambda k, step: F.when(F.get(held, k + step - 1) <= F.col(key), k + step).otherwise(k))
    return place, len(bounds) + 1


def annotate(docs: DataFrame, added: str, compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from its texts, a few megabytes at a time.

    ``added`` is the new columns' schema, such as ``"score double"``; a column of ``docs`` with the same
    name gives way.  ``compute`` gets a block of texts, null ones as empty, and returns the new
    columns.  ``keep`` names the columns of ``docs`` to carry along, by default all of them.
    """
    names = docs.sparkSession.createDataFrame([], added).columns
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = docs.select(*kept, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *compute(block.column("_text"))], [*kept, *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*kept).schema]
    return source.mapInArrow(run, ", ".join([*fields, added]))
