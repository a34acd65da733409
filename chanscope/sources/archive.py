"""CSV archives that read back exactly, and content-addressed binary files.

The CSV options make the round trip lossless: every text field is quoted with
doubled quotes inside, so commas, quotes, newlines and tabs survive; white space
is kept; an empty string is written as ``""`` and null as the marker
``NULL_MARKER`` (a text exactly equal to the marker is the one value that does not
survive), so the two stay apart; timestamps carry microseconds and an explicit
UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written for null fields so that empty strings and nulls read back differently.
NULL_MARKER = "\u2400NULL\u2400"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    writer = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        if k in ("multiLine", "mode"):
            continue
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        if k in ("quoteAll", "emptyValue"):
            continue
        if v is not None:
            reader = reader.option(k, v)
    return reader.csv(path)


def archive_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return it read back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def store_files(df: DataFrame, root: str, name_col: str, content_col: str, suffix: str = "") -> DataFrame:
    """Write each distinct ``content`` once as ``<root>/<name><suffix>``; returns (name, path).

    Runs on the executors through ``pyarrow.fs``, so ``root`` may be any file
    system pyarrow reaches (local, HDFS, S3).  Names must identify contents
    (a digest), which makes rewrites after a retried task harmless.
    """
    distinct = df.select(name_col, content_col).dropDuplicates([name_col])
    base = root.rstrip("/")

    def write_batches(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, prefix = fs.FileSystem.from_uri(base)
        filesystem.create_dir(prefix, recursive=True)
        for batch in batches:
            paths = []
            for name, content in zip(batch[name_col], batch[content_col]):
                target = f"{prefix}/{name}{suffix}"
                with filesystem.open_output_stream(target) as out:
                    out.write(bytes(content))
                paths.append(f"{base}/{name}{suffix}")
            yield pd.DataFrame({name_col: batch[name_col], "path": paths})

    return distinct.mapInPandas(write_batches, f"{name_col} string, path string")
