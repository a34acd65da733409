"""Token ids as flat binary files that training jobs can memory-map.

A folder holds, for each range of document ids, three files in ascending ``doc_id`` order:

- ``NNNNN.ids``: the ids of all documents in a row, unsigned and little-endian, of 16 bits
  where the vocabulary has at most 65,536 ids and else of 32;
- ``NNNNN.offsets``: unsigned 64-bit places in the ids file, one more than documents, so that
  document ``i`` has ids ``offsets[i]`` to ``offsets[i + 1]``;
- ``NNNNN.docs``: signed 64-bit document ids; the lowest such number stands for a null.

``manifest`` (Parquet) has each range's numbers of documents and ids and its bases: how many
documents and ids all ranges before it hold.  They are prefix sums over the ranges, so no task
waits for another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.tables import key_ranges, task_count
from chanscope.llm.text import blocks
from chanscope.llm.tokens import token_ids

NULL_ID = -(1 << 63)
MANIFEST = "part int, n_docs long, n_tokens long, width int"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _store(files: fs.FileSystem, target: str, chunks: Iterable[bytes]) -> None:
    """Write under a name of this attempt's own, then rename: a repeated task never leaves half a file."""
    own = f"{target}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(own, target)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, width: int = 16) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), with ``end_id`` after each, into ``folder``.

    ``width`` is the bits of an id.  Null and empty texts hold the end id alone; rows with equal
    ids stand next to each other, ordered by text.  Returns the manifest with its bases.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    part, n = key_ranges(docs, "doc_id", task_count(spark))
    arranged = docs.withColumn("part", part).repartitionById(n, "part").sortWithinPartitions("part", "doc_id", "text")
    files, path = _file_system(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, below = _file_system(folder)
        parts, ids_seen, counts = [], [], []

        def chunks() -> Iterator[bytes]:
            for block in blocks(batches):
                ids, at = token_ids(block.column("text"), vocabulary, end_id)
                if len(ids) and int(ids.max()) >> width:
                    raise ValueError(f"an id of this vocabulary needs more than {width} bits")
                parts.append(block.column("part")[0].as_py())
                ids_seen.append(block.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8"))
                counts.append(np.diff(at))
                yield ids.astype(f"<u{width // 8}").tobytes()

        chunk = chunks()
        first = next(chunk, None)
        if first is None:
            return
        name = f"{below}/{parts[0]:05d}"

        def all_chunks() -> Iterator[bytes]:
            yield first
            yield from chunk

        _store(here, f"{name}.ids", all_chunks())
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype("<u8")
        _store(here, f"{name}.offsets", [offsets.tobytes()])
        _store(here, f"{name}.docs", [x.tobytes() for x in ids_seen])
        row = {"part": [parts[0]], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])], "width": [width]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    # One short row for each file, whatever the number of documents.
    ranges = sorted(arranged.mapInArrow(write, MANIFEST).collect())
    bases = zip(accumulate((r.n_docs for r in ranges), initial=0), accumulate((r.n_tokens for r in ranges), initial=0), strict=True)
    rows = [(*r, *base) for r, base in zip(ranges, bases, strict=False)]
    manifest = spark.createDataFrame(rows, f"{MANIFEST}, first_doc long, first_token long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """One range's documents; local files are memory-mapped, others are read."""

    def __init__(self, folder: str, part: int, width: int = 16):
        files, path = _file_system(folder)

        def array(kind: str, dtype: str) -> np.ndarray:
            name = f"{path}/{part:05d}.{kind}"
            if isinstance(files, fs.LocalFileSystem):
                return np.memmap(name, dtype, "r")
            with files.open_input_file(name) as held:
                return np.frombuffer(held.read_buffer(), dtype)

        self.offsets, self.docs, self.ids = array("offsets", "<u8"), array("docs", "<i8"), array("ids", f"<u{width // 8}")

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[int(self.offsets[i]) : int(self.offsets[i + 1])]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a folder of token files, read from the files alone.

    ``start`` is the number of ids before the document in the whole folder and ``ids_crc32``
    the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    import zlib

    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                held = TokenFile(folder, r["part"], r["width"])
                for low in range(0, len(held), 10_000):
                    high = min(low + 10_000, len(held))
                    offsets = held.offsets[low : high + 1].astype(np.int64)
                    docs = held.docs[low:high].astype(np.int64)
                    sums = [zlib.crc32(held[i].astype("<u4").tobytes()) for i in range(low, high)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, mask=docs == NULL_ID), pa.array(offsets[:-1] + r["first_token"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    n = max(1, task_count(spark))
    dealt = manifest.repartitionById(n, "part")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
