"""K-means over integer vectors, with a coarse-to-fine search in the Walsh-Hadamard domain.

The Walsh-Hadamard transform only adds and subtracts, so integers stay exact, and it keeps distances:
the squared differences of two transformed vectors of ``n`` components sum to ``n`` times their squared
distance.  Most of a difference lies in the few coarse coefficients (those whose pattern seldom changes
its sign).  So each vector's differences to all centroids are summed over the coarsest coefficients
first, the most promising centroid is finished, and every other one is dropped as soon as its sum alone
is larger.  What is left is finished over all coefficients, so the result is the exact nearest centroid.

Vectors stay where they are: each round is one pass over them, and only ``k`` rows of sums for each task
are shuffled, whatever the sizes of the clusters.  The driver holds ``k`` centroids and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import stored

SCALE = 1024
#: Coefficients compared at each step, from coarse to fine.
STEPS = (8, 16, 40)
#: Up to this size of a component all sums fit 64 bits; larger ones are computed as Python integers.
EXACT = 1 << 23
LARGEST = (1 << 63) - 1
CHUNK = 8192


def transform(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, exact for integers; a row's length is a power of two."""
    out, half = vectors, 1
    while half < vectors.shape[1]:
        pairs = out.reshape(len(out), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        out = np.stack((a + b, a - b), axis=2).reshape(vectors.shape)
        half *= 2
    return out


def coarse_first(size: int) -> np.ndarray:
    """The coefficients' numbers, ordered by how often their patterns change sign."""
    patterns = transform(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[1:] != patterns[:-1]).sum(axis=0), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on ties, and the squared distance."""
    size = vectors.shape[1]
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > EXACT:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    order = coarse_first(size)
    points, centres = transform(vectors)[:, order], transform(centroids)[:, order]
    edges = [0, *(e for e in np.cumsum(STEPS).tolist() if e < size), size]
    differences = points[:, None, : edges[1]] - centres[None, :, : edges[1]]
    spent = (differences * differences).sum(axis=2)
    everyone = np.arange(len(points))
    guess = spent.argmin(axis=1)
    rest = points[:, edges[1] :] - centres[guess, edges[1] :]
    best = spent[everyone, guess] + (rest * rest).sum(axis=1)
    row, centre = np.nonzero(spent <= best[:, None])
    total = spent[row, centre]
    for low, high in zip(edges[1:-1], edges[2:], strict=True):
        step = points[row, low:high] - centres[centre, low:high]
        total = total + (step * step).sum(axis=1)
        open_ = total <= best[row]
        row, centre, total = row[open_], centre[open_], total[open_]
    # What is left is complete.  By vector, distance and number, the first of each vector wins.
    ranked = np.lexsort((centre, total, row)) if total.dtype != object else np.array(sorted(range(len(row)), key=lambda i: (row[i], total[i], centre[i])), int)
    first = ranked[np.searchsorted(row[ranked], everyone)]
    return centre[first], total[first] // size


def quantised(df: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``df`` without rows whose vector has another length or a component that is null or not finite.

    ``_vector`` holds the others' components times ``scale``, rounded down.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("long"))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) == size)).where(finite).withColumn("_vector", whole)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK):
            part = batch.slice(i, CHUNK)
            yield part, part.column("_vector").flatten().to_numpy().reshape(len(part), size)


def first_centroids(vectors: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose key has the smallest hash, in the order of the hashes."""
    tag = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = vectors.select(tag.alias("tag"), "_vector").orderBy("tag", "_vector").limit(k).collect()
    return np.array([r._vector for r in rows], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's place after one round: the rounded-down mean of its vectors, or where it was."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, size), object)
        for _, held in _chunks(batches, size):
            cluster, _ = nearest(held, centroids)
            count += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                mine = held[cluster == c]
                total[c] += mine.sum(axis=0) if np.abs(mine).max() < 1 << 48 else mine.astype(object).sum(axis=0)
        used = np.flatnonzero(count)
        exact = pa.array([[Decimal(int(x)) for x in total[c]] for c in used], pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), exact], ["cluster", "n", "total"])

    parts = vectors.select("_vector").mapInArrow(sums, "cluster long, n long, total array<decimal(38,0)>")
    merged = parts.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    moved = centroids.copy()
    for row in merged.collect():
        moved[row.cluster, row.pos] = int(row.total) // row.n
    return moved


def cluster_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8, rounds: int = 10, size: int = 64, scale: int = SCALE, seed: int = 3
) -> DataFrame:
    """Each vector's cluster after ``rounds`` of k-means, with its squared distance to the centroid.

    Vectors are compared as integers: components times ``scale``, rounded down.  Returns ``key``,
    ``cluster`` (from 0), ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all vectors) and ``centroid``, the cluster's final centroid.

    Vectors that do not have exactly ``size`` components (a power of two), or have one that is null,
    infinite or not a number, have no row.  Rows with repeated or null keys are vectors like any other.
    With fewer than ``k`` vectors there are as many clusters as vectors.  Clusters that lose all their
    vectors keep their centroid.  Sums beyond the largest 64-bit number are given as that number.  Other
    columns are not looked at.
    """
    spark = df.sparkSession
    kept = quantised(df.select(F.col(key), F.col(vector).alias("_given")), "_given", size, scale).select(key, "_vector")
    vectors = stored(kept, "vectors")
    centroids = first_centroids(vectors, key, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():  # all later rounds would give the same
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in _chunks(batches, size):
            cluster, distance = nearest(held, centroids)
            held_as = np.minimum(distance, LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(cluster.astype(np.int32)), pa.array(held_as)], [key, "cluster", "distance"])

    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, cluster int, distance long"
    assigned = stored(vectors.mapInArrow(assign, schema), "assigned-vectors")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame(
        [(c, min(sums[c], LARGEST), min(sum(sums.values()), LARGEST), centroids[c].tolist()) for c in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")

