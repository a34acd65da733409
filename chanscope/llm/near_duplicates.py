"""Near-duplicate documents by MinHash, sequential Bayesian verification and exact sets.

Two documents are linked if the Jaccard similarity of their sets of word shingles is at least a
threshold.  The steps from texts to groups of linked documents:

1. One task per part of the corpus turns texts into signatures.  Documents with equal sets are
   one class from here on, so thousands of copies cost as much as one.
2. Classes that agree in a whole band of their signatures meet in a bucket.  Within it, each is
   compared with those not yet reached: a batch of minima at a time, given up as soon as the
   posterior probability that the pair is similar enough falls below ``miss``.  What survives
   forms clusters, stored as one link per class and not as pairs.
3. The clusters' texts are fetched, and their similarities counted on the full sets.

Step 2 only decides what is looked at, step 3 alone makes links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.components import connected
from chanscope.llm.shingles import sets, shingles, signatures
from chanscope.llm.tables import stored, task_count
from chanscope.llm.text import as_large, blocks, mix, spread

BANDS, ROWS = 32, 4
BATCH = 32
#: Members of a bucket that one task compares; larger buckets pass on whole, as one cluster.
BUCKET_ROWS = 20_000
#: Bytes of text whose sets one task compares at once.
CLUSTER_BYTES = 24 << 20
HUBS = 16


def sketch(docs: DataFrame) -> DataFrame:
    """Signature, set size and a 128-bit key of the shingle set of each document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, at = shingles(block.column("text"))
            distinct = sets(hashes, at)
            full = np.flatnonzero(np.diff(at))
            minima = signatures(hashes, at, BANDS * ROWS)
            bands = np.zeros((len(minima), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + minima[:, k::ROWS].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 33))
            low = minima.astype("<u2")
            held = {int(i): (low[n].tobytes(), bands[n].view(np.int64)) for n, i in enumerate(full)}
            none = (None, None)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array([len(x) for x in distinct], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(x).view(np.int64)) if len(x) else None for x in distinct], pa.int64()),
                    pa.array([int(mix(x).sum(dtype=np.uint64).view(np.int64)) if len(x) else None for x in distinct], pa.int64()),
                    pa.array([held.get(i, none)[0] for i in range(len(block))], pa.binary()),
                    pa.array([held.get(i, none)[1] for i in range(len(block))], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "minima", "bands"],
            )

    schema = "doc_id long, n_shingles long, key_a long, key_b long, minima binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def least_matches(similarity: float, miss: float, n: int) -> int:
    """Fewest of ``n`` minima that may agree while P(similar enough | matches) is ``miss`` or more.

    With a uniform prior, the posterior tail of the similarity is a binomial distribution function.
    """
    total = 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups among ``n`` members, searched breadth first, and how many each search step found.

    ``near(i, others)`` tells which of ``others`` are linked with ``i``.  Members already reached
    are not compared again, so a group of close copies takes few comparisons.
    """
    root, found = np.arange(n), np.zeros(n, np.int64)
    left = np.arange(n)
    while len(left) > 1:
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            i = queue.pop()
            hit = near(i, left)
            found[i] = int(hit.sum())
            root[left[hit]] = start
            queue.extend(left[hit].tolist())
            left = left[~hit]
    return root, found


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pd.DataFrame]:
    """Frames of whole groups, from rows that come ordered by ``key``; each frame has many groups."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)]).to_pandas()
            rest = [batch.slice(last)]
        elif rest and rest[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest).to_pandas()
            rest = [batch]
        else:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest).to_pandas()


def _candidates(classes: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links (a, b) that join all classes which may be similar enough, at most one a class and bucket."""
    n = task_count(classes.sparkSession)
    members = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("rows"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"), F.min("id").alias("first"))
        .where("rows > 1")
        .groupBy("rows", "who", "first")  # the same classes often meet in many buckets: one is enough
        .agg(F.min("bucket").alias("bucket"))
    )
    met = stored(members.join(buckets.select("bucket", "rows", "first"), "bucket"), "buckets")
    whole = met.where(F.col("rows") > BUCKET_ROWS).select(F.col("id").alias("a"), F.col("first").alias("b"))
    needed = [(k, least_matches(similarity, miss, k)) for k in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in by_group(batches, "bucket"):
            ids = frame["id"].to_numpy()
            minima = np.frombuffer(b"".join(frame["minima"]), "<u2").reshape(len(ids), -1)
            cuts = np.flatnonzero(np.diff(frame["bucket"].to_numpy())) + 1
            a, b = [], []
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
                part = minima[low:high]

                def near(i: int, others: np.ndarray, part: np.ndarray = part) -> np.ndarray:
                    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
                    for seen, least in needed:
                        now = slice(seen - BATCH, seen)
                        matches = matches + (part[others[alive], now] == part[i, now]).sum(axis=1)
                        keep = matches >= least
                        alive, matches = alive[keep], matches[keep]
                    hit = np.zeros(len(others), bool)
                    hit[alive] = True
                    return hit

                root, _ = reached(high - low, near)
                moved = np.flatnonzero(root != np.arange(high - low))
                a.append(ids[low + moved])
                b.append(ids[low + root[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    dealt = (
        met.where(F.col("rows") <= BUCKET_ROWS)
        .join(classes.select("id", "minima"), "id")
        .select("bucket", "id", "minima")
        .repartition(n, "bucket")
        .sortWithinPartitions("bucket", "id")
    )
    return dealt.mapInArrow(compare, "a long, b long").union(whole)


def _exact_links(frame: pd.DataFrame, percent: int, queries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (member, member) that join all similar members of one group, and finds per member.

    Shared shingles are counted through lists of the members that hold each shingle.  With
    ``queries``, only members it marks are compared with all, and every link found is returned.
    """
    hashes, at = shingles(as_large(pa.array(frame["text"], pa.large_string())))
    own = sets(hashes, at)
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    starts = np.cumsum(sizes) - sizes
    codes, distinct = pd.factorize(np.concatenate(own))
    holders = np.repeat(np.arange(len(own)), sizes)[np.argsort(codes, kind="stable")]
    lengths = np.bincount(codes, minlength=len(distinct))
    begins = np.cumsum(lengths) - lengths

    def near(i: int, others: np.ndarray) -> np.ndarray:
        mine = codes[starts[i] : starts[i] + sizes[i]]
        shared = np.bincount(holders[spread(begins[mine], lengths[mine])], minlength=len(own))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    everyone = np.arange(len(own))
    if queries is None:
        root, found = reached(len(own), near)
        moved = np.flatnonzero(root != everyone)
        return moved, root[moved], found
    hits = [(i, everyone[near(i, everyone)]) for i in np.flatnonzero(queries).tolist()]
    return np.repeat([i for i, _ in hits], [len(h) for _, h in hits]).astype(np.int64), np.concatenate([h for _, h in hits] or [everyone[:0]]), sizes


LINKS = "cluster long, a long, b long, found long"


def _link_groups(rows: DataFrame, group: list[str], percent: int) -> DataFrame:
    """Exact links inside each group of texts (cluster, id, text, and optionally ``query``)."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        a, b, found = _exact_links(frame, percent, frame["query"].to_numpy(bool) if "query" in frame else None)
        cluster = int(frame["cluster"].iloc[0])
        links = pd.DataFrame({"cluster": cluster, "a": ids[a], "b": ids[b], "found": 0})
        if "query" in frame:
            return links
        best = np.argsort(-found, kind="stable")[:HUBS]
        return pd.concat([links, pd.DataFrame({"cluster": cluster, "a": ids[best], "b": ids[best], "found": found[best] + 1})])

    return rows.groupBy(*group).applyInPandas(run, LINKS)


def _dealt(texts: DataFrame) -> DataFrame:
    """Texts (cluster, id, text) with the number of ``parts`` their cluster needs, and the ``block`` each is in."""
    parts = texts.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text")) / CLUSTER_BYTES).alias("parts"))
    return texts.join(parts, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")))


def _verified(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between similar classes of each cluster, found on the full sets.

    Texts of a cluster beyond ``CLUSTER_BYTES`` are dealt to several blocks.  Those are linked
    inside, then through the members that found most others, and at last every member outside its
    cluster's largest group is compared with all blocks, which leaves no pair in doubt.  No task gets
    more than two blocks, whatever the cluster's size.
    """
    # Clusters grow with the corpus, so their texts are always fetched by a shuffled join.
    wanted = clusters.withColumnRenamed("component", "cluster").hint("merge")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id")
    texts = _dealt(stored(texts, "cluster-texts"))
    # Small clusters travel together: a task gets all of a cluster's block at once.
    inside = stored(_link_groups(texts.select("cluster", "block", "id", "text"), ["cluster", "block"], percent), "cluster-links")
    links = inside.where("a <> b").select("a", "b")
    split = stored(texts.where("parts > 1"), "split-clusters")
    if split.isEmpty():
        return links
    hubs = inside.where("a = b").select("cluster", F.col("a").alias("id")).distinct()
    hub_texts = _dealt(split.join(hubs, ["cluster", "id"]).select("cluster", "id", "text"))
    tied = _link_groups(hub_texts.select("cluster", "block", "id", "text"), ["cluster", "block"], percent)
    links = stored(links.union(tied.where("a <> b").select("a", "b")), "cluster-links")
    groups = split.select("cluster", "id", "parts").join(connected(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = groups.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = groups.join(largest, "cluster").where("component <> largest").select("id")
    asked = stored(split.join(outside, "id").withColumnRenamed("block", "asking"), "cluster-queries")
    asking = asked.select("cluster", "asking").distinct()
    every_block = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = split.join(asking, "cluster").withColumn("query", F.lit(False)).unionByName(
        asked.withColumn("block", every_block).withColumn("query", F.lit(True))
    )
    rest = _link_groups(rows.select("cluster", "block", "asking", "id", "text", "query"), ["cluster", "block", "asking"], percent)
    return links.union(rest.where("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """Group documents (doc_id, text) whose five-word shingle sets are at least ``percent`` % alike.

    Returns doc_id, n_shingles (size of the set), component_id (the smallest ``doc_id`` that links
    lead to, the document itself included) and kept (whether it is that document).  Texts without
    words, null ones included, are linked with nothing; texts of fewer than five words have one
    shingle.  Rows with a null ``doc_id`` come back unlinked, with a null component.
    """
    sketches = stored(sketch(docs), "sketches")
    known = sketches.where("key_a is not null and doc_id is not null")
    classes = known.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"))
    signed = stored(
        known.join(classes.select("key_a", "key_b", "id"), ["key_a", "key_b"]).where("doc_id = id").select("id", "minima", "bands").dropDuplicates(["id"]),
        "classes",
    )
    clusters = connected(_candidates(signed, percent / 100, miss))
    groups = connected(_verified(docs, clusters, percent))
    labelled = (
        sketches.select("doc_id", "n_shingles", "key_a", "key_b")
        .join(classes, ["key_a", "key_b"], "left")
        .join(groups, "id", "left")
    )
    component: Column = F.coalesce("component", "id", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
