"""Influence against a dense solution, coordinated sharing against SQL and plain loops."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from chanscope.operators import graph, sharing
from chanscope.operators.influence import channel_influence
from chanscope.plans import graph_jobs
from oracle import assert_same


def dense_pagerank(pairs):
    ids = sorted({i for p in pairs for i in p})
    at, n = {c: i for i, c in enumerate(ids)}, len(ids)
    moves = np.zeros((n, n))
    for a, b in set(pairs):
        if a != b:
            moves[at[b], at[a]] = 1
    out = moves.sum(axis=0)
    moves[:, out == 0] = 1 / n
    moves[:, out > 0] /= out[out > 0]
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)), strict=True))


def close(found, expected):
    return found.keys() == expected.keys() and all(abs(found[c] - x) <= 1e-4 * x for c, x in expected.items())


CYCLE = [(i, (i + 1) % 9) for i in range(9)]
GRAPHS = {
    "two forward from a third": [(1, 3), (2, 3)],
    "only a self-edge": [(7, 7)],
    "cycle with a hub": [*CYCLE, *((i, 3) for i in range(9)), (50, 3), (50, 3), (3, 3)],
    "random": [(random.Random(i).randrange(40), random.Random(i + 999).randrange(25)) for i in range(150)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_equals_the_dense_solution(spark, tmp_path, name):
    df = spark.createDataFrame(GRAPHS[name], "linking_channel_id long, linked_channel_id long")
    found = {r.channel_id: r.influence for r in channel_influence(df, str(tmp_path)).collect()}
    assert close(found, dense_pagerank(GRAPHS[name]))


def test_influence_over_messages(spark, sf001):
    pairs = [(r.linking_channel_id, r.linked_channel_id) for r in graph_jobs.forward_edges(spark, sf001).collect()]
    found = {r.channel_id: r.influence for r in graph_jobs.channel_influence(spark, sf001).collect()}
    assert close(found, dense_pagerank(pairs)) and abs(sum(found.values()) - 1) < 1e-9


def test_no_edges_have_no_influence(spark, tmp_path):
    assert channel_influence(spark.createDataFrame([], "linking_channel_id long, linked_channel_id long"), str(tmp_path)).count() == 0


def test_influence_sends_no_table_to_all_tasks(spark, tmp_path):
    """Any broadcast fails here: channels and edges grow with the messages, and every step would gather them again."""
    df = spark.createDataFrame(GRAPHS["random"], "linking_channel_id long, linked_channel_id long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = {r.channel_id: r.influence for r in channel_influence(df, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert close(found, dense_pagerank(GRAPHS["random"]))


def test_sharing_matches_sql(spark, sf001):
    df = graph_jobs.coordinated_sharing(spark, sf001)
    assert_same(df, sf001, graph_jobs.COORDINATED_SHARING_SQL)


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=5), timedelta(days=1)])
def test_sharing_of_popular_items_equals_plain_loops(spark, gap):
    """One item that hundreds of made-up channels share, in blocks far smaller than its slots."""
    draw = random.Random(6)
    start = datetime(1969, 12, 28)
    rows = [("page", 0, 1, draw.randrange(200), start + timedelta(hours=draw.randrange(150))) for _ in range(500)]
    rows += [("original", draw.randrange(3), draw.randrange(3), draw.randrange(8), start + timedelta(seconds=draw.randrange(400_000))) for _ in range(200)]
    rows += [("page", 0, 2, 1, start), ("page", 0, 2, 2, start + gap), ("page", 0, 2, 3, start + gap + timedelta(microseconds=1))]
    found = sharing.coordinated_sharing(spark.createDataFrame(rows, "kind string, source_id long, item_id long, channel_id long, date timestamp"), gap, block=7)
    items, least, by_item = defaultdict(set), {}, defaultdict(list)
    for *item, channel, date in rows:
        by_item[tuple(item)].append((channel, date))
    for item, shares in by_item.items():
        for a, d in shares:
            for b, e in shares:
                if a < b and abs(d - e) <= gap:
                    items[a, b].add(item)
                    least[a, b] = min(least.get((a, b), gap), abs(d - e))
    assert {(r.channel_a, r.channel_b): (r.shared_items, r.smallest_gap_seconds) for r in found.collect()} == {
        p: (len(items[p]), least[p].total_seconds()) for p in items
    }


def test_a_hop_of_the_graph_search_does_not_shuffle_the_edges(spark, tmp_path):
    pairs = spark.range(5000).selectExpr("id % 700 AS parent_id", "id % 900 AS child_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with graph.edges_by_parent(pairs, str(tmp_path / "edges")) as stored:
            hop = graph.next_level(spark.range(100), stored)
            plan = hop._jdf.queryExecution().executedPlan().toString()
            found = {r.id for r in hop.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = plan[plan.index("SortMergeJoin") :]
    assert joined.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in joined
    assert found == {i % 900 for i in range(5000) if i % 700 < 100}
