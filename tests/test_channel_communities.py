"""Communities: planted groups are found, and the same ties always give the same result."""

import random
from collections import Counter, defaultdict

from chanscope.operators.campaign import kinds_of_edges
from chanscope.operators.communities import channel_ties, communities
from chanscope.plans import graph_jobs


def found_in(spark, pairs, folder, partitions=4):
    kinds = spark.createDataFrame([(a, b, k) for a, b, k in pairs], "parent_id long, child_id long, kind string").distinct()
    return {r.id: r.community for r in communities(channel_ties(kinds.repartition(partitions)), str(folder)).collect()}


def test_planted_groups_are_found_in_every_run(spark, tmp_path):
    draw = random.Random(9)
    group = {i * 7 - 300: i % 6 for i in range(150)}
    ids = list(group)
    pairs = []
    for a in ids:
        inside = [b for b in ids if group[b] == group[a] and b != a]
        pairs += [(a, b, draw.choice(["forwarding", "linking"])) for b in draw.sample(inside, 6)]
        pairs += [(a, draw.choice(ids), "recommending"), (a, a, "linking")]
    first = found_in(spark, pairs, tmp_path / "a")
    draw.shuffle(pairs)
    assert first == found_in(spark, pairs, tmp_path / "b", partitions=7)
    planted = {g: min(i for i in ids if group[i] == g) for g in range(6)}
    assert first == {i: planted[group[i]] for i in ids}


def test_a_hub_does_not_join_separate_groups(spark, tmp_path):
    """Made-up cliques of five, one member of each recommending the same hub."""
    cliques = [[100 * c + i for i in range(5)] for c in range(1, 9)]
    pairs = [(a, b, "forwarding") for c in cliques for a in c for b in c if a != b] + [(c[0], 1, "recommending") for c in cliques]
    found = found_in(spark, pairs, tmp_path)
    assert all(len({found[i] for i in c}) == 1 for c in cliques)
    assert len({found[c[0]] for c in cliques}) == len(cliques)


def test_no_ties(spark, tmp_path):
    assert found_in(spark, [(1, 1, "linking")], tmp_path) == {}


def modularity(ties, of):
    total, degree, inner = sum(w for *_, w in ties), defaultdict(int), 0
    for a, b, w in ties:
        degree[of[a]] += w
        inner += w * (of[a] == of[b])
    return inner / total - sum((d / total) ** 2 for d in degree.values())


def moved_one_by_one(ties):
    """The same search with one channel moving at a time, as a yardstick."""
    total, level, of = sum(w for *_, w in ties), ties, {a: a for a, *_ in ties}
    while True:
        near, degree = defaultdict(dict), defaultdict(int)
        for a, b, w in level:
            near[a][b] = w
            degree[a] += w
        label, size, moving, moved = {a: a for a in near}, dict(degree), True, False
        while moving:
            moving = False
            for a in sorted(near):
                size[label[a]] -= degree[a]
                pull = defaultdict(int, {label[a]: 0})
                for b, w in near[a].items():
                    pull[label[b]] += w * (a != b)
                best = max(pull, key=lambda c: (pull[c] * total - degree[a] * size[c], c == label[a], -c))
                moving |= best != label[a]
                label[a] = best
                size[best] += degree[a]
            moved |= moving
        if not moved:
            return of
        of, merged = {i: label[c] for i, c in of.items()}, defaultdict(int)
        for a, b, w in level:
            merged[label[a], label[b]] += w
        level = [(a, b, w) for (a, b), w in merged.items()]


def test_collected_channels_are_grouped_as_well_as_one_by_one(spark, sf001):
    rows = graph_jobs.channel_communities(spark, sf001).collect()
    of = {r.channel_id: r.community_id for r in rows}
    assert len(of) == len(rows) and all(0 <= r.inner_share <= 1 for r in rows)
    assert Counter(of.values()) == {r.community_id: r.channels for r in rows}
    t, forward, link, _ = graph_jobs.edge_tables(spark, sf001, "test_communities")
    ties = [tuple(r) for r in channel_ties(kinds_of_edges(forward, link, t.recommendations())).collect()]
    assert modularity(ties, of) > 0.9 * modularity(ties, moved_one_by_one(ties)) > 0
