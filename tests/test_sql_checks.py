"""Each job with a SQL statement of its result must match DuckDB running that SQL."""

import pytest

from chanscope.plans import comment_jobs, graph_jobs, message_jobs, registry_jobs
from oracle import assert_same


@pytest.mark.parametrize(
    "name,sql,dropped",
    [
        ("seed_rows", "SEED_ROWS_WITHOUT_IDS_SQL", ["query_id", "producer"]),
        ("keyword_seed_discovery", "KEYWORD_SEED_DISCOVERY_WITHOUT_IDS_SQL", ["query_id"]),
        ("merge_discoveries", "MERGE_DISCOVERIES_SQL", []),
    ],
)
def test_registry_jobs_match_sql_apart_from_run_ids(spark, sf001, name, sql, dropped):
    df = getattr(registry_jobs, name)(spark, sf001).drop(*dropped)
    assert_same(df, sf001, getattr(registry_jobs, sql))


@pytest.mark.parametrize(
    "module,name,sql,dropped",
    [
        (comment_jobs, "format_comments", "FORMAT_COMMENTS_WITHOUT_IDS_SQL", ["uuid"]),
        (comment_jobs, "attach_thumbnails", "ATTACH_THUMBNAILS_WITHOUT_IDS_SQL", ["uuid"]),
        (message_jobs, "flatten_messages", "FLATTEN_MESSAGES_WITHOUT_IDS_SQL", ["query_id"]),
    ],
)
def test_jobs_match_sql_apart_from_generated_ids(spark, sf001, module, name, sql, dropped):
    df = getattr(module, name)(spark, sf001).drop(*dropped)
    assert_same(df, sf001, getattr(module, sql))


def test_snowball_matches_breadth_first_search(spark, sf001):
    from collections import deque

    from oracle import duck

    con = duck(sf001)
    pairs = con.sql(graph_jobs.GRAPH_EDGES_SQL).fetchall()
    seeds = [r[0] for r in con.sql("SELECT id FROM channels_to_query WHERE search_keyword IS NOT NULL").fetchall()]
    children = {}
    for parent, child in pairs:
        children.setdefault(parent, []).append(child)
    distance = {s: 0 for s in seeds}
    todo = deque(seeds)
    while todo:
        node = todo.popleft()
        for child in children.get(node, []):
            if child not in distance:
                distance[child] = distance[node] + 1
                todo.append(child)
    got = {r.id: r.distance for r in graph_jobs.snowball_distances(spark, sf001).collect()}
    assert got == distance


def test_channel_reach_matches_breadth_first_search(spark, sf001):
    from collections import deque

    from oracle import duck

    con = duck(sf001)
    children = {}
    for parent, child in con.sql(graph_jobs.GRAPH_EDGES_SQL).fetchall():
        children.setdefault(parent, []).append(child)
    registered = {r[0] for r in con.sql("SELECT id FROM channels_to_query").fetchall()}
    seeds = {}
    for keyword, i in con.sql("SELECT search_keyword, id FROM channels_to_query WHERE search_keyword IS NOT NULL").fetchall():
        seeds.setdefault(keyword, set()).add(i)
    expected = {}
    for keyword, start in seeds.items():
        distance = {s: 0 for s in start}
        todo = deque(start)
        while todo:
            node = todo.popleft()
            if distance[node] == 3:
                continue
            for child in children.get(node, []):
                if child not in distance:
                    distance[child] = distance[node] + 1
                    todo.append(child)
        for hops in (1, 2, 3):
            expected[(keyword, hops)] = sum(1 for i, d in distance.items() if 0 < d <= hops and i in registered)
    got = {(r.search_keyword, r.hops): r.reached for r in graph_jobs.channel_reach(spark, sf001).collect()}
    assert got == expected


def test_rebuilt_registry_metrics_follow_the_facts(spark, sf001):
    from collections import deque
    from decimal import Decimal
    import math

    from oracle import duck

    con = duck(sf001)
    fwd = dict(con.sql(graph_jobs.FORWARDING_IN_DEGREE_SQL).fetchall())
    lnk = dict(con.sql(graph_jobs.LINKING_IN_DEGREE_SQL).fetchall())
    rec = {r[0]: r[2] for r in con.sql(graph_jobs.RECOMMENDATION_STATS_SQL).fetchall()}
    children = {}
    for parent, child in con.sql(graph_jobs.GRAPH_EDGES_SQL).fetchall():
        children.setdefault(parent, []).append(child)
    seeds = [r[0] for r in con.sql("SELECT id FROM channels_to_query WHERE search_keyword IS NOT NULL").fetchall()]
    distance = {s: 0 for s in seeds}
    todo = deque(seeds)
    while todo:
        node = todo.popleft()
        for child in children.get(node, []):
            if child not in distance:
                distance[child] = distance[node] + 1
                todo.append(child)
    registry_rows = con.sql(
        "SELECT id, channel_last_queried_at, language_code, nr_messages, nr_participants, "
        "epoch_us(created_at) FROM channels_to_query"
    ).fetchall()
    now_us = 1719792000 * 10**6
    expected = {}
    for i, queried, lang, msgs, parts, created_us in registry_rows:
        f, l, r = fwd.get(i, 0), lnk.get(i, 0), rec.get(i, 0)
        d = distance.get(i)
        priority = None
        if queried is not None:
            weight = 1e-3 if lang in ("EN", "FR", "ES", "DE", "EL", "IT", "PL", "RO") else 1.0
            dd = float(d or 0)
            life = 1.0 if created_us is None else max((now_us - created_us) / 1e6 / 86400.0, 1.0)
            rate = float(msgs or 0) / life
            x = weight * ((1 + dd) / (2 + dd + f + r + l)) * (1000.0 / (1000.0 + float(parts or 0))) * (5.0 / (5.0 + rate))
            priority = Decimal(math.floor(x * 1e9 + 0.5)) / Decimal(10**9)
        expected[i] = (f, r, l, d, priority)
    got = {row.id: (row.nr_forwarding_channels, row.nr_recommending_channels, row.nr_linking_channels,
                    row.distance_from_core, row.collection_priority)
           for row in registry_jobs.rebuild_registry_metrics(spark, sf001).collect()}
    assert got == expected


def test_rescored_channels_follow_the_rules(spark, sf001):
    from decimal import Decimal
    import math

    from oracle import duck

    con = duck(sf001)
    fwd = dict(con.sql(graph_jobs.FORWARDING_IN_DEGREE_SQL).fetchall())
    lnk = dict(con.sql(graph_jobs.LINKING_IN_DEGREE_SQL).fetchall())
    rec = {r[0]: r[2] for r in con.sql(graph_jobs.RECOMMENDATION_STATS_SQL).fetchall()}
    relaxed = dict(con.sql(graph_jobs.RELAX_DISTANCE_SQL).fetchall())
    rows = con.sql(
        "SELECT id, channel_last_queried_at, language_code, nr_messages, nr_participants, epoch_us(created_at), "
        "nr_forwarding_channels, nr_recommending_channels, nr_linking_channels, distance_from_core, collection_priority "
        "FROM channels_to_query"
    ).fetchall()
    now_us = 1719792000 * 10**6
    expected = {}
    for i, queried, lang, msgs, parts, created_us, of, orr, ol, od, op in rows:
        f, r, l, d = fwd.get(i, 0), rec.get(i, 0), lnk.get(i, 0), relaxed[i]
        touched = (f, r, l, d) != (of, orr, ol, od)
        priority = op
        if touched and queried is not None:
            weight = 1e-3 if lang in ("EN", "FR", "ES", "DE", "EL", "IT", "PL", "RO") else 1.0
            dd = float(d or 0)
            life = 1.0 if created_us is None else max((now_us - created_us) / 1e6 / 86400.0, 1.0)
            rate = float(msgs or 0) / life
            x = weight * ((1 + dd) / (2 + dd + f + r + l)) * (1000.0 / (1000.0 + float(parts or 0))) * (5.0 / (5.0 + rate))
            priority = Decimal(math.floor(x * 1e9 + 0.5)) / Decimal(10**9)
        expected[i] = (f, r, l, d, touched, priority)
    got = {row.id: (row.nr_forwarding_channels, row.nr_recommending_channels, row.nr_linking_channels,
                    row.distance_from_core, row.touched, row.collection_priority)
           for row in registry_jobs.rescore_channels(spark, sf001).collect()}
    assert got == expected


def test_query_log_rows(spark, sf001):
    from oracle import duck

    con = duck(sf001)
    windows = {(c, w): s for c, w, s, _ in con.sql(message_jobs.MONTH_WINDOWS_SQL).fetchall()}
    offsets = {(c, w): o for c, w, o in con.sql(message_jobs.WINDOW_OFFSETS_SQL).fetchall()}
    profiled = dict(con.sql(
        "SELECT id, channel_last_queried_at FROM channels_to_query WHERE channel_last_queried_at IS NOT NULL"
    ).fetchall())
    rows = message_jobs.query_log(spark, sf001).collect()
    assert len({r.query_id for r in rows}) == len(rows)
    assert all(r.data_owner == "owner_a" for r in rows)
    profile = {r.channel_id: r for r in rows if r.kind == "profile"}
    window = {(r.channel_id, r.window_index): r for r in rows if r.kind == "window"}
    assert set(profile) == set(profiled)
    assert all(r.result_path and r.message_offset_id is None for r in profile.values())
    assert {k: r.query_date for k, r in window.items()} == {
        k: v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None) for k, v in windows.items()
    }
    assert {k: r.message_offset_id for k, r in window.items()} == offsets
    assert all(r.result_path is None for r in window.values())
