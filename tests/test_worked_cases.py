"""Small hand-built cases with known answers, including odd rows."""

from datetime import datetime, timezone
from decimal import Decimal
import hashlib
import hmac

from pyspark.sql import functions as F

from chanscope.functions.hashing import hmac_sha256_hex, uuid_text
from chanscope.functions.links import linked_names
from chanscope.operators import collection, edges, graph, messages, ranking, registry

UTC = timezone.utc


def ts(*args):
    return datetime(*args, tzinfo=UTC)


def registry_rows(spark, rows, columns):
    base = {c: None for c in registry.REGISTRY_COLUMNS}
    data = []
    for r in rows:
        row = dict(base)
        row.update(dict(zip(columns, r)))
        row.setdefault("access_hash", 0)
        if row["access_hash"] is None:
            row["access_hash"] = 0
        data.append(tuple(row[c] for c in registry.REGISTRY_COLUMNS))
    ddl = ", ".join(f"{n} {t}" for n, t in registry.REGISTRY_FIELDS)
    return spark.createDataFrame(data, ddl)


def test_month_windows_clamp_to_month_end(spark):
    reg = registry_rows(spark, [(1, ts(2024, 1, 31))], ["id", "created_at"])
    now = F.lit(ts(2024, 4, 10)).cast("timestamp")
    rows = messages.month_windows(reg, now).orderBy("window_index").collect()
    starts = [r.window_start for r in rows]
    assert starts == [datetime(2024, 1, 31), datetime(2024, 2, 29), datetime(2024, 3, 31)]
    assert rows[-1].window_end == datetime(2024, 4, 10)


def test_messages_fall_in_their_window(spark):
    reg = registry_rows(spark, [(1, ts(2024, 1, 31))], ["id", "created_at"])
    msgs = spark.createDataFrame(
        [(1, 1, ts(2024, 1, 31)), (1, 2, ts(2024, 2, 28)), (1, 3, ts(2024, 2, 29)), (1, 4, ts(2024, 4, 30)), (1, 5, ts(2024, 1, 1))],
        "channel_id bigint, id int, date timestamp",
    )
    now = F.lit(ts(2024, 5, 1)).cast("timestamp")
    got = {r.id: r.window_index for r in messages.assign_month_windows(msgs, reg, now).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 3}


def test_window_offsets_pass_through_empty_windows(spark):
    windows = spark.createDataFrame([(1, 0), (1, 1), (1, 2)], "channel_id bigint, window_index int")
    placed = spark.createDataFrame([(1, 11, 0), (1, 12, 0), (1, 15, 2)], "channel_id bigint, id int, window_index int")
    reg = registry_rows(spark, [(1, 10)], ["id", "last_queried_message_id"])
    got = {r.window_index: r.message_offset_id for r in collection.window_offsets(windows, placed, reg).collect()}
    assert got == {0: 10, 1: 12, 2: 12}
    cursors = collection.advance_cursors(reg, placed, F.lit(ts(2024, 7, 1)).cast("timestamp")).first()
    assert cursors.last_queried_message_id == 15


def test_running_edge_stats_count_each_message_once(spark):
    rows = [(1, 2, w, ts(2024, 1 + w, d)) for w, n in enumerate([2, 3, 4]) for d in range(1, n + 1)]
    fwd = spark.createDataFrame(rows, "linking_channel_id bigint, linked_channel_id bigint, window_index int, date timestamp")
    got = [r.nr_messages for r in collection.running_edge_stats(fwd).orderBy("window_index").collect()]
    assert got == [2, 5, 9]


def test_snowball_ends_on_cycles(spark, tmp_path):
    seeds = spark.createDataFrame([(1,)], "id bigint")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3), (4, 5)], "parent_id bigint, child_id bigint")
    got = {r.id: r.distance for r in graph.snowball(seeds, pairs, str(tmp_path / "bfs")).collect()}
    assert got == {1: 0, 2: 1, 3: 1}


def test_relax_distance_is_one_hop(spark):
    reg = registry_rows(spark, [(1, 0), (2, 3), (3, 0), (4, 4), (5, None)], ["id", "distance_from_core"])
    pairs = spark.createDataFrame([(1, 2), (4, 3), (9, 5)], "parent_id bigint, child_id bigint")
    got = {r.id: r.distance_from_core for r in graph.relax_distance(reg, pairs).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 4, 5: None}


def test_drop_known_channels_compares_id_and_hash(spark):
    reg = registry_rows(spark, [(1, 10)], ["id", "access_hash"])
    cands = spark.createDataFrame(
        [("k", "a", 1, 10), ("k", "a", 1, 11), ("k", "a", 2, 20)], "keyword_id string, keyword string, id bigint, access_hash bigint"
    )
    got = sorted((r.id, r.access_hash) for r in registry.drop_known_channels(cands, reg).collect())
    assert got == [(1, 11), (2, 20)]


def test_next_channels_queued_first_then_uncollected(spark):
    reg = registry_rows(
        spark,
        [(5, Decimal("0.9"), ts(2024, 1, 1)), (6, Decimal("0.1"), None), (7, None, None), (8, Decimal("0.0"), ts(2024, 1, 1))],
        ["id", "collection_priority", "messages_last_queried_at"],
    )
    queue = spark.createDataFrame([(5,), (99,)], "id bigint")
    got = [r.id for r in registry.next_channels(reg, queue, 10).orderBy("rank").collect()]
    assert got == [5, 6, 7]


def test_priority_worked_example(spark):
    reg = registry_rows(
        spark,
        [(1, "EN", 1000, 1000, ts(2024, 7, 1) .replace(month=3, day=23), 1, 1, 1, 1)],
        ["id", "language_code", "nr_messages", "nr_participants", "created_at", "distance_from_core",
         "nr_forwarding_channels", "nr_recommending_channels", "nr_linking_channels"],
    )
    now = F.lit(ts(2024, 7, 1)).cast("timestamp")
    value = reg.select(registry.score_channels(reg, now).alias("p")).first().p
    assert value == Decimal("0.000055556")


def test_hmac_matches_rfc_2104(spark):
    value = spark.range(1).select(hmac_sha256_hex(F.lit("Zoë"), "test-key").alias("h")).first().h
    assert value == "f6e7e98cc744e1abd1df464f8b6aaa993d6f43f2a4c1a49a43aaf4ef5a2a11bd"
    assert value == hmac.new(b"test-key", "Zoë".encode(), hashlib.sha256).hexdigest()
    assert spark.range(1).select(hmac_sha256_hex(F.lit(None).cast("string"), "k").alias("h")).first().h is None


def test_uuid_text_is_stable_and_formatted(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",)], "c string").select(uuid_text("comment", F.col("c")).alias("u")).collect()
    assert rows[0].u == rows[2].u and rows[0].u != rows[1].u
    assert [len(p) for p in rows[0].u.split("-")] == [8, 4, 4, 4, 12]


def test_link_names(spark):
    # Made-up message texts exercising the link rule.
    texts = [
        ("see https://t.me/Chan_X/12 and T.ME/abc", ["chan_x", "abc"]),
        ("https://t.me/joinchat/xyz", ["joinchat"]),
        ("t.me/+abc @name shortcut.me/abc", []),
        ("xt.me/abc (t.me/dup) t.me/DUP", ["dup"]),
        (None, []),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "text string")
    got = [r.n for r in df.select(linked_names(F.col("text")).alias("n")).collect()]
    assert got == [e for _, e in texts]


def test_merge_edge_stats_laws(spark):
    cols = "linking_channel_id bigint, linked_channel_id bigint, nr_messages int, first_message_date timestamp, last_message_date timestamp"
    a = spark.createDataFrame([(1, 2, 2, ts(2024, 1, 1), ts(2024, 1, 5))], cols)
    b = spark.createDataFrame([(1, 2, 3, ts(2023, 12, 1), ts(2024, 1, 2)), (3, 4, 1, ts(2024, 2, 1), ts(2024, 2, 1))], cols)
    c = spark.createDataFrame([(3, 4, 4, ts(2024, 3, 1), ts(2024, 3, 9))], cols)
    empty = a.limit(0)
    key = edges.FORWARD_KEY

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(edges.merge_edge_stats(a, b, key)) == rows(edges.merge_edge_stats(b, a, key))
    left = edges.merge_edge_stats(edges.merge_edge_stats(a, b, key), c, key)
    right = edges.merge_edge_stats(a, edges.merge_edge_stats(b, c, key), key)
    assert rows(left) == rows(right)
    assert rows(edges.merge_edge_stats(a, empty, key)) == rows(a)
    assert rows(left) == [(1, 2, 5, datetime(2023, 12, 1), datetime(2024, 1, 5)), (3, 4, 5, datetime(2024, 2, 1), datetime(2024, 3, 9))]


def test_latest_versions_keep_newest_capture(spark):
    msgs = spark.createDataFrame(
        [(1, 1, ts(2024, 1, 1), 5, "old"), (1, 1, ts(2024, 2, 1), None, "new"), (1, 1, ts(2024, 2, 1), 3, "newest"),
         (1, 2, ts(2024, 1, 1), 1, "x"), (1, 2, ts(2024, 1, 1), 1, "x")],
        "channel_id bigint, id int, captured_at timestamp, views int, text string",
    )
    got = {(r.id, r.text, r.copies) for r in messages.latest_versions(msgs, ["text"], with_copies=True).collect()}
    assert got == {(1, "newest", 3), (2, "x", 2)}


def test_upsert_keeps_unsupplied_columns(spark):
    state = registry_rows(spark, [(1, 10, "a", 3), (2, 20, "b", 1)], ["id", "access_hash", "username", "distance_from_core"])
    changes = spark.createDataFrame([(1, 11, None), (3, 30, "c")], "id bigint, access_hash bigint, username string")
    got = {r.id: (r.access_hash, r.username, r.distance_from_core, r.nr_linking_channels)
           for r in registry.upsert(state, changes, "id", registry.registry_defaults()).collect()}
    assert got == {1: (11, None, 3, None), 2: (20, "b", 1, None), 3: (30, "c", 0, 0)}


def test_global_rank_matches_row_number(spark, tmp_path):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("v"), F.col("id"))
    ranked = ranking.global_rank(df.repartition(7), [F.col("v").asc(), F.col("id").asc()], str(tmp_path / "rank"))
    got = [(r.rank, r.v) for r in ranked.orderBy("rank").collect()]
    expected = [(i + 1, v) for i, v in enumerate(sorted(r.v for r in df.collect()))]
    assert got == expected


def test_approximate_forwarders_within_bounds(spark, sf001):
    from chanscope.plans import graph_jobs

    approx = graph_jobs.approx_forwarder_counts(spark, sf001)
    exact = graph_jobs.forwarding_in_degree(spark, sf001)
    joined = exact.join(approx, "channel_id", "full_outer").collect()
    assert all(r.estimate is not None and r.nr_forwarding_channels is not None for r in joined)
    close = [abs(r.estimate - r.nr_forwarding_channels) <= max(1, 0.05 * r.nr_forwarding_channels) for r in joined]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(r.estimate - r.nr_forwarding_channels) <= 0.15 * r.nr_forwarding_channels + 1 for r in joined)


def test_lake_records_parse_back(spark, sf001):
    import json

    from chanscope.plans import lake_jobs

    rows = lake_jobs.encode_lake_records(spark, sf001).collect()
    reg = {r.id: r for r in spark.read.parquet(f"{sf001}/channels_to_query.parquet").collect()}
    for r in rows:
        doc = json.loads(r.value)
        assert len(doc) == 20 and doc["id"] == r.id == reg[r.id].id
        assert doc["access_hash"] == reg[r.id].access_hash
        if reg[r.id].collection_priority is not None:
            assert Decimal(str(doc["collection_priority"])) == reg[r.id].collection_priority
        if reg[r.id].created_at is not None:
            assert doc["created_at"] == reg[r.id].created_at.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_pseudonymised_export_hides_senders(spark, sf001):
    import json

    from chanscope.plans import message_jobs

    rows = message_jobs.pseudonymised_message_export(spark, sf001).collect()
    senders = {str(r.from_user_id) for r in spark.read.parquet(f"{sf001}/channel_messages.parquet").where("from_user_id is not null").select("from_user_id").collect()}
    for r in rows[:500]:
        doc = json.loads(r.value)
        assert doc["from_user_id"] is None or (len(doc["from_user_id"]) == 64 and doc["from_user_id"] not in senders)
        assert doc["date"].endswith("Z") and len(doc["date"]) == 20


def test_state_table_reader_pushes_the_predicate(spark, sf001):
    import contextlib
    import io

    from chanscope.sources.tables import read_state_table

    df = read_state_table(spark, f"{sf001}/channels_to_query.parquet", ["id", "messages_last_queried_at"],
                          "messages_last_queried_at < timestamp'2024-06-30 00:00:00'")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "LessThan(messages_last_queried_at" in buf.getvalue()
    assert df.columns == ["id", "messages_last_queried_at"]
