"""Streams equal their batch forms and survive replays; learnt models reach their quality bars."""

from pyspark.sql import functions as F

from chanscope.operators.messages import latest_versions
from chanscope.plans import comment_jobs, graph_jobs
from chanscope.streaming import comment_stream, discovery_stream, edge_stream, message_stream
from chanscope.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edge_stream_equals_batch_edges(spark, sf0001, tmp_path):
    out = str(tmp_path / "edges")
    streamed = edge_stream.run_edge_stream(spark, sf0001, out)
    before_replay = _rows(streamed)
    fwd = graph_jobs.forward_edges(spark, sf0001)
    links = graph_jobs.link_edges(spark, sf0001)
    assert _rows(streamed.where("edge_kind = 'forward'").select(*fwd.columns)) == _rows(fwd)
    cols = ["linking_channel_id", "linked_channel_username", "nr_messages", "first_message_date", "last_message_date"]
    assert _rows(streamed.where("edge_kind = 'link'").select(*cols)) == _rows(links.select(*cols))
    # A replayed batch overwrites its own output: results do not change.
    batch = spark.read.parquet(f"{sf0001}/channel_messages.parquet")
    edge_stream.edge_batch(batch, 0, out)
    assert _rows(edge_stream.edge_result(spark, out)) == before_replay


def test_edge_stream_counts_late_recaptures_once(spark, tmp_path):
    cols = "channel_id bigint, id int, captured_at timestamp, views int, date timestamp, is_service boolean, fwd_from_channel_id bigint, text string"
    first = spark.createDataFrame(
        [(1, 1, "2024-01-01", 1, "2024-01-01", False, 9, None), (1, 2, "2024-01-01", 1, "2024-01-02", False, 9, None)],
        "channel_id bigint, id int, captured_at string, views int, date string, is_service boolean, fwd_from_channel_id bigint, text string",
    ).selectExpr("channel_id", "id", "cast(captured_at as timestamp) captured_at", "views", "cast(date as timestamp) date",
                 "is_service", "fwd_from_channel_id", "text")
    # A later capture of message 2 no longer forwards from 9.
    late = spark.createDataFrame([(1, 2, None, 5, None, False, None, "now with t.me/news_room")], cols).withColumn(
        "captured_at", F.lit("2024-03-01").cast("timestamp")).withColumn("date", F.lit("2024-01-02").cast("timestamp"))
    out = str(tmp_path / "late")
    edge_stream.edge_batch(first, 0, out)
    edge_stream.edge_batch(late, 1, out)
    got = {(r.edge_kind, r.linked_channel_id, r.linked_channel_username): r.nr_messages
           for r in edge_stream.edge_result(spark, out).collect()}
    assert got == {("forward", 9, None): 1, ("link", None, "news_room"): 1}


def test_message_stream_emits_new_messages_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "messages")
    result = message_stream.run_message_stream(spark, sf0001, out, "test-key", "run-1")
    t = Tables(spark, sf0001)
    cursors = t.registry().select(F.col("id").alias("channel_id"), F.coalesce("last_queried_message_id", F.lit(0)).alias("c"))
    expected = (
        latest_versions(t.messages(), ["date", "is_service", "captured_at", "views"])
        .join(cursors, "channel_id").where(F.col("id") > F.col("c"))
        .select("channel_id", "id", "date", "is_service")
    )
    assert _rows(result.drop("query_id")) == _rows(expected)
    assert result.groupBy("channel_id", "id").count().where("count > 1").isEmpty()
    raw = spark.read.parquet(f"{out}/raw")
    assert raw.where(F.col("from_user_id").rlike("^[0-9]+$")).isEmpty()


def test_discovery_stream_matches_batch_rules(spark, sf0001, tmp_path):
    result = discovery_stream.run_discovery_stream(spark, sf0001, str(tmp_path / "disc"))
    assert result.groupBy("id").count().where("count > 1").isEmpty()
    reg = Tables(spark, sf0001).registry()
    known = result.join(reg.select("id"), "id", "left_semi")
    assert known.where("is_new").isEmpty()
    assert result.where("is_new and access_hash is null").isEmpty()


def test_routing_stream_equals_batch_routes(spark, sf0001, tmp_path):
    streamed = comment_stream.run_routing_stream(spark, sf0001, str(tmp_path / "routes"))
    t = Tables(spark, sf0001)
    from chanscope.operators import comments

    every_version = comments.route_comments(comments.format_rows(t.comments()), t.keywords())
    assert _rows(streamed) == _rows(every_version)


def test_hate_model_holdout_quality(spark, sf001):
    quality = comment_jobs.hate_model_holdout(spark, sf001)
    assert quality["agreement"] >= 0.85
    assert quality["recall"] >= 0.5


def test_discovery_batches_and_replays_equal_one_batch(spark, sf001, tmp_path):
    reg = spark.read.parquet(f"{sf001}/channels_to_query.parquet")
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    single = _rows(discovery_stream.run_discovery_stream(spark, sf001, str(tmp_path / "one")))
    out = str(tmp_path / "many")
    parts = recs.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        discovery_stream.discovery_batch(part, i, reg, out)
    discovery_stream.discovery_batch(parts[1], 1, reg, out)
    assert _rows(discovery_stream.discovery_result(spark, reg, out)) == single
    announced = spark.read.parquet(f"{out}/announced")
    assert announced.count() == announced.select("id").distinct().count()


def test_message_stream_over_several_batches(spark, sf0001, tmp_path):
    # The same messages arrive in two files, the second holding later captures of some
    # of them (made-up view counts), so the stream runs two micro-batches.
    root = tmp_path / "tables"
    msgs = spark.read.parquet(f"{sf0001}/channel_messages.parquet")
    spark.read.parquet(f"{sf0001}/channels_to_query.parquet").write.parquet(str(root / "channels_to_query.parquet"))
    first = msgs.where(F.col("id") % 2 == 0)
    later = msgs.where(F.col("id") % 2 == 1).unionByName(
        first.where(F.col("id") % 4 == 0).withColumn("captured_at", F.col("captured_at") + F.expr("INTERVAL 1 DAY"))
        .withColumn("views", F.coalesce("views", F.lit(0)) + 1)
    )
    first.coalesce(1).write.parquet(str(root / "channel_messages.parquet"))
    later.coalesce(1).write.mode("append").parquet(str(root / "channel_messages.parquet"))
    out = str(tmp_path / "out")
    registry = spark.read.parquet(str(root / "channels_to_query.parquet"))
    source = message_stream.table_stream(spark, str(root), "channel_messages", max_files_per_trigger=1)
    query = message_stream.start_message_stream(source, registry, out, "test-key", "run-1")
    query.awaitTermination()
    result = message_stream.message_result(spark, out)
    all_rows = first.unionByName(later)
    cursors = registry.select(F.col("id").alias("channel_id"), F.coalesce("last_queried_message_id", F.lit(0)).alias("c"))
    expected = (
        latest_versions(all_rows, ["date", "is_service", "captured_at", "views"])
        .join(cursors, "channel_id").where(F.col("id") > F.col("c"))
        .select("channel_id", "id", "date", "is_service")
    )
    assert _rows(result.drop("query_id")) == _rows(expected)
    assert result.select("query_id").distinct().count() == 2
    assert spark.read.parquet(f"{out}/updates").count() > 0


def test_restarted_streams_commit_nothing_twice(spark, sf0001, tmp_path):
    from chanscope.streaming import lake_stream

    lake_root = str(tmp_path / "lake")
    first = _rows(lake_stream.run_lake_ingestion(spark, sf0001, lake_root))
    again = _rows(lake_stream.run_lake_ingestion(spark, sf0001, lake_root))
    assert first == again
    routes_out = str(tmp_path / "routes")
    routed = _rows(comment_stream.run_routing_stream(spark, sf0001, routes_out))
    assert _rows(comment_stream.run_routing_stream(spark, sf0001, routes_out)) == routed
    messages_out = str(tmp_path / "messages")
    emitted = _rows(message_stream.run_message_stream(spark, sf0001, messages_out, "test-key", "run-1"))
    assert _rows(message_stream.run_message_stream(spark, sf0001, messages_out, "test-key", "run-1")) == emitted


def test_unify_stream_pairs_labels_with_thumbnails(spark, sf0001, tmp_path):
    from chanscope.operators import comments

    unified = comment_stream.run_unify_stream(spark, sf0001, str(tmp_path / "unify"))
    rows = unified.collect()
    assert len({r.uuid for r in rows}) == len(rows)
    t = Tables(spark, sf0001)
    labels = {(r.comment_id, r.label) for r in t.comment_labels().collect()}
    assert all((r.comment_id, r.label) in labels for r in rows)
    best = {r.video_id: r.thumbnail_sha256 for r in comments.best_thumbnails(t.thumbnails()).collect()}
    assert all(best.get(r.video_id) == r.thumbnail_sha256 for r in rows)
    formatted = {r.comment_id: r.uuid for r in comments.format_comments(t.comments()).collect()}
    assert all(formatted[r.comment_id] == r.uuid for r in rows)
    # Nothing is missing, however long a label took, and the latest label wins.
    videos = {r.comment_id: r.video_id for r in comments.format_comments(t.comments()).collect()}
    latest = {r.comment_id: r.label for r in comments.latest_labels(t.comment_labels().where("label is not null")).collect()}
    expected = {k: v for k, v in latest.items() if k in videos and best.get(videos[k])}
    assert {r.comment_id: r.label for r in rows} == expected
