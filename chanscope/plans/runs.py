"""End-to-end runs of the collector, each a composition of the jobs in this package.

* :func:`graph_refresh` rebuilds the edge tables from the messages, registers
  channels they reveal and recomputes in-degrees, distances and priorities.
* :func:`message_collection_run` collects the next channels' new messages in
  monthly windows, exports them pseudonymised, folds their edges into the stored
  edge tables, registers discoveries and advances the cursors.
* :func:`collection_campaign` serves channels and follows every discovery until none is left.
* :func:`channel_profiling` turns discovery events into profiled, scored registry
  rows with snapshots, flat metadata and an audit log.
* :func:`comment_triage_run` routes, labels, thumbnails, unifies, archives and
  counts the comments of the top videos.

Every run writes its outputs below a fresh folder of the shared output area and
returns a small summary of what it did.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import campaign, channels, collection, comments, edges, graph, language, messages, moderation, privacy, registry
from chanscope.plans import graph_jobs
from chanscope.plans.common import DEFAULT_KEY, DEFAULT_NOW, DEFAULT_OWNER, DEFAULT_RUN_ID, current_messages, extend_pseudonym_map, now_col
from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources import records
from chanscope.sources.archive import archive_csv, store_files
from chanscope.sources.state import write_json_records, write_snapshot
from chanscope.sources.tables import Tables

def graph_refresh(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild edges, register discovered channels, recompute in-degrees, distances, priorities.

    Returns the refreshed registry (also written as a new snapshot).
    """
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "graph_refresh")
    clock = now_col(now)
    _, fwd, lnk, resolved = graph_jobs.edge_tables(spark, root, "graph_refresh")
    fwd = write_snapshot(fwd, f"{out}/message_forward_links")
    lnk = write_snapshot(lnk, f"{out}/message_url_links")
    reg = t.registry()
    found = registry.merge_discoveries(
        reg.limit(0).select("id", "access_hash", *registry.SEARCH_COLUMNS, "distance_from_core"),
        registry.discover_from_links(
            lnk.select(F.col("linking_channel_id").alias("channel_id"), "linked_channel_username"), resolved, reg, t.directory()
        ),
        registry.discover_from_forwards(fwd, reg, t.directory()),
        registry.discover_from_recommendations(t.recommendations(), reg),
    )
    extended = write_snapshot(registry.append_new(reg, found.drop("source", *registry.SEARCH_COLUMNS)), f"{out}/registry_with_discoveries")
    write_json_records(records.encode_records(found.drop("source")), f"{out}/events/telegram.chans_to_query")

    rec = edges.recommendation_stats(t.recommendations())
    pairs = graph.parent_child_edges(fwd, lnk, t.recommendations())
    seeds = extended.where(F.col("search_keyword").isNotNull()).select("id")
    dist = graph.snowball(seeds, pairs, f"{out}/snowball")
    base = extended.drop(*registry.COUNTER_COLUMNS, "distance_from_core", "collection_priority")
    joined = (
        base.join(edges.forwarding_in_degree(fwd).withColumnRenamed("channel_id", "id"), "id", "left")
        .join(edges.linking_in_degree(lnk).withColumnRenamed("channel_id", "id"), "id", "left")
        .join(rec.select(F.col("channel_id").alias("id"), "nr_recommending_channels"), "id", "left")
        .join(dist.withColumnRenamed("distance", "distance_from_core"), "id", "left")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in registry.COUNTER_COLUMNS})
    )
    scored = joined.withColumn(
        "collection_priority",
        F.when(F.col("channel_last_queried_at").isNotNull(), registry.score_channels(joined, clock)),
    )
    return write_snapshot(registry.as_registry_rows(scored), f"{out}/channels_to_query")


def message_collection_run(spark: SparkSession, root: str, k: int = 100, key: str = DEFAULT_KEY, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Collect the next ``k`` channels; returns one summary row per collected channel.

    Only the chosen channels' messages are read, and the edge tables written are these channels'
    own, since no other channel's edges change.  Senders are pseudonymised before anything is
    written; the map that reverses this lies in a folder of its own.  Served channels leave the queue.
    """
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "message_collection_run")
    clock = now_col(now)
    reg = t.registry()
    chosen = write_snapshot(registry.next_channels(reg, t.queue(), k), f"{out}/chosen")
    chosen_reg = reg.join(chosen.select("id"), "id", "left_semi")
    write_snapshot(t.queue().join(chosen.select("id"), "id", "left_anti"), f"{out}/channels_to_requery")
    own = t.messages().join(chosen.select(F.col("id").alias("channel_id")), "channel_id", "left_semi")
    clear = messages.latest_versions(own)
    cur = write_snapshot(privacy.pseudonymise(clear, ["from_user_id"], key), f"{out}/current_messages")
    fresh = messages.new_messages(cur, chosen_reg, clock)
    placed = write_snapshot(messages.assign_month_windows(fresh, chosen_reg, clock), f"{out}/placed")
    windows = messages.month_windows(chosen_reg, clock)
    offsets = collection.window_offsets(windows, placed, chosen_reg)

    routed = messages.split_service_messages(placed)
    routed.write.partitionBy("destination").parquet(f"{out}/messages")
    flat = messages.flatten_messages(placed, DEFAULT_RUN_ID)
    write_snapshot(flat, f"{out}/flat_messages")
    extend_pseudonym_map(spark, root, privacy.originals(messages.new_messages(clear, chosen_reg, clock), ["from_user_id"]), key)

    links = edges.channel_links(placed)
    resolved = edges.resolve_link_targets(links, reg, t.directory())
    # Fold this run's edges into those of the channels' messages collected before.
    earlier = cur.join(fresh.select("channel_id", "id"), ["channel_id", "id"], "left_anti")
    stored = write_snapshot(edges.edge_stats(earlier), f"{out}/stored_edge_stats")
    delta = write_snapshot(edges.edge_stats(placed), f"{out}/run_edge_stats")
    write_snapshot(
        edges.merge_edge_stats(edges.forward_part(stored), edges.forward_part(delta), edges.FORWARD_KEY),
        f"{out}/message_forward_links",
    )
    merged_links = edges.merge_edge_stats(edges.link_part(stored), edges.link_part(delta), edges.LINK_KEY)
    all_resolved = edges.resolve_link_targets(merged_links, reg, t.directory())
    write_snapshot(edges.resolved_link_edges(merged_links, all_resolved), f"{out}/message_url_links")
    registered_forwards = edges.forwards(placed)
    found = registry.merge_discoveries(
        reg.limit(0).select("id", "access_hash", *registry.SEARCH_COLUMNS, "distance_from_core"),
        registry.discover_from_links(links, resolved, reg, t.directory()),
        registry.discover_from_forwards(registered_forwards, reg, t.directory()),
        reg.limit(0).select("id", "access_hash", F.lit(None).cast("string").alias("username"), *registry.COUNTER_COLUMNS, "distance_from_core"),
    )
    write_json_records(records.encode_records(found.drop("source")), f"{out}/events/telegram.chans_to_query")
    log = collection.query_log(reg.limit(0), windows, offsets, DEFAULT_OWNER, DEFAULT_RUN_ID, f"{out}/snapshots")
    write_json_records(records.encode_records(log, "query_id"), f"{out}/events/telegram.queries")

    cursors = collection.advance_cursors(chosen_reg, fresh, clock)
    advanced = registry.append_new(registry.upsert(reg, cursors), found.drop("source", *registry.SEARCH_COLUMNS))
    write_snapshot(advanced, f"{out}/channels_to_query")
    per_channel = placed.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("new_messages"), F.countDistinct("window_index").alias("windows")
    )
    return (
        chosen.select("rank", F.col("id").alias("channel_id"), "tier")
        .join(per_channel, "channel_id", "left")
        .join(cursors.withColumnRenamed("id", "channel_id"), "channel_id", "left")
        .select("rank", "channel_id", "tier", F.coalesce("new_messages", F.lit(0)).alias("new_messages"),
                F.coalesce("windows", F.lit(0)).alias("windows"), "last_queried_message_id", "messages_last_queried_at")
    )


def collection_campaign(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, key: str = DEFAULT_KEY) -> DataFrame:
    """Serve every queued, stale or new channel and all that they lead to, until none is left.

    Writes, in this order: the collected messages with pseudonymous senders, both edge tables over all read
    messages, one discovery event for each new channel, the registry with new counters, distances, priorities
    and cursors, and the queue without the served channels.  Returns one row per registered channel.
    """
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "collection_campaign")
    clock = now_col(now)
    reg, directory, recommended = t.registry(), t.directory(), t.recommendations()
    states = write_snapshot(campaign.channel_states(reg, t.queue(), directory, clock), f"{out}/channel_states")

    read = campaign.readable(current_messages(t, graph_jobs.EDGE_MESSAGE_COLUMNS), states, clock)
    stats = write_snapshot(edges.edge_stats(read), f"{out}/possible_edges")
    forward, link = campaign.resolved_edges(stats, reg, directory)
    kinds = write_snapshot(campaign.kinds_of_edges(forward, link, recommended), f"{out}/possible_edge_kinds")
    final = write_snapshot(campaign.registered_in_the_end(states, kinds, f"{out}/discovery"), f"{out}/registered")
    mine = states.join(final, "id", "left_semi")
    parents = final.withColumnRenamed("id", "linking_channel_id")
    kinds = kinds.join(final.withColumnRenamed("id", "parent_id"), "parent_id", "left_semi")

    served = mine.where("serves").select(F.col("id").alias("channel_id"), F.coalesce("cursor", F.lit(0)).alias("_cursor"))
    collected = latest_of(t, served).where((F.col("date") < clock) & (F.col("id") > F.col("_cursor"))).drop("_cursor")
    extend_pseudonym_map(spark, root, privacy.originals(collected, ["from_user_id"]), key)
    stored = write_snapshot(privacy.pseudonymise(collected, ["from_user_id"], key), f"{out}/messages")
    write_snapshot(forward.join(parents, "linking_channel_id", "left_semi"), f"{out}/message_forward_links")
    write_snapshot(link.join(parents, "linking_channel_id", "left_semi"), f"{out}/message_url_links")

    found = campaign.discovered_rows(final.join(reg.select("id"), "id", "left_anti"), kinds, directory, recommended)
    extended = registry.append_new(reg, found)
    nodes = extended.select("id", F.col("distance_from_core").alias("distance"))
    distances = graph.settled_distances(nodes, kinds.select(*graph.EDGE_COLUMNS).distinct(), f"{out}/distances")
    last_read = stored.groupBy(F.col("channel_id").alias("id")).agg(F.max("id").alias("_last"))
    updated = (
        extended.drop("distance_from_core", *registry.COUNTER_COLUMNS)
        .join(distances.withColumnRenamed("distance", "distance_from_core"), "id", "left")
        .join(campaign.counted_parents(kinds), "id", "left")
        .join(mine.select("id", "serves", "registered"), "id", "left")
        .join(last_read, "id", "left")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in registry.COUNTER_COLUMNS})
        .withColumns({
            "served": F.coalesce("serves", F.lit(False)),
            "discovered": ~F.coalesce("registered", F.lit(False)),
            "last_queried_message_id": F.greatest(F.coalesce("last_queried_message_id", F.lit(0)), "_last"),
        })
        .withColumn("messages_last_queried_at", F.when(F.col("served"), clock).otherwise(F.col("messages_last_queried_at")))
    )
    scored = updated.withColumn(
        "collection_priority", F.when(F.col("channel_last_queried_at").isNotNull(), registry.score_channels(updated, clock)).cast("decimal(10,9)")
    )
    result = write_snapshot(scored.drop("serves", "registered", "_last"), f"{out}/campaign")
    write_json_records(records.encode_records(result.where("discovered").drop("served", "discovered")), f"{out}/events/telegram.chans_to_query")
    write_snapshot(registry.as_registry_rows(result), f"{out}/channels_to_query")
    write_snapshot(registry.update_requery_queue(t.queue(), registry.stale_channels(reg, clock), result.where("served")), f"{out}/channels_to_requery")
    return result.select(
        "id", "discovered", "served", "distance_from_core", "nr_forwarding_channels", "nr_linking_channels", "nr_recommending_channels",
        "collection_priority", "last_queried_message_id", "messages_last_queried_at",
    )


def latest_of(t: Tables, chosen: DataFrame) -> DataFrame:
    """The current messages of the ``chosen`` channels (channel_id), with their other columns."""
    own = t.messages().join(chosen.select("channel_id"), "channel_id", "left_semi")
    return messages.latest_versions(own).join(chosen, "channel_id")


def channel_profiling(spark: SparkSession, root: str, key: str = DEFAULT_KEY, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Discovery events to profiled, scored registry rows; returns the profiled rows.

    Only the channels that events name and their linked chats are looked up and exported; all
    other channels keep their registry rows.
    """
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "channel_profiling")
    clock = now_col(now)
    events, rejects = records.decode_discovery_events(t.records().where(F.col("topic") == "telegram.chans_to_query"))
    rejects.write.parquet(f"{out}/rejects")
    firsts = events.where(F.col("access_hash").isNotNull()).groupBy("id").agg(
        F.min(F.struct("partition", "offset", "access_hash", "username", "search_keyword", "search_topic", "language_code")).alias("e"),
        F.min("distance_from_core").alias("distance_from_core"),
    ).select("id", "e.access_hash", "e.username", "e.search_keyword", "e.search_topic", "e.language_code", "distance_from_core")
    discovered = write_snapshot(firsts, f"{out}/discovered")
    known = registry.append_new(t.registry(), discovered)
    named = known.join(discovered.select("id"), "id", "left_semi").withColumn("channel_last_queried_at", clock)
    chats = channels.expand_linked_chats(named, t.directory(), DEFAULT_RUN_ID).groupBy(F.col("chat_id").alias("id")).agg(
        F.min("distance_from_core").alias("distance_from_core"), *[F.max(c).alias(c) for c in registry.COUNTER_COLUMNS]
    )
    reg = write_snapshot(
        registry.append_new(known, chats.join(t.directory().select("id", "access_hash"), "id")), f"{out}/registry_with_events"
    )
    ids = write_snapshot(discovered.select("id").union(chats.select("id")).distinct(), f"{out}/profiled")
    channel_ids = ids.withColumnRenamed("id", "channel_id")
    own = reg.join(ids, "id", "left_semi")
    directory = t.directory().join(ids, "id", "left_semi")
    cur = messages.latest_versions(
        t.messages().join(channel_ids, "channel_id", "left_semi"), ["content_type", "captured_at", "views"]
    )
    recommended = t.recommendations().join(channel_ids, "channel_id", "left_semi")

    refreshed = channels.refresh_channel_metadata(own, directory, channels.message_counts(cur), clock)
    model = language.train_language_model(t.documents())
    langs = language.predict_language(model, directory.select("id", "title", "about"), language.channel_text(directory))
    rec_stats = edges.recommendation_stats(t.recommendations()).select(F.col("channel_id").alias("id"), "nr_recommending_channels")
    updated = (
        registry.upsert(own, refreshed.drop("lookup_ok")).drop("nr_recommending_channels")
        .join(langs.select("id", F.upper("predicted_lang").alias("detected")), "id", "left")
        .join(rec_stats, "id", "left")
        .withColumn("language_code", F.coalesce("detected", "language_code"))
        .withColumn("nr_recommending_channels", F.coalesce("nr_recommending_channels", F.lit(0)))
    )
    scored = registry.as_registry_rows(updated.withColumn("collection_priority", registry.score_channels(updated, clock)))
    profiled = write_snapshot(scored, f"{out}/profiled_channels")
    merged = registry.upsert(reg, profiled)
    write_snapshot(
        registry.append_new(merged, registry.discover_from_recommendations(recommended, merged)), f"{out}/channels_to_query"
    )

    counts = cur.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(F.col("content_type") == "photo").alias("photo_count"),
        F.count_if(F.col("content_type") == "video").alias("video_count"),
    )
    snaps = channels.channel_snapshots(profiled, directory, t.participants(), recommended, counts, key, DEFAULT_RUN_ID)
    snaps.write.json(f"{out}/raw_channel_metadata")
    flat = channels.flatten_channels(profiled, directory, t.participants(), recommended, DEFAULT_RUN_ID)
    private = channels.private_channel_rows(profiled, directory, clock, DEFAULT_RUN_ID)
    flat.unionByName(private, allowMissingColumns=True).write.parquet(f"{out}/channel_metadata")
    log = collection.query_log(
        profiled,
        spark.createDataFrame([], "channel_id bigint, window_index int, window_start timestamp, window_end timestamp"),
        spark.createDataFrame([], "channel_id bigint, window_index int, message_offset_id int"),
        DEFAULT_OWNER, DEFAULT_RUN_ID, f"{out}/raw_channel_metadata",
    )
    write_json_records(records.encode_records(log, "query_id"), f"{out}/events/telegram.queries")
    return profiled


def snapshot_discovered_channels(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, owner: str = DEFAULT_OWNER, key: str = DEFAULT_KEY
) -> DataFrame:
    """Profile only the channels that discovery events name, and their linked chats.

    Extends the pseudonym map, writes one nested record per chat with pseudonymous members, and marks these
    chats as queried in a new registry snapshot.  Returns the records.
    """
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "snapshot_discovered_channels")
    directory = t.directory()
    events, _ = records.decode_discovery_events(t.records().where(F.col("topic") == "telegram.chans_to_query"))
    chats = write_snapshot(channels.chats_to_profile(events, directory), f"{out}/profiled")
    viewable = chats.join(directory.where("can_view_participants").select("id"), "id", "left_semi").withColumnRenamed("id", "channel_id")
    members = channels.latest_members(t.participants().join(viewable, "channel_id", "left_semi"))
    extend_pseudonym_map(spark, root, privacy.originals(members, privacy.PARTICIPANT_FIELDS), key)
    profiles = channels.nested_profiles(
        chats, directory, privacy.pseudonymise(members, privacy.PARTICIPANT_FIELDS, key), t.recommendations(), owner
    )
    stored = write_snapshot(profiles, f"{out}/raw_channel_metadata")
    known = registry.append_new(t.registry(), stored.select(F.col("channel_id").alias("id"), "access_hash", "username", "data_owner"))
    write_snapshot(registry.upsert(known, chats.withColumn("channel_last_queried_at", now_col(now))), f"{out}/channels_to_query")
    return stored


def comment_triage_run(spark: SparkSession, root: str, region: str = "IT", k: int = 50, min_likes: int = 1) -> DataFrame:
    """Route, label, thumbnail, unify, archive and count the comments of the top videos."""
    ensure_utc(spark)
    t = Tables(spark, root)
    out = new_output_dir(spark, "comment_triage_run")
    formatted = comments.format_comments(t.comments())
    top = comments.top_videos(t.videos(), region, k)
    chosen = write_snapshot(formatted.join(F.broadcast(top.select("video_id")), "video_id", "left_semi"), f"{out}/comments")
    routes = write_snapshot(comments.route_comments(chosen, t.keywords(), min_likes), f"{out}/routes", ["route"])

    labels = comments.latest_labels(t.comment_labels()).where(F.col("label") != "unsure")
    training = labels.join(formatted.select("comment_id", "text"), "comment_id")
    model = moderation.train_hate_model(training)
    targets = routes.where(F.col("route").isin(comments.LABELLED_ROUTES)).select("comment_id").distinct()
    labelled = write_snapshot(
        moderation.score_comments(model, chosen.join(targets, "comment_id", "left_semi")).select(
            "uuid", "comment_id", "video_id", "label", "score"
        ),
        f"{out}/labelled",
    )
    best = comments.best_thumbnails(t.thumbnails())
    store_files(best.join(chosen.select("video_id").distinct(), "video_id", "left_semi"),
                f"{out}/thumbnails", "thumbnail_sha256", "content", ".jpg").write.parquet(f"{out}/thumbnail_files")
    thumbnailed = comments.attach_thumbnails(chosen, best)
    unified = comments.unify_by_uuid(labelled.select("uuid", "comment_id", "video_id", "label"), thumbnailed)
    archived = archive_csv(unified, f"{out}/archive_csv")
    return comments.count_hate_speech(archived)
