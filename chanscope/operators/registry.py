"""The registry of channels: seeding, discovery, upserts, queueing and ranking.

The registry (``channels_to_query``) has one row per channel id.  New channels
arrive from four feeds: keyword search hits (seeds, distance 0) and the forward,
link and recommendation edges of channels already registered (distance of the
parent plus one).  Registry updates are set-based joins that produce a new
snapshot; the snapshot being read is never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.hashing import uuid_text
from chanscope.functions.scoring import PRIORITY_TYPE, priority
from chanscope.operators.matching import match_terms, normalised_terms
from chanscope.sources.tables import REGISTRY_COLUMNS, REGISTRY_FIELDS, REGISTRY_ZERO_DEFAULTS

# Language names accepted in keyword rows (lower case) and their project codes.
LANGUAGE_CODES = {
    "english": "EN",
    "french": "FR",
    "spanish": "ES",
    "german": "DE",
    "greek": "EL",
    "italian": "IT",
    "polish": "PL",
    "romanian": "RO",
}

COUNTER_COLUMNS = ["nr_forwarding_channels", "nr_recommending_channels", "nr_linking_channels"]


REGISTRY_TYPES = dict(REGISTRY_FIELDS)


def normalise_keywords(keywords: DataFrame) -> DataFrame:
    """Keyword rows whose language name (lower-cased, not trimmed) is a project language."""
    mapping = F.create_map(*[F.lit(x) for kv in LANGUAGE_CODES.items() for x in kv])
    code = F.try_element_at(mapping, F.lower("lang"))
    return keywords.select(
        "keyword_id", "keyword", code.alias("language_code"), "data_owner", "topic"
    ).where(F.col("language_code").isNotNull())


def search_channels(keywords: DataFrame, directory: DataFrame) -> DataFrame:
    """Public directory channels whose title or username contains a keyword, ignoring case.

    One row per distinct (keyword_id, keyword, channel id); the keyword is kept as stored.
    """
    terms = normalised_terms(keywords.select("keyword_id", "keyword").distinct(), "keyword")
    public = directory.where(~F.col("is_private")).select("id", "access_hash", "title", "username")
    return (
        match_terms(public, ["title", "username"], terms)
        .select("keyword_id", "keyword", "id", "access_hash")
        .distinct()
    )


def keyword_query_id(run_id: str, keyword_id: Column, keyword: Column) -> Column:
    """One text id per keyword row and run, shared by all its hits."""
    return uuid_text("keyword", run_id, F.to_json(F.array(keyword_id, keyword)))


def _keyword_rows(keywords: DataFrame) -> DataFrame:
    """Mapped keyword rows, one per (keyword_id, keyword); exact repeats collapse."""
    mapped = normalise_keywords(keywords)
    return mapped.groupBy("keyword_id", "keyword").agg(
        F.min(F.struct("language_code", "topic")).alias("_k")
    ).select("keyword_id", "keyword", "_k.language_code", "_k.topic")


def seed_rows(keywords: DataFrame, directory: DataFrame, now: Column, owner: str, run_id: str) -> DataFrame:
    """One registry row per keyword hit at distance 0, with the discovery event's producer."""
    kw = _keyword_rows(keywords)
    hits = search_channels(kw.select("keyword_id", "keyword"), directory)
    qid = keyword_query_id(run_id, F.col("keyword_id"), F.col("keyword"))
    # Keyword rows may lack an id, and their hits are seeds all the same.
    same = F.col("h.keyword_id").eqNullSafe(F.col("k.keyword_id")) & F.col("h.keyword").eqNullSafe(F.col("k.keyword"))
    rows = hits.alias("h").join(kw.alias("k"), same).select("h.*", "k.language_code", "k.topic")
    return rows.select(
        "keyword_id",
        "id",
        "access_hash",
        qid.alias("query_id"),
        now.alias("search_date"),
        F.lit(owner).alias("data_owner"),
        F.col("keyword").alias("search_keyword"),
        F.col("topic").alias("search_topic"),
        "language_code",
        F.lit(0).alias("distance_from_core"),
        F.concat(F.lit("channels_to_query."), qid).alias("producer"),
    )


def drop_known_channels(candidates: DataFrame, registry: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Candidates not yet registered, compared on ``on`` (the id and access hash pair by default)."""
    keys = on or ["id", "access_hash"]
    return candidates.join(registry.select(*keys), keys, "left_anti").select(*candidates.columns)


def first_seed_per_channel(seeds: DataFrame) -> DataFrame:
    """Per channel id, the seed of the lowest keyword_id, then the lowest keyword."""
    cols = [c for c in seeds.columns if c not in ("id",)]
    order = F.struct(
        F.col("keyword_id").isNull().alias("_k0"), F.col("keyword_id").alias("_k1"),
        F.col("search_keyword").isNull().alias("_k2"), F.col("search_keyword").alias("_k3"), *cols,
    )
    return seeds.groupBy("id").agg(F.min(order).alias("_s")).select("id", *[F.col(f"_s.{c}").alias(c) for c in cols])


def new_seed_registry_rows(seeds: DataFrame, registry: DataFrame) -> DataFrame:
    """Seeds whose id is not registered, one per id, shaped as registry rows."""
    fresh = first_seed_per_channel(drop_known_channels(seeds, registry, ["id"]))
    return fresh.select(
        "id", "access_hash", F.lit(None).cast("string").alias("username"), "data_owner", "search_date",
        "query_id", "search_keyword", "search_topic", "language_code",
        F.lit(0).alias("distance_from_core"),
        *[F.lit(0).alias(c) for c in COUNTER_COLUMNS],
        F.lit(0).alias("last_queried_message_id"),
    )


def _parent_distances(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("id").alias("parent_id"), F.col("distance_from_core").alias("parent_distance"))


def _discovered(children: DataFrame, counter: str) -> DataFrame:
    """Per new child: distinct registered parents and 1 + min parent distance."""
    return children.groupBy("id").agg(
        F.count_distinct("parent_id").cast("int").alias(counter),
        (F.min("parent_distance") + 1).cast("int").alias("distance_from_core"),
    )


def _shape(df: DataFrame, counter: str) -> DataFrame:
    counters = [F.col(c) if c == counter else F.lit(0).alias(c) for c in COUNTER_COLUMNS]
    return df.select("id", "access_hash", F.col("username").cast("string"), *counters, "distance_from_core")


def discover_from_forwards(forwards: DataFrame, registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Unregistered, public directory channels forwarded by registered channels.

    ``forwards`` has (linking_channel_id, linked_channel_id) per forwarded message.
    """
    parents = _parent_distances(registry)
    children = (
        forwards.select(F.col("linking_channel_id").alias("parent_id"), F.col("linked_channel_id").alias("id"))
        .distinct()
        .join(parents, "parent_id")
        .join(registry.select("id"), "id", "left_anti")
    )
    public = directory.where(~F.col("is_private")).select("id", "access_hash")
    found = _discovered(children, "nr_forwarding_channels").join(public, "id")
    return _shape(found.withColumn("username", F.lit(None)), "nr_forwarding_channels")


def discover_from_links(links: DataFrame, resolved: DataFrame, registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Channels reached by links whose names resolve only through the directory.

    ``links`` has (channel_id, linked_channel_username) per message and name.
    """
    parents = _parent_distances(registry)
    new_names = resolved.where(F.col("resolved_by") == "directory").select(
        "linked_channel_username", F.col("linked_channel_id").alias("id")
    )
    children = (
        links.select(F.col("channel_id").alias("parent_id"), "linked_channel_username")
        .distinct()
        .join(parents, "parent_id")
        .join(new_names, "linked_channel_username")
        .select("parent_id", "id", "parent_distance")
    )
    names = directory.select("id", "access_hash", F.lower("username").alias("username"))
    found = _discovered(children, "nr_linking_channels").join(names, "id")
    return _shape(found, "nr_linking_channels")


def discover_from_recommendations(recommendations: DataFrame, registry: DataFrame) -> DataFrame:
    """Unregistered channels recommended by registered channels; no resolution needed.

    The access hash comes from the latest sighting (ties: largest hash).
    """
    parents = _parent_distances(registry)
    sightings = (
        recommendations.withColumnRenamed("channel_id", "parent_id")
        .join(parents, "parent_id")
        .withColumnRenamed("recommended_id", "id")
        .join(registry.select("id"), "id", "left_anti")
    )
    found = sightings.groupBy("id").agg(
        F.count_distinct("parent_id").cast("int").alias("nr_recommending_channels"),
        (F.min("parent_distance") + 1).cast("int").alias("distance_from_core"),
        F.max(F.struct("seen_at", "recommended_access_hash")).alias("_latest"),
    )
    found = found.withColumn("access_hash", F.col("_latest.recommended_access_hash")).withColumn(
        "username", F.lit(None)
    )
    return _shape(found, "nr_recommending_channels")


FEED_ORDER = ["keyword", "link", "forward", "recommendation"]
SEARCH_COLUMNS = ["search_keyword", "search_topic", "language_code"]


def merge_discoveries(seeds: DataFrame, links: DataFrame, forwards: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One new registry row per id across the four feeds.

    Distance is the minimum over feeds and each counter comes from its own feed.
    Identity and search fields come from the first feed holding the id, in the
    order keyword, link, forward, recommendation; ``source`` names that feed.
    """
    seed_rows_ = seeds.select(
        "id", "access_hash", F.lit(None).cast("string").alias("username"), *SEARCH_COLUMNS,
        *[F.lit(0).alias(c) for c in COUNTER_COLUMNS], "distance_from_core",
    )
    feeds = []
    for rank, (name, df) in enumerate(zip(FEED_ORDER, [seed_rows_, links, forwards, recommendations])):
        shaped = df.select(
            "id", "access_hash", "username",
            *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in SEARCH_COLUMNS],
            *COUNTER_COLUMNS, "distance_from_core",
        ).withColumn("_rank", F.lit(rank)).withColumn("source", F.lit(name))
        feeds.append(shaped)
    union = feeds[0]
    for f in feeds[1:]:
        union = union.unionByName(f)
    first = F.min(F.struct("_rank", "access_hash", "username", *SEARCH_COLUMNS, "source"))
    return union.groupBy("id").agg(
        first.alias("_f"),
        F.min("distance_from_core").cast("int").alias("distance_from_core"),
        *[F.max(c).cast("int").alias(c) for c in COUNTER_COLUMNS],
    ).select(
        "id", "_f.access_hash", "_f.username", *[f"_f.{c}" for c in SEARCH_COLUMNS],
        "distance_from_core", *COUNTER_COLUMNS, "_f.source",
    )


def upsert(state: DataFrame, changes: DataFrame, key: str = "id", defaults: dict[str, object] | None = None) -> DataFrame:
    """Merge ``changes`` into ``state`` by ``key``.

    Present keys take the supplied columns (nulls included) and keep the rest.
    Absent keys take the supplied columns and ``defaults`` for the others (null when
    no default).  Keys only in ``state`` are unchanged.  Columns keep the order and
    types of ``state``.
    """
    defaults = defaults or {}
    supplied = [c for c in changes.columns if c != key]
    s = state.alias("s").withColumn("_in_state", F.lit(True))
    c = changes.alias("c").withColumn("_in_changes", F.lit(True))
    joined = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "full_outer")
    out = []
    for name, field in zip(state.columns, state.schema.fields):
        typ = field.dataType
        if name == key:
            col = F.coalesce(F.col(f"s.{key}"), F.col(f"c.{key}"))
        elif name in supplied:
            col = F.when(F.col("_in_changes").isNotNull(), F.col(f"c.{name}")).otherwise(F.col(f"s.{name}"))
        else:
            default = F.lit(defaults.get(name)).cast(typ)
            col = F.when(F.col("_in_state").isNotNull(), F.col(f"s.{name}")).otherwise(default)
        out.append(col.cast(typ).alias(name))
    return joined.select(*out)


def registry_defaults() -> dict[str, object]:
    return {c: 0 for c in REGISTRY_ZERO_DEFAULTS}


def as_registry_rows(df: DataFrame) -> DataFrame:
    """Shape rows as full registry rows: missing columns take the table defaults."""
    defaults = registry_defaults()
    cols = []
    for name in REGISTRY_COLUMNS:
        typ = REGISTRY_TYPES[name]
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(typ).alias(name))
    return df.select(*cols)


def append_new(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The registry plus rows for ids it does not hold yet."""
    fresh = as_registry_rows(new_rows).join(registry.select("id"), "id", "left_anti")
    return as_registry_rows(registry).unionByName(fresh)


def stale_channels(registry: DataFrame, now: Column, max_age_days: int = 1) -> DataFrame:
    """Channels last collected strictly more than ``max_age_days`` before ``now``."""
    cutoff = now - F.make_dt_interval(F.lit(max_age_days))
    return registry.where(F.col("messages_last_queried_at") < cutoff).select(
        "id", "access_hash", "username", "messages_last_queried_at", "distance_from_core", "collection_priority"
    )


def requeue_stale(queue: DataFrame, stale: DataFrame) -> DataFrame:
    """The queue plus stale ids, as a set; nothing is removed."""
    return queue.select("id").unionByName(stale.select("id")).distinct()


def update_requery_queue(queue: DataFrame, stale: DataFrame, served: DataFrame) -> DataFrame:
    """(queue union stale) minus the ids just served, as a set."""
    return requeue_stale(queue, stale).join(served.select("id").distinct(), "id", "left_anti")


def collection_candidates(registry: DataFrame, queue: DataFrame) -> DataFrame:
    """Registry rows to collect: tier 0 when queued, tier 1 when never collected."""
    queued = queue.select("id").distinct().withColumn("_queued", F.lit(True))
    tier = F.when(F.col("_queued").isNotNull(), F.lit(0)).when(
        F.col("messages_last_queried_at").isNull(), F.lit(1)
    )
    return (
        registry.join(queued, "id", "left")
        .withColumn("tier", tier.cast("int"))
        .where(F.col("tier").isNotNull())
        .drop("_queued")
    )


def collection_order() -> list[Column]:
    """Queued before never collected, then ascending priority (unknown last), then id."""
    return [F.col("tier").asc(), F.col("collection_priority").asc_nulls_last(), F.col("id").asc()]


def next_channels(registry: DataFrame, queue: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` channels in collection order, ranked 1..k."""
    order = collection_order()
    top = collection_candidates(registry, queue).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "access_hash", "username", "tier", "collection_priority",
    )


def score_channels(channels: DataFrame, now: Column, acty_slope: float = 5.0) -> Column:
    """The priority of each row from its language, counts, age, distance and in-degrees."""
    return priority(
        F.col("language_code"), F.col("nr_messages"), F.col("nr_participants"), F.col("created_at"),
        F.col("distance_from_core"), F.col("nr_forwarding_channels"), F.col("nr_recommending_channels"),
        F.col("nr_linking_channels"), now, acty_slope,
    )


def rescore_channels(registry: DataFrame, fwd: DataFrame, link: DataFrame, rec: DataFrame, distances: DataFrame, now: Column) -> DataFrame:
    """New in-degrees and distance; new priority only for touched, profiled rows."""
    new = (
        registry.select(
            "id", "channel_last_queried_at", "language_code", "nr_messages", "nr_participants", "created_at",
            "collection_priority",
            *[F.col(c).alias(f"old_{c}") for c in [*COUNTER_COLUMNS, "distance_from_core"]],
        )
        .join(fwd.withColumnRenamed("channel_id", "id"), "id", "left")
        .join(link.withColumnRenamed("channel_id", "id"), "id", "left")
        .join(rec.select(F.col("channel_id").alias("id"), "nr_recommending_channels"), "id", "left")
        .join(distances.select("id", "distance_from_core"), "id", "left")
    )
    for c in COUNTER_COLUMNS:
        new = new.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int"))
    touched = F.lit(False)
    for c in [*COUNTER_COLUMNS, "distance_from_core"]:
        touched = touched | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    new = new.withColumn("touched", touched)
    rescored = F.when(
        F.col("touched") & F.col("channel_last_queried_at").isNotNull(), score_channels(new, now)
    ).otherwise(F.col("collection_priority"))
    return new.select(
        "id", *COUNTER_COLUMNS, F.col("distance_from_core").cast("int"), "touched",
        rescored.cast(PRIORITY_TYPE).alias("collection_priority"),
    )


def renamed_usernames(registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Registered channels whose stored username no longer matches the platform's listing.

    Compared ignoring case; channels the listing does not hold, or lists without a
    public name, are left out.  ``current_username`` is the listing's name as
    displayed, ready to be written back with :func:`upsert`.
    """
    listed = directory.where(F.col("username").isNotNull()).select("id", F.col("username").alias("current_username"))
    return (
        registry.select("id", F.col("username").alias("stored_username"))
        .join(listed, "id")
        .where(~F.lower("stored_username").eqNullSafe(F.lower("current_username")))
    )
