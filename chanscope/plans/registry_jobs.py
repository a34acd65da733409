"""Runnable registry jobs: keyword seeding, discovery feeds, queueing, ranking, scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import edges, graph, registry
from chanscope.operators.ranking import global_rank
from chanscope.plans import graph_jobs
from chanscope.plans.graph_jobs import CHANNEL_LINKS_SQL, CURRENT_MESSAGES_SQL, RESOLVE_LINK_TARGETS_SQL
from chanscope.plans.common import DEFAULT_NOW, DEFAULT_OWNER, DEFAULT_RUN_ID, now_col
from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources import records
from chanscope.sources.state import write_json_records, write_snapshot
from chanscope.sources.tables import Tables

NORMALISE_KEYWORDS_SQL = """
SELECT keyword_id, keyword,
       CASE lower(lang) WHEN 'english' THEN 'EN' WHEN 'french' THEN 'FR' WHEN 'spanish' THEN 'ES'
                        WHEN 'german' THEN 'DE' WHEN 'greek' THEN 'EL' WHEN 'italian' THEN 'IT'
                        WHEN 'polish' THEN 'PL' WHEN 'romanian' THEN 'RO' END AS language_code,
       data_owner, topic
FROM search_keywords
WHERE lower(lang) IN ('english', 'french', 'spanish', 'german', 'greek', 'italian', 'polish', 'romanian')
"""

STALE_CHANNELS_SQL = """
SELECT id, access_hash, username, messages_last_queried_at, distance_from_core, collection_priority
FROM channels_to_query
WHERE messages_last_queried_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 DAY
"""

REQUERY_ORCHESTRATION_SQL = f"""
SELECT id FROM channels_to_requery
UNION
SELECT id FROM ({STALE_CHANNELS_SQL})
"""

NEXT_CHANNELS_SQL = """
WITH candidates AS (
  SELECT r.id, r.access_hash, r.username, r.collection_priority,
         CASE WHEN q.id IS NOT NULL THEN 0 WHEN r.messages_last_queried_at IS NULL THEN 1 END AS tier
  FROM channels_to_query r LEFT JOIN (SELECT DISTINCT id FROM channels_to_requery) q ON q.id = r.id
)
SELECT CAST(row_number() OVER (ORDER BY tier, collection_priority NULLS LAST, id) AS INTEGER) AS rank,
       id, access_hash, username, CAST(tier AS INTEGER) AS tier, collection_priority
FROM candidates WHERE tier IS NOT NULL
ORDER BY rank LIMIT 1
"""

COLLECTION_QUEUE_RANKING_SQL = f"""
WITH queue AS ({REQUERY_ORCHESTRATION_SQL}),
candidates AS (
  SELECT r.id, r.collection_priority,
         CASE WHEN q.id IS NOT NULL THEN 0 WHEN r.messages_last_queried_at IS NULL THEN 1 END AS tier
  FROM channels_to_query r LEFT JOIN queue q ON q.id = r.id
)
SELECT CAST(row_number() OVER (ORDER BY tier, collection_priority NULLS LAST, id) AS BIGINT) AS rank,
       id, CAST(tier AS INTEGER) AS tier, collection_priority
FROM candidates WHERE tier IS NOT NULL
"""

SCORE_CHANNELS_SQL = """
WITH v AS (
  SELECT id,
         CASE WHEN language_code IN ('EN','FR','ES','DE','EL','IT','PL','RO') THEN 1e-3 ELSE 1.0 END AS w,
         CAST(coalesce(distance_from_core, 0) AS DOUBLE) AS d,
         CAST(coalesce(nr_forwarding_channels, 0) + coalesce(nr_recommending_channels, 0)
              + coalesce(nr_linking_channels, 0) AS DOUBLE) AS deg,
         CAST(coalesce(nr_participants, 0) AS DOUBLE) AS p,
         CAST(coalesce(nr_messages, 0) AS DOUBLE)
           / coalesce(greatest((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(created_at)) / 1e6 / 86400.0, 1.0), 1.0) AS rate
  FROM channels_to_query WHERE channel_last_queried_at IS NOT NULL
)
SELECT id, CAST(floor(w * ((1 + d) / (2 + d + deg)) * (1000.0 / (1000.0 + p)) * (5.0 / (5.0 + rate)) * 1e9 + 0.5) / 1e9
                AS DECIMAL(10, 9)) AS collection_priority
FROM v
"""


SEARCH_CHANNELS_SQL = """
WITH kw AS (SELECT DISTINCT keyword_id, keyword, lower(trim(keyword)) AS term
            FROM search_keywords WHERE length(trim(keyword)) > 0)
SELECT DISTINCT kw.keyword_id, kw.keyword, d.id, d.access_hash
FROM kw JOIN channel_directory d
  ON NOT d.is_private AND (contains(lower(d.title), kw.term) OR contains(coalesce(lower(d.username), ''), kw.term))
"""

DROP_KNOWN_CHANNELS_SQL = f"""
SELECT s.* FROM ({SEARCH_CHANNELS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM channels_to_query r WHERE r.id = s.id AND r.access_hash = s.access_hash)
"""

DISCOVER_FROM_FORWARDS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
fwd AS (SELECT DISTINCT channel_id AS parent_id, fwd_from_channel_id AS id FROM current_messages
        WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL
          AND channel_id IN (SELECT id FROM channels_to_query)),
found AS (SELECT f.id, count(DISTINCT f.parent_id) AS n, min(r.distance_from_core) + 1 AS d
          FROM fwd f JOIN channels_to_query r ON r.id = f.parent_id
          WHERE f.id NOT IN (SELECT id FROM channels_to_query) GROUP BY 1)
SELECT f.id, d.access_hash, CAST(NULL AS VARCHAR) AS username, CAST(f.n AS INTEGER) AS nr_forwarding_channels,
       0 AS nr_recommending_channels, 0 AS nr_linking_channels, CAST(f.d AS INTEGER) AS distance_from_core
FROM found f JOIN channel_directory d ON d.id = f.id AND NOT d.is_private
"""

DISCOVER_FROM_LINKS_SQL = f"""
WITH links AS ({CHANNEL_LINKS_SQL}),
resolved AS ({RESOLVE_LINK_TARGETS_SQL}),
ch AS (SELECT DISTINCT l.channel_id AS parent_id, r.linked_channel_id AS id
       FROM links l JOIN resolved r USING (linked_channel_username)
       WHERE r.resolved_by = 'directory' AND l.channel_id IN (SELECT id FROM channels_to_query)),
found AS (SELECT c.id, count(DISTINCT c.parent_id) AS n, min(r.distance_from_core) + 1 AS d
          FROM ch c JOIN channels_to_query r ON r.id = c.parent_id GROUP BY 1)
SELECT f.id, d.access_hash, lower(d.username) AS username, 0 AS nr_forwarding_channels, 0 AS nr_recommending_channels,
       CAST(f.n AS INTEGER) AS nr_linking_channels, CAST(f.d AS INTEGER) AS distance_from_core
FROM found f JOIN channel_directory d ON d.id = f.id
"""

DISCOVER_FROM_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT * FROM channel_recommendations
           WHERE channel_id IN (SELECT id FROM channels_to_query)
             AND recommended_id NOT IN (SELECT id FROM channels_to_query)),
found AS (SELECT s.recommended_id AS id, count(DISTINCT s.channel_id) AS n,
                 (array_agg(s.recommended_access_hash ORDER BY s.seen_at DESC, s.recommended_access_hash DESC))[1] AS h,
                 min(r.distance_from_core) + 1 AS d
          FROM s JOIN channels_to_query r ON r.id = s.channel_id GROUP BY 1)
SELECT id, h AS access_hash, CAST(NULL AS VARCHAR) AS username, 0 AS nr_forwarding_channels,
       CAST(n AS INTEGER) AS nr_recommending_channels, 0 AS nr_linking_channels, CAST(d AS INTEGER) AS distance_from_core
FROM found
"""


# Mapped keyword rows matching public directory channels (the seed hits).
_SEED_HITS_SQL = """
SELECT kw.keyword_id, kw.keyword, kw.topic,
       CASE lower(kw.lang) WHEN 'english' THEN 'EN' WHEN 'french' THEN 'FR' WHEN 'spanish' THEN 'ES'
                           WHEN 'german' THEN 'DE' WHEN 'greek' THEN 'EL' WHEN 'italian' THEN 'IT'
                           WHEN 'polish' THEN 'PL' WHEN 'romanian' THEN 'RO' END AS language_code,
       d.id, d.access_hash
FROM (SELECT DISTINCT * FROM search_keywords) kw JOIN channel_directory d
  ON NOT d.is_private AND length(trim(kw.keyword)) > 0
 AND (contains(lower(d.title), lower(trim(kw.keyword))) OR contains(coalesce(lower(d.username), ''), lower(trim(kw.keyword))))
WHERE lower(kw.lang) IN ('english', 'french', 'spanish', 'german', 'greek', 'italian', 'polish', 'romanian')
"""

# Seed rows without the run-specific query id and producer.
SEED_ROWS_WITHOUT_IDS_SQL = f"""
SELECT keyword_id, id, access_hash, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS search_date, 'owner_a' AS data_owner,
       keyword AS search_keyword, topic AS search_topic, language_code, 0 AS distance_from_core
FROM ({_SEED_HITS_SQL})
"""

# New seeds per channel id (lowest keyword_id, then keyword), without the query id.
KEYWORD_SEED_DISCOVERY_WITHOUT_IDS_SQL = f"""
WITH hits AS ({_SEED_HITS_SQL}),
fresh AS (SELECT * FROM hits WHERE id NOT IN (SELECT id FROM channels_to_query)
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY keyword_id NULLS LAST, keyword NULLS LAST) = 1)
SELECT id, access_hash, CAST(NULL AS VARCHAR) AS username, 'owner_a' AS data_owner,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS search_date, keyword AS search_keyword, topic AS search_topic,
       language_code, 0 AS distance_from_core, 0 AS nr_forwarding_channels, 0 AS nr_recommending_channels,
       0 AS nr_linking_channels, 0 AS last_queried_message_id
FROM fresh
"""


MERGE_DISCOVERIES_SQL = f"""
WITH seeds AS ({KEYWORD_SEED_DISCOVERY_WITHOUT_IDS_SQL}),
l AS ({DISCOVER_FROM_LINKS_SQL}),
f AS ({DISCOVER_FROM_FORWARDS_SQL}),
r AS ({DISCOVER_FROM_RECOMMENDATIONS_SQL}),
u AS (
  SELECT id, access_hash, username, search_keyword, search_topic, language_code, distance_from_core,
         0 AS nf, 0 AS nr, 0 AS nl, 0 AS rk, 'keyword' AS source FROM seeds
  UNION ALL SELECT id, access_hash, username, NULL, NULL, NULL, distance_from_core,
         nr_forwarding_channels, nr_recommending_channels, nr_linking_channels, 1, 'link' FROM l
  UNION ALL SELECT id, access_hash, username, NULL, NULL, NULL, distance_from_core,
         nr_forwarding_channels, nr_recommending_channels, nr_linking_channels, 2, 'forward' FROM f
  UNION ALL SELECT id, access_hash, username, NULL, NULL, NULL, distance_from_core,
         nr_forwarding_channels, nr_recommending_channels, nr_linking_channels, 3, 'recommendation' FROM r
)
SELECT id, first(access_hash ORDER BY rk) AS access_hash, first(username ORDER BY rk) AS username,
       first(search_keyword ORDER BY rk) AS search_keyword, first(search_topic ORDER BY rk) AS search_topic,
       first(language_code ORDER BY rk) AS language_code, CAST(min(distance_from_core) AS INTEGER) AS distance_from_core,
       CAST(max(nf) AS INTEGER) AS nr_forwarding_channels, CAST(max(nr) AS INTEGER) AS nr_recommending_channels,
       CAST(max(nl) AS INTEGER) AS nr_linking_channels, first(source ORDER BY rk) AS source
FROM u GROUP BY id
"""


RENAMED_USERNAMES_SQL = """
SELECT r.id, r.username AS stored_username, d.username AS current_username
FROM channels_to_query r JOIN channel_directory d ON d.id = r.id
WHERE d.username IS NOT NULL AND lower(r.username) IS DISTINCT FROM lower(d.username)
"""


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def normalise_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword rows with a project language code; unknown languages are dropped."""
    return registry.normalise_keywords(_t(spark, root).keywords())


def search_channels(spark: SparkSession, root: str) -> DataFrame:
    """Directory channels matching each keyword by case-insensitive substring."""
    t = _t(spark, root)
    return registry.search_channels(t.keywords(), t.directory())


def seed_rows(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One registry row per keyword hit at distance 0."""
    t = _t(spark, root)
    return registry.seed_rows(t.keywords(), t.directory(), now_col(now), DEFAULT_OWNER, DEFAULT_RUN_ID)


def drop_known_channels(spark: SparkSession, root: str) -> DataFrame:
    """Keyword hits whose (id, access_hash) pair is not registered."""
    t = _t(spark, root)
    return registry.drop_known_channels(registry.search_channels(t.keywords(), t.directory()), t.registry())


def keyword_seed_discovery(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Keywords to new seeds: search, drop registered ids, register, announce.

    Writes the registry with the new seeds appended as a new snapshot, one
    discovery event per new seed and an ``init_done`` status signal.  Returns the
    new seeds.
    """
    t = _t(spark, root)
    out = new_output_dir(spark, "keyword_seed_discovery")
    seeds = registry.seed_rows(t.keywords(), t.directory(), now_col(now), DEFAULT_OWNER, DEFAULT_RUN_ID)
    new = write_snapshot(registry.new_seed_registry_rows(seeds, t.registry()), f"{out}/new_seeds")
    write_snapshot(registry.append_new(t.registry(), new), f"{out}/channels_to_query")
    events = new.withColumn("producer", F.concat(F.lit("channels_to_query."), F.col("query_id")))
    write_json_records(records.encode_records(events), f"{out}/events/telegram.chans_to_query")
    write_json_records(records.control_signal(spark, "init_done"), f"{out}/events/telegram.keywords")
    return new


def _registered_links(link_edges: DataFrame) -> DataFrame:
    return link_edges.select(F.col("linking_channel_id").alias("channel_id"), "linked_channel_username")


def register_and_announce(spark: SparkSession, t: Tables, found: DataFrame, name: str) -> DataFrame:
    """Write the registry with ``found`` appended and one discovery event per new channel.

    Returns the new channels as written.
    """
    out = new_output_dir(spark, name)
    stored = write_snapshot(found, f"{out}/discovered")
    write_snapshot(registry.append_new(t.registry(), stored), f"{out}/channels_to_query")
    write_json_records(records.encode_records(stored), f"{out}/events/telegram.chans_to_query")
    return stored


def discover_from_forwards(spark: SparkSession, root: str) -> DataFrame:
    """New public channels forwarded by registered channels; registers and announces them."""
    t, fwd, _, _ = graph_jobs.edge_tables(spark, root, "discover_from_forwards")
    found = registry.discover_from_forwards(fwd, t.registry(), t.directory())
    return register_and_announce(spark, t, found, "discover_from_forwards")


def discover_from_links(spark: SparkSession, root: str) -> DataFrame:
    """New channels linked by registered channels, resolved through the directory; registers them."""
    t, _, lnk, resolved = graph_jobs.edge_tables(spark, root, "discover_from_links")
    found = registry.discover_from_links(_registered_links(lnk), resolved, t.registry(), t.directory())
    return register_and_announce(spark, t, found, "discover_from_links")


def discover_from_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """New channels recommended by registered channels; registers and announces them."""
    t = _t(spark, root)
    found = registry.discover_from_recommendations(t.recommendations(), t.registry())
    return register_and_announce(spark, t, found, "discover_from_recommendations")


def merge_discoveries(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The four discovery feeds as one new registry row per channel id."""
    t, fwd, lnk, resolved = graph_jobs.edge_tables(spark, root, "merge_discoveries")
    reg = t.registry()
    seeds = registry.first_seed_per_channel(
        registry.drop_known_channels(
            registry.seed_rows(t.keywords(), t.directory(), now_col(now), DEFAULT_OWNER, DEFAULT_RUN_ID),
            reg, ["id"],
        )
    )
    return registry.merge_discoveries(
        seeds,
        registry.discover_from_links(_registered_links(lnk), resolved, reg, t.directory()),
        registry.discover_from_forwards(fwd, reg, t.directory()),
        registry.discover_from_recommendations(t.recommendations(), reg),
    )


def stale_channels(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Registered channels last collected more than one day before now."""
    return registry.stale_channels(_t(spark, root).registry(), now_col(now))


def requery_queue(t: Tables, now: datetime = DEFAULT_NOW) -> DataFrame:
    return registry.requeue_stale(t.queue(), registry.stale_channels(t.registry(), now_col(now)))


def requery_orchestration(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Queue every stale channel, keeping queued ids; writes the queue as a new snapshot."""
    t = _t(spark, root)
    out = new_output_dir(spark, "requery_orchestration")
    return write_snapshot(requery_queue(t, now), f"{out}/channels_to_requery")


def next_channels(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The next channel to collect: queued first, then never collected, by priority."""
    t = _t(spark, root)
    return registry.next_channels(t.registry(), t.queue(), k)


def collection_queue_ranking(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every candidate channel in collection order after queueing stale channels."""
    t = _t(spark, root)
    candidates = registry.collection_candidates(t.registry(), requery_queue(t, now)).select(
        "id", "tier", "collection_priority"
    )
    ranked = global_rank(candidates, registry.collection_order(), new_output_dir(spark, "collection_queue_ranking"))
    return ranked.select("rank", "id", "tier", "collection_priority")


def score_channels(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Collection priority of every profiled registry row from its stored values."""
    reg = _t(spark, root).registry().where(F.col("channel_last_queried_at").isNotNull())
    return reg.select("id", registry.score_channels(reg, now_col(now)).alias("collection_priority"))


def _in_degrees(spark: SparkSession, root: str, name: str):
    t, fwd, lnk, _ = graph_jobs.edge_tables(spark, root, name)
    rec = edges.recommendation_stats(t.recommendations())
    pairs = graph.parent_child_edges(fwd, lnk, t.recommendations())
    return t, edges.forwarding_in_degree(fwd), edges.linking_in_degree(lnk), rec, pairs


def rescore_channels(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """New in-degrees and one-hop distance; priority recomputed only where they changed."""
    t, fwd, lnk, rec, pairs = _in_degrees(spark, root, "rescore_channels")
    reg = t.registry()
    distances = graph.relax_distance(reg, pairs)
    return registry.rescore_channels(reg, fwd, lnk, rec, distances, now_col(now))


def rebuild_registry_metrics(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """In-degrees, shortest seed distance and priority of every registered channel, from the facts.

    Writes the rebuilt registry as a new snapshot and returns the derived metrics.
    """
    t, fwd, lnk, rec, pairs = _in_degrees(spark, root, "rebuild_registry_metrics")
    reg = t.registry()
    out = new_output_dir(spark, "rebuild_registry_metrics")
    seeds = reg.where(F.col("search_keyword").isNotNull()).select("id")
    dist = graph.snowball(seeds, pairs, f"{out}/snowball").withColumnRenamed("distance", "new_distance")
    rebuilt_cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in registry.COUNTER_COLUMNS}
    base = reg.drop(*registry.COUNTER_COLUMNS, "distance_from_core", "collection_priority")
    joined = (
        base.join(fwd.withColumnRenamed("channel_id", "id"), "id", "left")
        .join(lnk.withColumnRenamed("channel_id", "id"), "id", "left")
        .join(rec.select(F.col("channel_id").alias("id"), "nr_recommending_channels"), "id", "left")
        .join(dist, "id", "left")
        .withColumns(rebuilt_cols)
        .withColumn("distance_from_core", F.col("new_distance").cast("int"))
    )
    scored = joined.withColumn(
        "collection_priority",
        F.when(F.col("channel_last_queried_at").isNotNull(), registry.score_channels(joined, now_col(now))),
    )
    snapshot = write_snapshot(registry.as_registry_rows(scored), f"{out}/channels_to_query")
    return snapshot.select("id", *registry.COUNTER_COLUMNS, "distance_from_core", "collection_priority")


def renamed_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Registered channels whose stored username is outdated, with the current name."""
    t = _t(spark, root)
    return registry.renamed_usernames(t.registry(), t.directory())
