"""Runnable graph jobs over a folder of collector tables.

Each function takes a session and the folder and returns a DataFrame.  The SQL
constants state the same results in plain SQL over the tables; the tests compare
the Spark jobs with them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import campaign, communities, edges, graph, influence, sharing
from chanscope.plans.common import current_messages
from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources.state import write_snapshot
from chanscope.sources.tables import Tables

# Forwards are known without the text, by far the widest column.
FORWARD_MESSAGE_COLUMNS = ["date", "is_service", "fwd_from_channel_id"]
EDGE_MESSAGE_COLUMNS = [*FORWARD_MESSAGE_COLUMNS, "text"]

# The current version of each message: latest capture, then most views, then the other columns in table order.
CURRENT_MESSAGES_SQL = """
current_messages AS (
  SELECT * FROM channel_messages
  QUALIFY row_number() OVER (PARTITION BY channel_id, id
                             ORDER BY captured_at DESC, views DESC NULLS LAST, date DESC, is_service DESC,
                               from_user_id DESC NULLS LAST, content_type DESC NULLS LAST, text DESC NULLS LAST,
                               fwd_from_channel_id DESC NULLS LAST, fwd_from_message_id DESC NULLS LAST,
                               fwd_date DESC NULLS LAST, reply_to_msg_id DESC NULLS LAST, forwards DESC NULLS LAST,
                               edit_date DESC NULLS LAST, service_action DESC NULLS LAST, web_page IS NOT NULL DESC,
                               web_page.page_id DESC NULLS LAST, web_page.url DESC NULLS LAST,
                               web_page.site_name DESC NULLS LAST, web_page.title DESC NULLS LAST,
                               web_page.description DESC NULLS LAST) = 1
)"""

FORWARD_EDGES_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id AS linking_channel_id, fwd_from_channel_id AS linked_channel_id,
       CAST(count(*) AS INTEGER) AS nr_messages,
       min(date) AS first_message_date, max(date) AS last_message_date
FROM current_messages
WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL
GROUP BY 1, 2
"""

FORWARD_LAG_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id AS linking_channel_id, fwd_from_channel_id AS linked_channel_id,
       CAST(count(*) AS INTEGER) AS nr_messages,
       median(epoch_us(date) - epoch_us(fwd_date)) / 1e6 AS median_delay_seconds
FROM current_messages
WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL AND fwd_date IS NOT NULL
GROUP BY 1, 2
"""

FORWARDING_IN_DEGREE_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT fwd_from_channel_id AS channel_id,
       CAST(count(DISTINCT channel_id) AS INTEGER) AS nr_forwarding_channels
FROM current_messages
WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL
GROUP BY 1
"""

MOST_FORWARDED_CHANNELS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
per_channel AS (
  SELECT fwd_from_channel_id AS id, count(DISTINCT channel_id) AS in_degree, count(*) AS messages
  FROM current_messages
  WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, messages DESC, id) AS INTEGER) AS rank,
       id, CAST(in_degree AS INTEGER) AS in_degree, CAST(messages AS BIGINT) AS messages
FROM per_channel
ORDER BY rank
LIMIT 20
"""

RECOMMENDATION_STATS_SQL = """
WITH pairs AS (SELECT DISTINCT channel_id, recommended_id FROM channel_recommendations),
ids AS (SELECT channel_id AS id FROM pairs UNION SELECT recommended_id FROM pairs),
lists AS (SELECT channel_id, list_sort(list(recommended_id)) AS recommended_channels FROM pairs GROUP BY 1),
counts AS (SELECT recommended_id, CAST(count(*) AS INTEGER) AS n FROM pairs GROUP BY 1)
SELECT ids.id AS channel_id,
       coalesce(lists.recommended_channels, CAST([] AS BIGINT[])) AS recommended_channels,
       coalesce(counts.n, 0) AS nr_recommending_channels
FROM ids LEFT JOIN lists ON lists.channel_id = ids.id LEFT JOIN counts ON counts.recommended_id = ids.id
"""


# Linked names per ordinary message (RE2 has no look-behind, so the character before
# the link is matched instead; a name ends on a character that cannot start a link).
CHANNEL_LINKS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
names AS (
  SELECT channel_id, id, date,
         list_distinct(list_transform(
           regexp_extract_all(text, '(?:^|[^\\pL\\pN_.\\-])[tT]\\.[mM][eE]/([A-Za-z0-9_]+)', 1), lambda x: lower(x))) AS ns
  FROM current_messages WHERE NOT is_service AND text IS NOT NULL
)
SELECT channel_id, id, date, unnest(ns) AS linked_channel_username FROM names
"""

EXTRACT_CHANNEL_LINKS_SQL = f"""
WITH links AS ({CHANNEL_LINKS_SQL})
SELECT channel_id, id, linked_channel_username FROM links
"""

RESOLVE_LINK_TARGETS_SQL = f"""
WITH links AS ({CHANNEL_LINKS_SQL}),
names AS (SELECT DISTINCT linked_channel_username AS n FROM links),
reg AS (SELECT lower(username) AS n, min(id) AS rid FROM channels_to_query WHERE username IS NOT NULL GROUP BY 1),
dir AS (SELECT lower(username) AS n, min(id) AS did FROM channel_directory
        WHERE NOT is_private AND username IS NOT NULL GROUP BY 1),
valid AS (SELECT n, regexp_full_match(n, '[a-z][a-z0-9_]{{4,31}}') AS ok FROM names)
SELECT v.n AS linked_channel_username,
       CASE WHEN v.ok THEN coalesce(reg.rid, dir.did) END AS linked_channel_id,
       CASE WHEN NOT v.ok THEN NULL
            WHEN reg.rid IS NOT NULL THEN 'registry'
            WHEN dir.did IS NOT NULL AND dir.did IN (SELECT id FROM channels_to_query) THEN 'renamed'
            WHEN dir.did IS NOT NULL THEN 'directory' END AS resolved_by
FROM valid v LEFT JOIN reg ON reg.n = v.n LEFT JOIN dir ON dir.n = v.n
"""

LINK_EDGES_SQL = f"""
WITH links AS ({CHANNEL_LINKS_SQL}),
resolved AS ({RESOLVE_LINK_TARGETS_SQL})
SELECT l.channel_id AS linking_channel_id, l.linked_channel_username, r.linked_channel_id,
       CAST(count(*) AS INTEGER) AS nr_messages, min(l.date) AS first_message_date, max(l.date) AS last_message_date
FROM links l JOIN resolved r USING (linked_channel_username)
GROUP BY 1, 2, 3
"""

LINKING_IN_DEGREE_SQL = f"""
WITH e AS ({LINK_EDGES_SQL})
SELECT linked_channel_id AS channel_id, CAST(count(DISTINCT linking_channel_id) AS INTEGER) AS nr_linking_channels
FROM e WHERE linked_channel_id IS NOT NULL GROUP BY 1
"""

GRAPH_EDGES_SQL = f"""
SELECT DISTINCT parent_id, child_id FROM (
  SELECT linking_channel_id AS parent_id, linked_channel_id AS child_id FROM ({FORWARD_EDGES_SQL})
  UNION ALL
  SELECT linking_channel_id, linked_channel_id FROM ({LINK_EDGES_SQL}) WHERE linked_channel_id IS NOT NULL
  UNION ALL
  SELECT channel_id, recommended_id FROM channel_recommendations
)
"""

RELAX_DISTANCE_SQL = f"""
WITH pairs AS ({GRAPH_EDGES_SQL}),
offered AS (
  SELECT p.child_id AS id, min(r.distance_from_core) + 1 AS offered
  FROM pairs p JOIN channels_to_query r ON r.id = p.parent_id AND r.distance_from_core IS NOT NULL
  WHERE p.child_id IN (SELECT id FROM channels_to_query)
  GROUP BY 1
)
SELECT r.id, CAST(CASE WHEN r.distance_from_core IS NULL THEN o.offered
                       WHEN o.offered IS NULL THEN r.distance_from_core
                       ELSE least(r.distance_from_core, o.offered) END AS INTEGER) AS distance_from_core
FROM channels_to_query r LEFT JOIN offered o ON o.id = r.id
"""


def _current(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    ensure_utc(spark)
    t = Tables(spark, root)
    return t, current_messages(t, EDGE_MESSAGE_COLUMNS)


def edge_tables(spark: SparkSession, root: str, name: str) -> tuple[Tables, DataFrame, DataFrame, DataFrame]:
    """Forward edges, link edges (resolved) and name resolution from one pass over the messages.

    The combined edge statistics are written once below the shared folder and read
    back, so the messages are scanned and shuffled once however many jobs use the
    edges.  ``name`` names the job writing them.
    """
    t, cur = _current(spark, root)
    stats = write_snapshot(edges.edge_stats(cur), f"{new_output_dir(spark, name)}/edge_stats")
    links = edges.link_part(stats)
    resolved = edges.resolve_link_targets(links, t.registry(), t.directory())
    return t, edges.forward_part(stats), edges.resolved_link_edges(links, resolved), resolved


def forward_edges(spark: SparkSession, root: str) -> DataFrame:
    """Message count and first and last date per forwarding edge over all messages."""
    ensure_utc(spark)
    return edges.forward_edges(current_messages(Tables(spark, root), FORWARD_MESSAGE_COLUMNS))


def forward_lag(spark: SparkSession, root: str) -> DataFrame:
    """Median delay between a message and its forward, per forwarding edge."""
    ensure_utc(spark)
    return edges.forward_lag(current_messages(Tables(spark, root), [*FORWARD_MESSAGE_COLUMNS, "fwd_date"]))


def forwarding_in_degree(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct channels forwarding from each channel."""
    return edges.forwarding_in_degree(forward_edges(spark, root))


def most_forwarded_channels(spark: SparkSession, root: str) -> DataFrame:
    """The top 20 channels by forwarding in-degree, then forwarded messages, then id."""
    return edges.most_forwarded(forward_edges(spark, root), 20)


def approx_forwarder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate forwarding in-degree per source channel, for ranking hubs at scale."""
    t = Tables(spark, root)
    ensure_utc(spark)
    return edges.approx_forwarder_counts(current_messages(t, ["is_service", "fwd_from_channel_id"]))


def extract_channel_links(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordinary message and channel name linked in its text."""
    _, cur = _current(spark, root)
    return edges.channel_links(cur).select("channel_id", "id", "linked_channel_username")


def _link_stats(spark: SparkSession, root: str, name: str) -> tuple[Tables, DataFrame]:
    """Link edge statistics, written once so that resolving their names does not rescan messages."""
    t, cur = _current(spark, root)
    links = edges.channel_links(cur).select(F.col("channel_id").alias("linking_channel_id"), "linked_channel_username", "date")
    stats = links.groupBy(*edges.LINK_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("nr_messages"),
        F.min("date").alias("first_message_date"),
        F.max("date").alias("last_message_date"),
    )
    return t, write_snapshot(stats, f"{new_output_dir(spark, name)}/link_stats")


def resolve_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Resolution of every linked name by registry, directory and rename check."""
    t, cur = _current(spark, root)
    return edges.resolve_link_targets(edges.channel_links(cur), t.registry(), t.directory())


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per channel and linked name, with the resolved id."""
    t, stats = _link_stats(spark, root, "link_edges")
    return edges.resolved_link_edges(stats, edges.resolve_link_targets(stats, t.registry(), t.directory()))


def linking_in_degree(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct channels linking to each resolved channel."""
    return edges.linking_in_degree(link_edges(spark, root))


def recommendation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's recommended list and number of distinct recommenders."""
    ensure_utc(spark)
    return edges.recommendation_stats(Tables(spark, root).recommendations())


def graph_edges(spark: SparkSession, root: str, name: str = "graph_edges") -> tuple[Tables, DataFrame]:
    """All parent-to-child edges of the three kinds, distinct."""
    t, fwd, lnk, _ = edge_tables(spark, root, name)
    return t, graph.parent_child_edges(fwd, lnk, t.recommendations())


def relax_distance(spark: SparkSession, root: str) -> DataFrame:
    """One hop of distance update over registered parents and children."""
    t, pairs = graph_edges(spark, root, "relax_distance")
    return graph.relax_distance(t.registry(), pairs)


def snowball_distances(spark: SparkSession, root: str) -> DataFrame:
    """Shortest hop count from the keyword seeds to every reachable channel."""
    t, pairs = graph_edges(spark, root, "snowball_distances")
    seeds = t.registry().where(F.col("search_keyword").isNotNull()).select("id")
    return graph.snowball(seeds, pairs, new_output_dir(spark, "snowball"))


def channel_reach(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """Per search keyword: registered channels its seeds reach within 1, 2 and 3 hops.

    Seeds are registry rows found by the keyword; edges are the forward, link and
    recommendation edges.  ``reached`` counts distinct registered channels at
    distance 1 to ``hops`` (the seeds themselves are not counted).  It shows which
    keywords grow the graph.
    """
    t, pairs = graph_edges(spark, root, "channel_reach")
    reg = t.registry()
    seeds = reg.where(F.col("search_keyword").isNotNull()).select(F.col("search_keyword").alias("label"), "id")
    reach = graph.labelled_reach(seeds, pairs, new_output_dir(spark, "channel_reach"), max_hops)
    registered = reach.where(F.col("distance") > 0).join(reg.select("id"), "id", "left_semi")
    labels = seeds.select("label").distinct().select(
        "label", F.explode(F.sequence(F.lit(1), F.lit(max_hops))).alias("hops")
    )
    per_hop = registered.groupBy(F.col("label").alias("_label"), "distance").agg(F.count(F.lit(1)).alias("n"))
    return (
        labels.join(per_hop, (F.col("_label") == F.col("label")) & (F.col("distance") <= F.col("hops")), "left")
        .groupBy(F.col("label").alias("search_keyword"), F.col("hops").cast("int").alias("hops"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reached"))
    )


def channel_influence(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's influence: being forwarded by influential channels weighs more than by obscure ones."""
    return influence.channel_influence(forward_edges(spark, root), new_output_dir(spark, "channel_influence"))


COORDINATED_SHARING_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
shared AS (
  SELECT DISTINCT channel_id AS c, date AS d, 'page' AS k, 0 AS s, web_page.page_id AS i
  FROM current_messages WHERE NOT is_service AND web_page.page_id IS NOT NULL
  UNION SELECT channel_id, date, 'original', fwd_from_channel_id, fwd_from_message_id
  FROM current_messages WHERE NOT is_service AND fwd_from_channel_id IS NOT NULL AND fwd_from_message_id IS NOT NULL
)
SELECT a.c AS channel_a, b.c AS channel_b, count(DISTINCT (a.k, a.s, a.i)) AS shared_items,
       min(abs(epoch_us(a.d) - epoch_us(b.d))) / 1e6 AS smallest_gap_seconds
FROM shared a JOIN shared b ON a.k = b.k AND a.s = b.s AND a.i = b.i AND a.c < b.c
 AND abs(epoch_us(a.d) - epoch_us(b.d)) <= 86400000000
GROUP BY 1, 2
"""


def coordinated_sharing(spark: SparkSession, root: str, max_gap: timedelta = timedelta(days=1)) -> DataFrame:
    """Pairs of channels that spread the same pages or original messages within ``max_gap`` of each other."""
    ensure_utc(spark)
    cur = current_messages(Tables(spark, root), ["date", "is_service", "fwd_from_channel_id", "fwd_from_message_id", "web_page"])
    return sharing.coordinated_sharing(sharing.shared_items(cur), max_gap)


def channel_communities(spark: SparkSession, root: str) -> DataFrame:
    """Group the channels that forward, link and recommend each other more than outsiders."""
    t, forward, link, _ = edge_tables(spark, root, "channel_communities")
    out = new_output_dir(spark, "channel_communities")
    ties = write_snapshot(communities.channel_ties(campaign.kinds_of_edges(forward, link, t.recommendations())), f"{out}/ties")
    return communities.described(communities.communities(ties, f"{out}/search"), ties)
