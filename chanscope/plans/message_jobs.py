"""Runnable message jobs: current versions, new messages, windows, cursors and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import collection, messages, privacy, suggestions, threads
from chanscope.operators.registry import as_registry_rows, upsert
from chanscope.plans.common import DEFAULT_KEY, DEFAULT_NOW, DEFAULT_OWNER, DEFAULT_RUN_ID, current_messages, now_col
from chanscope.plans.graph_jobs import CURRENT_MESSAGES_SQL
from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources.state import write_json_records, write_snapshot
from chanscope.sources.tables import Tables

LATEST_MESSAGE_VERSIONS_SQL = """
SELECT channel_id, id, date, captured_at, views, edit_date, text, CAST(copies AS INTEGER) AS copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY channel_id, id) AS copies,
         row_number() OVER (PARTITION BY channel_id, id ORDER BY captured_at DESC, views DESC NULLS LAST) AS rn
  FROM channel_messages
) WHERE rn = 1
"""

NEW_MESSAGES_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT m.channel_id, m.id, m.date, m.is_service, m.captured_at
FROM current_messages m JOIN channels_to_query r ON r.id = m.channel_id
WHERE m.date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND m.id > coalesce(r.last_queried_message_id, 0)
  AND (coalesce(r.messages_last_queried_at, r.created_at) IS NULL
       OR m.date >= coalesce(r.messages_last_queried_at, r.created_at))
"""

SPLIT_SERVICE_MESSAGES_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id, id, 'raw_service' AS destination FROM current_messages WHERE is_service
UNION ALL SELECT channel_id, id, 'raw' FROM current_messages WHERE NOT is_service
UNION ALL SELECT channel_id, id, 'flat' FROM current_messages WHERE NOT is_service
"""

SHARED_WEBSITES_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
parts AS (
  SELECT channel_id, id, date, fwd_from_channel_id, string_split(concat_ws(chr(10), text, web_page.url), '://') AS p
  FROM current_messages WHERE NOT is_service
),
found AS (
  SELECT channel_id, id, date, fwd_from_channel_id,
         unnest(list_transform(range(2, len(p) + 1), lambda i: CASE WHEN regexp_matches(p[i - 1], '(?i)https?$')
                                                          THEN regexp_extract(p[i], '^[\\p{{L}}\\p{{Nd}}.-]+') END)) AS address
  FROM parts
),
named AS (
  SELECT DISTINCT channel_id, id, date, fwd_from_channel_id,
         regexp_replace(regexp_replace(lower(address), '\\.+$', ''), '^www\\.', '') AS host
  FROM found
)
SELECT host, count(*) AS messages, count(DISTINCT channel_id) AS channels, count(fwd_from_channel_id) AS forwarded,
       min(date) AS first_message_date, max(date) AS last_message_date
FROM named WHERE host NOT IN ('', 't.me')
GROUP BY host
"""

TOPIC_MENTIONS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
terms AS (SELECT DISTINCT topic, lower(trim(keyword)) AS term FROM search_keywords WHERE topic IS NOT NULL AND trim(keyword) != ''),
found AS (
  SELECT DISTINCT topic, date_trunc('month', date) AS month, channel_id, id, fwd_from_channel_id, views
  FROM current_messages JOIN terms ON contains(lower(text), term) WHERE NOT is_service
)
SELECT topic, month, count(*) AS messages, count(DISTINCT channel_id) AS channels, count(fwd_from_channel_id) AS forwarded,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views
FROM found GROUP BY topic, month
"""

COLLECTION_GAPS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
cursors AS (SELECT id AS channel_id, max(last_queried_message_id) AS cursor FROM channels_to_query WHERE last_queried_message_id > 0 GROUP BY id),
seen AS (
  SELECT channel_id, id, date FROM current_messages WHERE id > 0
  UNION ALL SELECT channel_id, 0, NULL FROM cursors
),
pairs AS (
  SELECT channel_id, id, date, lead(id) OVER w AS next_id, lead(date) OVER w AS next_date
  FROM seen WINDOW w AS (PARTITION BY channel_id ORDER BY id)
)
SELECT channel_id, CAST(id + 1 AS INTEGER) AS first_id, CAST(least(coalesce(next_id - 1, cursor), cursor) AS INTEGER) AS last_id,
       date AS date_before, next_date AS date_after
FROM pairs JOIN cursors USING (channel_id)
WHERE id + 1 <= least(coalesce(next_id - 1, cursor), cursor)
"""

REPLY_THREADS_SQL = f"""
WITH RECURSIVE {CURRENT_MESSAGES_SQL},
up AS (
  SELECT channel_id, id, from_user_id, date,
         CASE WHEN reply_to_msg_id > 0 AND reply_to_msg_id < id THEN reply_to_msg_id END AS parent
  FROM current_messages
),
tops AS (
  SELECT channel_id, id AS root, true AS captured FROM up WHERE parent IS NULL
  UNION ALL SELECT DISTINCT channel_id, parent, false FROM up a
  WHERE parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM up b WHERE b.channel_id = a.channel_id AND b.id = a.parent)
),
below AS (
  SELECT channel_id, root, root AS id, 0 AS depth FROM tops
  UNION ALL SELECT b.channel_id, b.root, u.id, b.depth + 1 FROM below b JOIN up u ON u.channel_id = b.channel_id AND u.parent = b.id
)
SELECT channel_id, root AS root_message_id, any_value(captured) AS root_captured, count(u.id) AS messages,
       count(DISTINCT from_user_id) AS posters, max(depth) AS depth, min(date) AS first_date, max(date) AS last_date
FROM below b JOIN tops USING (channel_id, root) LEFT JOIN up u USING (channel_id, id)
GROUP BY channel_id, root HAVING max(depth) > 0
"""

KEYWORD_SUGGESTIONS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL},
terms AS (SELECT DISTINCT topic, lower(trim(keyword)) AS term FROM search_keywords WHERE topic IS NOT NULL AND trim(keyword) != ''),
texts AS (SELECT channel_id, id, lower(text) AS text FROM current_messages WHERE NOT is_service AND text IS NOT NULL),
parts AS (SELECT channel_id, id, unnest(regexp_split_to_array(text, '\\s+')) AS part FROM texts),
held AS (
  SELECT DISTINCT channel_id, id, word
  FROM (SELECT channel_id, id, unnest(regexp_extract_all(part, '[\\p{{L}}\\p{{Nd}}]+')) AS word FROM parts WHERE NOT contains(part, '/'))
),
about AS (SELECT DISTINCT channel_id, id, topic FROM texts JOIN terms ON contains(text, term)),
cells AS (
  SELECT topic, word, count(*) AS a,
         (SELECT count(*) FROM about t WHERE t.topic = about.topic) AS t,
         (SELECT count(*) FROM held w WHERE w.word = held.word) AS w,
         (SELECT count(*) FROM texts) AS n
  FROM held JOIN about USING (channel_id, id)
  WHERE word NOT IN (SELECT unnest(regexp_extract_all(lower(keyword), '[\\p{{L}}\\p{{Nd}}]+')) FROM search_keywords WHERE keyword IS NOT NULL)
  GROUP BY topic, word
),
scored AS (
  SELECT topic, word, a AS messages,
         2 * (a * ln(a * n / (t * w))
              + CASE WHEN t > a THEN (t - a) * ln((t - a) * n / (t * (n - w))) ELSE 0 END
              + CASE WHEN w > a THEN (w - a) * ln((w - a) * n / ((n - t) * w)) ELSE 0 END
              + CASE WHEN n - t - w + a > 0 THEN (n - t - w + a) * ln((n - t - w + a) * n / ((n - t) * (n - w))) ELSE 0 END) AS score
  FROM cells WHERE a * n > t * w
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
       word, round(score, 6) AS score, messages
FROM scored QUALIFY rank <= 20
"""

STAMP_PROVENANCE_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id, id, sha256('run-1:' || CAST(channel_id AS VARCHAR)) AS query_id, 'owner_a' AS data_owner
FROM current_messages
"""

CONTENT_TYPE_COUNTS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id, count(*) AS message_count, count(*) FILTER (WHERE is_service) AS service_count,
       {", ".join(f"count(*) FILTER (WHERE NOT is_service AND content_type = '{t}') AS {t}_count" for t in messages.CONTENT_TYPES)}
FROM current_messages GROUP BY channel_id
"""

MONTHLY_CHANNEL_ACTIVITY_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id, date_trunc('month', date) AS month, count(*) AS messages,
       count(*) FILTER (WHERE is_service) AS service_messages,
       count(*) FILTER (WHERE fwd_from_channel_id IS NOT NULL) AS forwarded,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views, count(DISTINCT from_user_id) AS posters
FROM current_messages GROUP BY 1, 2
"""

EXTRACT_WEB_PAGES_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT page_id, url, site_name, title, description, channel_id, message_id FROM (
  SELECT web_page.page_id AS page_id, web_page.url AS url, web_page.site_name AS site_name,
         web_page.title AS title, web_page.description AS description, channel_id, id AS message_id,
         row_number() OVER (PARTITION BY web_page.page_id
                            ORDER BY date DESC, captured_at DESC, channel_id DESC, id DESC) AS rn
  FROM current_messages WHERE web_page IS NOT NULL
) WHERE rn = 1
"""

_STARTS_SQL = """
starts AS (
  SELECT id AS channel_id, coalesce(messages_last_queried_at, created_at) AS start,
         coalesce(last_queried_message_id, 0) AS cursor
  FROM channels_to_query
  WHERE coalesce(messages_last_queried_at, created_at) < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)"""

MONTH_WINDOWS_SQL = f"""
WITH {_STARTS_SQL},
idx AS (SELECT channel_id, start, i FROM starts, range(0, 1200) t(i)
        WHERE start + to_months(CAST(i AS INTEGER)) < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT channel_id, CAST(i AS INTEGER) AS window_index, start + to_months(CAST(i AS INTEGER)) AS window_start,
       least(start + to_months(CAST(i + 1 AS INTEGER)), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS window_end
FROM idx
"""

ASSIGN_MONTH_WINDOWS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}, {_STARTS_SQL},
placed AS (
  SELECT m.channel_id, m.id, m.date, s.start,
         (year(m.date) - year(s.start)) * 12 + month(m.date) - month(s.start) AS k0
  FROM current_messages m JOIN starts s ON s.channel_id = m.channel_id
  WHERE m.date >= s.start AND m.date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
k AS (SELECT *, CASE WHEN start + to_months(CAST(k0 AS INTEGER)) > date THEN k0 - 1 ELSE k0 END AS k FROM placed)
SELECT channel_id, id, CAST(k AS INTEGER) AS window_index, start + to_months(CAST(k AS INTEGER)) AS window_start,
       least(start + to_months(CAST(k + 1 AS INTEGER)), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS window_end
FROM k
"""


# Windows are placed here with a range join, independently of the arithmetic the job uses.
WINDOW_OFFSETS_SQL = f"""
WITH w AS ({MONTH_WINDOWS_SQL}),
n AS ({NEW_MESSAGES_SQL}),
s AS (SELECT id AS channel_id, coalesce(last_queried_message_id, 0) AS cursor FROM channels_to_query),
p AS (SELECT n.channel_id, n.id, w.window_index FROM n JOIN w
        ON w.channel_id = n.channel_id AND n.date >= w.window_start AND n.date < w.window_end),
last AS (SELECT channel_id, window_index, max(id) AS last_id FROM p GROUP BY 1, 2)
SELECT w.channel_id, w.window_index,
       CAST(greatest(s.cursor, coalesce(max(l.last_id) OVER (PARTITION BY w.channel_id ORDER BY w.window_index
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS INTEGER) AS message_offset_id
FROM w LEFT JOIN last l ON l.channel_id = w.channel_id AND l.window_index = w.window_index
JOIN s ON s.channel_id = w.channel_id
"""

ADVANCE_CURSORS_SQL = f"""
WITH n AS ({NEW_MESSAGES_SQL}),
m AS (SELECT channel_id, max(id) AS mx FROM n GROUP BY 1)
SELECT r.id,
       CAST(CASE WHEN m.mx IS NULL THEN r.last_queried_message_id
                 ELSE greatest(coalesce(r.last_queried_message_id, 0), m.mx) END AS INTEGER) AS last_queried_message_id,
       CASE WHEN coalesce(r.messages_last_queried_at, r.created_at) IS NOT NULL
            THEN TIMESTAMPTZ '2024-07-01 00:00:00+00' ELSE r.messages_last_queried_at END AS messages_last_queried_at
FROM channels_to_query r LEFT JOIN m ON m.channel_id = r.id
"""

RUNNING_EDGE_STATS_SQL = f"""
WITH a AS ({ASSIGN_MONTH_WINDOWS_SQL}), {CURRENT_MESSAGES_SQL},
f AS (SELECT c.channel_id AS linking_channel_id, c.fwd_from_channel_id AS linked_channel_id, a.window_index, c.date
      FROM a JOIN current_messages c ON c.channel_id = a.channel_id AND c.id = a.id
      WHERE NOT c.is_service AND c.fwd_from_channel_id IS NOT NULL),
pw AS (SELECT linking_channel_id, linked_channel_id, window_index, count(*) AS n, min(date) AS f, max(date) AS l
       FROM f GROUP BY 1, 2, 3)
SELECT linking_channel_id, linked_channel_id, window_index,
       CAST(sum(n) OVER w AS INTEGER) AS nr_messages, min(f) OVER w AS first_message_date, max(l) OVER w AS last_message_date
FROM pw
WINDOW w AS (PARTITION BY linking_channel_id, linked_channel_id ORDER BY window_index
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


FLATTEN_MESSAGES_WITHOUT_IDS_SQL = f"""
WITH {CURRENT_MESSAGES_SQL}
SELECT channel_id, id, date, from_user_id, content_type, text, fwd_from_channel_id, fwd_from_message_id, fwd_date,
       reply_to_msg_id, views, forwards, edit_date, web_page.page_id AS web_page_id, web_page.url AS web_page_url
FROM current_messages WHERE NOT is_service
"""


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def latest_message_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per message with the number of captured copies."""
    cols = ["date", "captured_at", "views", "edit_date", "text"]
    return messages.latest_versions(_t(spark, root).messages(), cols, with_copies=True).select(
        "channel_id", "id", *cols, "copies"
    )


NEW_MESSAGE_COLUMNS = ["date", "is_service", "captured_at", "views"]


def new_messages(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Messages of registered channels past their saved time and id cursor."""
    t = _t(spark, root)
    cur = current_messages(t, NEW_MESSAGE_COLUMNS)
    return messages.new_messages(cur, t.registry(), now_col(now)).select(
        "channel_id", "id", "date", "is_service", "captured_at"
    )


def split_service_messages(spark: SparkSession, root: str) -> DataFrame:
    """Destination of every message; writes the raw, raw_service and flat tables with pseudonymised senders."""
    t = _t(spark, root)
    out = new_output_dir(spark, "split_service_messages")
    cur = current_messages(t)
    routed = messages.split_service_messages(privacy.pseudonymise(cur, ["from_user_id"], DEFAULT_KEY))
    stored = write_snapshot(routed, f"{out}/messages", partition_by=["destination"])
    return stored.select("channel_id", "id", "destination")


def flatten_messages(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """One flat row per ordinary message with the run's query id."""
    t = _t(spark, root)
    cur = current_messages(t, [*messages.FLAT_MESSAGE_COLUMNS[2:], "is_service", "web_page", "captured_at", "views"])
    return messages.flatten_messages(cur, run_id)


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Message ids below each channel's cursor that collection skipped, to be collected again."""
    ensure_utc(spark)
    t = Tables(spark, root)
    return collection.collection_gaps(current_messages(t, ["date"]), t.registry())


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Discussions in the groups by their replies: how many people they draw and how deep they run."""
    ensure_utc(spark)
    out = new_output_dir(spark, "reply_threads")
    cur = write_snapshot(current_messages(Tables(spark, root), ["date", "from_user_id", "reply_to_msg_id"]), f"{out}/messages")
    return threads.reply_threads(cur, out)


def keyword_suggestions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per topic, words typical of the messages that mention it but not searched for yet."""
    ensure_utc(spark)
    t = Tables(spark, root)
    cur = current_messages(t, ["is_service", "text"])
    return suggestions.keyword_suggestions(cur, t.keywords(), new_output_dir(spark, "keyword_suggestions"), k)


def stamp_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Channel id, per-run query id and owner on every message."""
    t = _t(spark, root)
    return messages.stamp_provenance(current_messages(t, ["captured_at", "views"]), DEFAULT_RUN_ID, DEFAULT_OWNER)


def shared_websites(spark: SparkSession, root: str) -> DataFrame:
    """Outside websites that the channels spread, how widely and since when."""
    t = _t(spark, root)
    return messages.shared_websites(current_messages(t, ["date", "is_service", "text", "web_page", "fwd_from_channel_id"]))


def content_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, message counts in total, for service messages and by content type."""
    t = _t(spark, root)
    return messages.content_type_counts(current_messages(t, ["is_service", "content_type", "captured_at", "views"]))


def monthly_channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and calendar month: posts, service posts, forwards, views and posters."""
    t = _t(spark, root)
    cols = ["date", "is_service", "fwd_from_channel_id", "views", "from_user_id", "captured_at"]
    return messages.monthly_activity(current_messages(t, cols))


def extract_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """One artifact per embedded page, the latest message winning; writes them as JSON."""
    t = _t(spark, root)
    out = new_output_dir(spark, "extract_web_pages")
    pages = messages.web_pages(current_messages(t, ["date", "captured_at", "views", "web_page"]))
    return write_snapshot(pages, f"{out}/pages_table").transform(lambda df: _json_artifacts(df, f"{out}/pages"))


def _json_artifacts(df: DataFrame, path: str) -> DataFrame:
    write_json_records(df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")), path)
    return df


def pseudonymised_message_export(spark: SparkSession, root: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Ordinary messages as JSON records with the sender pseudonymised; writes them."""
    t = _t(spark, root)
    out = new_output_dir(spark, "pseudonymised_message_export")
    cur = current_messages(t, [*messages.EXPORT_FIELDS[2:], "is_service", "captured_at"])
    exported = messages.pseudonymised_export(cur, key)
    return write_snapshot(exported, f"{out}/telegram.messages")


def month_windows(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Monthly windows per channel from its start to now, the last one partial."""
    return messages.month_windows(_t(spark, root).registry(), now_col(now))


def _placed(t: Tables, columns: list[str], now: datetime = DEFAULT_NOW) -> DataFrame:
    cur = current_messages(t, columns)
    return messages.assign_month_windows(cur, t.registry(), now_col(now))


def assign_month_windows(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Each message in its channel's monthly window."""
    t = _t(spark, root)
    return _placed(t, ["date", "captured_at", "views"], now).select(
        "channel_id", "id", "window_index", "window_start", "window_end"
    )


def window_offsets(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Each window's starting message offset."""
    t = _t(spark, root)
    clock = now_col(now)
    cur = current_messages(t, NEW_MESSAGE_COLUMNS)
    fresh = messages.new_messages(cur, t.registry(), clock)
    placed = messages.assign_month_windows(fresh, t.registry(), clock)
    return collection.window_offsets(messages.month_windows(t.registry(), clock), placed, t.registry())


def advance_cursors(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """New cursor and collection time per registered channel; writes the updated registry."""
    t = _t(spark, root)
    out = new_output_dir(spark, "advance_cursors")
    clock = now_col(now)
    fresh = messages.new_messages(current_messages(t, NEW_MESSAGE_COLUMNS), t.registry(), clock)
    advanced = collection.advance_cursors(t.registry(), fresh, clock)
    snapshot = write_snapshot(as_registry_rows(upsert(t.registry(), advanced)), f"{out}/channels_to_query")
    return snapshot.select("id", "last_queried_message_id", "messages_last_queried_at")


def query_log(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Audit rows for profiled chats and message windows."""
    t = _t(spark, root)
    clock = now_col(now)
    reg = t.registry()
    windows = messages.month_windows(reg, clock)
    fresh = messages.new_messages(current_messages(t, NEW_MESSAGE_COLUMNS), reg, clock)
    offsets = collection.window_offsets(windows, messages.assign_month_windows(fresh, reg, clock), reg)
    profiled = reg.where(F.col("channel_last_queried_at").isNotNull())
    return collection.query_log(profiled, windows, offsets, DEFAULT_OWNER, DEFAULT_RUN_ID, "snapshots")


def running_edge_stats(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Cumulative forward-edge statistics at the end of each monthly window."""
    t = _t(spark, root)
    placed = _placed(t, ["date", "captured_at", "views", "is_service", "fwd_from_channel_id"], now)
    fwd = (
        messages.ordinary(placed)
        .where(F.col("fwd_from_channel_id").isNotNull())
        .select(
            F.col("channel_id").alias("linking_channel_id"),
            F.col("fwd_from_channel_id").alias("linked_channel_id"),
            "window_index",
            "date",
        )
    )
    return collection.running_edge_stats(fwd)


def topic_mentions(spark: SparkSession, root: str) -> DataFrame:
    """How often and how widely each search topic is mentioned, month by month."""
    t = _t(spark, root)
    cur = current_messages(t, ["date", "is_service", "text", "fwd_from_channel_id", "views"])
    return messages.topic_mentions(cur, t.keywords())
