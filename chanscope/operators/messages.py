"""Message-level jobs: current versions, new messages, splitting and flattening.

Captured messages repeat: exact copies, and re-collections of the same
``(channel_id, id)`` with a later ``captured_at``.  Every job first reduces them to
one current version per message with :func:`latest_versions`, an aggregation on
the message key that combines captures map-side.  The shuffle is spread over
message keys, not channels, so one channel holding a large share of all messages
does not make a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions import months
from chanscope.functions.hashing import hmac_sha256_hex, sha256_hex, uuid_text
from chanscope.operators.matching import listed_terms, mentioned_terms, normalised_terms
from chanscope.session import new_output_dir
from chanscope.sources.state import write_snapshot

MESSAGE_KEY = ["channel_id", "id"]

# Content types of ordinary messages, each counted in its own column.
CONTENT_TYPES = ["text", "photo", "video", "document", "audio", "voice", "sticker", "poll", "geo"]


# Up to this many messages with undecided ties, their keys are sent to every task.
MAX_BROADCAST_TIES = 1_000_000


def latest_versions(messages: DataFrame, columns: Sequence[str] | None = None, with_copies: bool = False) -> DataFrame:
    """One row per ``(channel_id, id)``: the row with the latest ``captured_at``, then most views.

    Rows still tied are compared by their other columns in table order; the greater value in the first
    column that differs wins, and null is least.  So every job sees the same capture of a message, whichever
    ``columns`` (all by default) it asks for.  With ``with_copies`` a ``copies`` column counts the captured
    rows of the message.

    The reduction is an aggregation (the maximum of a struct in the order of comparison), so every
    map task combines the captures of a message before the shuffle: even a message captured millions
    of times reaches the shuffle as one row per map task, and the shuffle is spread over message keys, not
    channels.  Columns after the last one asked for cannot matter and stay behind.  Texts that are only
    needed for comparison are fetched for undecided messages alone.
    """
    wanted = list(dict.fromkeys(c for c in (columns or messages.columns) if c not in MESSAGE_KEY))
    first = ["captured_at", "views"]
    others = [c for c in messages.columns if c not in (*MESSAGE_KEY, *first)]
    last = max((others.index(c) for c in wanted if c not in first), default=-1)
    payload = first + others[: last + 1]
    if "text" in payload and "text" not in wanted:
        return _latest_without_texts(messages, wanted, payload, with_copies)
    aggs = [F.max(F.struct(*payload)).alias("_v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).cast("int").alias("copies"))
    reduced = messages.groupBy(*MESSAGE_KEY).agg(*aggs)
    return reduced.select(*MESSAGE_KEY, *[F.col(f"_v.{c}").alias(c) for c in wanted], *(["copies"] if with_copies else []))


def _latest_without_texts(messages: DataFrame, wanted: list[str], payload: list[str], with_copies: bool) -> DataFrame:
    """The same rows when texts could break ties but are not asked for.

    Columns before the text decide first.  Among what is left, the greatest and the smallest hash of the
    columns behind the text differ exactly if the text has a say; only those messages are compared in full.
    """
    before = payload[: payload.index("text")]
    behind = [c for c in wanted if c not in before]
    mark = F.xxhash64(*behind)
    aggs = [
        F.max(F.struct(*before, mark.alias("_mark"), *behind)).alias("_v"),
        F.max(F.struct(*before, F.bitwise_not(mark).alias("_mark"))).alias("_w"),
    ]
    if with_copies:
        aggs.append(F.count(F.lit(1)).cast("int").alias("copies"))
    reduced = messages.groupBy(*MESSAGE_KEY).agg(*aggs).select(
        *MESSAGE_KEY, *[F.col(f"_v.{c}").alias(c) for c in wanted], *(["copies"] if with_copies else []),
        (F.col("_v._mark") != F.bitwise_not("_w._mark")).alias("_tied"),
    )
    reduced = write_snapshot(reduced, new_output_dir(messages.sparkSession, "message_versions"))
    decided, tied = reduced.where(~F.col("_tied")).drop("_tied"), reduced.where("_tied").select(*MESSAGE_KEY)
    undecided = tied.count()
    if not undecided:
        return decided
    keys = F.broadcast(tied) if undecided <= MAX_BROADCAST_TIES else tied
    compared = latest_versions(messages.join(keys, MESSAGE_KEY, "left_semi"), [*wanted, "text"], with_copies)
    return decided.unionByName(compared.drop("text"))


def shared_websites(messages: DataFrame) -> DataFrame:
    """Hosts of web addresses in ordinary messages' texts and embedded pages, and how widely they spread.

    A message counts once for each host it names.  The platform's own ``t.me`` is left out.
    """
    addresses = F.concat_ws("\n", F.col("text"), F.col("web_page.url"))
    hosts = F.regexp_extract_all(addresses, F.lit(r"(?i)https?://(?=([\p{L}\p{Nd}.-]+))"), F.lit(1))
    named = F.array_distinct(F.transform(hosts, lambda h: F.regexp_replace(F.regexp_replace(F.lower(h), r"\.+$", ""), r"^www\.", "")))
    rows = ordinary(messages).select("channel_id", "date", "fwd_from_channel_id", F.explode(named).alias("host"))
    return rows.where(~F.col("host").isin("", "t.me")).groupBy("host").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("channel_id").alias("channels"),
        F.count("fwd_from_channel_id").alias("forwarded"),
        F.min("date").alias("first_message_date"),
        F.max("date").alias("last_message_date"),
    )


def topic_mentions(current: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per search topic and calendar month: messages that mention any of its keywords, and how widely.

    A message counts once for a topic, however many of its keywords it holds.  Keywords are compared
    ignoring case and outer white space, topics exactly; keywords without a topic take no part.
    """
    terms = normalised_terms(keywords.where("topic is not null"), "keyword").select("topic", "_term").distinct()
    found = mentioned_terms(F.col("text"), listed_terms(terms))
    rows = ordinary(current).select(*MESSAGE_KEY, "date", "fwd_from_channel_id", "views", F.explode(found).alias("_term"))
    once = rows.join(terms, "_term").groupBy(*MESSAGE_KEY, "topic").agg(
        *[F.first(c).alias(c) for c in ("date", "fwd_from_channel_id", "views")]
    )
    return once.groupBy("topic", F.date_trunc("month", "date").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("channel_id").alias("channels"),
        F.count("fwd_from_channel_id").alias("forwarded"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
    )


def ordinary(messages: DataFrame) -> DataFrame:
    return messages.where(~F.col("is_service"))


def message_starts(registry: DataFrame) -> DataFrame:
    """Each registered channel's collection start and stored message cursor."""
    return registry.select(
        F.col("id").alias("channel_id"),
        F.coalesce("messages_last_queried_at", "created_at").alias("start"),
        F.coalesce(F.col("last_queried_message_id"), F.lit(0)).alias("cursor"),
    )


def new_messages(current: DataFrame, registry: DataFrame, now: Column) -> DataFrame:
    """Messages of registered channels past their saved time and id cursor.

    Kept when ``start <= date < now`` and ``id > cursor``, where ``start`` is the
    last collection time or else the channel's creation date.  With no start only
    the id and ``now`` bounds apply.
    """
    starts = message_starts(registry)
    joined = current.join(starts, "channel_id")
    keep = (
        (F.col("date") < now)
        & (F.col("id") > F.col("cursor"))
        & (F.col("start").isNull() | (F.col("date") >= F.col("start")))
    )
    return joined.where(keep).drop("start", "cursor")


def split_service_messages(current: DataFrame) -> DataFrame:
    """Destinations of each message: ``raw_service`` for service messages, else ``raw`` and ``flat``."""
    dest = F.when(F.col("is_service"), F.array(F.lit("raw_service"))).otherwise(
        F.array(F.lit("raw"), F.lit("flat"))
    )
    return current.withColumn("destination", F.explode(dest))


FLAT_MESSAGE_COLUMNS = [
    "channel_id", "id", "date", "from_user_id", "content_type", "text", "fwd_from_channel_id",
    "fwd_from_message_id", "fwd_date", "reply_to_msg_id", "views", "forwards", "edit_date",
]


def run_query_id(run_id: str) -> Column:
    """The text id of one collection run."""
    return uuid_text("run", run_id)


def flatten_messages(current: DataFrame, run_id: str) -> DataFrame:
    """One flat row per ordinary message with the embedded page lifted to columns."""
    return ordinary(current).select(
        *FLAT_MESSAGE_COLUMNS,
        F.col("web_page.page_id").alias("web_page_id"),
        F.col("web_page.url").alias("web_page_url"),
        run_query_id(run_id).alias("query_id"),
    )


def stamp_provenance(current: DataFrame, run_id: str, owner: str) -> DataFrame:
    """Channel id and a per-run, per-channel query id on every message."""
    return current.select(
        "channel_id",
        "id",
        sha256_hex(F.lit(run_id), F.col("channel_id")).alias("query_id"),
        F.lit(owner).alias("data_owner"),
    )


def content_type_counts(current: DataFrame) -> DataFrame:
    """Per channel: all messages, service messages and ordinary messages by content type."""
    ordinary_row = ~F.col("is_service")
    aggs = [
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(F.col("is_service")).alias("service_count"),
    ] + [F.count_if(ordinary_row & (F.col("content_type") == t)).alias(f"{t}_count") for t in CONTENT_TYPES]
    return current.groupBy("channel_id").agg(*aggs)


def monthly_activity(current: DataFrame) -> DataFrame:
    """Per channel and UTC calendar month: messages, service messages, forwards, views, posters."""
    return (
        current.withColumn("month", F.date_trunc("month", "date"))
        .groupBy("channel_id", "month")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("is_service")).alias("service_messages"),
            F.count_if(F.col("fwd_from_channel_id").isNotNull()).alias("forwarded"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
            F.count_distinct("from_user_id").alias("posters"),
        )
    )


def web_pages(current: DataFrame) -> DataFrame:
    """One row per embedded page; the latest message (date, capture, channel, id) wins."""
    winner = F.max(
        F.struct(
            "date", "captured_at", "channel_id", "id",
            "web_page.url", "web_page.site_name", "web_page.title", "web_page.description",
        )
    )
    return (
        current.where(F.col("web_page").isNotNull())
        .groupBy(F.col("web_page.page_id").alias("page_id"))
        .agg(winner.alias("w"))
        .select(
            "page_id", "w.url", "w.site_name", "w.title", "w.description",
            F.col("w.channel_id").alias("channel_id"), F.col("w.id").alias("message_id"),
        )
    )


# Fields of an exported message record, in order.
EXPORT_FIELDS = ["channel_id", "id", "date", "from_user_id", "content_type", "text", "fwd_from_channel_id", "views"]

LAKE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def pseudonymised_export(current: DataFrame, key: str) -> DataFrame:
    """Ordinary messages as JSON records with the sender pseudonymised.

    Timestamps are whole UTC seconds with a ``Z`` suffix; nulls are kept.
    """
    fields = []
    for name in EXPORT_FIELDS:
        col = F.col(name)
        if name == "date":
            col = F.date_format(col, LAKE_TIMESTAMP_FORMAT)
        elif name == "from_user_id":
            col = hmac_sha256_hex(col, key)
        fields.append(col.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return ordinary(current).select("channel_id", "id", value.alias("value"))


def month_windows(registry: DataFrame, now: Column) -> DataFrame:
    """Consecutive monthly windows per channel from its start to ``now``, the last partial."""
    starts = message_starts(registry).where(F.col("start").isNotNull() & (F.col("start") < now))
    last = months.last_window_index(F.col("start"), now)
    return (
        starts.select("channel_id", "start", F.explode(F.sequence(F.lit(0), last)).alias("window_index"))
        .select(
            "channel_id",
            F.col("window_index").cast("int").alias("window_index"),
            months.add_months(F.col("start"), F.col("window_index")).alias("window_start"),
            F.least(months.add_months(F.col("start"), F.col("window_index") + 1), now).alias("window_end"),
        )
    )


def assign_month_windows(current: DataFrame, registry: DataFrame, now: Column) -> DataFrame:
    """Place messages with ``start <= date < now`` in their channel's monthly window."""
    starts = message_starts(registry).where(F.col("start").isNotNull() & (F.col("start") < now))
    placed = current.join(starts, "channel_id").where((F.col("date") >= F.col("start")) & (F.col("date") < now))
    k = months.window_index(F.col("start"), F.col("date"))
    return placed.withColumn("window_index", k.cast("int")).select(
        *current.columns,
        "window_index",
        months.add_months(F.col("start"), F.col("window_index")).alias("window_start"),
        F.least(months.add_months(F.col("start"), F.col("window_index") + 1), now).alias("window_end"),
    )
