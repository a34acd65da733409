"""Comment triage: formatting, routing, top videos, thumbnails, labels and unification.

Comments of the most viewed videos are routed to up to three routes: ``keyword``
when the text names a search keyword, ``liked`` when it has enough likes and
``thumbnail`` always.  Keyword and liked comments are labelled for hate speech;
thumbnail comments get the video's stored thumbnail.  The two sides meet again by
the comment's UUID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.hashing import uuid_text
from chanscope.operators.matching import listed_terms, mentions_any, normalised_terms

ROUTES = ["keyword", "liked", "thumbnail"]
LABELLED_ROUTES = ["keyword", "liked"]
FORMATTED_COLUMNS = ["comment_id", "uuid", "text", "user_id", "likes", "date", "replies", "video_id"]


def comment_uuid(comment_id: Column) -> Column:
    """A UUID-formatted id that depends only on the comment id, so reruns agree."""
    return uuid_text("comment", comment_id)


def format_rows(comments: DataFrame) -> DataFrame:
    """Project fetched comment rows to the comment record, one per input row."""
    return comments.select(
        "comment_id",
        comment_uuid(F.col("comment_id")).alias("uuid"),
        "text",
        F.col("author_channel_id").alias("user_id"),
        F.col("like_count").alias("likes"),
        F.col("published_at").alias("date"),
        F.col("reply_count").alias("replies"),
        "video_id",
    )


def latest_comments(comments: DataFrame) -> DataFrame:
    """One row per comment: latest update, then latest fetch, then most likes."""
    payload = ["updated_at", "fetched_at", "like_count", "video_id", "author_channel_id", "text", "published_at", "reply_count"]
    return comments.groupBy("comment_id").agg(F.max(F.struct(*payload)).alias("_c")).select(
        "comment_id", *[F.col(f"_c.{c}").alias(c) for c in payload]
    )


def format_comments(comments: DataFrame) -> DataFrame:
    return format_rows(latest_comments(comments))


def route_rows(formatted: DataFrame, keywords: DataFrame, min_likes: int = 1) -> DataFrame:
    """(comment_id, route) for every route each row matches, in one pass; rows may repeat comments."""
    keyworded = mentions_any(F.col("text"), listed_terms(normalised_terms(keywords, "keyword")))
    routes = F.array(
        F.when(keyworded, F.lit("keyword")), F.when(F.col("likes") >= min_likes, F.lit("liked")), F.lit("thumbnail")
    )
    return formatted.select("comment_id", F.explode(F.array_compact(routes)).alias("route"))


def route_comments(formatted: DataFrame, keywords: DataFrame, min_likes: int = 1) -> DataFrame:
    """One row per comment and matched route."""
    return route_rows(formatted, keywords, min_likes).distinct()


def top_videos(videos: DataFrame, region: str, k: int) -> DataFrame:
    """The ``k`` most viewed videos of ``region`` by their latest fetch there, ranked 1..k."""
    latest = (
        videos.where(F.col("region_code") == region)
        .groupBy("video_id")
        .agg(F.max(F.struct("fetched_at", "view_count")).alias("_v"))
        .select("video_id", F.col("_v.view_count").alias("views"))
        .where(F.col("views").isNotNull())
    )
    order = [F.col("views").desc(), F.col("video_id").asc()]
    return latest.orderBy(*order).limit(k).select(
        "video_id", "views", F.row_number().over(Window.orderBy(*order)).cast("int").alias("video_rank")
    )


def top_video_comments(formatted: DataFrame, top: DataFrame) -> DataFrame:
    """Comments of the top videos with the video's rank and views.

    ``top`` has at most ``k`` rows, so it is broadcast.
    """
    return formatted.join(F.broadcast(top), "video_id").select(
        "comment_id", "video_id", "video_rank", "views", "text", "likes"
    )


def best_thumbnails(thumbnails: DataFrame) -> DataFrame:
    """Per video, the latest successful download (ties: smallest url).

    An aggregation on the video (the minimum of a struct led by the negated fetch
    time, then the url), so repeated downloads combine before the shuffle.
    """
    ok = thumbnails.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    best = F.min(F.struct((-F.unix_micros("fetched_at")).alias("k"), "url", "content"))
    return (
        ok.groupBy("video_id")
        .agg(best.alias("_b"))
        .select(
            "video_id",
            F.col("_b.url").alias("thumbnail_url"),
            F.length("_b.content").cast("bigint").alias("thumbnail_bytes"),
            F.sha2("_b.content", 256).alias("thumbnail_sha256"),
            F.col("_b.content").alias("content"),
        )
    )


def attach_thumbnails(formatted: DataFrame, best: DataFrame) -> DataFrame:
    return formatted.join(best.drop("content"), "video_id", "left").select(
        "comment_id", "uuid", "video_id", "thumbnail_url", "thumbnail_bytes", "thumbnail_sha256"
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per comment, the label with the latest ``labelled_at`` (ties: smallest label).

    An aggregation on the comment, so repeated labels combine before the shuffle.
    """
    best = F.min(F.struct((-F.unix_micros("labelled_at")).alias("k"), "label"))
    return labels.groupBy("comment_id").agg(best.alias("_l")).select("comment_id", F.col("_l.label").alias("label"))


def labelled_side(routes: DataFrame, formatted: DataFrame, labels: DataFrame) -> DataFrame:
    """Comments on a labelled route with their label, once per comment."""
    on_route = routes.where(F.col("route").isin(LABELLED_ROUTES)).select("comment_id").distinct()
    return (
        on_route.join(labels, "comment_id")
        .join(formatted.select("comment_id", "uuid", "video_id"), "comment_id")
        .select("uuid", "comment_id", "video_id", "label")
    )


def unify_by_uuid(labelled: DataFrame, thumbnailed: DataFrame) -> DataFrame:
    """One combined record per UUID present on both sides."""
    once = labelled.dropDuplicates(["uuid"])
    return once.join(thumbnailed.select("uuid", "thumbnail_sha256"), "uuid").select(
        "uuid", "comment_id", "video_id", "label", "thumbnail_sha256"
    )


def count_hate_speech(archived: DataFrame) -> DataFrame:
    return archived.agg(F.count_if(F.col("label") == "hate_speech").cast("bigint").alias("hate_speech_comments"))
