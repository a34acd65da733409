"""Runnable comment-triage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import comments, moderation
from chanscope.session import ensure_utc, new_output_dir
from chanscope.sources.archive import archive_csv, store_files
from chanscope.sources.state import write_snapshot
from chanscope.sources.tables import Tables

DEFAULT_REGION = "IT"
DEFAULT_TOP_K = 50
DEFAULT_MIN_LIKES = 1

TOP_VIDEO_COMMENTS_SQL = """
WITH latest AS (
  SELECT video_id, view_count AS views FROM (
    SELECT video_id, view_count, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) AS rn
    FROM videos WHERE region_code = 'IT') WHERE rn = 1 AND view_count IS NOT NULL
),
top AS (
  SELECT video_id, views, CAST(row_number() OVER (ORDER BY views DESC, video_id) AS INTEGER) AS video_rank
  FROM latest ORDER BY views DESC, video_id LIMIT 50
),
formatted AS (
  SELECT comment_id, video_id, text, like_count AS likes FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id
                                 ORDER BY updated_at DESC, fetched_at DESC, like_count DESC) AS rn
    FROM video_comments) WHERE rn = 1
)
SELECT f.comment_id, f.video_id, t.video_rank, t.views, f.text, f.likes
FROM formatted f JOIN top t ON t.video_id = f.video_id
"""

ROUTE_COMMENTS_SQL = """
WITH formatted AS (
  SELECT comment_id, text, like_count AS likes FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id
                                 ORDER BY updated_at DESC, fetched_at DESC, like_count DESC) AS rn
    FROM video_comments) WHERE rn = 1
),
terms AS (SELECT DISTINCT lower(trim(keyword)) AS term FROM search_keywords WHERE length(trim(keyword)) > 0)
SELECT DISTINCT comment_id, 'keyword' AS route FROM formatted, terms WHERE contains(lower(text), term)
UNION ALL SELECT comment_id, 'liked' FROM formatted WHERE likes >= 1
UNION ALL SELECT comment_id, 'thumbnail' FROM formatted
"""



FORMAT_COMMENTS_WITHOUT_IDS_SQL = """
SELECT comment_id, text, author_channel_id AS user_id, like_count AS likes, published_at AS date,
       reply_count AS replies, video_id
FROM video_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY updated_at DESC, fetched_at DESC, like_count DESC) = 1
"""

ATTACH_THUMBNAILS_WITHOUT_IDS_SQL = f"""
WITH best AS (
  SELECT video_id, url, octet_length(content) AS n, sha256(content) AS digest FROM video_thumbnails
  WHERE http_status = 200 AND content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, url) = 1
)
SELECT c.comment_id, c.video_id, b.url AS thumbnail_url, CAST(b.n AS BIGINT) AS thumbnail_bytes,
       b.digest AS thumbnail_sha256
FROM ({FORMAT_COMMENTS_WITHOUT_IDS_SQL}) c LEFT JOIN best b ON b.video_id = c.video_id
"""


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def format_comments(spark: SparkSession, root: str) -> DataFrame:
    """One record per comment with a stable UUID."""
    return comments.format_comments(_t(spark, root).comments())


def route_comments(spark: SparkSession, root: str) -> DataFrame:
    """Routes of every comment; publishes each route as its own table."""
    t = _t(spark, root)
    out = new_output_dir(spark, "route_comments")
    routed = comments.route_comments(comments.format_comments(t.comments()), t.keywords(), DEFAULT_MIN_LIKES)
    return write_snapshot(routed, f"{out}/routes", partition_by=["route"]).select("comment_id", "route")


def top_video_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments of the region's 50 most viewed videos."""
    t = _t(spark, root)
    top = comments.top_videos(t.videos(), DEFAULT_REGION, DEFAULT_TOP_K)
    return comments.top_video_comments(comments.format_comments(t.comments()), top)


def attach_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Thumbnail address, size and digest per comment; stores each thumbnail once as a file."""
    t = _t(spark, root)
    out = new_output_dir(spark, "attach_thumbnails")
    best = comments.best_thumbnails(t.thumbnails())
    store_files(best, f"{out}/thumbnails", "thumbnail_sha256", "content", ".jpg").write.parquet(f"{out}/stored")
    return comments.attach_thumbnails(comments.format_comments(t.comments()), best)


def _training_labels(t: Tables, formatted: DataFrame) -> DataFrame:
    latest = comments.latest_labels(t.comment_labels()).where(F.col("label") != "unsure")
    return latest.join(formatted.select("comment_id", "text"), "comment_id")


def label_comments(spark: SparkSession, root: str) -> DataFrame:
    """Hate-speech label and score for keyword and liked comments; publishes them."""
    t = _t(spark, root)
    out = new_output_dir(spark, "label_comments")
    formatted = comments.format_comments(t.comments())
    labelled = _training_labels(t, formatted)
    model = moderation.train_hate_model(labelled.where(~moderation.is_held_out(F.col("comment_id"))))
    routes = comments.route_comments(formatted, t.keywords(), DEFAULT_MIN_LIKES)
    targets = routes.where(F.col("route").isin(comments.LABELLED_ROUTES)).select("comment_id").distinct()
    scored = moderation.score_comments(model, formatted.join(targets, "comment_id", "left_semi"))
    result = scored.select("comment_id", "uuid", "label", "score")
    return write_snapshot(result, f"{out}/labels")


def hate_model_holdout(spark: SparkSession, root: str) -> dict:
    """Agreement and hate-speech recall of the model on the held-out labelled comments."""
    t = _t(spark, root)
    formatted = comments.format_comments(t.comments())
    labelled = _training_labels(t, formatted)
    model = moderation.train_hate_model(labelled.where(~moderation.is_held_out(F.col("comment_id"))))
    held = labelled.where(moderation.is_held_out(F.col("comment_id"))).withColumnRenamed("label", "truth")
    scored = moderation.score_comments(model, held)
    row = scored.agg(
        F.avg((F.col("label") == F.col("truth")).cast("double")).alias("agreement"),
        (F.sum(((F.col("label") == moderation.HATE) & (F.col("truth") == moderation.HATE)).cast("double"))
         / F.sum((F.col("truth") == moderation.HATE).cast("double"))).alias("recall"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return row.asDict()


def archive_comments_csv(spark: SparkSession, root: str) -> DataFrame:
    """Formatted comments written as CSV with a header and read back."""
    t = _t(spark, root)
    out = new_output_dir(spark, "archive_comments_csv")
    formatted = comments.format_comments(t.comments()).select(*comments.FORMATTED_COLUMNS)
    return archive_csv(formatted, f"{out}/comments_csv")
