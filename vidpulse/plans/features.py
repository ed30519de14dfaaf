"""Feature-table jobs: the per-video feature table, its merge with metadata,
the model table and per-video derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import features as FX
from vidpulse.functions.ids import trim_ws
from vidpulse.functions.numeric import safe_div
from vidpulse.functions.text import code_points
from vidpulse.functions.times import DEFAULT_AS_OF, age_days, calendar_parts, epoch_of_iso, upload_epoch
from vidpulse.operators import features as feat
from vidpulse.operators.clean import combine_metadata_shards, current_videos
from vidpulse.operators.ordering import exact_quantiles, seeded_key, with_position
from vidpulse.plans.sqlparts import (
    CLEAN_COMMENTS_CTE,
    CURRENT_VIDEOS_CTE,
    META_CTE,
    MODEL_TABLE_CTE,
    VIDEO_FEATURES_CTE,
    trim_sql,
    with_ctes,
)
from vidpulse.plans.sqlparts import UPLOAD_EPOCH_SQL as _UPLOAD_EPOCH
from vidpulse.session import saved
from vidpulse.sources.shards import append_missing, sink_exists
from vidpulse.sources.tables import load_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def build_video_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-video feature table: counters, engagement ratios, approval score
    class and average comment sentiment."""
    videos, comments = _tables(spark, root, "videos", "comments")
    return feat.video_features(videos, comments)


def video_features_in_range(spark: SparkSession, root: str, start: int | None = None,
                            end: int | None = None) -> DataFrame:
    """The feature table restricted to a 1-based row range of the current
    videos in (collected_at, video_id) order, for splitting a build into runs."""
    out = build_video_features(spark, root)
    if start is None and end is None:
        return out
    start = start or 1
    if start < 1 or (end is not None and end < start):
        raise ValueError(f"invalid row range {start}..{end}")
    videos = load_table(spark, root, "videos")
    order = with_position(current_videos(videos, ["video_id", "collected_at"]), ["collected_at", "video_id"])
    cond = F.col("position") >= start
    if end is not None:
        cond = cond & (F.col("position") <= end)
    return out.join(order.filter(cond).select("video_id"), "video_id", "left_semi")


def write_video_features(spark: SparkSession, root: str, out_path: str,
                         start: int | None = None, end: int | None = None) -> DataFrame:
    """Build the feature table (optionally for a row range), write it as
    Parquet to ``out_path`` and print a summary of the written table."""
    from vidpulse.plans.profile import summarize_features
    video_features_in_range(spark, root, start, end).write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    summary = summarize_features(written)
    print(summary.first().asDict())
    return written


BUILD_VIDEO_FEATURES_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE) + """
SELECT * FROM vf"""


def merge_video_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Feature table inner-joined with combined metadata: adds duration and
    genre_id; a video with two metadata rows yields two rows."""
    videos, comments, meta = _tables(spark, root, "videos", "comments", "video_meta")
    rows, _ = combine_metadata_shards(meta)
    return feat.merge_metadata(feat.video_features(videos, comments), rows)


MERGE_VIDEO_METADATA_SQL = with_ctes(
    CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE, META_CTE, MODEL_TABLE_CTE) + """
SELECT * EXCLUDE (source_file, row_index) FROM merged"""


def build_model_table(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model-ready table: merged features plus age at ``as_of``, log1p
    transforms and the dislike percentage targets (fan-out kept)."""
    videos, comments, meta = _tables(spark, root, "videos", "comments", "video_meta")
    return feat.model_table(videos, comments, meta, as_of)


def write_model_table(spark: SparkSession, root: str, out_path: str,
                      as_of: str = DEFAULT_AS_OF) -> None:
    build_model_table(spark, root, as_of).write.mode("errorifexists").parquet(out_path)


_MODEL_CTES = (CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE, META_CTE, MODEL_TABLE_CTE)

BUILD_MODEL_TABLE_SQL = with_ctes(*_MODEL_CTES) + """
SELECT * EXCLUDE (source_file, row_index) FROM mt"""


def model_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model table with one row per video (first metadata row by source file
    and row index): the rows every training job starts from."""
    videos, comments, meta = _tables(spark, root, "videos", "comments", "video_meta")
    return feat.model_rows(videos, comments, meta, as_of)


def _current(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return current_videos(load_table(spark, root, "videos"), columns)


def approval_classes(spark: SparkSession, root: str) -> DataFrame:
    """Like percentage and five-band approval class of each current video with votes."""
    cur = _current(spark, root, ["video_id", "likes", "dislikes"])
    likes, dislikes = F.col("likes"), F.col("dislikes")
    kept = cur.filter(likes.isNotNull() & dislikes.isNotNull() & ((likes + dislikes) != 0))
    pct = F.least(F.greatest(F.lit(100.0) * likes / (likes + dislikes), F.lit(0.0)), F.lit(100.0))
    return kept.select("video_id", pct.alias("like_pct")).withColumn(
        "approval_class", FX.approval_class(F.col("like_pct")))


APPROVAL_CLASSES_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """,
k AS (
  SELECT video_id, least(greatest(100.0 * likes / (likes + dislikes), 0.0), 100.0) AS like_pct
  FROM cur WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND likes + dislikes <> 0
)
SELECT video_id, like_pct,
  CASE WHEN like_pct <= 20 THEN 0 WHEN like_pct <= 40 THEN 1 WHEN like_pct <= 60 THEN 2
       WHEN like_pct <= 80 THEN 3 ELSE 4 END AS approval_class
FROM k"""


def per_view_rates(spark: SparkSession, root: str) -> DataFrame:
    """Likes, comments and votes per view; null at zero or unknown views."""
    cur = _current(spark, root, ["video_id", "view_count", "likes", "dislikes", "comment_count"])
    views = F.col("view_count")
    return cur.select(
        "video_id",
        safe_div(F.col("likes"), views).alias("likes_per_view"),
        safe_div(F.col("comment_count"), views).alias("comments_per_view"),
        safe_div(F.col("likes") + F.col("dislikes"), views).alias("engagement_rate"))


PER_VIEW_RATES_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """
SELECT video_id,
  CASE WHEN view_count <> 0 THEN likes / view_count END AS likes_per_view,
  CASE WHEN view_count <> 0 THEN comment_count / view_count END AS comments_per_view,
  CASE WHEN view_count <> 0 THEN (likes + dislikes) / view_count END AS engagement_rate
FROM cur"""


def title_length(spark: SparkSession, root: str) -> DataFrame:
    """Title length in Unicode code points; null title counts 0."""
    cur = _current(spark, root, ["video_id", "title"])
    return cur.select("video_id", code_points("title").alias("title_length"))


TITLE_LENGTH_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """
SELECT video_id, CAST(length(coalesce(title, '')) AS INTEGER) AS title_length FROM cur"""


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, weekday (Monday 0) and month of the upload instant in UTC."""
    cur = _current(spark, root, ["video_id", "published_at"])
    return cur.select("video_id", *calendar_parts("published_at"))


CALENDAR_FEATURES_SQL = with_ctes(CURRENT_VIDEOS_CTE) + f""",
e AS (SELECT video_id, {_UPLOAD_EPOCH.format(p=trim_sql('published_at'))} AS t FROM cur)
SELECT video_id,
  CAST(hour(to_timestamp(t) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  CAST(isodow(to_timestamp(t) AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
  CAST(month(to_timestamp(t) AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM e"""


def video_age_days(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from upload to ``as_of`` (truncated toward zero; 0 if unknown)."""
    cur = _current(spark, root, ["video_id", "published_at"])
    return cur.select("video_id", age_days(upload_epoch("published_at"), epoch_of_iso(as_of)).alias("age"))


VIDEO_AGE_DAYS_SQL = with_ctes(CURRENT_VIDEOS_CTE) + f"""
SELECT video_id,
  coalesce(CAST(trunc((epoch(TIMESTAMPTZ '2021-12-13 00:00:00+00')
    - {_UPLOAD_EPOCH.format(p=trim_sql('published_at'))}) / 86400) AS BIGINT), 0) AS age
FROM cur"""


def trim_upper_quantile(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Current videos with dislikes strictly below the interpolated ``q`` quantile."""
    cur = _current(spark, root, ["video_id", "dislikes"]).filter(F.col("dislikes").isNotNull())
    cut = exact_quantiles(cur, [], "dislikes", [q]).select("value")
    return cur.filter(F.col("dislikes") < cut.scalar()).select("video_id", "dislikes")


TRIM_UPPER_QUANTILE_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """
SELECT video_id, dislikes FROM cur
WHERE dislikes < (SELECT quantile_cont(dislikes, 0.99) FROM cur)"""


def sample_rows(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) current videos without replacement, chosen by a
    seeded hash of the id, so the same seed gives the same rows whatever the
    partitioning."""
    cur = current_videos(load_table(spark, root, "videos")).withColumn("_key", seeded_key(seed, "video_id"))
    # each task keeps its first n rows only, before they are merged
    return cur.orderBy("_key", "video_id").limit(n).drop("_key")


# Feature tiers by name; the target and columns derived from it are never allowed.
_COMMENT_FEATURES = ["avg_compound", "avg_pos", "avg_neg", "comment_sample_size", "no_comments", "view_like_ratio", "age"]
_COUNTS, _LOG_COUNTS = ["view_count", "likes", "comment_count"], ["log_view_count", "log_likes", "log_comment_count"]
FEATURE_TIERS = {
    "tier1_essential": _COUNTS,
    "tier2_linear": _LOG_COUNTS + _COMMENT_FEATURES,
    "tier2_tree_based": _COUNTS + _COMMENT_FEATURES,
    "tier3_linear": [*_LOG_COUNTS, *_COMMENT_FEATURES, "avg_neu", "desc_lang"],
    "tier3_tree_based": [*_COUNTS, *_COMMENT_FEATURES, "avg_neu", "desc_lang"],
}
TARGET_DERIVED = ("dislikes", "log_dislikes", "percentage_dislikes", "like_dislike_score",
                  "view_dislike_ratio", "dislike_like_ratio", "ld_score_ohe", "log_percentage_dislikes")


def project_tier(table: DataFrame, tier: list[str], target: str = "log_dislikes") -> DataFrame:
    """video_id, the target, then the tier's columns; target-derived columns are rejected."""
    leaks = [c for c in tier if c in TARGET_DERIVED or c == target]
    if leaks:
        raise ValueError(f"feature tier holds target-derived columns: {leaks}")
    return table.select("video_id", target, *tier)


def select_feature_tier(spark: SparkSession, root: str, tier: str = "tier2_linear") -> DataFrame:
    """The model table projected on a named feature tier."""
    if tier not in FEATURE_TIERS:
        raise ValueError(f"unknown feature tier {tier}")
    table = build_model_table(spark, root)
    if "desc_lang" in FEATURE_TIERS[tier]:
        from vidpulse.plans.text import detect_description_language
        table = table.join(detect_description_language(spark, root).select("video_id", "desc_lang"), "video_id", "left")
    return project_tier(table, FEATURE_TIERS[tier])


SELECT_FEATURE_TIER_SQL = with_ctes(*_MODEL_CTES) + """
SELECT video_id, log_dislikes, log_view_count, log_likes, log_comment_count, avg_compound,
       avg_pos, avg_neg, comment_sample_size, no_comments, view_like_ratio, age FROM mt"""


def dislikes_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre id: count, mean, interpolated median and sample std of log
    dislikes, and the share of model rows."""
    rows = model_rows(spark, root).select("genre_id", "log_dislikes")
    total = rows.agg(F.count(F.lit(1))).scalar()
    stats = rows.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("log_dislikes").alias("mean"),
        F.stddev_samp("log_dislikes").alias("std"))
    med = exact_quantiles(rows, ["genre_id"], "log_dislikes", [0.5]).select(
        "genre_id", F.col("value").alias("median"))
    return (stats.join(med, "genre_id", "left")
            .select("genre_id", "n", "mean", "median", "std",
                    (F.lit(100.0) * F.col("n") / total).alias("share_pct")))


DISLIKES_BY_GENRE_SQL = with_ctes(*_MODEL_CTES) + """
SELECT genre_id, count(*) AS n, avg(log_dislikes) AS mean, quantile_cont(log_dislikes, 0.5) AS median,
       stddev_samp(log_dislikes) AS std, 100.0 * count(*) / (SELECT count(*) FROM model_rows) AS share_pct
FROM model_rows GROUP BY genre_id"""


def channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per channel of the feature table: videos, summed counters, mean
    like/dislike score and the share of videos with comments. The aggregate
    combines map-side, so a channel that owns many videos is not a hot task."""
    f = build_video_features(spark, root)
    return f.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("views"), F.sum("likes").alias("likes"),
        F.sum("dislikes").alias("dislikes"), F.avg("like_dislike_score").alias("mean_score"),
        (F.lit(100.0) * F.avg(1 - F.col("no_comments"))).alias("coverage_pct"))


CHANNEL_ENGAGEMENT_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE) + """
SELECT channel_id, count(*) AS videos, sum(view_count) AS views, sum(likes) AS likes, sum(dislikes) AS dislikes,
       avg(like_dislike_score) AS mean_score, 100.0 * avg(1 - no_comments) AS coverage_pct
FROM vf GROUP BY channel_id"""


#: Most ids of pending videos that are sent to all tasks to filter comments. With more
#: of them most comments count, and summing these up first moves fewer rows.
PENDING_IDS = 500_000


def pending_inputs(videos: DataFrame, comments: DataFrame, done: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of videos that ``done`` lacks, and their comments. Beyond ``PENDING_IDS``
    pending videos all comments are returned."""
    pending = saved(current_videos(videos, ["video_id"]).join(done, "video_id", "left_anti"), "pending-videos")
    own = videos.withColumn("video_id", trim_ws("video_id")).join(pending, "video_id", "left_semi")
    if pending.count() > PENDING_IDS:
        return own, comments
    return own, comments.withColumn("video_id", trim_ws("video_id")).join(F.broadcast(pending), "video_id", "left_semi")


def resume_video_features(spark: SparkSession, root: str, sink: str) -> DataFrame:
    """Extend the feature table at ``sink`` with only the videos it lacks, and compute
    only these. Rows already there are never rewritten; a re-run, or a run after a stop,
    adds nothing twice. Returns the sink."""
    videos, comments = _tables(spark, root, "videos", "comments")
    if sink_exists(spark, sink):
        videos, comments = pending_inputs(videos, comments, spark.read.parquet(sink).select("video_id"))
    append_missing(spark, feat.video_features(videos, comments), sink, "video_id")
    return spark.read.parquet(sink)


def genre_dislike_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Per genre id, an equal-width histogram of log dislikes over the model
    rows (each genre with its own bounds; the last bin closed), for grouped
    plots beside the per-genre summary."""
    from vidpulse.operators.profile import grouped_histogram
    return grouped_histogram(model_rows(spark, root), "log_dislikes", ["genre_id"], bins)


GENRE_DISLIKE_HISTOGRAM_SQL = with_ctes(*_MODEL_CTES) + """,
b AS (SELECT genre_id, min(log_dislikes) AS lo, (max(log_dislikes) - min(log_dislikes)) / 20 AS w
      FROM model_rows WHERE log_dislikes IS NOT NULL GROUP BY genre_id),
x AS (SELECT m.genre_id, CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((log_dislikes - lo) / w) + 1, 20) END
             AS INTEGER) AS bin
      FROM model_rows m JOIN b USING (genre_id) WHERE log_dislikes IS NOT NULL),
c AS (SELECT genre_id, bin, count(*) AS n FROM x GROUP BY genre_id, bin),
g AS (SELECT genre_id, lo, w, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM b)
SELECT g.genre_id, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.genre_id = g.genre_id AND c.bin = g.bin"""
