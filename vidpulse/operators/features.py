"""The per-video feature table and the model table built on it.

Comment sentiment is aggregated per video before it is joined to the videos,
so the join sees one row per video even when one video holds a tenth of all
comments, and the aggregate combines partial results on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import features as FX
from vidpulse.functions.times import DEFAULT_AS_OF, age_days, epoch_of_iso, upload_epoch
from vidpulse.functions.ids import trim_ws
from vidpulse.operators.clean import (
    COMMENT_SCORES,
    combine_metadata_shards,
    current_videos,
    distinct_comments,
    drop_comment_headers,
)

COUNTERS = ["view_count", "likes", "dislikes", "comment_count"]

VIDEO_FEATURE_COLUMNS = [
    "video_id", "channel_id", "published_at", "view_count", "likes", "dislikes", "comment_count",
    "comment_sample_size", "like_dislike_score", "ld_score_ohe", "view_like_ratio",
    "view_dislike_ratio", "dislike_like_ratio", "no_comments", "avg_pos", "avg_neu", "avg_neg",
    "avg_compound"]
MERGED_COLUMNS = VIDEO_FEATURE_COLUMNS + ["duration", "genre_id"]
MODEL_TABLE_COLUMNS = MERGED_COLUMNS + [
    "age", "log_dislikes", "log_likes", "log_view_count", "log_comment_count",
    "log_view_like_ratio", "percentage_dislikes", "log_percentage_dislikes"]

# Scores of a video without comments: neutral.
NO_COMMENT_SCORES = {"pos": 0.0, "neu": 1.0, "neg": 0.0, "compound": 0.0}


def sentiment_by_video(clean: DataFrame, key: str = "video_id") -> DataFrame:
    """Per video: null-skipping means of the four scores and the comment count."""
    return clean.groupBy(key).agg(
        *[F.avg(s).alias(f"avg_{s}") for s in COMMENT_SCORES],
        F.count(F.lit(1)).alias("comment_sample_size"),
    )


def attach_sentiment(videos: DataFrame, sentiment: DataFrame, neutral: bool = True) -> DataFrame:
    """Left join of per-video sentiment; videos without comments get neutral
    scores, size 0 and no_comments 1 (or null scores when ``neutral`` is False)."""
    return with_neutral_scores(videos.join(sentiment, "video_id", "left"), neutral)


def with_neutral_scores(joined: DataFrame, neutral: bool = True) -> DataFrame:
    """Fill the sentiment columns of rows whose ``comment_sample_size`` is null."""
    has = F.col("comment_sample_size").isNotNull()
    out = joined.withColumn("no_comments", F.when(has, 0).otherwise(1).cast("int"))
    for s, default in NO_COMMENT_SCORES.items():
        fill = F.lit(default) if neutral else F.lit(None).cast("double")
        out = out.withColumn(f"avg_{s}", F.when(has, F.col(f"avg_{s}")).otherwise(fill))
    return out.withColumn("comment_sample_size", F.coalesce("comment_sample_size", F.lit(0)).cast("bigint"))


def engagement_features(df: DataFrame) -> DataFrame:
    """Counters with nulls as 0, the like/dislike score and class, and the
    view and dislike ratios (denominators floored at 1)."""
    for c in COUNTERS:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    likes, dislikes, views = F.col("likes"), F.col("dislikes"), F.col("view_count")
    score = FX.like_dislike_score(likes, dislikes)
    return (df.withColumn("like_dislike_score", score)
            .withColumn("ld_score_ohe", FX.score_class(score))
            .withColumn("view_like_ratio", FX.floor_ratio(views, likes))
            .withColumn("view_dislike_ratio", FX.floor_ratio(views, dislikes))
            .withColumn("dislike_like_ratio", FX.floor_ratio(dislikes, likes)))


def video_features(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per current video: counters, engagement ratios, score class and
    average sentiment of its clean comments."""
    base = current_videos(videos, ["video_id", "channel_id", "published_at", *COUNTERS, "collected_at"])
    # Aggregate first, then join: the left join from the current videos keeps
    # only comments of valid known ids, so no join over the comment rows is needed
    # and a video holding a tenth of all comments reaches the join as one row.
    deduped = distinct_comments(drop_comment_headers(comments), ["video_id", *COMMENT_SCORES])
    scores = sentiment_by_video(deduped.withColumn("video_id", trim_ws("video_id")))
    return engagement_features(attach_sentiment(base, scores)).select(*VIDEO_FEATURE_COLUMNS)


def merge_metadata(features: DataFrame, meta_rows: DataFrame, keep_order_cols: bool = False) -> DataFrame:
    """Inner join of the feature table with combined metadata rows on the
    trimmed id. A video with two metadata rows yields two rows."""
    right_cols = ["video_id", "duration", "genre_id"] + (["source_file", "row_index"] if keep_order_cols else [])
    right = meta_rows.withColumn("video_id", trim_ws("video_id")).select(*right_cols)
    out = features.join(right, "video_id", "inner")
    cols = MERGED_COLUMNS + (["source_file", "row_index"] if keep_order_cols else [])
    return out.select(*cols)


def add_model_columns(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age in days at ``as_of``, log1p transforms and the dislike percentage targets."""
    likes, dislikes = F.col("likes"), F.col("dislikes")
    pct = FX.dislike_percentage(likes, dislikes)
    return (df.withColumn("age", age_days(upload_epoch("published_at"), epoch_of_iso(as_of)))
            .withColumn("log_dislikes", FX.log1p("dislikes"))
            .withColumn("log_likes", FX.log1p("likes"))
            .withColumn("log_view_count", FX.log1p("view_count"))
            .withColumn("log_comment_count", FX.log1p("comment_count"))
            .withColumn("log_view_like_ratio", FX.log1p("view_like_ratio"))
            .withColumn("percentage_dislikes", pct)
            .withColumn("log_percentage_dislikes", F.log1p(pct)))


def model_table(videos: DataFrame, comments: DataFrame, meta: DataFrame,
                as_of: str = DEFAULT_AS_OF, keep_order_cols: bool = False) -> DataFrame:
    """Merged features plus age, logs and percentage targets (fan-out kept)."""
    rows, _ = combine_metadata_shards(meta)
    merged = merge_metadata(video_features(videos, comments), rows, keep_order_cols)
    out = add_model_columns(merged, as_of)
    cols = MODEL_TABLE_COLUMNS + (["source_file", "row_index"] if keep_order_cols else [])
    return out.select(*cols)


def model_rows(videos: DataFrame, comments: DataFrame, meta: DataFrame,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model table with one row per video: the row whose metadata row comes
    first by (source_file, row_index)."""
    table = model_table(videos, comments, meta, as_of, keep_order_cols=True)
    first = table.groupBy("video_id").agg(F.min_by(
        F.struct(*[c for c in MODEL_TABLE_COLUMNS if c != "video_id"]),
        F.struct(F.col("source_file"), F.col("row_index").isNull(), F.col("row_index"),
                 F.col("duration"), F.col("genre_id"))).alias("_row"))
    return first.select("video_id", *[F.col(f"_row.{c}").alias(c)
                                      for c in MODEL_TABLE_COLUMNS if c != "video_id"])
