"""Shared inputs of the training jobs: model rows, feature lists and splits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import split as SP
from vidpulse.plans.features import model_rows

TARGET = "log_dislikes"
# The ten features of the linear, forest and network models.
LINEAR_FEATURES = ["log_view_count", "log_likes", "log_comment_count", "avg_compound", "avg_pos",
                   "avg_neg", "comment_sample_size", "no_comments", "view_like_ratio", "age"]
# The boosted models add the view/like ratio on log scale, duration and genre.
BOOSTED_FEATURES = LINEAR_FEATURES + ["log_view_like_ratio", "duration", "genre_id"]
# Candidates of the correlation and selection reports.
CANDIDATES = ["view_count", "likes", "comment_count", "comment_sample_size", "no_comments", "avg_pos",
              "avg_neu", "avg_neg", "avg_compound", "view_like_ratio", "age", "log_likes",
              "log_view_count", "log_comment_count", "log_view_like_ratio", "duration", "genre_id"]


def rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows, kept on executors (memory, then disk) because every
    training job reads them several times."""
    return model_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)


def with_chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return SP.chronological_split(rows(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)


def split_rows(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))
