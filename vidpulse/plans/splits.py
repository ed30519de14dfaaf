"""Split and fold jobs over the model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import split as SP
from vidpulse.plans.features import approval_classes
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
from vidpulse.plans.training import rows


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Oldest 75% train, next 10% validation, newest rest test."""
    return SP.chronological_split(rows(spark, root)).select("video_id", "position", "split")


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exact-size seeded 75/10/15 split (hold out 25%, 60% of it test)."""
    return SP.random_split(rows(spark, root), 0.25, 0.6, seed).select("video_id", "split")


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """80/20 split of the approval-class rows keeping class shares."""
    return SP.stratified_split(approval_classes(spark, root), "approval_class", 0.2, seed).select(
        "video_id", "approval_class", "split")


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled folds of near-equal size."""
    return SP.assign_folds(rows(spark, root), k, seed).select("video_id", "fold")


_MODEL_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, VIDEO_FEATURES_CTE, META_CTE, MODEL_TABLE_CTE)
_ORDERED = f""",
o AS (SELECT *, row_number() OVER (ORDER BY {_UPLOAD_EPOCH.format(p=trim_sql('published_at'))} NULLS LAST,
                                   video_id) AS position,
             count(*) OVER () AS n FROM model_rows),
s AS (SELECT *, CASE WHEN position <= floor(0.75 * n) THEN 'train'
                     WHEN position <= floor(0.75 * n) + floor(0.10 * n) THEN 'validation' ELSE 'test' END AS split
      FROM o)"""

# The chronological split of the model rows, reused by the fitted-step checks.
CHRONOLOGICAL_ROWS_SQL = _MODEL_SQL + _ORDERED

CHRONOLOGICAL_SPLIT_SQL = CHRONOLOGICAL_ROWS_SQL + """
SELECT video_id, position, split FROM s"""
