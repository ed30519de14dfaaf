"""Engagement features of a video row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.ids import col_of
from vidpulse.functions.numeric import safe_div


def like_dislike_score(likes: Column, dislikes: Column) -> Column:
    """likes / (likes + dislikes); 0 when there are no votes."""
    total = likes + dislikes
    return F.when(total == 0, F.lit(0.0)).otherwise(likes.cast("double") / total)


def score_class(score: Column) -> Column:
    """-1 below 0.33, 0 from 0.33 to 0.67 inclusive, else 1 (no votes scores 0, so -1)."""
    return (F.when(score < 0.33, -1).when(score <= 0.67, 0).otherwise(1)).cast("int")


def floor_ratio(num: Column, den: Column) -> Column:
    """num / max(den, 1): the ratio used when building training rows."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def plus_one_ratio(num: Column, den: Column) -> Column:
    """num / (den + 1): the ratio used when serving links."""
    return num.cast("double") / (den + F.lit(1)).cast("double")


def log1p(c: str | Column) -> Column:
    return F.log1p(col_of(c).cast("double"))


def log10_plus_one(c: str | Column) -> Column:
    """log10(1 + x), the base-10 variant of the log features."""
    return F.log10(col_of(c).cast("double") + 1)


def expm1(c: str | Column) -> Column:
    """Inverse of ``log1p``: back to the raw scale."""
    return F.expm1(col_of(c).cast("double"))


def dislike_percentage(likes: Column, dislikes: Column) -> Column:
    """100 * dislikes / (likes + dislikes); null without votes."""
    return safe_div(F.lit(100.0) * dislikes, likes + dislikes)


def approval_class(like_pct: Column) -> Column:
    """0 for [0,20], 1 for (20,40], 2 for (40,60], 3 for (60,80], 4 for (80,100]."""
    return (F.when(like_pct <= 20, 0).when(like_pct <= 40, 1).when(like_pct <= 60, 2)
            .when(like_pct <= 80, 3).otherwise(4)).cast("int")


# Left-closed size bands of actual dislikes, as (label, lower bound).
SIZE_BANDS = (("<100", None), ("100-500", 100), ("500-2500", 500),
              ("2500-10000", 2500), (">=10000", 10000))


def size_band(value: Column) -> Column:
    """Left-closed band label of a raw count."""
    return (F.when(value < 100, "<100").when(value < 500, "100-500")
            .when(value < 2500, "500-2500").when(value < 10000, "2500-10000")
            .when(value >= 10000, ">=10000"))


def polarity_label(compound: Column) -> Column:
    """positive at compound >= 0.05, negative at <= -0.05, else neutral."""
    return (F.when(compound >= 0.05, "positive").when(compound <= -0.05, "negative")
            .when(compound.isNotNull(), "neutral"))
