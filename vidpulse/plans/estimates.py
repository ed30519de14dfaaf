"""Estimates of dislike counts, for videos that hide them and as a second opinion on the rest."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.ids import trim_ws
from vidpulse.operators import linear
from vidpulse.operators.clean import combine_metadata_shards, current_videos
from vidpulse.operators.features import add_model_columns
from vidpulse.operators.ordering import exact_quantiles, seeded_key
from vidpulse.operators.preprocess import fit_scaler, fit_standardizer, standardized_exprs
from vidpulse.plans.features import build_video_features
from vidpulse.plans.training import BOOSTED_FEATURES, LINEAR_FEATURES, TARGET, split_rows, with_chronological_split
from vidpulse.session import run_dir
from vidpulse.sources.tables import load_tables

PENALTIES = [0.1, 1.0, 10.0, 100.0]
#: Largest estimate on log scale, so that odd inputs can't give an infinite count.
HIGHEST_LOG = 40.0


def estimate_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """``video_id``, ``dislikes`` as given and model features of every current video,
    none of which derives from dislikes. Unknown values count as 0."""
    videos, meta = load_tables(spark, root, "videos", "video_meta")
    rows, genres = combine_metadata_shards(meta)
    first = rows.groupBy(trim_ws("video_id").alias("video_id")).agg(F.min_by(
        F.struct("duration", "genre_id"), F.struct("source_file", F.isnull("row_index"), "row_index", "duration", "genre_id")).alias("meta"))
    given = current_videos(videos, ["video_id", "dislikes"]).select("video_id", F.col("dislikes").alias("given"))
    table = add_model_columns(build_video_features(spark, root)).join(given, "video_id").join(first, "video_id", "left")
    own = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in [*LINEAR_FEATURES, "log_view_like_ratio"]}
    own["log_duration"] = F.coalesce(F.log1p(F.greatest("meta.duration", F.lit(0))), F.lit(0.0))
    for row in genres.orderBy("genre_id").collect():
        own[f"genre_{row.genre_id}"] = F.coalesce((F.col("meta.genre_id") == row.genre_id).cast("double"), F.lit(0.0))
    return table.select("video_id", F.col("given").alias("dislikes"), *(c.alias(f) for f, c in own.items())), list(own)


def cross_fitted(grams: dict, folds: int) -> list[np.ndarray]:
    """Ridge weights for the rows of each fold, fitted on all others, and last those
    fitted on all rows.

    The penalty of a fold is the one that predicts the other folds best when each of
    these is left out in turn, so nothing about a row reaches its own estimate.
    """
    size = len(next(iter(grams.values()))[1]) if grams else 0
    parts = [grams.get(f, (np.zeros((size, size)), np.zeros(size), 0.0, 0)) for f in range(folds)]

    def fit(left_out: set[int], penalty: float) -> np.ndarray:
        kept = [p for f, p in enumerate(parts) if f not in left_out]
        return linear.solve(sum(p[0] for p in kept), sum(p[1] for p in kept), penalty)

    def error(left_out: set[int], penalty: float) -> float:
        return sum(linear.mse_from_gram(*parts[f], fit(left_out | {f}, penalty)) * parts[f][3]
                   for f in range(folds) if f not in left_out and parts[f][3])

    return [fit(out, min(PENALTIES, key=lambda p: error(out, p))) for out in [*({f} for f in range(folds)), set()]]


def estimate_dislikes(inputs: DataFrame, features: list[str], folds: int = 10) -> tuple[DataFrame, linear.LinearModel | None]:
    """``video_id``, ``dislikes`` and ``estimated_dislikes`` of every row of ``inputs``,
    and the model behind the estimates of hidden counts (none if all are hidden).

    One pass sums the products of all features per fold; all models come from these sums.
    """
    fold = F.when(F.col("dislikes").isNull(), folds).otherwise(F.pmod(seeded_key(42, "video_id"), F.lit(folds))).cast("int")
    inputs = inputs.withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    standard = {"features": features, "imputer": [{"feature": f, "strategy": "constant", "fill": 0.0} for f in features],
                "scaler": fit_scaler(inputs, features)}
    if not inputs.head(1):
        return inputs.select("video_id", "dislikes", F.lit(0.0).alias("estimated_dislikes")), None
    z = standardized_exprs(standard)
    grams = linear.gram(inputs.where("dislikes is not null"), z, F.log1p("dislikes"), by="fold")
    if not grams:
        return inputs.select("video_id", "dislikes", F.lit(0.0).alias("estimated_dislikes")), None
    weights = np.array(cross_fitted(grams, folds))
    of_fold = lambda i: F.get(F.array(*(F.lit(float(w)) for w in weights[:, i])), F.col("fold"))
    guess = of_fold(len(features))
    for i, f in enumerate(features):
        guess = guess + of_fold(i) * z[f]
    estimate = F.expm1(F.least(F.greatest(guess, F.lit(0.0)), F.lit(HIGHEST_LOG)))
    model = linear.LinearModel(features, standard, weights[-1][:-1], weights[-1][-1])
    return inputs.select("video_id", "dislikes", estimate.alias("estimated_dislikes")), model


def estimate_hidden_dislikes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated dislikes of every current video. Videos with a known count are judged
    by models that never saw it; the model for hidden counts and the table are saved."""
    estimates, model = estimate_dislikes(*estimate_inputs(spark, root))
    path = run_dir(spark, "dislike_estimates")
    if model:
        model.save(spark, f"{path}/model")
    estimates.write.parquet(f"{path}/estimates")
    return spark.read.parquet(f"{path}/estimates")


def fit_least_squares(train: DataFrame, standard: dict, target: Column) -> linear.LinearModel:
    g, b, _, _ = linear.gram(train, standardized_exprs(standard), target)[None]
    weights = linear.solve(g, b)
    return linear.LinearModel(standard["features"], standard, weights[:-1], weights[-1])


class RangeModel:
    """Ranges around the estimates of ``centre``, ``reach`` times as wide as the error
    that ``spread`` expects for a video; never narrower than ``least`` errors."""

    def __init__(self, centre: linear.LinearModel, spread: linear.LinearModel, least: float, reach: float = 1.0):
        self.centre, self.spread, self.least, self.reach = centre, spread, least, reach

    def expected_error(self) -> Column:
        return F.greatest(self.spread.predict_expr(), F.lit(self.least))

    def bounds(self) -> list[Column]:
        """The lower and upper number of dislikes."""
        middle, half = self.centre.predict_expr(), self.expected_error() * self.reach
        return [F.expm1(F.least(F.greatest(edge, F.lit(0.0)), F.lit(HIGHEST_LOG))) for edge in (middle - half, middle + half)]

    def save(self, spark: SparkSession, path: str) -> None:
        model = {"centre": self.centre.to_dict(), "spread": self.spread.to_dict(), "least": self.least, "reach": self.reach}
        spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RangeModel:
        model = json.loads(spark.read.text(path).first()[0])
        return cls(*(linear.LinearModel.from_dict(model[part]) for part in ("centre", "spread")), model["least"], model["reach"])


def fit_ranges(rows: DataFrame, features: list[str], share: float = 0.9) -> RangeModel:
    """Learn ranges that hold ``share`` of later videos. Estimates and their usual errors
    come from train rows. Validation rows, which these never saw, tell how many usual
    errors a range has to reach (split conformal prediction)."""
    train, validation = split_rows(rows, "train"), split_rows(rows, "validation")
    standard = fit_standardizer(train, features)
    centre = fit_least_squares(train, standard, F.col(TARGET))
    error = F.abs(F.col(TARGET) - centre.predict_expr())
    usual = train.agg(F.avg(error)).first()[0]
    model = RangeModel(centre, fit_least_squares(train, standard, error), max(usual / 4, 1e-9))
    n = validation.count()
    level = min(1.0, math.ceil((n + 1) * share) / n) if n else share
    seen = (validation if n else train).select((error / model.expected_error()).alias("errors"))
    model.reach = exact_quantiles(seen, [], "errors", [level]).first().value
    return model


def predict_dislike_ranges(spark: SparkSession, root: str, share: float = 0.9) -> DataFrame:
    """A range for each test video that holds its dislikes with probability ``share``.
    The model is saved, so that new videos can be given ranges too."""
    rows = with_chronological_split(spark, root)
    model = fit_ranges(rows, BOOSTED_FEATURES, share)
    model.save(spark, run_dir(spark, "dislike_ranges"))
    lower, upper = model.bounds()
    return split_rows(rows, "test").select("video_id", lower.alias("lower_dislikes"), upper.alias("upper_dislikes"))
