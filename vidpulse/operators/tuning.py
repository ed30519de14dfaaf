"""Hyper-parameter search by cross-validation on MLlib.

Settings are drawn without repeats from a discrete space with a seeded
generator, so the same seed gives the same settings. Each setting is scored
by MLlib's ``CrossValidator`` over a fold column (folds fitted concurrently
with ``parallelism``); the score is the root of the mean fold MSE; the best
setting (first on ties) is refitted on all given rows.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable, Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_settings(space: dict[str, Sequence], n_iter: int, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct settings (or the whole grid when it is smaller)."""
    names = list(space)
    grid = list(itertools.product(*[space[n] for n in names]))
    rng = random.Random(seed)
    picked = grid if n_iter >= len(grid) else rng.sample(grid, n_iter)
    return [dict(zip(names, values)) for values in picked]


def cross_validated_search(data: DataFrame, estimator, to_params: Callable[[dict], dict], settings: list[dict],
                           label: str, fold_col: str = "fold", parallelism: int = 4):
    """Returns (rows with ``cv_rmse`` and ``best`` per setting, best setting,
    model refitted on all rows with it)."""
    maps = [{getattr(estimator, k): v for k, v in to_params(s).items()} for s in settings]
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="mse")
    folds = data.agg(F.max(fold_col)).first()[0] + 1
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator, foldCol=fold_col,
                        numFolds=int(folds), parallelism=parallelism)
    fitted = cv.fit(data)
    scores = [math.sqrt(m) for m in fitted.avgMetrics]
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    rows = [dict(s, setting=i + 1, cv_rmse=scores[i], best=i == best) for i, s in enumerate(settings)]
    return rows, settings[best], fitted.bestModel
