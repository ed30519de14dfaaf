"""Jobs that train neural networks on the model rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import neural
from vidpulse.operators.neural import Design, Training
from vidpulse.operators.ordering import seeded_key, with_position
from vidpulse.operators.preprocess import fit_standardizer, standardized_exprs
from vidpulse.operators.split import assign_folds
from vidpulse.plans.features import model_rows
from vidpulse.plans.training import BOOSTED_FEATURES, LINEAR_FEATURES, TARGET, split_rows, with_chronological_split
from vidpulse.session import run_dir, saved

NETWORK_FEATURES = [f for f in BOOSTED_FEATURES if f != "comment_sample_size"] + ["avg_neu", "comment_count", "likes", "view_count"]


def fit_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Train a network of 64 and 32 units on earlier videos until the error on validation
    videos stops falling, and predict validation and test videos."""
    rows = with_chronological_split(spark, root)
    inputs = standardized_exprs(fit_standardizer(split_rows(rows, "train"), LINEAR_FEATURES))
    design = Design((64, 32), batch_size=64)
    network, = neural.train_networks(split_rows(rows, "train", "validation"), [Training(design, held_out=1)], inputs, TARGET,
                                     fold=(F.col("split") == "validation").cast("int"))
    return neural.predict(split_rows(rows, "validation", "test"), network.weights, design.units, inputs, ["video_id", "split"])


def draw_designs(count: int, seed: int) -> list[Design]:
    """Different random designs: one to four layers of 64 to 512 units, dropout up to a half,
    and learning rates spread evenly over their powers of ten."""
    rng, found = np.random.default_rng(seed), {}
    while len(found) < count:
        units = tuple(int(u) for u in 64 * rng.integers(1, 9, size=rng.integers(1, 5)))
        found[Design(units, round(rng.uniform(0, 0.5), 3), float(10 ** rng.uniform(-5, -2)), int(rng.choice([64, 128, 256, 512])))] = None
    return list(found)


def _fit(scored: DataFrame) -> dict:
    """Mean squared error and R² of predictions."""
    error = F.col(TARGET) - F.col("predicted_log")
    mse, spread = scored.agg(F.avg(error * error), F.var_pop(TARGET)).first()
    return {"mse": mse, "r2": 1 - mse / spread if spread else None}


def search_network_designs(spark: SparkSession, root: str, count: int = 30, folds: int = 5, epochs: int = 100, seed: int = 42) -> DataFrame:
    """Cross-validate random network designs, all in the same jobs, and save the best one,
    trained on all rows but a random fifth, with its errors on both.

    It is trained for as many epochs as its folds took on average to their lowest error.
    """
    order = with_position(model_rows(spark, root).where("dislikes > 0").withColumn("drawn", seeded_key(seed, "video_id")), ["drawn", "video_id"])
    rows = saved(order, "network-rows")
    test = F.col("position") <= F.ceil(F.lit(rows.count()) / 5)
    train = assign_folds(rows.where(~test).drop("position"), folds, seed)
    standardizer = fit_standardizer(train, NETWORK_FEATURES)
    inputs = standardized_exprs(standardizer)
    designs = draw_designs(count, seed)
    trainings = [Training(d, fold, epochs) for d in designs for fold in range(folds)]
    trained = neural.train_networks(train, trainings, inputs, TARGET, F.col("fold"))
    losses = np.array([t.loss for t in trained]).reshape(count, folds).mean(axis=1)
    best = int(np.argmin(losses))
    length = round(np.mean([t.epochs for t in trained[best * folds:(best + 1) * folds]]))
    network, = neural.train_networks(train, [Training(designs[best], None, max(length, 1))], inputs, TARGET)
    scored = {name: neural.predict(part, network.weights, designs[best].units, inputs, [TARGET])
              for name, part in (("train", train), ("test", rows.where(test)))}
    neural.save_network(spark, run_dir(spark, "best-network"), network, designs[best], standardizer, {name: _fit(s) for name, s in scored.items()})
    found = [(i + 1, list(d.units), d.dropout, d.learning_rate, d.batch_size, float(loss), i == best)
             for i, (d, loss) in enumerate(zip(designs, losses))]
    return spark.createDataFrame(found, "trial int, units array<int>, dropout double, learning_rate double, batch_size int, "
                                 "cv_mse double, best boolean")
