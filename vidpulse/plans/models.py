"""Training jobs: linear and ridge models from Gram aggregates, MLlib tree
ensembles, importances and model persistence."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import linear as LIN
from vidpulse.operators import preprocess as PP
from vidpulse.operators import selection as SEL
from vidpulse.operators import split as SP
from vidpulse.operators import trees as TREES
from vidpulse.operators.bundle import load_bundle, save_bundle
from vidpulse.operators.evaluate import regression_metrics
from vidpulse.operators.ordering import seeded_key, with_position
from vidpulse.plans.features import approval_classes
from vidpulse.plans.selection import first_component_ranking, input_layout
from vidpulse.plans.training import (
    BOOSTED_FEATURES,
    CANDIDATES,
    LINEAR_FEATURES,
    TARGET,
    rows,
    split_rows,
    with_chronological_split,
)
from vidpulse.session import run_dir, shared_dir

RIDGE_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]


def _frame(spark: SparkSession, data: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


def fit_linear_model(split_df: DataFrame, features=LINEAR_FEATURES, alpha: float = 0.0) -> LIN.LinearModel:
    """Least squares (or ridge) on imputed, standardised features fitted on
    the training rows; one Gram aggregate."""
    train = split_rows(split_df, "train")
    std = PP.fit_standardizer(train, features)
    z = PP.standardized_exprs(std)
    g, b, _, _ = LIN.gram(train, z, F.col(TARGET))[None]
    w = LIN.solve(g, b, alpha)
    model = LIN.LinearModel(features, std, w[:-1], w[-1])
    scored = split_df.select("split", F.col(TARGET).alias("actual_log"), model.predict_expr().alias("predicted_log"))
    model.metrics = {"splits": [r.asDict() for r in regression_metrics(scored, ["split"]).collect()]}
    return model


def _coefficient_rows(model: LIN.LinearModel) -> list[dict]:
    total = float(np.sum(np.abs(model.coefficients)))
    out = [{"feature": f, "coefficient": c, "abs_share": abs(c) / total if total else None}
           for f, c in zip(model.features, model.coefficients)]
    return out + [{"feature": "intercept", "coefficient": model.intercept, "abs_share": None}]


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of the log target on standardised features,
    with intercept; the model with its imputer and scaler is saved."""
    model = fit_linear_model(with_chronological_split(spark, root))
    model.save(spark, f"{run_dir(spark, 'linear_model')}/model")
    return _frame(spark, _coefficient_rows(model), "feature string, coefficient double, abs_share double")


def ridge_path(s: DataFrame) -> tuple[list[dict], LIN.LinearModel]:
    """Errors of ridge models over a decade grid of penalties, and the model with the
    lowest validation MSE (the first of equals). One aggregate per split serves every penalty."""
    std = PP.fit_standardizer(split_rows(s, "train"), LINEAR_FEATURES)
    grams = LIN.gram(s, PP.standardized_exprs(std), F.col(TARGET), by="split")
    g, b, _, _ = grams["train"]
    out, weights = [], []
    for a in RIDGE_ALPHAS:
        w = LIN.solve(g, b, a)
        weights.append(w)
        val = LIN.mse_from_gram(*grams["validation"], w) if "validation" in grams else None
        test = LIN.mse_from_gram(*grams["test"], w) if "test" in grams else None
        out.append({"alpha": a, "val_mse": val, "test_mse": test})
    best = min(range(len(out)), key=lambda i: (float("inf") if out[i]["val_mse"] is None else out[i]["val_mse"], i))
    for i, r in enumerate(out):
        r["best"] = i == best
    return out, LIN.LinearModel(LINEAR_FEATURES, std, weights[best][:-1], weights[best][-1], metrics={"path": out})


def tune_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test error of a ridge model for each penalty, and which is best."""
    out, _ = ridge_path(with_chronological_split(spark, root))
    return _frame(spark, out, "alpha double, val_mse double, test_mse double, best boolean")


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Save the linear model with its preprocessing, reload it in a new
    session and score the test rows with both."""
    s = with_chronological_split(spark, root)
    model = fit_linear_model(s)
    path = f"{run_dir(spark, 'linear_model')}/model"
    model.save(spark, path)
    other = spark.newSession()
    loaded = LIN.LinearModel.load(other, path)
    test = split_rows(s, "test")
    return test.select("video_id", model.predict_expr().alias("before"), loaded.predict_expr().alias("after"))


def permutation_importance(spark: SparkSession, root: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Rise in test MSE when one feature is shuffled among the test rows,
    mean and population std over seeded repeats. A shuffle pairs each row's
    position in id order with another row's position in a seeded hash order."""
    s = with_chronological_split(spark, root)
    model = fit_linear_model(s)
    z = PP.standardized_exprs(model.standardizer)
    test = split_rows(s, "test").select("video_id", F.col(TARGET).alias("_y"),
                                        *[z[f].alias(f) for f in model.features])
    test = test.withColumn("_pred", F.lit(model.intercept) + sum(
        (F.lit(c) * F.col(f) for f, c in zip(model.features, model.coefficients)), F.lit(0.0)))
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    base = with_position(test, ["video_id"], "_pos")
    parts = []
    for r in range(repeats):
        donor = with_position(test.select("video_id", *model.features)
                              .withColumn("_h", seeded_key(seed + r, "video_id")), ["_h", "video_id"], "_pos")
        donor = donor.select("_pos", *[F.col(f).alias(f"_d_{f}") for f in model.features])
        j = base.join(donor, "_pos")
        aggs = [F.avg((F.col("_y") - F.col("_pred")) ** 2).alias("_mse0")]
        for f, c in zip(model.features, model.coefficients):
            shuffled = F.col("_pred") + F.lit(c) * (F.col(f"_d_{f}") - F.col(f))
            aggs.append(F.avg((F.col("_y") - shuffled) ** 2).alias(f))
        parts.append(j.agg(*aggs).first())
    out = []
    for f in model.features:
        rises = np.array([p[f] - p["_mse0"] for p in parts])
        out.append({"feature": f, "importance": float(rises.mean()), "std": float(rises.std())})
    return _frame(spark, out, "feature string, importance double, std double")


def _layout_exprs(layout: list[dict], std: dict) -> dict:
    z = PP.standardized_exprs(std)
    exprs = {}
    for item in layout:
        if item["kind"] == "numeric":
            exprs[item["source"]] = z[item["source"]]
        else:
            name = f"{item['source']}={item['level']}"
            exprs[name] = F.when(F.col(item["source"]).cast("string").eqNullSafe(F.lit(item["level"])), 1.0) \
                .otherwise(0.0)
    return exprs


def fit_selected_ridge(spark: SparkSession, root: str, k: int = 20, alpha: float = 1.0) -> DataFrame:
    """Leaking columns dropped, inputs laid out from the schema, the k best
    by F score on training rows kept, ridge with alpha 1; the whole chain is
    saved as one model."""
    s = with_chronological_split(spark, root)
    base = s.drop("position", "split")
    layout = input_layout(base)
    train = split_rows(s, "train")
    numeric = [d["source"] for d in layout if d["kind"] == "numeric"]
    std = PP.fit_standardizer(train, numeric)
    exprs = _layout_exprs(layout, std)
    projected = train.select(F.col(TARGET), *[e.alias(n) for n, e in exprs.items()])
    corr = SEL.target_correlations(projected, list(exprs), TARGET)
    chosen = [d["feature"] for d in SEL.f_scores(corr, k)]
    g, b, _, _ = LIN.gram(train, {n: exprs[n] for n in chosen}, F.col(TARGET))[None]
    w = LIN.solve(g, b, alpha)
    pred = F.lit(float(w[-1]))
    for n, c in zip(chosen, w[:-1]):
        pred = pred + F.lit(float(c)) * exprs[n]
    chain = {"kind": "selected_ridge", "layout": layout, "standardizer": std, "selected": chosen,
             "coefficients": [float(c) for c in w[:-1]], "intercept": float(w[-1]), "alpha": alpha}
    import json
    spark.createDataFrame([(json.dumps(chain),)], "model string").coalesce(1).write.mode("errorifexists") \
        .text(f"{run_dir(spark, 'selected_ridge')}/chain")
    return split_rows(s, "validation", "test").select("video_id", "split", pred.alias("predicted_log"))


def _prepare_trees(spark: SparkSession, root: str):
    shared_dir(spark)
    s = with_chronological_split(spark, root)
    return s, split_rows(s, "train").persist(StorageLevel.MEMORY_AND_DISK)


def _save_and_score(spark: SparkSession, name: str, model, kind: str, imputer: list[dict], features: list[str],
                    s: DataFrame) -> tuple[str, DataFrame]:
    """Save a tree ensemble with its fills, feature order and metrics per split;
    returns its folder and the predictions for validation and test rows."""
    scored = TREES.predict(model, imputer, s, ["video_id", "split", TARGET])
    metrics = regression_metrics(scored.withColumnRenamed(TARGET, "actual_log"), ["split"])
    path = run_dir(spark, name)
    save_bundle(spark, path, model, kind, imputer, features, {"splits": [r.asDict() for r in metrics.collect()]})
    return path, split_rows(scored, "validation", "test").select("video_id", "split", "predicted_log")


def fit_forest_model(spark: SparkSession, root: str):
    s, train = _prepare_trees(spark, root)
    model, imputer = TREES.fit_forest(train, LINEAR_FEATURES, TARGET)
    return s, model, imputer


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 200 trees, every feature at each split; the model and
    its impurity importances are saved."""
    s, model, imputer = fit_forest_model(spark, root)
    path, scored = _save_and_score(spark, "forest", model, "forest", imputer, LINEAR_FEATURES, s)
    _frame(spark, TREES.importances(model, LINEAR_FEATURES), "feature string, importance double, share double") \
        .write.mode("errorifexists").parquet(f"{path}/importances")
    return scored


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with the baseline settings (200 rounds, depth 6, rate
    0.1, row and feature sampling 0.8); the model is saved with its fills,
    feature order and metrics."""
    s, train = _prepare_trees(spark, root)
    model, imputer = TREES.fit_boosted(train, BOOSTED_FEATURES, TARGET)
    return _save_and_score(spark, "boosted", model, "gbt", imputer, BOOSTED_FEATURES, s)[1]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Forest impurity importances and absolute standardised linear
    coefficients, each with its share of the kind's total."""
    s, model, _ = fit_forest_model(spark, root)
    forest = [dict(d, kind="forest") for d in TREES.importances(model, LINEAR_FEATURES)]
    lin = fit_linear_model(s)
    total = float(np.sum(np.abs(lin.coefficients)))
    linear = [{"kind": "linear", "feature": f, "importance": abs(c), "share": abs(c) / total if total else None}
              for f, c in zip(lin.features, lin.coefficients)]
    return _frame(spark, forest + linear, "kind string, feature string, importance double, share double")


def consensus_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Weighted points from the top 15 by |r|, the top 15 by forest
    importance and the top 10 by first-component loading; tiers by rank."""
    df = rows(spark, root)
    corr = SEL.target_correlations(df, CANDIDATES, TARGET)
    by_r = [c["feature"] for c in sorted((c for c in corr if c["abs_r"] is not None),
                                         key=lambda c: (-c["abs_r"], c["feature"]))][:15]
    _, model, _ = fit_forest_model(spark, root)
    imp = sorted(TREES.importances(model, LINEAR_FEATURES), key=lambda d: (-d["importance"], d["feature"]))
    by_forest = [d["feature"] for d in imp][:15]
    by_pc1 = first_component_ranking(df, CANDIDATES, 10)
    res = SEL.consensus_ranking([(by_r, 1.0), (by_forest, 1.2), (by_pc1, 0.8)])
    return _frame(spark, res, "feature string, score double, rank int, tier string")


# Features of the approval classifier: the linear features without vote counts
# or anything derived from them.
CLASSIFIER_FEATURES = [f for f in LINEAR_FEATURES if f not in ("log_likes", "view_like_ratio")]


def fit_approval_classifier(spark: SparkSession, root: str, rounds: int = 100, depth: int = 6) -> DataFrame:
    """Five-class boosted classifier (one boosted model per class) of the
    approval class; test-row predictions with softmax probabilities."""
    shared_dir(spark)
    labelled = approval_classes(spark, root).select("video_id", "approval_class")
    split = SP.stratified_split(labelled, "approval_class", 0.2, 42).select("video_id", "approval_class", "split")
    data = rows(spark, root).join(split, "video_id").persist(StorageLevel.MEMORY_AND_DISK)
    train = split_rows(data, "train")
    imputer = PP.fit_imputer(train, CLASSIFIER_FEATURES)

    def prep(d: DataFrame) -> DataFrame:
        return TREES.tree_inputs(d, imputer, ["video_id", "approval_class"]).withColumn(
            "label", F.col("approval_class").cast("double"))

    # each class against the rest is labelled -1 or 1, so its variance is at most 1
    inputs, _ = TREES.boosting_rows(prep(train), "label")
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=42, maxBins=256, minInstancesPerNode=30,
                          minInfoGain=TREES.NOISE_ROWS / max(1, inputs.count()))
    model = OneVsRest(classifier=trees, featuresCol="features", labelCol="label", parallelism=5).fit(inputs)
    scored = model.transform(prep(split_rows(data, "test")))
    raw = vector_to_array("rawPrediction")
    k = 5
    padded = F.concat(raw, F.array_repeat(F.lit(float("-inf")), F.greatest(F.lit(k) - F.size(raw), F.lit(0))))
    mx = F.array_max(padded)
    ex = F.transform(padded, lambda v: F.exp(v - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
    probs = F.transform(ex, lambda v: v / total)
    return scored.select("video_id", F.col("prediction").cast("int").alias("predicted_class"), probs.alias("probs"))


def shapley_importance(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley attributions of the baseline boosted model for every test
    row; the per-row table is written beside the saved model and the mean
    absolute attribution per feature is returned."""
    from vidpulse.operators import explain as EX
    s, train = _prepare_trees(spark, root)
    model, imputer = TREES.fit_boosted(train, BOOSTED_FEATURES, TARGET)
    path = run_dir(spark, "boosted_shapley")
    model.write().save(f"{path}/model")
    paths = EX.leaf_paths(spark, f"{path}/model", model.treeWeights)
    test = TREES.tree_inputs(split_rows(s, "test"), imputer, ["video_id"]).drop("features")
    per_row, base = EX.attribute(test, "video_id", BOOSTED_FEATURES, paths)
    per_row.withColumn("base", F.lit(base)).write.mode("errorifexists").parquet(f"{path}/attributions")
    return EX.mean_abs_attribution(spark.read.parquet(f"{path}/attributions"), BOOSTED_FEATURES)


def oversample_rare_targets(spark: SparkSession, root: str, per_row: int = 1) -> DataFrame:
    """Training rows of the chronological split plus synthetic rows for the lowest and
    highest 10% of log dislikes, each between a rare video and one of those most like it."""
    from vidpulse.operators.resample import oversample_rare
    train = split_rows(with_chronological_split(spark, root), "train")
    return oversample_rare(train, "video_id", LINEAR_FEATURES, TARGET, per_row=per_row, whole=["no_comments"])


def cross_validate_boosted(spark: SparkSession, root: str, k: int = 5, parallelism: int = 5) -> DataFrame:
    """Baseline boosted model trained on k-1 folds and scored on the held-out
    fold, for each fold; rows -1 and -2 hold the mean and population std.
    The fold fits are submitted concurrently so their small jobs overlap."""
    from concurrent.futures import ThreadPoolExecutor
    shared_dir(spark)
    data = SP.assign_folds(rows(spark, root), k).persist(StorageLevel.MEMORY_AND_DISK)

    def one(fold: int) -> dict:
        train = data.filter(F.col("fold") != fold)
        model, imputer = TREES.fit_boosted(train, BOOSTED_FEATURES, TARGET)
        scored = TREES.predict(model, imputer, data.filter(F.col("fold") == fold), ["video_id", TARGET])
        r = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col(TARGET) - F.col("predicted_log")) ** 2).alias("mse")).first()
        return {"fold": fold, "n": r["n"], "mse": r["mse"], "rmse": float(np.sqrt(r["mse"]))}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        folds = list(pool.map(one, range(k)))
    mse, rmse = np.array([f["mse"] for f in folds]), np.array([f["rmse"] for f in folds])
    folds += [{"fold": -1, "n": None, "mse": float(mse.mean()), "rmse": float(rmse.mean())},
              {"fold": -2, "n": None, "mse": float(mse.std()), "rmse": float(rmse.std())}]
    return _frame(spark, folds, "fold int, n bigint, mse double, rmse double")


def fit_boosted_early_stop(spark: SparkSession, root: str, rate: float = 0.05, depth: int = 6,
                           max_rounds: int = 1000, patience: int = 50) -> DataFrame:
    """Boost at rate 0.05 until the validation RMSE has not improved for
    ``patience`` rounds (at most ``max_rounds``); per-round train and
    validation RMSE up to best + patience, and the model refitted at the best
    round is saved.

    MLlib has no patience rule, so the round budget doubles (200, 400, ...)
    until the best round plus the patience fits inside it; per-round errors
    come from ``evaluateEachIteration`` on the fitted ensemble.
    """
    shared_dir(spark)
    data = SP.random_split(rows(spark, root), 0.25, 0.6, 42).persist(StorageLevel.MEMORY_AND_DISK)
    train, val = split_rows(data, "train"), split_rows(data, "validation")
    imputer = PP.fit_imputer(train, BOOSTED_FEATURES)
    tr, least_gain = TREES.boosting_rows(TREES.tree_inputs(train, imputer, [TARGET]), TARGET)
    va = TREES.tree_inputs(val, imputer, [TARGET]).persist(StorageLevel.MEMORY_AND_DISK)
    settings = {"depth": depth, "rate": rate, "row_sampling": 1.0, "feature_sampling": 1.0, "least_gain": least_gain}
    budget = min(200, max_rounds)
    while True:
        model = TREES.gbt(rounds=budget, **settings).fit(tr)
        train_rmse = np.sqrt(np.maximum(model.evaluateEachIteration(tr, "squared"), 0.0))
        val_rmse = np.sqrt(np.maximum(model.evaluateEachIteration(va, "squared"), 0.0))
        best = int(np.argmin(val_rmse)) + 1
        if best + patience <= budget or budget >= max_rounds:
            break
        budget = min(max_rounds, budget * 2)
    last = min(max_rounds, best + patience, budget)
    best = int(np.argmin(val_rmse[:last])) + 1
    kept = TREES.gbt(rounds=best, **settings).fit(tr)
    kept.write().save(f"{run_dir(spark, 'boosted_early_stop')}/model")
    out = [{"round": i + 1, "train_rmse": float(train_rmse[i]), "val_rmse": float(val_rmse[i]),
            "best": i + 1 == best} for i in range(last)]
    return _frame(spark, out, "round int, train_rmse double, val_rmse double, best boolean")


# The boosted search space: rounds, depth, learning rate, row and feature sampling.
BOOSTED_SPACE = {"rounds": [100, 200, 300], "depth": [3, 4, 5, 6, 7, 8], "rate": [0.01, 0.05, 0.1, 0.2],
                 "row_sampling": [0.6, 0.8, 1.0], "feature_sampling": [0.6, 0.8, 1.0]}


def search_boosted_params(spark: SparkSession, root: str, n_iter: int = 20, seed: int = 42,
                          parallelism: int = 8) -> DataFrame:
    """Random search of boosted settings by five-fold cross-validation over
    the training and validation rows of the chronological split; the best
    setting is refitted on those rows and saved with its fills."""
    from vidpulse.operators.tuning import cross_validated_search, sample_settings
    shared_dir(spark)
    s = with_chronological_split(spark, root)
    pool = SP.assign_folds(split_rows(s, "train", "validation").drop("position", "split"), 5, seed)
    imputer = PP.fit_imputer(split_rows(s, "train"), BOOSTED_FEATURES)
    data = TREES.tree_inputs(pool, imputer, [TARGET, "fold"]).persist(StorageLevel.MEMORY_AND_DISK)
    settings = sample_settings(BOOSTED_SPACE, n_iter, seed)

    def to_params(st: dict) -> dict:
        return {"maxIter": st["rounds"], "maxDepth": st["depth"], "stepSize": st["rate"],
                "subsamplingRate": st["row_sampling"],
                "featureSubsetStrategy": "all" if st["feature_sampling"] >= 1 else str(st["feature_sampling"])}

    rows_out, best, model = cross_validated_search(data, TREES.gbt(), to_params, settings, TARGET, "fold",
                                                   parallelism)
    save_bundle(spark, run_dir(spark, "searched_boosted"), model, "gbt", imputer, BOOSTED_FEATURES,
                {"setting": best})
    return _frame(spark, rows_out, "setting int, rounds int, depth int, rate double, row_sampling double, "
                                   "feature_sampling double, cv_rmse double, best boolean")


def train_final_model(spark: SparkSession, root: str, n_settings: int = 100, seed: int = 42,
                      parallelism: int = 8) -> DataFrame:
    """The whole training job. Time split 70/15/15 (validation and test
    sizes rounded up); fills fitted on train; ``n_settings`` boosted settings
    scored on the validation rows as one predefined fold (fits submitted
    concurrently); the best refitted on train plus validation; metrics per
    split, feature importances and tail metrics written beside the saved
    bundle, whose reload is checked to predict identically."""
    from concurrent.futures import ThreadPoolExecutor

    from vidpulse.operators.evaluate import tail_metrics
    from vidpulse.operators.tuning import sample_settings
    shared_dir(spark)
    s = SP.chronological_split(rows(spark, root), (0.70, 0.15), rounding="ceil_holdout") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    train, val = split_rows(s, "train"), split_rows(s, "validation")
    imputer = PP.fit_imputer(train, BOOSTED_FEATURES)
    tr, least_gain = TREES.boosting_rows(TREES.tree_inputs(train, imputer, [TARGET]), TARGET)
    va = TREES.tree_inputs(val, imputer, [TARGET]).persist(StorageLevel.MEMORY_AND_DISK)
    settings = sample_settings(BOOSTED_SPACE, n_settings, seed)

    def score(st: dict) -> float:
        model = TREES.gbt(least_gain=least_gain, **st).fit(tr)
        out = model.transform(va)
        return out.agg(F.avg((F.col(TARGET) - F.col("prediction")) ** 2)).first()[0]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        mses = list(pool.map(score, settings))
    best = settings[min(range(len(mses)), key=lambda i: (mses[i], i))]
    both, least_gain = TREES.boosting_rows(
        TREES.tree_inputs(split_rows(s, "train", "validation"), imputer, [TARGET]), TARGET)
    model = TREES.gbt(least_gain=least_gain, **best).fit(both)
    pred = TREES.predict(model, imputer, s, ["video_id", "split", TARGET]) \
        .withColumnRenamed(TARGET, "actual_log").withColumn("model", F.lit("final"))
    metrics = regression_metrics(pred, ["split"]).select("split", "n", "rmse_log", "mae_log", "r2_log")
    path = run_dir(spark, "final_model")
    save_bundle(spark, path, model, "gbt", imputer, BOOSTED_FEATURES,
                {"setting": best, "metrics": [r.asDict() for r in metrics.collect()]})
    _frame(spark, TREES.importances(model, BOOSTED_FEATURES), "feature string, importance double, share double") \
        .write.mode("errorifexists").parquet(f"{path}/importances")
    tail_metrics(pred).write.mode("errorifexists").parquet(f"{path}/tail_metrics")
    reloaded = load_bundle(spark.newSession(), path).score(split_rows(s, "test"), ["video_id"])
    check = TREES.predict(model, imputer, split_rows(s, "test"), ["video_id"]).join(
        reloaded.withColumnRenamed("predicted_log", "_again"), "video_id")
    if check.filter(F.col("predicted_log") != F.col("_again")).count():
        raise RuntimeError("the reloaded final model does not reproduce its predictions")
    return spark.createDataFrame(metrics.collect(), metrics.schema)
