"""Cross-validation of logistic regression and tree models.

The evaluation frame holds ``features`` (vector), ``label`` and ``fold``; it is persisted
once per sweep.  Logistic regression minimises  sum of log-loss + ||w||^2 / (2C)  with an
unpenalised intercept.  All penalties and folds are fitted in the same passes
(``models.newton``), and the held-out scores of the whole sweep become one exact AUC job.
Frames wider than that suits are fitted by MLlib one by one, from a small thread pool, as
are trees.  MLlib minimises  mean log-loss + regParam/2 ||w||^2,  so such a fit uses
``regParam = 1 / (C * n_train)``.

Boosted trees are fitted once per fold with the largest tree count, all folds in the same
passes (``models.boosting``); smaller counts are scored from the leading trees, which are
exactly the trees a shorter boosting run would grow first.  Random forests are fitted once per fold and tree count.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslab.models import boosting, newton
from oddslab.operators.metrics import exact_auc, hard_label_rates, r2_score

C_GRID = tuple(10.0**e for e in range(-5, 6))
TREE_COUNTS = (10, 20, 30, 40)
DEFAULT_PARALLELISM = 4


def _parallelism(frame: DataFrame, parallelism: int | None) -> int:
    if parallelism:
        return parallelism
    return max(1, min(8, frame.sparkSession.sparkContext.defaultParallelism))


def fold_sizes(frame: DataFrame) -> dict[int, int]:
    return {r["fold"]: r["count"] for r in frame.groupBy("fold").count().collect()}


def cached_frame(frame: DataFrame) -> DataFrame:
    """Persist the evaluation columns, spread over twice as many partitions as the cluster
    has cores.  The plan behind them runs once.

    In each pass of a fit every partition sends its own sums, which are large for deep
    trees, so their number follows the cores and not the size of the data."""
    parts = 2 * frame.sparkSession.sparkContext.defaultParallelism
    return frame.select("features", "label", "fold").repartition(parts).persist()


def logistic(c: float, n_train: int, max_iter: int = 1000, tol: float = 1e-6) -> LogisticRegression:
    """L2 logistic regression with penalty ||w||^2 / (2C) on the summed loss."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )


def _run(jobs, parallelism: int):
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job(), jobs))


def _positive_score(model, held: DataFrame) -> DataFrame:
    return model.transform(held).select(
        vector_to_array(F.col("probability")).getItem(1).alias("score"), "label"
    )


def _fold_fits(frame: DataFrame, cs: Sequence[float], parallelism: int | None, measure) -> list[tuple]:
    """Fit one logistic model per (C, held-out fold) and reduce each fold's
    held-out scores to a few numbers with ``measure`` inside the same task
    thread, so no fitted model outlives its own fit."""
    sizes = fold_sizes(frame)
    n = sum(sizes.values())

    def job(c: float, f: int):
        def fit():
            model = logistic(c, n - sizes[f]).fit(frame.where(F.col("fold") != f))
            return (float(c), int(f), measure(_positive_score(model, frame.where(F.col("fold") == f))))

        return fit

    return _run([job(c, f) for c in cs for f in sorted(sizes)], _parallelism(frame, parallelism))


def _held_out_auc(scores: DataFrame) -> float | None:
    return exact_auc(scores, "score", "label").first()["auc"]


def _is_wide(frame: DataFrame) -> bool:
    first = frame.first()
    return first is not None and first["features"].size > newton.WIDEST


def subset_fold_scores(
    frame: DataFrame, subsets: Sequence[np.ndarray], c: float, scaled: np.ndarray | bool = False
) -> list[tuple[int, int, float | None]]:
    """(subset number, fold, held-out AUC) of models that use only the features in a mask.

    All subsets and folds are fitted in the same passes; ``scaled`` is as in
    :func:`logistic_fold_scores`."""
    frame = cached_frame(frame)
    try:
        rows = frame.withColumnRenamed("fold", "part")
        moments = newton.part_moments(rows)
        folds = sorted(moments)
        models = [(k, own) for k in range(len(subsets)) for own in folds]
        splits = [[f for f in folds if f != own] for _, own in models]
        fits = newton.fit_logistic(rows, splits, [c], scaled, moments=moments, features=[subsets[k] for k, _ in models])
        margins = newton.held_out_margins(rows, [(models[m.split][1], m.split, m.raw()) for m in fits])
        aucs = {row["model"]: row["auc"] for row in exact_auc(margins, "margin", "label", by=["model"]).collect()}
        return [(*model, aucs.get(k)) for k, model in enumerate(models)]
    finally:
        frame.unpersist()


def _fold_margins(frame: DataFrame, cs: Sequence[float], scaled: np.ndarray | bool) -> tuple[list[tuple], DataFrame]:
    """(C, fold) of each model, and every row's margin under the models it was held out from."""
    frame = frame.withColumnRenamed("fold", "part")
    moments = newton.part_moments(frame)
    folds = sorted(moments)
    fits = newton.fit_logistic(frame, [[f for f in folds if f != own] for own in folds], cs, scaled, moments=moments)
    held = [(folds[m.split], k, m.raw()) for k, m in enumerate(fits)]
    return [(m.c, folds[m.split]) for m in fits], newton.held_out_margins(frame, held)


def logistic_fold_scores(
    frame: DataFrame, cs: Sequence[float] = C_GRID, scaled: np.ndarray | bool = False, parallelism: int | None = None
) -> list[tuple[float, int, float | None]]:
    """(C, fold, held-out AUC) over the grid.

    ``scaled`` names the features (all, none or a mask) to standardize by the mean and
    deviation of the rows that a model is fitted on."""
    frame = cached_frame(frame)
    try:
        if _is_wide(frame):
            if np.any(scaled):
                raise ValueError(f"more than {newton.WIDEST} features can't be scaled within folds")
            return _fold_fits(frame, cs, parallelism, _held_out_auc)
        models, margins = _fold_margins(frame, cs, scaled)
        aucs = {row["model"]: row["auc"] for row in exact_auc(margins, "margin", "label", by=["model"]).collect()}
        return [(c, fold, aucs.get(k)) for k, (c, fold) in enumerate(models)]
    finally:
        frame.unpersist()


def mean_by_param(rows: Sequence[tuple]) -> list[tuple[float, float | None]]:
    """(param, mean over folds), sorted by param; NULL if a fold has no value."""
    groups: dict[float, list] = {}
    for param, _, value in rows:
        groups.setdefault(param, []).append(value)
    out = []
    for param, values in groups.items():
        out.append((param, None if None in values else sum(values) / len(values)))
    return sorted(out)


def logistic_sweep(frame: DataFrame, cs: Sequence[float] = C_GRID, parallelism: int | None = None):
    """[(C, mean held-out AUC)] over the grid."""
    return mean_by_param(logistic_fold_scores(frame, cs, parallelism=parallelism))


def logistic_hard_label_cv(frame: DataFrame, c: float, parallelism: int | None = None) -> float:
    """Mean over folds of (TPR + TNR) / 2 for 0/1 calls at probability > 0.5."""

    def hard_auc(scores: DataFrame) -> float | None:
        calls = scores.withColumn("call", (F.col("score") > 0.5).cast("int"))
        return hard_label_rates(calls, "call", "label").first()["hard_auc"]

    frame = cached_frame(frame)
    try:
        if _is_wide(frame):
            return mean_by_param(_fold_fits(frame, [c], parallelism, hard_auc))[0][1]
        models, margins = _fold_margins(frame, [c], False)
        calls = margins.withColumn("call", (F.col("margin") > 0).cast("int"))
        rates = {row["model"]: row["hard_auc"] for row in hard_label_rates(calls, "call", "label", ["model"]).collect()}
        return mean_by_param([(c, fold, rates.get(k)) for k, (c, fold) in enumerate(models)])[0][1]
    finally:
        frame.unpersist()


def refit_logistic(
    frame: DataFrame, c: float, scaled: np.ndarray | bool = False, penalize_intercept: bool = False
) -> newton.Logistic:
    """The model of all rows at penalty C; with ``penalize_intercept`` the intercept counts in
    the penalty like a weight.  The optimum is unique and met to rounding."""
    if _is_wide(frame):
        if np.any(scaled) or penalize_intercept:
            raise ValueError(f"more than {newton.WIDEST} features can't be scaled or have a penalized intercept")
        model = logistic(c, frame.count(), tol=1e-10).fit(frame)
        return newton.Logistic(model.coefficients.toArray(), float(model.intercept))
    frame = cached_frame(frame.withColumn("fold", F.lit(0)))
    try:
        return newton.fit_logistic(frame.withColumnRenamed("fold", "part"), [[0]], [c], scaled, penalize_intercept)[0].raw()
    finally:
        frame.unpersist()


def best_param(results: Sequence[tuple[float, float]]) -> float:
    """Highest score; the smaller parameter wins a tie."""
    return min(results, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))[0]


def _truncated_scores(model, held: DataFrame, counts: Sequence[int], weights: Sequence[float], mean: bool):
    """Scores of the ensemble's leading k trees for each k in ``counts``."""
    trees = model.trees
    out = held
    for i in range(max(counts)):
        out = trees[i].copy().setPredictionCol(f"_tree_{i}").transform(out)
    cols = []
    for k in counts:
        total = sum(F.lit(float(weights[i])) * F.col(f"_tree_{i}") for i in range(k))
        cols.append((total / k if mean else total).alias(f"_k_{k}"))
    wide = out.select("label", *cols)
    return wide.unpivot(["label"], [f"_k_{k}" for k in counts], "_param", "score").select(
        F.regexp_extract("_param", r"(\d+)$", 1).cast("double").alias("trees"), "score", "label"
    )


def _mean_tree_aucs(scores: DataFrame) -> list[tuple[int, float | None]]:
    aucs = exact_auc(scores, "score", "label", by=["trees", "fold"]).collect()
    return [(int(t), a) for t, a in mean_by_param([(r["trees"], r["fold"], r["auc"]) for r in aucs])]


def boosted_trees_sweep(
    frame: DataFrame,
    counts: Sequence[int] = TREE_COUNTS,
    depth: int = 3,
    step: float = 0.1,
    seed: int = 241,
    parallelism: int | None = None,
):
    """[(tree count, mean held-out AUC)] for gradient-boosted trees."""
    frame = cached_frame(frame)
    try:
        folds = sorted(fold_sizes(frame))
        if not folds:
            return []
        if not _is_wide(frame):
            return _mean_tree_aucs(boosting.held_out_scores(frame, folds, counts, depth, step))

        def job(f: int):
            def fit():
                gbt = GBTClassifier(
                    featuresCol="features",
                    labelCol="label",
                    maxIter=max(counts),
                    maxDepth=depth,
                    stepSize=step,
                    seed=seed,
                    subsamplingRate=1.0,
                )
                model = gbt.fit(frame.where(F.col("fold") != f))
                held = frame.where(F.col("fold") == f)
                return _truncated_scores(model, held, counts, model.treeWeights, mean=False).withColumn("fold", F.lit(f))

            return fit

        scores = reduce(DataFrame.unionByName, _run([job(f) for f in folds], _parallelism(frame, parallelism)))
        return _mean_tree_aucs(scores)
    finally:
        frame.unpersist()


def forest_regression_sweep(
    frame: DataFrame,
    counts: Sequence[int] = TREE_COUNTS,
    seed: int = 1,
    depth: int = 8,
    parallelism: int | None = None,
):
    """[(tree count, mean held-out R²)] for a random-forest regressor of the 0/1 label."""
    frame = cached_frame(frame)
    try:
        folds = sorted(fold_sizes(frame))

        def job(trees: int, f: int):
            def fit():
                # A shorter forest isn't the beginning of a longer one, so each count is fitted.
                rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
                held = rf.fit(frame.where(F.col("fold") != f)).transform(frame.where(F.col("fold") == f))
                return (float(trees), f, r2_score(held, "prediction", "label").first()["r2"])

            return fit

        rows = _run([job(t, f) for t in counts for f in folds], _parallelism(frame, parallelism))
        return [(int(t), r2) for t, r2 in mean_by_param(rows)]
    finally:
        frame.unpersist()
