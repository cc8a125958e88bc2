"""Metrics and cross-validation checked against brute force on small frames."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from oddslab.models import cv
from oddslab.operators.metrics import exact_auc, r2_score


def _pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_equals_pairwise_count(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(60):
            # Coarse scores so that ties between classes are common.
            rows.append((g, float(rng.randint(0, 9)), rng.randint(0, 1)))
    rows += [("d", 0.3, 1), ("d", 0.7, 1)]  # a group with no negatives
    rows += [("a", None, 1), ("a", 0.5, None)]  # ignored: NULL score or label
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in exact_auc(df, by=["g"]).collect()}
    for g in ("a", "b", "c", "d"):
        clean = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        want = _pairwise_auc(clean)
        if want is None:
            assert got[g] is None
        else:
            assert math.isclose(got[g], want, rel_tol=1e-12)


def test_r2_equals_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 200).astype(float)
    p = np.clip(y * 0.6 + rng.normal(0.2, 0.2, 200), 0, 1)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, pred double")
    got = r2_score(df, "pred", "label").first()["r2"]
    want = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(got, want, rel_tol=1e-9)


def testmean_by_param_is_null_if_a_fold_is_missing():
    rows = [(1.0, 0, 0.5), (1.0, 1, None), (1.0, 2, 0.7), (2.0, 0, None)]
    assert cv.mean_by_param(rows) == [(1.0, None), (2.0, None)]
    assert cv.mean_by_param([(1.0, 0, 0.5), (1.0, 1, 0.7)]) == [(1.0, 0.6)]


def _frame(spark, n=200, folds=5, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        # Made-up features: the first separates the classes, the second is noise.
        x = (1.0 if label else -1.0) + rng.uniform(-0.9, 0.9)
        rows.append((Vectors.dense([x, rng.uniform(-1, 1)]), float(label), i % folds))
    return spark.createDataFrame(rows, ["features", "label", "fold"])


def test_separable_classes_score_full_auc(spark):
    frame = _frame(spark)
    for c, auc in cv.logistic_sweep(frame, cs=(0.01, 1.0, 100.0), parallelism=2):
        assert auc == 1.0, (c, auc)
    assert cv.logistic_hard_label_cv(frame, 100.0, parallelism=2) == 1.0


def test_leading_trees_equal_a_shorter_boosting_run(spark):
    frame = _frame(spark, n=120, seed=5)

    def fit(trees):
        gbt = GBTClassifier(maxIter=trees, maxDepth=2, stepSize=0.1, seed=241, subsamplingRate=1.0)
        return gbt.fit(frame)

    long_model, short_model = fit(6), fit(3)
    truncated = cv._truncated_scores(long_model, frame, [3], long_model.treeWeights, mean=False)
    got = sorted(r.score for r in truncated.collect())
    margins = short_model.transform(frame).select(vector_to_array("rawPrediction").getItem(1).alias("m"))
    want = sorted(r.m for r in margins.collect())
    assert len(got) == len(want)
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got, want))


def test_parts_of_a_frame_follow_the_cores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        frame = cv.cached_frame(_frame(spark))
        assert frame.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
        frame.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
