"""Joint logistic fits against a plain solver on small frames."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from oddslab.models import cv


def solve(x: np.ndarray, y: np.ndarray, c: float, penalize_intercept: bool = False) -> np.ndarray:
    """Weights, intercept last, at which the gradient of the summed log-loss + ||w||^2 / (2 c) is 0."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [penalize_intercept / c])
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step / max(1, abs(step).max() / 2)
    return w


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: the label leans on the first feature, the fourth is constant."""
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 4)) * [1, 50, 0.01, 0] + [0, 1000, 3, 7]
    y = (x[:, 0] + draw.normal(size=300) > 0.5).astype(float)
    return x, y, draw.integers(0, 4, 300)


@pytest.fixture(scope="module")
def frame(spark, rows):
    data = [(Vectors.dense(v), float(l), int(p)) for v, l, p in zip(*rows)]
    return spark.createDataFrame(
        data, ["features", "label", "part"]
    ).selectExpr("features", "label", "cast(part AS int) AS part").repartition(3).cache()


def test_held_out_scores_equal_separate_fits(frame, rows):
    x, y, part = rows
    scores = cv.logistic_fold_scores(frame.withColumnRenamed("part", "fold"), [0.5], scaled=True)
    for c, fold, auc in scores:
        train = part != fold
        spread = x[train].std(0)
        scale = np.where(spread > 1e-9, 1 / np.where(spread > 1e-9, spread, 1), 0)
        w = solve((x[train] - x[train].mean(0)) * scale, y[train], c)
        margin = (x[~train] - x[train].mean(0)) * scale @ w[:-1]
        wins = margin[y[~train] == 1][:, None] > margin[y[~train] == 0]
        assert auc == pytest.approx(wins.mean())
