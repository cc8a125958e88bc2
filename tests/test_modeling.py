"""Outcome models on the small tables, checked against numpy and for whole results."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import functions as F

from oddslab.models import cv
from oddslab.operators import games as G
from oddslab.plans import boards, modeling
from oddslab.sources.tables import read_game_features, read_game_features_test


@pytest.fixture(scope="module")
def games(spark, sf_small):
    return read_game_features(spark, sf_small), read_game_features_test(spark, sf_small)


@pytest.fixture
def two_penalties(monkeypatch):
    """Sweeps over two values of C instead of eleven, to save time."""
    monkeypatch.setattr(cv, "logistic_sweep", partial(cv.logistic_sweep, cs=(1e-4, 1e-3)))


def _newton(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Weights, intercept last, that minimise the summed log-loss + ||w||^2 / (2 c)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if abs(step).max() < 1e-12:
            break
    return w


def test_weights_equal_a_newton_solve(games):
    rows = modeling.numeric_frame(*games).select("features", "label").collect()
    want = _newton(np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows]), 0.01)
    got = [r.weight for r in modeling.game_logistic_weights(*games, c=0.01).collect()]
    assert np.allclose(got, want, atol=1e-5)


@pytest.mark.parametrize("axis", ["row", "column"])
def test_numeric_features_are_scaled_along_the_axis(games, axis):
    rows = modeling.numeric_frame(*games, axis).collect()
    x = np.array([r.features.toArray() for r in rows])
    along = 1 if axis == "row" else 0
    spread = x.std(along)
    assert np.allclose(x.mean(along), 0, atol=1e-9)
    assert np.allclose(spread[spread > 1e-9], 1)
    sizes = np.bincount([r.fold for r in rows])
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_unknown_axis_is_refused(games):
    with pytest.raises(ValueError, match="axis"):
        modeling.numeric_frame(*games, "both")


def test_every_test_game_is_scored_once(games, two_penalties, tmp_path):
    scored = modeling.score_test_games(*games, out_dir=str(tmp_path)).collect()
    ids = [r[G.KEY] for r in scored]
    assert sorted(ids) == sorted(r[0] for r in games[1].select(G.KEY).distinct().collect())
    assert all(0 < r.p_radiant_win < 1 for r in scored)
    assert games[0].sparkSession.read.parquet(f"{tmp_path}/chosen_c").count() == 1


@pytest.fixture(scope="module")
def made_up_odds(spark):
    """Quotes of two houses on 60 matches in two snapshots, invented for these tests.

    A match with an even number is won by the first team, whose odds are lower then."""
    rows = []
    for match in range(60):
        for snapshot in (1, 2):
            for house in (1, 2):
                for opening in (0, 1):
                    odds = (1.5 if match % 2 == 0 else 3.0) + 0.01 * (match % 7) + 0.1 * house + 0.5 * (snapshot - 1)
                    rows.append((len(rows), house, match, snapshot, odds, None if opening else 0.1 * house, opening, 1))
    lines = spark.createDataFrame(
        rows,
        "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, line_increment double, "
        "is_it_starting int, rtv_ref int",
    )
    results = spark.createDataFrame([(m, 1 if m % 2 == 0 else 3) for m in range(50)], "match_ref long, rtv_ref int")
    return lines, results


def test_odds_model_scores_settled_and_open_matches(spark, made_up_odds, two_penalties, tmp_path):
    means = {}
    for rescale in (False, True):
        folder = f"{tmp_path}/{rescale}"
        job = modeling.odds_win_model_job(*made_up_odds, 1, 2, folder, include_increment=True, rescale=rescale)
        scores = {r.match_ref: r.p_first_win for r in job.collect()}
        assert sorted(scores) == list(range(60))
        assert min(scores[m] for m in range(0, 60, 2)) > max(scores[m] for m in range(1, 60, 2))
        weights = {r.feature for r in spark.read.parquet(f"{folder}/weights").collect()}
        assert {"line_increment__1", "start_value__2", "intercept"} <= weights and len(weights) == 7
        means[rescale] = np.mean(list(scores.values()))
    # All odds are higher in the scored snapshot; only its own scaling takes that out.
    assert means[False] < means[True] - 1e-4
    assert abs(means[True] - 0.5) < 0.01


def test_snapshot_features_with_increments(made_up_odds):
    table = boards.snapshot_features(*made_up_odds, 1, include_increment=True)
    assert table.count() == 100
    assert table.where(F.abs(F.col("line_increment") - 0.1 * F.col("house_ref")) > 1e-12).count() == 0


def test_models_of_a_subset_equal_models_that_never_saw_the_rest(games):
    frame = modeling.numeric_frame(*games, "column").select("features", "label", "fold").persist()
    width = frame.first().features.size
    few = np.arange(width) % 7 == 0
    sliced = VectorSlicer(inputCol="features", outputCol="few", indices=np.flatnonzero(few).tolist()).transform(frame)
    want = cv.logistic_fold_scores(sliced.select(F.col("few").alias("features"), "label", "fold"), [1.0], scaled=True)
    got = cv.subset_fold_scores(frame, [few, np.ones(width, bool)], 1.0, scaled=True)
    assert len(got) == 10
    assert np.allclose([auc for subset, _, auc in got if subset == 0], [auc for *_, auc in want])


def test_every_family_of_facts_is_scored(games):
    rows = modeling.game_feature_families(games[0]).collect()
    assert sorted(r.family for r in rows) == sorted([*modeling.FAMILIES, "heroes"]) and len(rows) == 9
    assert len({r.auc_all for r in rows}) == 1
    assert all(0 <= score <= 1 for r in rows for score in r[1:])


def test_boosted_trees_are_scored_for_each_count(games):
    rows = modeling.boosting_sweep(*games).collect()
    assert [r.trees for r in rows] == list(cv.TREE_COUNTS)
    assert all(0.5 < r.mean_auc <= 1 for r in rows)
