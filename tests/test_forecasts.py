"""Odds models replayed over time, on a log invented for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslab.plans import forecasts, modeling
from oddslab.sources.tables import read_game_features, read_game_features_test, read_odds_lines
from tests.test_newton import solve

SCHEMA = (
    "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, line_increment double, "
    "snapshot_time timestamp_ntz, is_it_starting int, rtv_ref int"
)


def _season(weeks: int = 5, matches: int = 40):
    """Three houses' odds on first-team wins: lower where the first team wins, with noise."""
    draw = np.random.default_rng(8)
    lines, results = [], []
    for match in range(weeks * matches):
        day = dt.datetime(2031, 2, 3) + dt.timedelta(days=7 * (match // matches) + int(draw.integers(0, 7)), hours=20)
        won = bool(draw.random() < 0.5)
        results.append((match, 1 if won else 3))
        for house in (1, 2, 3):
            if draw.random() < 0.8 or house == 1:
                odds = 2.5 - 0.4 * won + 0.3 * draw.random()
                quote = (house, match, match // matches)
                lines.append((len(lines), *quote, odds + 0.1, None, day, 1, 1))
                lines.append((len(lines), *quote, odds, -0.1, day, 0, 1))
    return lines, results


@pytest.fixture(scope="module")
def season(spark):
    lines, results = _season()
    return spark.createDataFrame(lines, SCHEMA), spark.createDataFrame(results, "match_ref long, rtv_ref int")


def test_later_weeks_change_no_earlier_forecast(spark, season, tmp_path):
    lines, results = season
    cs = (1e-3, 1.0)
    whole = forecasts.walk_forward_win_model(lines, results, f"{tmp_path}/whole", cs).collect()
    later = F.col("ts_ref") >= 3
    changed = lines.withColumn("line_value", F.when(later, 9.0 - F.col("line_value")).otherwise(F.col("line_value")))
    other = forecasts.walk_forward_win_model(changed, results, f"{tmp_path}/changed", cs).collect()
    assert [(r.train_matches, r.matches) for r in whole] == [(40 * k, 40) for k in range(5)]
    assert whole[0].auc is None and whole[0].auc_market > 0.8 and all(r.auc > 0.8 for r in whole[1:])
    for a, b in zip(whole[:3], other[:3]):
        assert a.week_start == b.week_start and a.wins == b.wins
        for name in ("auc", "auc_rescaled", "auc_market"):
            assert a[name] == (None if b[name] is None else pytest.approx(b[name], abs=1e-9))
    assert abs(whole[3].auc - other[3].auc) > 0.1
    scored = spark.read.parquet(f"{tmp_path}/whole/probabilities").collect()
    assert sorted(r.match_ref for r in scored) == list(range(40, 200)) and all(0 < r.p_first_win < 1 for r in scored)
    models = spark.read.parquet(f"{tmp_path}/whole/models")
    assert models.groupBy("week_start").count().where("count = 10").count() == 4
    assert {r.c for r in models.select("c").distinct().collect()} <= set(cs)


def test_no_matches_give_no_weeks(season, tmp_path):
    lines, results = season
    assert forecasts.walk_forward_win_model(lines.limit(0), results, str(tmp_path)).collect() == []


def test_snapshot_scores_equal_a_plain_fit(season):
    lines, results = season
    got = {r.match_ref: r.p_first_win for r in forecasts.snapshot_pair_scores(lines, results, 0, 1).collect()}
    rows, labels = lines.collect(), {r.match_ref: float(r.rtv_ref == 1) for r in results.collect()}

    def table(snapshot):
        matches = sorted({r.match_ref for r in rows if r.ts_ref == snapshot})
        x = np.zeros((len(matches), 6))
        for r in rows:
            if r.ts_ref == snapshot:
                x[matches.index(r.match_ref), 2 * (r.house_ref - 1) + r.is_it_starting] = r.line_value
        return matches, x

    matches, x = table(0)
    w = solve((x - x.mean(0)) / x.std(0), np.array([labels[m] for m in matches]), 1.0)
    target, z = table(1)
    want = 1 / (1 + np.exp(-((z - x.mean(0)) / x.std(0)) @ w[:-1] - w[-1]))
    assert sorted(got) == target
    assert np.allclose([got[m] for m in target], want, atol=1e-7)


def test_snapshot_scores_without_a_model(season):
    lines, results = season
    open_matches = forecasts.snapshot_pair_scores(lines, results.limit(0), 0, 1).collect()
    unseen = forecasts.snapshot_pair_scores(lines, results, 99, 1).collect()
    assert len(open_matches) == len(unseen) == 40
    assert all(r.p_first_win is None for r in open_matches + unseen)
    won = forecasts.snapshot_pair_scores(lines, results.withColumn("rtv_ref", F.lit(1)), 0, 1).collect()
    assert {r.p_first_win for r in won} == {1.0}


def test_preparations_share_folds_and_mark_one_best(spark, sf_small, tmp_path):
    games = read_game_features(spark, sf_small), read_game_features_test(spark, sf_small)
    rows = modeling.game_preparation_job(*games, str(tmp_path), cs=(1e-3, 1.0)).collect()
    assert len(rows) == 8 and sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_auc)
    assert best.mean_auc == [r.mean_auc for r in rows if r.best][0]
    folds = spark.read.parquet(f"{tmp_path}/fold_scores").collect()
    assert len(folds) == 40
    for r in rows:
        own = [f.auc for f in folds if (f.features, f.axis, f.c) == (r.features, r.axis, r.c)]
        assert np.mean(own) == pytest.approx(r.mean_auc)
    weights = {r.feature for r in spark.read.parquet(f"{tmp_path}/weights").collect()}
    assert {"intercept", "r1_gold"} <= weights and (best.features == "lineups") == any(w.startswith("hero_") for w in weights)


def test_price_forecasts_ignore_what_comes_later(spark, sf_mid, tmp_path):
    lines = read_odds_lines(spark, sf_mid)
    start, now = 4370, 4410
    later = F.when(F.col("ts_ref") > now, F.col("line_value") * 1.5).otherwise(F.col("line_value"))
    runs = [lines, lines.withColumn("line_value", later)]
    found = [
        {tuple(r[:3]): r for r in forecasts.closing_price_forecast(table, f"{tmp_path}/{k}", start).collect()}
        for k, table in enumerate(runs)
    ]
    priced = lines.where("is_it_starting = 0 and rtv_ref <= 3 and line_value > 1")
    opened = priced.groupBy("match_ref", "house_ref", "rtv_ref").agg(F.min("ts_ref").alias("first"))
    known = [tuple(r[:3]) for r in opened.collect() if r["first"] <= now and tuple(r[:3]) in found[0]]
    assert len(known) > 100 and found[0].keys() == found[1].keys()
    assert all(abs(found[0][key].forecast - found[1][key].forecast) < 1e-9 for key in known)
    assert any(found[0][key].last_price != found[1][key].last_price for key in known)
    error = spark.read.parquet(f"{tmp_path}/0/error").first()
    assert error.series == len(found[0]) and error.forecast_error < error.no_change_error


def test_without_closed_matches_the_first_price_is_the_forecast(spark, sf_small, tmp_path):
    rows = forecasts.closing_price_forecast(read_odds_lines(spark, sf_small), f"{tmp_path}/out", 0).collect()
    assert rows and all(r.forecast == r.first_price for r in rows)
