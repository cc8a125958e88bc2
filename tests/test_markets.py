"""Comparisons of houses over time: against SQL, and by hand on a small log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oddslab.plans import markets
from tests.compare import assert_same_rows

CASES = [
    (markets.house_lead_lag_at, markets.HOUSE_LEAD_LAG_SQL),
    (markets.sure_bet_episodes_at, markets.SURE_BET_EPISODES_SQL),
    (markets.value_bet_backtest_at, markets.VALUE_BET_BACKTEST_SQL),
    (markets.accuracy_by_lead_time_at, markets.ACCURACY_BY_LEAD_TIME_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_market_reports_match_sql(spark, sf_small, sf_mid, odd_dir, job, sql):
    for data_dir in (sf_small, sf_mid, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def _log(spark, rows):
    """Live quotes from (match, snapshot, house, market, odds); later rows are newer."""
    numbered = [(k, h, m, t, float(v), r) for k, (m, t, h, r, v) in enumerate(rows)]
    lines = spark.createDataFrame(numbered, "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, rtv_ref int")
    return lines.select("*", F.lit(0).alias("is_it_starting"), F.lit("2031-02-03 06:00:00").cast("timestamp_ntz").alias("snapshot_time"))


def test_sure_bets_end_when_the_best_price_falls(spark):
    rows = [(1, 10, 1, 1, 3.3), (1, 10, 1, 2, 3.3), (1, 10, 2, 3, 3.3)]  # 0.909 from the start
    rows += [(1, 20, 3, 1, 2.0)]  # another house's lower price changes nothing
    rows += [(1, 30, 1, 1, 2.0)]  # the best price falls: 1.106
    rows += [(1, 40, 2, 2, 9.0)]  # 0.914 again
    rows += [(2, 10, 1, 1, 9.0), (2, 10, 1, 2, 9.0)]  # no price for the third market
    got = sorted(tuple(r) for r in markets.sure_bet_episodes(_log(spark, rows)).collect())
    assert [r[:4] for r in got] == [(1, 10, 20, 2), (1, 40, 40, 1)]
    assert got[0][4] == pytest.approx(3 / 3.3)


def test_a_move_is_answered_by_the_next_price(spark):
    rows = [(1, 10, 1, 1, 2.0), (1, 10, 2, 1, 2.0), (1, 20, 1, 1, 2.2), (1, 30, 2, 1, 2.1), (1, 40, 1, 1, 2.0)]
    got = {(r.leader, r.follower): (r.moves, r.followed, r.opposed) for r in markets.house_lead_lag(_log(spark, rows)).collect()}
    # House 1 rises at 20 and house 2 follows; house 2 rises at 30, after which house 1 falls.
    assert got == {(1, 2): (1, 1, 0), (2, 1): (1, 0, 1)}


def test_written_bets_add_up_to_the_backtest(spark, sf_mid, tmp_path):
    lines, results = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("odds_lines", "match_results"))
    report = markets.value_bet_backtest(lines, results, str(tmp_path)).collect()
    bets = spark.read.parquet(f"{tmp_path}/bets").collect()
    assert len({(b.match_ref, b.house_ref, b.rtv_ref) for b in bets}) == len(bets) == sum(r.bets for r in report) > 0
    assert sum(b.returned for b in bets) == pytest.approx(sum(r.returned for r in report))
    assert all(b.price * b.fair > 1 and b.returned == (b.price if b.won else 0) for b in bets)


def test_accuracy_by_lead_time_repeats_no_price(spark):
    rows = [(1, t, 1, m, 3.0 + m) for m in (1, 2, 3) for t in (10,)]
    rows += [(1, t, 2, 1, 2.0) for t in range(11, 40)]  # never has all three prices
    rows += [(1, 40, 1, 1, 2.0), (2, 10, 1, 1, 2.0)]
    results = spark.createDataFrame([(1, 1), (2, 1)], "match_ref long, rtv_ref int")
    report = markets.accuracy_by_lead_time(_log(spark, rows), results)
    found = {r.lead: r for r in report.collect()}
    assert sorted(found) == list(range(31)) and {r.matches for r in found.values()} == {1}
    assert len({round(found[k].mean_error, 12) for k in range(1, 31)}) == 1 and found[0].mean_error < found[1].mean_error
    assert "explode" not in report._jdf.queryExecution().toString()
