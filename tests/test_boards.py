import pytest
from pyspark.sql import functions as F

from oddslab.plans import boards
from tests.compare import assert_same_rows

CASES = [
    (boards.odds_board_instant_at, boards.ODDS_BOARD_INSTANT_SQL),
    (boards.odds_board_mean_at, boards.ODDS_BOARD_MEAN_SQL),
    (boards.open_vs_next_at, boards.OPEN_VS_NEXT_SQL),
    (boards.outcome_columns_at, boards.OUTCOME_COLUMNS_SQL),
    (boards.snapshot_features_at, boards.SNAPSHOT_FEATURES_SQL),
    (boards.fill_both_ways_board_at, boards.FILL_BOTH_WAYS_BOARD_SQL),
    (boards.top_quotes_at, boards.TOP_QUOTES_SQL),
    (boards.quote_history_at, boards.QUOTE_HISTORY_SQL),
    (boards.best_price_board_at, boards.BEST_PRICE_BOARD_SQL),
    (boards.house_margin_at, boards.HOUSE_MARGIN_SQL),
    (boards.house_consensus_at, boards.HOUSE_CONSENSUS_SQL),
    (boards.opening_to_closing_drift_at, boards.OPENING_TO_CLOSING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_boards_match_sql(spark, sf_mid, odd_dir, job, sql):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_instant_board_fails_on_doubled_cell(spark):
    # Two distinct quotes for one (match, house) cell at the same instant.
    lines = spark.createDataFrame(
        [(1, 7, 100, 5, 2.0, 1), (2, 7, 100, 5, 2.1, 1), (3, 8, 100, 5, 3.0, 1)],
        "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, rtv_ref int",
    ).withColumn("snapshot_time", F.lit("2031-02-03 06:00:00").cast("timestamp_ntz"))
    board = boards.odds_board_instant(lines, 5, 1, "2031-02-03 06:00:00")
    with pytest.raises(Exception, match="several quotes"):
        board.collect()


def test_fill_both_ways_fills_down_then_up(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, 1, 5, 2.0, 0, 1),
            (2, 1, 3, 5, 3.0, 0, 1),
            (3, 2, 2, 5, 4.0, 1, 1),
            (4, 2, 4, 5, 5.0, 0, 1),
        ],
        "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, "
        "is_it_starting int, rtv_ref int",
    )
    results = spark.createDataFrame([(m, 1) for m in (1, 2, 3, 4)], "match_ref long, rtv_ref int")
    got = {
        (r.match_ref, r.house_ref): (r.start_value, r.next_value)
        for r in boards.fill_both_ways_board(lines, results, 5).collect()
    }
    assert got[(1, 1)] == (None, 2.0)
    assert got[(2, 1)] == (None, 2.0)
    assert got[(4, 1)] == (None, 3.0)
    assert got[(1, 2)] == (4.0, 5.0)
    assert got[(3, 2)] == (4.0, 5.0)
