import tempfile

from pyspark.sql import functions as F

from oddslab.plans import boards, closing, series
from oddslab.sources.files import csv_scan
from oddslab.sources.tables import read_match_results, read_matches, read_odds_lines


def test_csv_round_trip_keeps_rows_and_types(spark, odd_dir):
    results = read_match_results(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="oddslab-csv-") + "/results"
    results.write.option("header", True).csv(out)
    back = csv_scan(spark, out, schema="match_ref long, rtv_ref int", key="match_ref")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, results.collect()))
    inferred = csv_scan(spark, out)
    assert dict(inferred.dtypes)["match_ref"] in ("bigint", "int")


def test_wide_layouts_present_the_long_rows(spark, sf_small):
    lines = read_odds_lines(spark, sf_small)
    closing_q = closing.closing_quotes(lines, read_match_results(spark, sf_small), read_matches(spark, sf_small))
    long = {(r.match_ref, r.prognosis, r.house_ref): r.mean_prob for r in closing.closing_matrix(closing_q).collect()}
    wide = closing.closing_matrix_wide(closing_q).collect()
    for row in wide:
        for name, value in row.asDict().items():
            if name.startswith("mean_prob__") and value is not None:
                _, o, h = name.split("__")
                assert abs(long[(row.match_ref, int(o), int(h))] - value) < 1e-12
    board = boards.odds_board_mean(lines, boards.busiest_snapshot(lines))
    assert boards.odds_board_mean_wide(board).count() == board.select("match_ref", "snapshot_time").distinct().count()
    probs = series.probability_series(lines)
    match = probs.select("match_ref").first()[0]
    assert series.probability_series_wide(probs, match).count() == (
        probs.where((F.col("match_ref") == match) & (F.col("rtv_ref") == 1)).select("ts_ref").distinct().count()
    )
