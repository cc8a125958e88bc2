from pyspark.sql import functions as F

from oddslab.plans import closing
from tests.compare import assert_same_rows

CASES = [
    (closing.closing_audit_at, closing.CLOSING_AUDIT_SQL),
    (closing.closing_tally_at, closing.CLOSING_TALLY_SQL),
    (closing.closing_probabilities_at, closing.CLOSING_PROBABILITIES_SQL),
    (closing.closing_matrix_at, closing.CLOSING_MATRIX_SQL),
    (closing.closeness_distribution_at, closing.CLOSENESS_DISTRIBUTION_SQL),
    (closing.closing_auc_by_house_at, closing.CLOSING_AUC_BY_HOUSE_SQL),
    (closing.hard_label_auc_closing_at, closing.HARD_LABEL_AUC_CLOSING_SQL),
    (closing.closing_calibration_by_house_at, closing.CLOSING_CALIBRATION_BY_HOUSE_SQL),
    (closing.favourite_hit_rate_at, closing.FAVOURITE_HIT_RATE_SQL),
    (closing.closing_brier_by_house_at, closing.CLOSING_BRIER_BY_HOUSE_SQL),
]


def test_closing_reports_match_sql(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        for job, sql in CASES:
            assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_closing_audit_sorted_by_distance_then_prob(spark, sf_small):
    rows = closing.closing_audit_at(spark, sf_small).select("distance", "prob").collect()
    keys = [(r.distance, -1.0 if r.prob is None else r.prob) for r in rows]
    assert keys == sorted(keys)


def _tiny_lines(spark):
    # Hand-sized odds log: match 1 has opening and live quotes over two
    # snapshots, match 2 closes with another market only, match 3 is unsettled.
    rows = [
        (1, 1, 1, 10, 2.5, None, 1, 1),
        (2, 1, 1, 10, 2.0, -0.5, 0, 1),
        (3, 1, 1, 10, 4.0, None, 0, 2),
        (5, 2, 1, 10, 1.6, None, 0, 1),
        (6, 1, 1, 11, 1.25, None, 0, 1),
        (7, 3, 1, 12, 2.0, None, 1, 1),
        (7, 3, 1, 12, 2.0, None, 1, 1),
        (8, 1, 2, 10, 5.0, None, 0, 2),
        (9, 1, 2, 10, 1.25, None, 0, 3),
        (10, 1, 2, 11, 1.1, None, 0, 4),
        (11, 1, 3, 10, 4.0, None, 0, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "line_id long, house_ref int, match_ref long, ts_ref long, line_value double, "
        "line_increment double, is_it_starting int, rtv_ref int",
    )
    return df.withColumn("snapshot_time", F.lit("2031-02-03 06:00:00").cast("timestamp_ntz"))


def test_hand_sized_closing(spark):
    lines = _tiny_lines(spark)
    results = spark.createDataFrame([(1, 1), (2, 3)], "match_ref long, rtv_ref int")
    matches = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "match_id long, match_name string")
    tally = {(r.code, r.side): r.quotes for r in closing.closing_tally(lines, results).collect()}
    assert tally == {("11", 0): 1}
    probs = closing.closing_quotes(lines, results, matches)
    got = sorted((r.line_id, round(r.prob_value, 6)) for r in probs.collect())
    assert got == [(6, 0.8), (8, 0.2), (9, 0.8)]
