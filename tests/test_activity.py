import pytest
from pyspark.sql import functions as F

from oddslab.plans import activity
from oddslab.sources.tables import read_odds_lines
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (activity.quote_counts_at, activity.QUOTE_COUNTS_SQL),
    (activity.snapshot_activity_at, activity.SNAPSHOT_ACTIVITY_SQL),
    (activity.house_activity_at, activity.HOUSE_ACTIVITY_SQL),
    (activity.match_integrity_report_at, activity.MATCH_INTEGRITY_REPORT_SQL),
    (activity.ingest_quality_report_at, activity.INGEST_QUALITY_REPORT_SQL),
    (activity.match_name_search_at, activity.MATCH_NAME_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_match_sql(spark, sf_mid, odd_dir, job, sql):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_late_quotes_match_sql(spark, odd_dir):
    lines = read_odds_lines(spark, odd_dir)
    assert_same_rows(activity.late_quotes(lines), odd_dir, activity.LATE_QUOTES_SQL)


def test_name_search_ignores_case_and_blanks(spark):
    # Made-up team names with odd spacing, case and accents.
    matches = spark.createDataFrame(
        [(1, "  Åsa\tUnited  vs   ZENIT "), (2, "asa united – Zenit"), (3, None), (1, "åsa united vs zenit")],
        "match_id long, match_name string",
    )
    got = {r.match_id for r in activity.match_name_search(matches, "  ÅSA   united ").collect()}
    assert got == {1}
    names = [r.match_name for r in activity.match_name_search(matches, "zenit").collect()]
    assert all(n == " ".join(n.split()) for n in names)


def test_approx_distinct_within_tolerance(spark, sf_mid):
    lines = read_odds_lines(spark, sf_mid)
    approx = activity.approx_series_per_match(lines)
    exact = lines.groupBy("match_ref").agg(F.countDistinct("house_ref", "rtv_ref").alias("exact"))
    rows = approx.join(exact, "match_ref", "full_outer").collect()
    assert all(r.series is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 20:
            assert r.series == r.exact
        else:
            assert abs(r.series - r.exact) <= 0.05 * r.exact
    reach = activity.approx_house_daily_reach(lines)
    exact_reach = lines.groupBy("house_ref", F.to_date("snapshot_time").alias("day")).agg(
        F.countDistinct("match_ref").alias("exact")
    )
    for r in reach.join(exact_reach, ["house_ref", "day"]).collect():
        assert r.matches == r.exact if r.exact < 20 else abs(r.matches - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark, sf_mid):
    lines = read_odds_lines(spark, sf_mid)
    got = activity.approx_prob_quantiles(lines).collect()
    _, values = duckdb_rows(
        sf_mid,
        "SELECT rtv_ref, 1.0 / line_value FROM (SELECT DISTINCT * FROM odds_lines) "
        "WHERE is_it_starting = 0 AND rtv_ref IN (1, 2, 3) AND line_value > 1.0",
    )
    by_market = {}
    for m, p in values:
        by_market.setdefault(m, []).append(p)
    assert {(r.rtv_ref, r.q) for r in got} == {(m, q) for m in by_market for q in activity.QUANTILES}
    for r in got:
        vals = by_market[r.rtv_ref]
        n = len(vals)
        below = sum(v < r.prob for v in vals)
        at_or_below = sum(v <= r.prob for v in vals)
        assert below - 0.01 * n <= r.q * n <= at_or_below + 0.01 * n


def test_top_matches_are_the_busiest(spark, sf_mid):
    lines = read_odds_lines(spark, sf_mid)
    top = activity.approx_top_matches(lines).orderBy("rank").collect()
    exact = activity.quote_counts(lines).limit(20).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [(r.match_ref, r.est_quotes) for r in top] == [(r.match_ref, r.quotes) for r in exact]


def test_top_matches_from_a_sample_are_close(spark, sf_mid):
    lines = read_odds_lines(spark, sf_mid)
    exact = {r.match_ref: r.quotes for r in activity.quote_counts(lines).collect()}
    total, sample = sum(exact.values()), 20_000
    top = activity.approx_top_matches(lines.union(lines), sample=sample).collect()
    # Copies double the rows, so half of the sample is left; five standard errors.
    assert len(top) == 20
    assert all(abs(r.est_quotes - exact[r.match_ref]) <= 5 * total * (exact[r.match_ref] / total / (sample / 2)) ** 0.5 for r in top)
    assert max(exact, key=exact.get) == [r.match_ref for r in top if r["rank"] == 1][0]
