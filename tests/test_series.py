import pytest

from oddslab.plans import series
from tests.compare import assert_same_rows

CASES = [
    (series.quote_grid_at, series.QUOTE_GRID_SQL),
    (series.probability_series_at, series.PROBABILITY_SERIES_SQL),
    (series.series_gap_report_at, series.SERIES_GAP_REPORT_SQL),
    (series.latest_values_at, series.LATEST_VALUES_SQL),
    (series.outcome_features_at, series.OUTCOME_FEATURES_SQL),
    (series.outcome_features_global_at, series.OUTCOME_FEATURES_GLOBAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_match_sql(spark, sf_mid, odd_dir, job, sql):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_single_match_grid_is_product_of_dimensions(spark, sf_small):
    from oddslab.sources.tables import read_odds_lines

    lines = read_odds_lines(spark, sf_small)
    match = lines.groupBy("match_ref").count().orderBy("count", ascending=False).first()["match_ref"]
    grid = series.quote_grid(lines, match)
    main = lines.where((lines.match_ref == match) & lines.rtv_ref.isin(1, 2, 3))
    snaps = main.select("ts_ref").distinct().count()
    houses = main.select("house_ref").distinct().count()
    cells = grid.select("ts_ref", "house_ref", "rtv_ref").distinct().count()
    assert cells == snaps * houses * 3
