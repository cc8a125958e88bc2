import pytest
from pyspark.sql import functions as F

from oddslab.operators import games as G
from oddslab.plans import games
from oddslab.sources.tables import read_game_features
from tests.compare import assert_same_rows

CASES = [
    (games.hero_pick_counts_at, games.HERO_PICK_COUNTS_SQL),
    (games.hero_vocabulary_at, games.HERO_VOCABULARY_SQL),
    (games.signed_hero_bag_at, games.SIGNED_HERO_BAG_SQL),
    (games.hero_win_rates_at, games.HERO_WIN_RATES_SQL),
    (games.hero_pair_win_rates_at, games.HERO_PAIR_WIN_RATES_SQL),
    (games.sentinel_filled_features_at, games.SENTINEL_FILLED_FEATURES_SQL),
    (games.standardize_columns_at, games.STANDARDIZE_COLUMNS_SQL),
    (games.standardize_rows_at, games.STANDARDIZE_ROWS_SQL),
    (games.feature_drift_train_test_at, games.FEATURE_DRIFT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_games_match_sql(spark, sf_mid, odd_dir, job, sql):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_folds_partition_games_evenly(spark, odd_dir):
    train = read_game_features(spark, odd_dir)
    folds = G.assign_folds(train, k=5, seed=42)
    n = train.select("match_id").distinct().count()
    assert folds.count() == n and folds.select("match_id").distinct().count() == n
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sorted({r.fold for r in folds.collect()}) == [0, 1, 2, 3, 4]
    assert max(sizes) - min(sizes) <= 1
    again = {r.match_id: r.fold for r in G.assign_folds(train, k=5, seed=42).collect()}
    assert again == {r.match_id: r.fold for r in folds.collect()}
    other = {r.match_id: r.fold for r in G.assign_folds(train, k=5, seed=7).collect()}
    assert other != again
    # Shuffled, not id ranges: fold 0 spans the id range.
    f0 = sorted(m for m, f in again.items() if f == 0)
    ids = sorted(again)
    assert f0[0] < ids[len(ids) // 4] and f0[-1] > ids[3 * len(ids) // 4]


def test_sample_half_is_exact_and_repeatable(spark, odd_dir):
    train = read_game_features(spark, odd_dir)
    n = train.select("match_id").distinct().count()
    s1 = {r.match_id for r in G.sample_exact(train, 0.5, seed=42).collect()}
    s2 = {r.match_id for r in G.sample_exact(train, 0.5, seed=42).collect()}
    assert len(s1) == n // 2 and s1 == s2
    assert s1 <= {r.match_id for r in train.select("match_id").collect()}


def test_signed_bag_last_slot_wins(spark):
    # Made-up line-ups: hero 9 is listed on both sides (r2 after d1), as in a dirty row.
    cols = ", ".join(f"{c} int" for c in G.HERO_COLUMNS)
    row = (1, 2, 9, 11, 12, 13, 9, 5, 14, 15, 16, 1)
    train = spark.createDataFrame([row], f"match_id long, {cols}, radiant_win int")
    test = spark.createDataFrame([(2, 5, 7, 11, 12, 13, 14, 15, 16, 17, 18)], f"match_id long, {cols}")
    bag = {r.hero_id: r.value for r in games.signed_hero_bag(train, test).collect()}
    assert bag[9] == 1 and bag[2] == 1 and bag[5] == -1
    vocab = {r.hero_id: r.position for r in G.hero_vocabulary(train, test).collect()}
    assert sorted(vocab.values()) == list(range(len(vocab))) and 7 in vocab
    dense = G.with_signed_bag(train, G.hero_vocabulary(train, test)).first().bag.toArray()
    assert len(dense) == len(vocab)
    assert dense[vocab[9]] == 1.0 and dense[vocab[5]] == -1.0 and dense[vocab[7]] == 0.0


def test_row_and_column_scaling_laws(spark, odd_dir):
    z = games.standardize_columns_at(spark, odd_dir)
    for r in z.groupBy("feature").agg(F.sum("z").alias("s"), F.avg(F.col("z") ** 2).alias("q")).collect():
        assert abs(r.s) < 1e-6 and (abs(r.q - 1) < 1e-6 or abs(r.q) < 1e-12)
