"""Reports and model inputs over the game tables: hero picks and win rates,
the hero vocabulary and signed line-up bag, filled and standardized feature
tables, train/test drift, folds and exact samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.operators import games as G
from oddslab.sources.tables import read_game_features, read_game_features_test

_TRAIN_ONLY = "duration, r_towers_left, d_towers_left, radiant_win"
_HEROES = ", ".join(G.HERO_COLUMNS)

_LONG_FEATURES_SQL = f"""g AS (SELECT DISTINCT * EXCLUDE (start_time, {_TRAIN_ONLY}) FROM game_features),
long AS (
  SELECT match_id, feature, CAST(value AS DOUBLE) AS value
  FROM g UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (match_id))))
)"""

_PICKS_SQL = f"""g AS (SELECT DISTINCT * FROM game_features),
p AS (
  SELECT DISTINCT match_id, substr(slot, 1, 1) AS side, hero,
         CASE WHEN substr(slot, 1, 1) = 'r' THEN radiant_win ELSE 1 - radiant_win END AS won
  FROM (SELECT match_id, radiant_win, {_HEROES} FROM g)
  UNPIVOT (hero FOR slot IN ({_HEROES}))
)"""


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_game_features(spark, data_dir), read_game_features_test(spark, data_dir)


# ----------------------------------------------------------- hero pick counts

# Distinct games per (table, slot, hero).
HERO_PICK_COUNTS_SQL = f"""
WITH t AS (
  SELECT 'train' AS table_name, * FROM (SELECT DISTINCT match_id, {_HEROES} FROM game_features)
  UNION ALL
  SELECT 'test', * FROM (SELECT DISTINCT match_id, {_HEROES} FROM game_features_test)
)
SELECT table_name, slot, CAST(hero_id AS INTEGER) AS hero_id, count(*) AS games
FROM t UNPIVOT (hero_id FOR slot IN ({_HEROES}))
GROUP BY 1, 2, 3
"""


def hero_pick_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct games per (table, slot, hero); pairs that never occur are absent."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        slots = G.distinct_games(df).unpivot([G.KEY], G.HERO_COLUMNS, "slot", "hero_id")
        return slots.groupBy(F.lit(name).alias("table_name"), "slot", F.col("hero_id").cast("int").alias("hero_id")).agg(
            F.count(F.lit(1)).alias("games")
        )

    return counts(train, "train").unionByName(counts(test, "test"))


def hero_pick_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_pick_counts(*_tables(spark, data_dir))


# ------------------------------------------------------------- hero vocabulary

_VOCAB_SQL = f"""h AS (
  SELECT DISTINCT hero_id FROM (
    SELECT hero_id FROM (SELECT {_HEROES} FROM game_features) UNPIVOT (hero_id FOR slot IN ({_HEROES}))
    UNION ALL
    SELECT hero_id FROM (SELECT {_HEROES} FROM game_features_test) UNPIVOT (hero_id FOR slot IN ({_HEROES}))
  )
),
vocab AS (
  SELECT CAST(hero_id AS INTEGER) AS hero_id, CAST(row_number() OVER (ORDER BY hero_id) - 1 AS INTEGER) AS position
  FROM h
)"""

# Every hero of either table with its ascending rank from 0.
HERO_VOCABULARY_SQL = f"""
WITH {_VOCAB_SQL}
SELECT hero_id, position FROM vocab
"""


def hero_vocabulary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.hero_vocabulary(*_tables(spark, data_dir))


# ------------------------------------------------------------- signed hero bag

# Non-zero signed-bag entries per training game; the last slot in pick order wins.
SIGNED_HERO_BAG_SQL = f"""
WITH {_VOCAB_SQL},
g AS (SELECT DISTINCT * FROM game_features),
s AS (
  SELECT match_id, slot, hero,
         CASE WHEN substr(slot, 1, 1) = 'r' THEN 1 ELSE -1 END AS value,
         2 * CAST(substr(slot, 2, 1) AS INTEGER) + CASE WHEN substr(slot, 1, 1) = 'd' THEN 1 ELSE 0 END AS pick
  FROM (SELECT match_id, {_HEROES} FROM g) UNPIVOT (hero FOR slot IN ({_HEROES}))
),
last_pick AS (
  SELECT match_id, hero, value, row_number() OVER (PARTITION BY match_id, hero ORDER BY pick DESC) AS rn FROM s
)
SELECT l.match_id, CAST(l.hero AS INTEGER) AS hero_id, v.position, l.value
FROM last_pick l JOIN vocab v ON v.hero_id = l.hero WHERE l.rn = 1
"""


def signed_hero_bag(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each training game's line-ups as signed hero entries (+1 radiant, -1 dire)."""
    return G.signed_bag_long(G.distinct_games(train), G.hero_vocabulary(train, test))


def signed_hero_bag_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return signed_hero_bag(*_tables(spark, data_dir))


# -------------------------------------------------------------- hero win rates

# Picks and wins per hero over training games.
HERO_WIN_RATES_SQL = f"""
WITH {_PICKS_SQL}
SELECT CAST(hero AS INTEGER) AS hero_id, count(*) AS picks, sum(won) AS wins, avg(won) AS win_rate
FROM p GROUP BY hero
"""


def _side_picks(games: DataFrame) -> DataFrame:
    """One row per (game, side) with its distinct heroes and whether it won."""
    sides = []
    for side, won in (("r", F.col(G.LABEL) == 1), ("d", F.col(G.LABEL) == 0)):
        slots = [c for c in G.HERO_COLUMNS if c.startswith(side)]
        sides.append(
            games.select(
                G.KEY,
                F.lit(side).alias("side"),
                F.array_sort(F.array_distinct(F.array(*slots))).alias("heroes"),
                won.cast("int").alias("won"),
            )
        )
    return sides[0].unionByName(sides[1])


def hero_win_rates(train: DataFrame) -> DataFrame:
    """Per hero: picks (game, side) and how often that side won."""
    picks = _side_picks(G.distinct_games(train)).select(F.explode("heroes").alias("hero_id"), "won")
    return picks.groupBy(F.col("hero_id").cast("int").alias("hero_id")).agg(
        F.count(F.lit(1)).alias("picks"), F.sum("won").cast("long").alias("wins"), F.avg("won").alias("win_rate")
    )


def hero_win_rates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_win_rates(read_game_features(spark, data_dir))


# --------------------------------------------------------- hero pair win rates

# Games and wins for every pair of heroes picked together on one side.
HERO_PAIR_WIN_RATES_SQL = f"""
WITH {_PICKS_SQL}
SELECT CAST(a.hero AS INTEGER) AS hero_a, CAST(b.hero AS INTEGER) AS hero_b, count(*) AS games,
       sum(a.won) AS wins, avg(a.won) AS win_rate
FROM p a JOIN p b ON a.match_id = b.match_id AND a.side = b.side AND a.hero < b.hero
GROUP BY 1, 2
"""


def hero_pair_win_rates(train: DataFrame, min_games: int = 1) -> DataFrame:
    """Per pair of distinct heroes on one side of a game (hero_a < hero_b):
    games together and wins.  Pairs are formed inside each row from its five
    slots - at most ten per side - so no join or group-wide pairing occurs."""
    sides = _side_picks(G.distinct_games(train))
    pairs = sides.select(
        "won",
        F.explode(
            F.flatten(
                F.transform(
                    "heroes",
                    lambda a, i: F.transform(
                        F.slice("heroes", i + 2, F.greatest(F.size("heroes") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("hero_a"), b.alias("hero_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    agg = pairs.groupBy(
        F.col("pair.hero_a").cast("int").alias("hero_a"), F.col("pair.hero_b").cast("int").alias("hero_b")
    ).agg(F.count(F.lit(1)).alias("games"), F.sum("won").cast("long").alias("wins"))
    return agg.where(F.col("games") >= min_games).withColumn("win_rate", F.col("wins") / F.col("games"))


def hero_pair_win_rates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_pair_win_rates(read_game_features(spark, data_dir))


# ------------------------------------------------------------ filled features

# Training features with NULL as the lowest float32, one row per (game, feature).
SENTINEL_FILLED_FEATURES_SQL = f"""
WITH {_LONG_FEATURES_SQL}
SELECT match_id, feature, coalesce(value, -3.4028234663852886e38) AS value FROM long
"""


def _train_features(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    return G.distinct_games(train), G.feature_columns(train, test)


def sentinel_filled_features(train: DataFrame, test: DataFrame) -> DataFrame:
    games, cols = _train_features(train, test)
    return G.to_long(games.select(G.KEY, *G.sentinel_filled(cols)), cols, "value")


def sentinel_filled_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_filled_features(*_tables(spark, data_dir))


# Zero-filled training features z-scored per column (population deviation).
STANDARDIZE_COLUMNS_SQL = f"""
WITH {_LONG_FEATURES_SQL},
z AS (SELECT match_id, feature, coalesce(value, 0) AS x FROM long)
SELECT match_id, feature,
       CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) > 0
            THEN (x - avg(x) OVER (PARTITION BY feature)) / stddev_pop(x) OVER (PARTITION BY feature)
            ELSE 0 END AS z
FROM z
"""


def standardized_columns_wide(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    games, cols = _train_features(train, test)
    filled = games.select(G.KEY, *G.zero_filled(cols))
    return filled.select(G.KEY, *G.standardize_columns(cols, G.column_stats(filled, cols))), cols


def standardize_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    wide, cols = standardized_columns_wide(train, test)
    return G.to_long(wide, cols, "z")


def standardize_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_columns(*_tables(spark, data_dir))


# Zero-filled numeric training features z-scored within each game.
STANDARDIZE_ROWS_SQL = f"""
WITH {_LONG_FEATURES_SQL},
z AS (SELECT match_id, feature, coalesce(value, 0) AS x FROM long
      WHERE feature NOT IN ('lobby_type', {", ".join(f"'{h}'" for h in G.HERO_COLUMNS)}))
SELECT match_id, feature,
       CASE WHEN stddev_pop(x) OVER (PARTITION BY match_id) > 0
            THEN (x - avg(x) OVER (PARTITION BY match_id)) / stddev_pop(x) OVER (PARTITION BY match_id)
            ELSE 0 END AS z
FROM z
"""


def standardized_rows_wide(games: DataFrame, cols: list[str]) -> DataFrame:
    """Numeric features, zero-filled and z-scored within each row."""
    filled = games.select(G.KEY, *[c for c in games.columns if c not in cols and c != G.KEY], *G.zero_filled(cols))
    return G.row_standardize(filled, cols)


def standardize_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    games, cols = _train_features(train, test)
    numeric = G.numeric_columns(cols)
    wide = standardized_rows_wide(games.select(G.KEY, *numeric), numeric)
    return G.to_long(wide, numeric, "z")


def standardize_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_rows(*_tables(spark, data_dir))


# ------------------------------------------------------------- feature drift

# Mean, spread and missing share of each shared column in train and test.
FEATURE_DRIFT_TRAIN_TEST_SQL = f"""
WITH {_LONG_FEATURES_SQL},
gt AS (SELECT DISTINCT * EXCLUDE (start_time) FROM game_features_test),
long_test AS (
  SELECT match_id, feature, CAST(value AS DOUBLE) AS value
  FROM gt UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (match_id))))
),
a AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS s, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS miss
      FROM long GROUP BY feature),
b AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS s, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS miss
      FROM long_test GROUP BY feature)
SELECT a.feature AS column_name, a.m AS train_mean, b.m AS test_mean, a.s AS train_std, b.s AS test_std,
       a.miss AS train_missing, b.miss AS test_missing,
       CASE WHEN a.s IS NOT NULL AND a.s <> 0 THEN (b.m - a.m) / a.s END AS shift
FROM a JOIN b USING (feature)
"""


def _profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: mean, population deviation and missing share, from one aggregate row."""
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            (1.0 - F.col(f"c{i}") / F.col("_n")).alias("missing"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*entries)))


def feature_drift_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per shared column: train and test mean, deviation and missing share,
    and the test mean's shift in training standard deviations."""
    cols = G.feature_columns(train, test)
    a = _profile(G.distinct_games(train), cols)
    b = _profile(G.distinct_games(test), cols)
    j = a.alias("a").join(b.alias("b"), "column_name")
    return j.select(
        "column_name",
        F.col("a.mean").alias("train_mean"),
        F.col("b.mean").alias("test_mean"),
        F.col("a.std").alias("train_std"),
        F.col("b.std").alias("test_std"),
        F.col("a.missing").alias("train_missing"),
        F.col("b.missing").alias("test_missing"),
        F.when(F.col("a.std") != 0, (F.col("b.mean") - F.col("a.mean")) / F.col("a.std")).alias("shift"),
    )


def feature_drift_train_test_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift_train_test(*_tables(spark, data_dir))


# ----------------------------------------------------------- folds and samples


def assign_folds_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.assign_folds(read_game_features(spark, data_dir), k=5, seed=42)


def sample_half_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.sample_exact(read_game_features(spark, data_dir), 0.5, seed=42)
