"""Feature preparation for the five-against-five game tables.

Rows of a game table that share a ``match_id`` are identical copies, so a
game is kept once.  Feature columns are the training columns that the test
table also has, minus the id and the start time; the columns only training
has (outcome-revealing ones and the label) are dropped.  Statistics needed
for scaling are one aggregate row per table - bounded by the column count -
and come back as literals, so scaling is a narrow map with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslab.functions.odds import FLOAT32_LOWEST
from oddslab.operators.ordered import global_rank
from oddslab.operators.sparse import with_sparse_features

KEY = "match_id"
LABEL = "radiant_win"
NOT_FEATURES = ("match_id", "start_time")
SIDES = ("r", "d")
HERO_COLUMNS = [f"{side}{slot}_hero" for side in SIDES for slot in range(1, 6)]
CATEGORICAL = ["lobby_type", *HERO_COLUMNS]
# Slots in pick order r1, d1, r2, d2, ..., r5, d5: a later slot overrides an
# earlier one when one hero is listed twice.
SLOT_ORDER = [f"{side}{slot}_hero" for slot in range(1, 6) for side in SIDES]


def distinct_games(df: DataFrame) -> DataFrame:
    """One row per game (copies share their ``match_id``)."""
    return df.dropDuplicates([KEY])


def train_only_columns(train: DataFrame, test: DataFrame) -> list[str]:
    return [c for c in train.columns if c not in set(test.columns)]


def feature_columns(train: DataFrame, test: DataFrame) -> list[str]:
    """Training columns present in the test table, except id and start time."""
    shared = set(test.columns)
    return [c for c in train.columns if c in shared and c not in NOT_FEATURES]


def numeric_columns(features: Sequence[str]) -> list[str]:
    """Features without the categorical lobby and hero columns."""
    return [c for c in features if c not in CATEGORICAL]


def zero_filled(cols: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]


def sentinel_filled(cols: Sequence[str]) -> list[Column]:
    """Each column as a double with NULL replaced by the lowest float32."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(FLOAT32_LOWEST)).alias(c) for c in cols]


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, in one aggregate pass."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize_columns(cols: Sequence[str], stats: dict[str, tuple[float, float]]) -> list[Column]:
    """z = (x - mean) / sd per column; a constant (or empty) column gives 0."""
    out = []
    for c in cols:
        mean, sd = stats[c]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return out


def row_standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` by their z-scores within each row (population
    deviation); a row with no spread gives 0 everywhere.

    The row mean and deviation are computed once per row, from an array of
    the values, as their own columns, so each z-score references them instead
    of repeating the sums; no shuffle is involved."""
    k = float(len(cols))
    values = F.array(*[F.col(c).cast("double") for c in cols])
    staged = df.withColumn("_row_mean", F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / k)
    dev = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - F.col("_row_mean")) * (x - F.col("_row_mean"))
    )
    staged = staged.withColumn("_row_sd", F.sqrt(dev / k))
    z = {
        c: F.when(F.col("_row_sd") > 0, (F.col(c) - F.col("_row_mean")) / F.col("_row_sd"))
        .otherwise(F.lit(0.0))
        .alias(c)
        for c in cols
    }
    return staged.select(*[z.get(c, F.col(c)) for c in df.columns])


def to_long(df: DataFrame, cols: Sequence[str], value: str, name: str = "feature") -> DataFrame:
    """(match_id, feature, value) rows from wide feature columns."""
    return df.unpivot([KEY], list(cols), name, value)


def hero_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every hero id in any slot of either table, with its 0-based rank."""
    heroes = (
        train.select(F.explode(F.array(*HERO_COLUMNS)).alias("hero_id"))
        .union(test.select(F.explode(F.array(*HERO_COLUMNS)).alias("hero_id")))
        .where(F.col("hero_id").isNotNull())
        .distinct()
    )
    ranked = global_rank(heroes, ["hero_id"], rank_col="position")
    return ranked.select(F.col("hero_id").cast("int"), F.col("position").cast("int"))


def hero_sign(hero: Column) -> Column:
    """+1 or -1 from the last slot (in pick order) that holds ``hero``."""
    expr = F.lit(None).cast("int")
    for slot in SLOT_ORDER:
        sign = 1 if slot.startswith("r") else -1
        expr = F.when(F.col(slot) == hero, F.lit(sign)).otherwise(expr)
    return expr


def signed_bag_long(games: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Non-zero entries of each game's signed hero bag: (match_id, hero_id, position, value)."""
    heroes = games.select(KEY, *HERO_COLUMNS, F.explode(F.array_distinct(F.array(*HERO_COLUMNS))).alias("hero_id"))
    signed = heroes.select(KEY, F.col("hero_id").cast("int").alias("hero_id"), hero_sign(F.col("hero_id")).alias("value"))
    return signed.join(vocabulary, "hero_id").select(KEY, "hero_id", "position", "value")


def with_signed_bag(games: DataFrame, vocabulary: DataFrame, out: str = "bag") -> DataFrame:
    """Add each game's signed hero bag as a sparse vector over the vocabulary's positions."""
    return with_sparse_features(games, signed_bag_long(games, vocabulary), KEY, vocabulary.count(), out)


def hash_order(seed: int, key: str = KEY) -> Column:
    """A seeded pseudo-random sort key for shuffling rows repeatably."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def assign_folds(games: DataFrame, k: int = 5, seed: int = 42, key: str = KEY) -> DataFrame:
    """Shuffled k-fold assignment with fold sizes differing by at most one:
    games are ranked by a seeded hash (ties by key) over range partitions and
    dealt round-robin."""
    keyed = games.select(key).distinct().withColumn("_h", hash_order(seed, key))
    ranked = global_rank(keyed, ["_h", key], rank_col="_rank")
    return ranked.select(key, (F.col("_rank") % k).cast("int").alias("fold"))


def sample_exact(games: DataFrame, fraction: float = 0.5, seed: int = 42, key: str = KEY) -> DataFrame:
    """Exactly floor(n * fraction) distinct keys without replacement, each
    equally likely, repeatable for a seed: the lowest seeded hashes win."""
    keyed = games.select(key).distinct()
    n = keyed.count()
    take = int(n * fraction) if fraction != 0.5 else n // 2
    ranked = global_rank(keyed.withColumn("_h", hash_order(seed + 1, key)), ["_h", key], rank_col="_rank")
    return ranked.where(F.col("_rank") < take).select(key)
