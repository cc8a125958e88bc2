"""Outcome models: game-table sweeps and jobs, and first-team-win models
from bookmaker odds.

All sweeps use five folds.  Game folds are dealt from a seeded shuffle so
their sizes differ by at most one; folds of the per-snapshot odds table are
by match (every row of a match in one fold) from a seeded hash.  Scores are
exact held-out ROC AUC averaged over folds.  Jobs write their chosen
parameters, weights and scores under a fresh run folder.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.models import cv
from oddslab.models.newton import Logistic
from oddslab.operators import games as G
from oddslab.operators.lines import settled_results
from oddslab.operators.pivot import pivot_keys, pivot_measures
from oddslab.plans.boards import opening_and_live
from oddslab.plans.loaders import game_table_profile
from oddslab.plans.series import outcome_features
from oddslab.sources.tables import (
    read_game_features,
    read_game_features_test,
    read_match_results,
    read_odds_lines,
)
from oddslab.storage import new_run_dir

FOLDS = 5
FOLD_SEED = 42
SAMPLE_SEED = 42


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_game_features(spark, data_dir), read_game_features_test(spark, data_dir)


def _assemble(df: DataFrame, inputs: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error").transform(df)


def _with_folds(games: DataFrame) -> DataFrame:
    return games.join(G.assign_folds(games, FOLDS, FOLD_SEED), G.KEY)


def _frame(df: DataFrame, inputs: list[str]) -> DataFrame:
    return _assemble(df, inputs).select(
        G.KEY, "features", F.col(G.LABEL).cast("double").alias("label"), "fold"
    )


# -------------------------------------------------------- game feature frames


def sentinel_frame(train: DataFrame, test: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Tree-model frame: every feature as a double, NULL as the lowest float32."""
    cols = G.feature_columns(train, test)
    games = G.distinct_games(train) if games is None else games
    filled = _with_folds(games.select(G.KEY, G.LABEL, *G.sentinel_filled(cols)))
    return _frame(filled, cols)


def column_scaled_frame(train: DataFrame, test: DataFrame) -> DataFrame:
    """All features zero-filled and z-scored per column over all training games."""
    cols = G.feature_columns(train, test)
    games = G.distinct_games(train)
    filled = games.select(G.KEY, G.LABEL, *G.zero_filled(cols))
    scaled = filled.select(G.KEY, G.LABEL, *G.standardize_columns(cols, G.column_stats(filled, cols)))
    return _frame(_with_folds(scaled), cols)


def scaled_numeric(games: DataFrame, numeric: list[str], axis: str = "row") -> DataFrame:
    """``games`` with its numeric columns zero-filled and z-scored, within each game
    (``axis="row"``) or per column over all games (``"column"``)."""
    if axis not in ("row", "column"):
        raise ValueError(f"axis must be 'row' or 'column', not {axis!r}")
    others = [c for c in games.columns if c not in numeric]
    filled = games.select(*others, *G.zero_filled(numeric))
    if axis == "row":
        return G.row_standardize(filled, numeric)
    return filled.select(*others, *G.standardize_columns(numeric, G.column_stats(filled, numeric)))


def numeric_frame(train: DataFrame, test: DataFrame, axis: str = "row") -> DataFrame:
    """Numeric features (no lobby or hero columns), scaled along ``axis``."""
    numeric = G.numeric_columns(G.feature_columns(train, test))
    games = G.distinct_games(train).select(G.KEY, G.LABEL, *numeric)
    return _frame(_with_folds(scaled_numeric(games, numeric, axis)), numeric)


def lineup_features(games: DataFrame, numeric: list[str], vocabulary: DataFrame, axis: str = "row") -> DataFrame:
    """Scaled numeric features plus the signed hero bag as one vector."""
    with_bag = G.with_signed_bag(scaled_numeric(games, numeric, axis), vocabulary, "_bag")
    return _assemble(with_bag, [*numeric, "_bag"])


def lineup_frame(
    train: DataFrame, test: DataFrame, vocabulary: DataFrame | None = None, axis: str = "row"
) -> DataFrame:
    numeric = G.numeric_columns(G.feature_columns(train, test))
    vocabulary = G.hero_vocabulary(train, test) if vocabulary is None else vocabulary
    games = G.distinct_games(train).select(G.KEY, G.LABEL, *numeric, *G.HERO_COLUMNS)
    assembled = lineup_features(_with_folds(games), numeric, vocabulary, axis)
    return assembled.select(G.KEY, "features", F.col(G.LABEL).cast("double").alias("label"), "fold")


# --------------------------------------------------------------- sweep tables


def _weight_rows(names: list[str], model: Logistic) -> list[tuple[str, float]]:
    return [*zip(names, model.weights.tolist()), ("intercept", model.intercept)]


def _hero_names(vocabulary: DataFrame) -> list[str]:
    return [f"hero_{r.hero_id}" for r in vocabulary.orderBy("position").collect()]


def _c_table(spark: SparkSession, results, with_best: bool) -> DataFrame:
    best = cv.best_param(results)
    rows = [(c, a, c == best) if with_best else (c, a) for c, a in results]
    schema = "c double, mean_auc double" + (", best boolean" if with_best else "")
    return spark.createDataFrame(rows, schema)


def _tree_table(spark: SparkSession, results, metric: str = "mean_auc") -> DataFrame:
    return spark.createDataFrame([(int(t), float(a)) for t, a in results], f"trees int, {metric} double")


def boosting_sweep(train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out AUC of depth-3 boosted trees (rate 0.1) by tree count, on
    sentinel-filled features with lobby and hero ids as plain numbers."""
    results = cv.boosted_trees_sweep(sentinel_frame(train, test), depth=3)
    return _tree_table(train.sparkSession, results)


def boosting_sweep_sampled(train: DataFrame, test: DataFrame) -> DataFrame:
    """The boosted-tree sweep at depth 2 on an exact half of the games; folds
    are dealt over the sample."""
    games = G.distinct_games(train)
    sample = games.join(G.sample_exact(games, 0.5, SAMPLE_SEED), G.KEY, "left_semi")
    results = cv.boosted_trees_sweep(sentinel_frame(train, test, sample), depth=2)
    return _tree_table(train.sparkSession, results)


def logistic_sweep_all(train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out AUC per C on all features, zero-filled and column-scaled."""
    return _c_table(train.sparkSession, cv.logistic_sweep(column_scaled_frame(train, test)), False)


def logistic_sweep_numeric(train: DataFrame, test: DataFrame, axis: str = "row") -> DataFrame:
    """Held-out AUC per C without categorical columns, scaled along ``axis``; best C marked."""
    return _c_table(train.sparkSession, cv.logistic_sweep(numeric_frame(train, test, axis)), True)


def logistic_sweep_lineups(train: DataFrame, test: DataFrame, axis: str = "row") -> DataFrame:
    """Held-out AUC per C on numeric features scaled along ``axis`` plus the signed hero bag."""
    return _c_table(train.sparkSession, cv.logistic_sweep(lineup_frame(train, test, axis=axis)), False)


def hard_label_cv_auc(train: DataFrame, test: DataFrame, c: float = 1e-4) -> DataFrame:
    """Mean over folds of (TPR + TNR) / 2 for hard logistic calls at one C."""
    score = cv.logistic_hard_label_cv(numeric_frame(train, test), c)
    return train.sparkSession.createDataFrame([(float(c), score)], "c double, mean_hard_auc double")


def game_logistic_weights(train: DataFrame, test: DataFrame, c: float | None = None) -> DataFrame:
    """Weights of the row-scaled numeric logistic model refit on all games, at
    ``c`` or, by default, the best C of the numeric sweep."""
    frame = numeric_frame(train, test)
    if c is None:
        c = cv.best_param(cv.logistic_sweep(frame))
    model = cv.refit_logistic(frame.select("features", "label"), c)
    names = G.numeric_columns(G.feature_columns(train, test))
    return train.sparkSession.createDataFrame(_weight_rows(names, model), "feature string, weight double")


def forest_regression_r2(train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out R² of a seeded random-forest regressor of the 0/1 label by tree
    count, on zero-filled, unscaled features."""
    cols = G.feature_columns(train, test)
    games = G.distinct_games(train).select(G.KEY, G.LABEL, *G.zero_filled(cols))
    results = cv.forest_regression_sweep(_frame(_with_folds(games), cols))
    return _tree_table(train.sparkSession, results, "mean_r2")


def score_test_games(train: DataFrame, test: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Radiant-win probability for every distinct test game from the line-up
    model, refit on all training games at the best C of the line-up sweep.
    Test games use the training vocabulary of both tables; a hero seen only
    in test keeps its position and gets no weight from training."""
    spark = train.sparkSession
    vocabulary = G.hero_vocabulary(train, test)
    frame = lineup_frame(train, test, vocabulary)
    results = cv.logistic_sweep(frame)
    best = cv.best_param(results)
    model = cv.refit_logistic(frame.select("features", "label"), best)
    numeric = G.numeric_columns(G.feature_columns(train, test))
    test_games = G.distinct_games(test).select(G.KEY, *numeric, *G.HERO_COLUMNS)
    scored = lineup_features(test_games, numeric, vocabulary).select(G.KEY, model.probability("features").alias("p_radiant_win"))
    if out_dir is None:
        return scored
    spark.createDataFrame([(best, dict(results)[best])], "c double, mean_auc double").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/chosen_c")
    scored.write.mode("overwrite").parquet(f"{out_dir}/test_probabilities")
    return spark.read.parquet(f"{out_dir}/test_probabilities")


APPROACHES = (
    "boosting_sweep",
    "boosting_sweep_sampled",
    "logistic_sweep_all",
    "logistic_sweep_numeric",
    "logistic_sweep_lineups",
)


def game_outcome_model_job(spark: SparkSession, train_source: str, test_source: str, out_dir: str) -> DataFrame:
    """Compare the five approaches by cross-validated AUC, from raw tables to
    a written score table; the best row of each approach is marked and the
    overall best approach and parameter are written too."""
    train = spark.read.parquet(train_source)
    test = spark.read.parquet(test_source)
    game_table_profile(train, test).write.mode("overwrite").parquet(f"{out_dir}/missing_profile")
    runs = {
        "boosting_sweep": cv.boosted_trees_sweep(sentinel_frame(train, test), depth=3),
        "boosting_sweep_sampled": None,
        "logistic_sweep_all": cv.logistic_sweep(column_scaled_frame(train, test)),
        "logistic_sweep_numeric": cv.logistic_sweep(numeric_frame(train, test)),
        "logistic_sweep_lineups": cv.logistic_sweep(lineup_frame(train, test)),
    }
    games = G.distinct_games(train)
    sample = games.join(G.sample_exact(games, 0.5, SAMPLE_SEED), G.KEY, "left_semi")
    runs["boosting_sweep_sampled"] = cv.boosted_trees_sweep(sentinel_frame(train, test, sample), depth=2)
    rows = []
    for approach in APPROACHES:
        results = [(float(p), a) for p, a in runs[approach]]
        best = cv.best_param(results)
        rows += [(approach, p, a, p == best) for p, a in results]
    table = spark.createDataFrame(rows, "approach string, param double, mean_auc double, best boolean")
    table.write.mode("overwrite").parquet(f"{out_dir}/scores")
    overall = max((r for r in rows if r[3]), key=lambda r: (r[2], -r[1]))
    spark.createDataFrame([overall], "approach string, param double, mean_auc double, best boolean").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/best")
    return spark.read.parquet(f"{out_dir}/scores")


def boosting_sweep_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting_sweep(*_tables(spark, data_dir))


def boosting_sweep_sampled_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting_sweep_sampled(*_tables(spark, data_dir))


def logistic_sweep_all_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_sweep_all(*_tables(spark, data_dir))


def logistic_sweep_numeric_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_sweep_numeric(*_tables(spark, data_dir))


def logistic_sweep_lineups_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_sweep_lineups(*_tables(spark, data_dir))


def hard_label_cv_auc_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hard_label_cv_auc(*_tables(spark, data_dir))


def game_logistic_weights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_logistic_weights(*_tables(spark, data_dir))


def forest_regression_r2_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_regression_r2(*_tables(spark, data_dir))


def score_test_games_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_test_games(*_tables(spark, data_dir), out_dir=new_run_dir(spark, "score_test_games"))


def game_outcome_model_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    from oddslab.sources.tables import table_path

    return game_outcome_model_job(
        spark,
        table_path(data_dir, "game_features"),
        table_path(data_dir, "game_features_test"),
        new_run_dir(spark, "game_outcome_model_job"),
    )


# ------------------------------------------------------------- odds models


def first_win_odds_wide(
    lines: DataFrame, snapshot: int, houses: list, include_increment: bool = False
) -> tuple[DataFrame, list[str]]:
    """Per match with market-1 rows in ``snapshot``: each house's highest
    opening and live odds, and live increment if asked for (0 when absent), with
    the names of these columns."""
    rows = lines.where((F.col("ts_ref") == snapshot) & (F.col("rtv_ref") == 1))
    wide = pivot_measures(rows, ["match_ref"], "house_ref", houses, opening_and_live(include_increment))
    names = [c for c in wide.columns if c != "match_ref"]
    return wide.select("match_ref", *G.zero_filled(names)), names


def busiest_market1_snapshots(lines: DataFrame, n: int = 2) -> list[int]:
    """Snapshots quoting market 1 for the most matches (later first on ties)."""
    rows = (
        lines.where(F.col("rtv_ref") == 1)
        .groupBy("ts_ref")
        .agg(F.countDistinct("match_ref").alias("m"))
        .orderBy(F.desc("m"), F.desc("ts_ref"))
        .limit(n)
        .collect()
    )
    return [int(r.ts_ref) for r in rows]


def odds_win_model_job(
    lines: DataFrame,
    results: DataFrame,
    train_snapshot: int,
    score_snapshot: int,
    out_dir: str,
    include_increment: bool = False,
    rescale: bool = False,
) -> DataFrame:
    """Train a first-team-win model on one snapshot's opening and live odds per
    house and score every match quoted (market 1) in another snapshot.

    The training snapshot's houses define the features and the scoring
    snapshot reuses them; scaling reuses the training means and deviations, or
    takes those of the scoring snapshot if ``rescale`` is set.
    ``include_increment`` adds each house's highest live increment.
    C is chosen by mean 5-fold AUC over matches, then refit on all of them."""
    spark = lines.sparkSession
    houses = pivot_keys(lines.where((F.col("ts_ref") == train_snapshot) & (F.col("rtv_ref") == 1)), "house_ref")
    wide, names = first_win_odds_wide(lines, train_snapshot, houses, include_increment)
    labelled = wide.join(settled_results(results), "match_ref").withColumn(
        "label", (F.col("result") == 1).cast("double")
    )
    stats = G.column_stats(labelled, names)
    scaled = labelled.select("match_ref", "label", *G.standardize_columns(names, stats))
    folds = G.assign_folds(scaled, FOLDS, FOLD_SEED, key="match_ref")
    frame = _assemble(scaled.join(folds, "match_ref"), names).select("match_ref", "features", "label", "fold")
    sweep = cv.logistic_sweep(frame)
    best = cv.best_param(sweep)
    model = cv.refit_logistic(frame.select("features", "label"), best)
    target, _ = first_win_odds_wide(lines, score_snapshot, houses, include_increment)
    if rescale:
        stats = G.column_stats(target, names)
    target = _assemble(target.select("match_ref", *G.standardize_columns(names, stats)), names)
    scored = target.select("match_ref", model.probability("features").alias("p_first_win"))
    spark.createDataFrame([(best, dict(sweep)[best])], "c double, mean_auc double").write.mode("overwrite").parquet(
        f"{out_dir}/chosen_c"
    )
    weights = _weight_rows(names, model)
    spark.createDataFrame(weights, "feature string, weight double").write.mode("overwrite").parquet(f"{out_dir}/weights")
    scored.write.mode("overwrite").parquet(f"{out_dir}/probabilities")
    return spark.read.parquet(f"{out_dir}/probabilities")


def odds_win_model_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    snaps = busiest_market1_snapshots(lines, 2)
    train_snapshot, score_snapshot = snaps[0], snaps[-1]
    return odds_win_model_job(
        lines, read_match_results(spark, data_dir), train_snapshot, score_snapshot, new_run_dir(spark, "odds_win_model_job")
    )


def outcome_model_job(lines: DataFrame, results: DataFrame, out_dir: str, seed: int = FOLD_SEED) -> DataFrame:
    """Sweep C for a first-team-win model on gap-filled live odds of the three
    markets per (match, snapshot, house); rows with a gap left are dropped,
    the odds standardized, folds made by match.  The best C is refit on all
    rows and its weights written."""
    spark = lines.sparkSession
    names = ["odds_1", "odds_2", "odds_3"]
    rows = outcome_features(lines, results).dropna(subset=names)
    stats = G.column_stats(rows, names)
    scaled = rows.select(
        "match_ref",
        F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("match_ref")), F.lit(FOLDS)).cast("int").alias("fold"),
        *G.standardize_columns(names, stats),
    )
    frame = _assemble(scaled, names).select("features", "label", "fold")
    sweep = cv.logistic_sweep(frame)
    best = cv.best_param(sweep)
    model = cv.refit_logistic(frame.select("features", "label"), best)
    weights = _weight_rows(names, model)
    spark.createDataFrame(weights, "feature string, weight double").write.mode("overwrite").parquet(f"{out_dir}/weights")
    table = _c_table(spark, sweep, True)
    table.write.mode("overwrite").parquet(f"{out_dir}/sweep")
    return spark.read.parquet(f"{out_dir}/sweep")


def outcome_model_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_model_job(
        read_odds_lines(spark, data_dir), read_match_results(spark, data_dir), new_run_dir(spark, "outcome_model_job")
    )


# ------------------------------------------------------ how to prepare features

PREPARATIONS = [(features, axis) for features in ("numeric", "lineups") for axis in ("row", "column")]


def preparation_frame(train: DataFrame, test: DataFrame, features: str, axis: str) -> tuple[DataFrame, list[str], np.ndarray]:
    """Training games prepared in one way, the names of the features, and which of them are
    still to be standardized by the games that a model is fitted on."""
    numeric = G.numeric_columns(G.feature_columns(train, test))
    games = _with_folds(G.distinct_games(train).select(G.KEY, G.LABEL, *numeric, *G.HERO_COLUMNS))
    filled = games.select(G.KEY, G.LABEL, "fold", *G.HERO_COLUMNS, *G.zero_filled(numeric))
    if axis == "row":
        filled = G.row_standardize(filled, numeric)
    inputs, names = numeric, numeric
    if features == "lineups":
        vocabulary = G.hero_vocabulary(train, test)
        filled = G.with_signed_bag(filled, vocabulary, "_bag")
        inputs, names = [*numeric, "_bag"], [*numeric, *_hero_names(vocabulary)]
    return _frame(filled, inputs), names, np.arange(len(names)) < (len(numeric) if axis == "column" else 0)


def game_preparation_job(train: DataFrame, test: DataFrame, out_dir: str, cs: Sequence[float] = cv.C_GRID) -> DataFrame:
    """Held-out AUC per C of four ways to prepare the features: scaled within each game or per
    column, with or without line-ups; the best row is marked.

    Column scaling is learned from the fitted folds alone.  Writes ``fold_scores`` and, from
    a refit of the best row on all games, ``weights`` under ``out_dir``."""
    spark = train.sparkSession
    frames = {p: preparation_frame(train, test, *p) for p in PREPARATIONS}
    folds = [(*p, *score) for p, (frame, _, scaled) in frames.items() for score in cv.logistic_fold_scores(frame, cs, scaled)]
    spark.createDataFrame(folds, "features string, axis string, c double, fold int, auc double").write.parquet(f"{out_dir}/fold_scores")
    means = {
        (*p, c): auc for p in PREPARATIONS for c, auc in cv.mean_by_param([row[2:] for row in folds if row[:2] == p])
    }
    best = max(means, key=lambda row: (means[row] is not None, means[row]))
    frame, names, scaled = frames[best[:2]]
    weights = _weight_rows(names, cv.refit_logistic(frame.select("features", "label"), best[2], scaled))
    spark.createDataFrame(weights, "feature string, weight double").write.parquet(f"{out_dir}/weights")
    return spark.createDataFrame(
        [(*row, auc, row == best) for row, auc in means.items()],
        "features string, axis string, c double, mean_auc double, best boolean",
    )


def game_preparation_job_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_preparation_job(*_tables(spark, data_dir), out_dir=new_run_dir(spark, "game_preparation_job"))


# ------------------------------------------------- which facts carry the forecast

#: Columns of each kind of game fact; the line-ups are a further family, ``heroes``.
FAMILIES = {
    **{fact: [f"{side}{slot}_{fact}" for side in G.SIDES for slot in range(1, 6)] for fact in ("level", "xp", "gold", "kills", "deaths")},
    "first_kill": ["first_kill_time", "first_kill_side"],
    "courier": ["r_courier_time", "d_courier_time"],
    "wards": [f"{side}_{fact}" for side in G.SIDES for fact in ("first_ward_time", "ward_count")],
}


def game_feature_families(train: DataFrame, c: float = 1.0) -> DataFrame:
    """Held-out AUC of the radiant-win model from each family of facts alone, from all but
    that family, and from all of them.

    Missing values are 0; all columns but the line-ups are standardized by the games that a
    model is fitted on.  Every model sees the same folds, and all are fitted together."""
    numeric = [column for columns in FAMILIES.values() for column in columns]
    games = _with_folds(G.distinct_games(train).select(G.KEY, G.LABEL, *G.HERO_COLUMNS, *numeric))
    vocabulary = G.hero_vocabulary(train, train)
    filled = games.select(G.KEY, G.LABEL, "fold", *G.HERO_COLUMNS, *G.zero_filled(numeric))
    frame = _frame(G.with_signed_bag(filled, vocabulary, "_bag"), [*numeric, "_bag"])
    owner = np.array([*[family for family, columns in FAMILIES.items() for _ in columns], *["heroes"] * vocabulary.count()])
    names = [*FAMILIES, "heroes"]
    subsets = [owner == family for family in names] + [owner != family for family in names] + [owner != ""]
    aucs = [auc for _, auc in cv.mean_by_param(cv.subset_fold_scores(frame, subsets, c, owner != "heroes"))]
    rows = [(family, aucs[k], aucs[len(names) + k], aucs[-1]) for k, family in enumerate(names)] if aucs else []
    return train.sparkSession.createDataFrame(rows, "family string, auc_alone double, auc_without double, auc_all double")


def game_feature_families_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_feature_families(read_game_features(spark, data_dir))
