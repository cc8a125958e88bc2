"""First-team-win models from bookmaker odds, tested the way they would be used.

``walk_forward_win_model`` replays a season: each week is forecast by a model that has seen
earlier weeks only.  ``snapshot_pair_scores`` trains on one snapshot and scores another at a
fixed penalty, for comparisons between runs.  ``closing_price_forecast`` says where a house's price
will go after its first quote.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.models import cv, newton
from oddslab.operators import games as G
from oddslab.operators.lines import has_valid_odds, is_live, last_snapshot, settled_results
from oddslab.operators.metrics import exact_auc
from oddslab.operators.pivot import pivot_keys, pivot_measures
from oddslab.operators.prices import at_each_position, price_spans, priced_quotes
from oddslab.plans.boards import opening_and_live
from oddslab.plans.modeling import first_win_odds_wide
from oddslab.sources.tables import read_match_results, read_odds_lines
from oddslab.storage import new_run_dir


def _features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(names), outputCol="features").transform(df)


# ------------------------------------------------------- one pair of snapshots


def snapshot_pair_scores(
    lines: DataFrame, results: DataFrame, train_snapshot: int, score_snapshot: int, c: float = 1.0
) -> DataFrame:
    """``match_ref, p_first_win`` for every match quoted in ``score_snapshot``, by the model of
    ``train_snapshot``'s opening and live odds per house at penalty ``c``.

    Features are standardized by the training rows; houses that ``train_snapshot`` lacks are
    ignored.  If all training labels are equal, so are the scores; without training rows they
    are NULL."""
    quoted = lines.where(F.col("rtv_ref") == 1)
    houses = pivot_keys(quoted.where(F.col("ts_ref") == train_snapshot), "house_ref")
    target = quoted.where(F.col("ts_ref") == score_snapshot).select("match_ref").distinct()
    unknown = target.withColumn("p_first_win", F.lit(None).cast("double"))
    if not houses:
        return unknown
    wide, names = first_win_odds_wide(lines, train_snapshot, houses)
    labelled = wide.join(settled_results(results), "match_ref").withColumn("label", (F.col("result") == 1).cast("double"))
    frame = cv.cached_frame(_features(labelled, names).withColumn("fold", F.lit(0)))
    try:
        fits = newton.fit_logistic(frame.withColumnRenamed("fold", "part"), [[0]], [c])
    finally:
        frame.unpersist()
    if not fits:
        return unknown
    scored = _features(first_win_odds_wide(lines, score_snapshot, houses)[0], names)
    return scored.select("match_ref", fits[0].raw().probability("features").alias("p_first_win"))


def snapshot_pair_scores_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of snapshot 4285 by the model of snapshot 4286."""
    return snapshot_pair_scores(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir), 4286, 4285)


# ---------------------------------------------------------------- walk forward


def closing_odds_by_week(lines: DataFrame, results: DataFrame) -> tuple[DataFrame, list[str]]:
    """Settled matches with their closing first-team-win odds, and the names of the features.

    A match closes at its last snapshot with live odds; ``week_start`` is the Monday of its
    latest check there.  Features are each house's highest opening odds, live odds and live
    increment, 0 where missing; ``market`` is the houses' mean implied probability."""
    quotes = lines.where((F.col("rtv_ref") == 1) & has_valid_odds())
    closing = quotes.join(last_snapshot(quotes.where(is_live())), ["match_ref", "ts_ref"], "left_semi")
    houses = pivot_keys(closing, "house_ref")
    wide = pivot_measures(closing, ["match_ref"], "house_ref", houses, opening_and_live(include_increment=True))
    names = [c for c in wide.columns if c != "match_ref"]
    live = F.filter(F.array(*[f"next_value__{h}" for h in houses]), F.isnotnull)
    market = F.aggregate(live, F.lit(0.0), lambda acc, odds: acc + 1 / odds) / F.size(live)
    day = F.to_date(F.max(F.when(is_live(), F.col("snapshot_time"))))
    weeks = closing.groupBy("match_ref").agg(F.date_sub(day, F.weekday(day)).alias("week_start"))
    table = wide.select("match_ref", market.alias("market"), *G.zero_filled(names)).join(weeks, "match_ref")
    return table.join(settled_results(results), "match_ref").withColumn("label", (F.col("result") == 1).cast("double")), names


def _choose_c(scores: dict[tuple[int, float], float | None], period: int, cs: Sequence[float]) -> float:
    """The C with the best mean AUC over the periods before ``period``; the smallest on a tie
    or if none could be scored."""

    def mean(c: float) -> float:
        known = [a for (p, other), a in scores.items() if other == c and p < period and a is not None]
        return sum(known) / len(known) if known else 0.0

    return max(sorted(cs), key=mean)


def walk_forward_win_model(lines: DataFrame, results: DataFrame, out_dir: str, cs: Sequence[float] = cv.C_GRID) -> DataFrame:
    """Per week: how well a model of all earlier weeks' closing odds ranks first-team wins, next
    to the market's own probabilities.

    Every C is fitted on each stretch of weeks from the first on, and scored on the week
    after it; a week's model takes the C that did best in the weeks before.  The first week
    is halved at random, so that the second week has such a test behind it too.  Writes
    ``probabilities`` (each scored match) and ``models`` (each week's C and weights, for
    unscaled odds) under ``out_dir``."""
    spark = lines.sparkSession
    table, names = closing_odds_by_week(lines, results) if not lines.isEmpty() else (None, [])
    if not names:
        return spark.createDataFrame([], _WEEKS)
    table.write.parquet(f"{out_dir}/matches")
    table = spark.read.parquet(f"{out_dir}/matches")
    weeks = [r[0] for r in table.select("week_start").distinct().orderBy("week_start").collect()]
    # Part 0 and 1 are halves of the first week, part k + 1 is week k.
    numbered = spark.createDataFrame([(w, k) for k, w in enumerate(weeks)], "week_start date, week int")
    half = F.pmod(F.xxhash64("match_ref"), F.lit(2)).cast("int")
    parts = table.join(F.broadcast(numbered), "week_start").withColumn("part", F.when(F.col("week") == 0, half).otherwise(F.col("week") + 1))
    frame = _features(parts, names).select("match_ref", "week_start", "market", "features", "label", "part").persist()
    try:
        return _walk(frame, weeks, names, cs, out_dir)
    finally:
        frame.unpersist()


_WEEKS = (
    "week_start date, train_matches long, matches long, wins long, auc double, auc_rescaled double, auc_market double"
)


def _walk(frame: DataFrame, weeks: list, names: list[str], cs: Sequence[float], out_dir: str) -> DataFrame:
    spark = frame.sparkSession
    moments = newton.part_moments(frame)
    fits = newton.fit_logistic(frame, [range(p) for p in range(len(weeks) + 1)], cs, moments=moments)
    usable = {k: f for k, f in enumerate(fits) if np.isfinite(f.intercept)}
    margins = newton.held_out_margins(frame, [(f.split, k, f.raw()) for k, f in usable.items()])
    aucs = {r["model"]: r["auc"] for r in exact_auc(margins, "margin", by=["model"]).collect()}
    scores = {(f.split, f.c): aucs.get(k) for k, f in usable.items()}
    chosen = {p: _choose_c(scores, p, cs) for p in range(2, len(weeks) + 1)}
    models = {f.split: f for f in usable.values() if chosen.get(f.split) == f.c}

    rows = [
        (weeks[p - 1], f.c, feature, weight)
        for p, f in models.items()
        for feature, weight in [*zip(names, f.raw().weights.tolist()), ("intercept", f.raw().intercept)]
    ]
    spark.createDataFrame(rows, "week_start date, c double, feature string, weight double").write.parquet(f"{out_dir}/models")
    own_scale = [(p, 1, f.raw(moments[p].mean, moments[p].deviation())) for p, f in models.items() if p in moments]
    held = newton.held_out_margins(frame, [(p, 0, f.raw()) for p, f in models.items()] + own_scale, ["match_ref", "week_start"])
    held.write.parquet(f"{out_dir}/margins")
    held = spark.read.parquet(f"{out_dir}/margins")
    probability = 1 / (1 + F.exp(-F.col("margin")))
    held.where("model = 0").select("match_ref", "week_start", probability.alias("p_first_win")).write.parquet(f"{out_dir}/probabilities")

    market = frame.select("week_start", "label", F.lit(2).alias("model"), F.col("market").alias("margin"))
    by_week = exact_auc(held.select(*market.columns).unionByName(market), "margin", by=["week_start", "model"])
    kinds = {"auc": 0, "auc_rescaled": 1, "auc_market": 2}
    wide = by_week.groupBy("week_start").agg(*[F.max(F.when(F.col("model") == k, F.col("auc"))).alias(n) for n, k in kinds.items()])
    found = {r["week_start"]: r for r in wide.collect()}
    out, seen = [], 0
    for k, week in enumerate(weeks):
        here = [moments[p] for p in ((0, 1) if k == 0 else (k + 1,)) if p in moments]
        matches = sum(m.count for m in here)
        out.append((week, seen, matches, sum(m.positives for m in here), *[found[week][n] for n in kinds]))
        seen += matches
    return spark.createDataFrame(out, _WEEKS)


def walk_forward_win_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward_win_model(
        read_odds_lines(spark, data_dir), read_match_results(spark, data_dir), new_run_dir(spark, "walk_forward_win_model")
    )


# ------------------------------------------------------------- bet now or wait

_KNOWN_FIRST = ["gap", "gap_alone", "log_first", "others", "draw"]


def first_and_last_prices(lines: DataFrame) -> DataFrame:
    """One row per match, house and main market quoted at two or more snapshots: the first and
    last price, the match's first and last snapshot, and what is known at the first price.

    ``gap`` is how far the mean log price of the other houses then in force lies above the
    house's own (0 without others), ``gap_alone`` the same where a single house is compared,
    ``others`` their number on a log scale."""
    spans = price_spans(lines)
    in_force = at_each_position(spans).groupBy("match_ref", "rtv_ref", "position").agg(
        F.sum(F.log("price")).alias("_sum"), F.count(F.lit(1)).alias("_houses")
    )
    series = spans.groupBy("match_ref", "house_ref", "rtv_ref").agg(
        F.min("position").alias("position"),
        F.min_by("price", "position").alias("first_price"),
        F.max_by("price", "position").alias("last_price"),
        F.count(F.lit(1)).alias("_snapshots"),
    )
    extent = priced_quotes(lines).groupBy("match_ref").agg(F.min("ts_ref").alias("opened"), F.max("ts_ref").alias("closed"))
    joined = series.where("_snapshots > 1").join(in_force, ["match_ref", "rtv_ref", "position"]).join(extent, "match_ref")
    others = F.col("_houses") - 1
    gap = F.when(others > 0, (F.col("_sum") - F.log("first_price")) / others - F.log("first_price")).otherwise(0.0)
    return joined.select(
        "match_ref", "house_ref", "rtv_ref", "first_price", "last_price", "opened", "closed",
        gap.alias("gap"),
        F.when(others == 1, gap).otherwise(0.0).alias("gap_alone"),
        F.log("first_price").alias("log_first"),
        F.log1p(others).alias("others"),
        (F.col("rtv_ref") == 2).cast("double").alias("draw"),
    )


def closing_price_forecast(lines: DataFrame, out_dir: str, from_snapshot: int = 4370) -> DataFrame:
    """Forecast each house's last price from what is known when it first quotes.

    A linear model of the log price change learns from matches that closed before
    ``from_snapshot`` and forecasts those that opened at or after it.  Without any closed match
    the first price is the forecast.  Writes the ``model``, for series that are still open, the
    ``forecasts``, and their mean squared log ``error`` next to that of no change."""
    spark = lines.sparkSession
    first_and_last_prices(lines).write.parquet(f"{out_dir}/series")
    series = VectorAssembler(inputCols=_KNOWN_FIRST, outputCol="features").transform(spark.read.parquet(f"{out_dir}/series"))
    closed = series.where(F.col("closed") < from_snapshot).withColumn("change", F.log("last_price") - F.col("log_first"))
    later = series.where(F.col("opened") >= from_snapshot)
    if closed.isEmpty():
        later = later.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", solver="normal", regParam=1e-6).fit(closed)
        model.write().save(f"{out_dir}/model")
        later = model.transform(later)
    forecast = (F.col("first_price") * F.exp("prediction")).alias("forecast")
    later.select("match_ref", "house_ref", "rtv_ref", "first_price", "last_price", forecast).write.parquet(f"{out_dir}/forecasts")
    found = spark.read.parquet(f"{out_dir}/forecasts")
    found.agg(
        F.count(F.lit(1)).alias("series"),
        F.avg(F.log(F.col("forecast") / F.col("last_price")) ** 2).alias("forecast_error"),
        F.avg(F.log(F.col("first_price") / F.col("last_price")) ** 2).alias("no_change_error"),
    ).write.parquet(f"{out_dir}/error")
    return found


def closing_price_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_price_forecast(read_odds_lines(spark, data_dir), new_run_dir(spark, "closing_price_forecast"))
