"""Closing odds against results.

"Closing" quotes are those at a match's last snapshot.  Two definitions are
kept apart on purpose:

* the audit (``closing_audit``, ``closing_tally``) takes the greatest
  ``ts_ref`` over *all* of a match's rows, then keeps main-market rows, so a
  match whose last snapshot quotes only other markets drops out;
* the probability views (``closing_quotes`` and the per-house reports built
  on it) take the greatest ``ts_ref`` among *live main-market* rows, and keep
  only settled matches that are listed in ``matches``.

Every report here is a grouped aggregate over a semi-join to the per-match
maximum snapshot, so no step gathers one match into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.functions.odds import (
    binary_label,
    concat_key,
    implied_probability,
    outcome_distance,
    probability_side,
)
from oddslab.operators.lines import at_last_snapshot, is_live, one_per_line, settled_results
from oddslab.operators.metrics import exact_auc, hard_label_rates
from oddslab.sources.tables import read_match_results, read_matches, read_odds_lines

_SETTLED_SQL = """settled AS (
  SELECT match_ref, min(rtv_ref) AS result FROM match_results
  GROUP BY match_ref HAVING min(rtv_ref) = max(rtv_ref)
)"""

_PROB_SQL = "CASE WHEN {v} IS NULL OR {v} = 0 THEN NULL ELSE 1.0 / {v} END"

# Every quote at each settled match's last snapshot, main markets only.
CLOSING_AUDIT_SQL = f"""
WITH last_ts AS (SELECT match_ref, max(ts_ref) AS ts_ref FROM odds_lines GROUP BY match_ref),
{_SETTLED_SQL},
audit_rows AS (
  SELECT DISTINCT l.* FROM odds_lines l JOIN last_ts t USING (match_ref, ts_ref) WHERE l.rtv_ref < 4
)
SELECT r.line_id, r.match_ref, r.house_ref, r.ts_ref, r.is_it_starting,
       r.rtv_ref AS prognosis, s.result,
       {_PROB_SQL.format(v="r.line_value")} AS prob,
       abs(r.rtv_ref - s.result) AS distance
FROM audit_rows r JOIN settled s USING (match_ref)
"""

# Audit rows counted by outcome-pair code and side of one half.
CLOSING_TALLY_SQL = f"""
WITH audit AS ({CLOSING_AUDIT_SQL})
SELECT CAST(prognosis AS VARCHAR) || CAST(result AS VARCHAR) AS code,
       CAST(sign(prob - 0.5) AS INTEGER) AS side,
       count(*) AS quotes
FROM audit GROUP BY 1, 2
"""

# Live closing quotes of settled, listed matches.
CLOSING_PROBABILITIES_SQL = f"""
WITH live AS (SELECT DISTINCT * FROM odds_lines WHERE is_it_starting = 0 AND rtv_ref < 4),
closing AS (SELECT match_ref, max(ts_ref) AS ts_ref FROM live GROUP BY match_ref),
{_SETTLED_SQL},
listed AS (SELECT DISTINCT match_id FROM matches)
SELECT l.line_id, l.snapshot_time, l.rtv_ref AS prognosis, s.result,
       {_PROB_SQL.format(v="l.line_value")} AS prob_value, l.house_ref, l.match_ref
FROM live l
JOIN closing c USING (match_ref, ts_ref)
JOIN settled s USING (match_ref)
JOIN listed m ON m.match_id = l.match_ref
"""

# Mean closing probability per match, market and house, next to the result.
CLOSING_MATRIX_SQL = f"""
WITH q AS ({CLOSING_PROBABILITIES_SQL})
SELECT match_ref, prognosis, house_ref, avg(prob_value) AS mean_prob, max(result) AS result,
       count(*) AS quotes
FROM q GROUP BY match_ref, prognosis, house_ref
"""

# Matches per closeness bin for market 1.
CLOSENESS_DISTRIBUTION_SQL = f"""
WITH q AS ({CLOSING_PROBABILITIES_SQL}),
per_match AS (
  SELECT match_ref, abs(avg(prob_value) - CASE WHEN max(result) = 1 THEN 1 ELSE 0 END) AS closeness
  FROM q WHERE prognosis = 1 AND prob_value IS NOT NULL GROUP BY match_ref
),
binned AS (SELECT least(CAST(floor(closeness * 10) AS INTEGER), 9) AS bin FROM per_match),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT b.bin, b.bin / 10.0 AS lower, (b.bin + 1) / 10.0 AS upper, count(x.bin) AS matches
FROM bins b LEFT JOIN binned x ON x.bin = b.bin GROUP BY b.bin
"""

_PAIRS_1_SQL = f"""
q AS ({CLOSING_PROBABILITIES_SQL}),
pairs AS (
  SELECT match_ref, house_ref, avg(prob_value) AS score,
         CASE WHEN max(result) = 1 THEN 1 ELSE 0 END AS label
  FROM q WHERE prognosis = 1 GROUP BY match_ref, house_ref HAVING avg(prob_value) IS NOT NULL
)"""

# Exact ROC AUC of each house's closing first-team-win probability, plus a pooled row.
CLOSING_AUC_BY_HOUSE_SQL = f"""
WITH {_PAIRS_1_SQL},
grouped AS (
  SELECT house_ref, score, label FROM pairs
  UNION ALL SELECT NULL, score, label FROM pairs
),
per_score AS (
  SELECT house_ref, score, sum(label) AS pos, sum(1 - label) AS neg FROM grouped GROUP BY house_ref, score
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY house_ref ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
)
SELECT house_ref, CAST(sum(pos + neg) AS BIGINT) AS pairs, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked GROUP BY house_ref
"""

# Per house: rates of hard first-team-win calls (probability above one half).
HARD_LABEL_AUC_CLOSING_SQL = f"""
WITH {_PAIRS_1_SQL},
calls AS (SELECT house_ref, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS call FROM pairs)
SELECT house_ref, count(*) AS pairs,
       avg(CASE WHEN label = 1 THEN call END) AS tpr,
       avg(CASE WHEN label = 0 THEN 1 - call END) AS tnr,
       (avg(CASE WHEN label = 1 THEN call END) + avg(CASE WHEN label = 0 THEN 1 - call END)) / 2 AS hard_auc
FROM calls GROUP BY house_ref
"""

# Calibration of closing probabilities per house in ten bins.
CLOSING_CALIBRATION_BY_HOUSE_SQL = f"""
WITH q AS ({CLOSING_PROBABILITIES_SQL}),
preds AS (
  SELECT house_ref, avg(prob_value) AS p, CASE WHEN max(result) = prognosis THEN 1 ELSE 0 END AS hit
  FROM q WHERE prob_value IS NOT NULL GROUP BY match_ref, house_ref, prognosis
)
SELECT house_ref, least(CAST(floor(p * 10) AS INTEGER), 9) AS bin, count(*) AS predictions,
       avg(p) AS mean_prob, avg(hit) AS hit_rate
FROM preds GROUP BY 1, 2
"""

# How often each house's closing favourite happened.
FAVOURITE_HIT_RATE_SQL = f"""
WITH q AS ({CLOSING_PROBABILITIES_SQL}),
means AS (
  SELECT match_ref, house_ref, prognosis, avg(prob_value) AS p, max(result) AS result
  FROM q WHERE prob_value IS NOT NULL GROUP BY match_ref, house_ref, prognosis
),
fav AS (
  SELECT match_ref, house_ref, result, prognosis,
         row_number() OVER (PARTITION BY match_ref, house_ref ORDER BY p DESC, prognosis) AS rn
  FROM means
)
SELECT house_ref, count(*) AS matches, sum(CASE WHEN prognosis = result THEN 1 ELSE 0 END) AS hits,
       avg(CASE WHEN prognosis = result THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM fav WHERE rn = 1 GROUP BY house_ref
"""

# Brier score and overround of each house's closing three-way prices.
CLOSING_BRIER_BY_HOUSE_SQL = f"""
WITH q AS ({CLOSING_PROBABILITIES_SQL}),
trio AS (
  SELECT match_ref, house_ref, max(result) AS result,
         avg(CASE WHEN prognosis = 1 THEN prob_value END) AS p1,
         avg(CASE WHEN prognosis = 2 THEN prob_value END) AS p2,
         avg(CASE WHEN prognosis = 3 THEN prob_value END) AS p3
  FROM q GROUP BY match_ref, house_ref
)
SELECT house_ref, count(*) AS matches,
       avg(power(p1 - CASE WHEN result = 1 THEN 1 ELSE 0 END, 2)
         + power(p2 - CASE WHEN result = 2 THEN 1 ELSE 0 END, 2)
         + power(p3 - CASE WHEN result = 3 THEN 1 ELSE 0 END, 2)) AS mean_brier,
       avg(p1 + p2 + p3) AS mean_overround
FROM trio WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL GROUP BY house_ref
"""


def closing_audit(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Main-market quotes at each settled match's last snapshot (over all rows),
    opening quotes included, with the outcome, implied probability and the
    distance between quoted and actual outcome; ordered by distance, then prob."""
    rows = at_last_snapshot(lines).where(F.col("rtv_ref") < 4)
    rows = one_per_line(
        rows, ["match_ref", "house_ref", "ts_ref", "is_it_starting", "rtv_ref", "line_value"]
    )
    audited = rows.join(settled_results(results), "match_ref")
    return audited.select(
        "line_id",
        "match_ref",
        "house_ref",
        "ts_ref",
        "is_it_starting",
        F.col("rtv_ref").alias("prognosis"),
        "result",
        implied_probability(F.col("line_value")).alias("prob"),
        outcome_distance(F.col("rtv_ref"), F.col("result")).alias("distance"),
    ).orderBy("distance", "prob")


def closing_tally(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Audit rows counted by (quoted outcome, actual outcome) code and by the
    side of one half their implied probability falls on.  The side says
    nothing about whether the quote was right."""
    audit = closing_audit(lines, results)
    return audit.groupBy(
        concat_key(F.col("prognosis"), F.col("result")).alias("code"),
        probability_side(F.col("prob")).alias("side"),
    ).agg(F.count(F.lit(1)).alias("quotes"))


def closing_quotes(lines: DataFrame, results: DataFrame, matches: DataFrame) -> DataFrame:
    """Live main-market quotes at each match's closing snapshot, for settled
    matches listed in ``matches``, with implied probability and the result."""
    live = lines.where(is_live() & (F.col("rtv_ref") < 4))
    closing = at_last_snapshot(live)
    closing = one_per_line(
        closing, ["snapshot_time", "rtv_ref", "line_value", "house_ref", "match_ref"]
    )
    listed = matches.where(F.col("match_id").isNotNull()).select(F.col("match_id").alias("match_ref"))
    return (
        closing.join(settled_results(results), "match_ref")
        .join(listed, "match_ref", "left_semi")
        .select(
            "line_id",
            "snapshot_time",
            F.col("rtv_ref").alias("prognosis"),
            "result",
            implied_probability(F.col("line_value")).alias("prob_value"),
            "house_ref",
            "match_ref",
        )
    )


def closing_matrix(closing: DataFrame) -> DataFrame:
    """Long form of the match x (market, house) matrix of mean closing probability."""
    return closing.groupBy("match_ref", "prognosis", "house_ref").agg(
        F.avg("prob_value").alias("mean_prob"),
        F.max("result").alias("result"),
        F.count(F.lit(1)).alias("quotes"),
    )


def closing_matrix_wide(closing: DataFrame) -> DataFrame:
    """One row per match: mean closing probability for each (outcome, house),
    in columns ``mean_prob__{outcome}__{house}``, next to the result."""
    from oddslab.operators.pivot import pivot_keys, pivot_measures

    long = closing_matrix(closing).withColumn(
        "cell", F.concat_ws("__", F.col("prognosis").cast("string"), F.col("house_ref").cast("string"))
    )
    ordered = sorted(pivot_keys(long, "cell"), key=lambda k: tuple(int(x) for x in k.split("__")))
    return pivot_measures(long, ["match_ref", "result"], "cell", ordered, {"mean_prob": F.first("mean_prob")})


def closeness_distribution(closing: DataFrame, outcome: int = 1, bins: int = 10) -> DataFrame:
    """Matches per bin of |mean closing probability of ``outcome`` - happened (0/1)|."""
    spark = closing.sparkSession
    per_match = (
        closing.where((F.col("prognosis") == outcome) & F.col("prob_value").isNotNull())
        .groupBy("match_ref")
        .agg(F.avg("prob_value").alias("p"), F.max("result").alias("result"))
        .select(
            F.least(
                F.floor(F.abs(F.col("p") - binary_label(F.col("result"), outcome)) * bins).cast("int"),
                F.lit(bins - 1),
            ).alias("bin")
        )
    )
    counts = per_match.groupBy("bin").agg(F.count(F.lit(1)).alias("matches"))
    # The bin list has exactly ``bins`` rows: a bounded, broadcast-safe side.
    skeleton = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        skeleton.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("bin") / float(bins)).alias("lower"),
            ((F.col("bin") + 1) / float(bins)).alias("upper"),
            F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
        )
    )


def _first_win_pairs(closing: DataFrame) -> DataFrame:
    """Per (match, house): mean closing probability of outcome 1 and the 0/1 label."""
    return (
        closing.where(F.col("prognosis") == 1)
        .groupBy("match_ref", "house_ref")
        .agg(F.avg("prob_value").alias("score"), F.max("result").alias("result"))
        .where(F.col("score").isNotNull())
        .select("match_ref", "house_ref", "score", binary_label(F.col("result")).alias("label"))
    )


def closing_auc_by_house(closing: DataFrame) -> DataFrame:
    """Exact ROC AUC of each house's closing first-team-win probability as a
    ranking of the matches the first team won; plus a pooled row (house NULL)."""
    pairs = _first_win_pairs(closing)
    grouped = pairs.select("house_ref", "score", "label").unionByName(
        pairs.select(F.lit(None).cast("int").alias("house_ref"), "score", "label")
    )
    auc = exact_auc(grouped, "score", "label", by=["house_ref"])
    return auc.select(
        "house_ref",
        (F.col("positives") + F.col("negatives")).alias("pairs"),
        "positives",
        "auc",
    )


def hard_label_auc_closing(closing: DataFrame) -> DataFrame:
    """Per house: TPR and TNR of calling a first-team win when the closing
    probability exceeds one half, and their mean."""
    pairs = _first_win_pairs(closing).withColumn("call", (F.col("score") > 0.5).cast("int"))
    return hard_label_rates(pairs, "call", "label", by=["house_ref"])


def closing_calibration_by_house(closing: DataFrame, bins: int = 10) -> DataFrame:
    """Per house and probability bin: predictions, mean probability, hit rate."""
    preds = (
        closing.where(F.col("prob_value").isNotNull())
        .groupBy("match_ref", "house_ref", "prognosis")
        .agg(F.avg("prob_value").alias("p"), F.max("result").alias("result"))
        .withColumn("bin", F.least(F.floor(F.col("p") * bins).cast("int"), F.lit(bins - 1)))
        .withColumn("hit", (F.col("result") == F.col("prognosis")).cast("int"))
    )
    return preds.groupBy("house_ref", "bin").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("p").alias("mean_prob"),
        F.avg("hit").alias("hit_rate"),
    )


def favourite_hit_rate(closing: DataFrame) -> DataFrame:
    """Per house: how often its closing favourite (highest mean probability,
    smallest outcome code on a tie) was the outcome that happened."""
    means = (
        closing.where(F.col("prob_value").isNotNull())
        .groupBy("match_ref", "house_ref", "prognosis")
        .agg(F.avg("prob_value").alias("p"), F.max("result").alias("result"))
    )
    fav = means.groupBy("match_ref", "house_ref").agg(
        F.max(F.struct(F.col("p"), (-F.col("prognosis")).alias("neg_code"))).alias("best"),
        F.max("result").alias("result"),
    )
    hits = fav.select(
        "house_ref", ((-F.col("best.neg_code")) == F.col("result")).cast("int").alias("hit")
    )
    return hits.groupBy("house_ref").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("hit").cast("long").alias("hits"),
        F.avg("hit").cast("double").alias("hit_rate"),
    )


def closing_brier_by_house(closing: DataFrame) -> DataFrame:
    """Per house: mean Brier score and mean overround of its closing three-way
    prices, over (match, house) pairs quoting all three main outcomes."""
    trio = closing.groupBy("match_ref", "house_ref").agg(
        F.max("result").alias("result"),
        *[
            F.avg(F.when(F.col("prognosis") == o, F.col("prob_value"))).alias(f"p{o}")
            for o in (1, 2, 3)
        ],
    ).where(F.col("p1").isNotNull() & F.col("p2").isNotNull() & F.col("p3").isNotNull())
    brier = sum(
        (F.col(f"p{o}") - binary_label(F.col("result"), o)) ** 2 for o in (1, 2, 3)
    )
    return trio.groupBy("house_ref").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(brier).alias("mean_brier"),
        F.avg(F.col("p1") + F.col("p2") + F.col("p3")).alias("mean_overround"),
    )


def _closing_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_quotes(
        read_odds_lines(spark, data_dir),
        read_match_results(spark, data_dir),
        read_matches(spark, data_dir),
    )


def closing_audit_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_audit(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir))


def closing_tally_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_tally(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir))


def closing_probabilities_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closing_at(spark, data_dir)


def closing_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_matrix(_closing_at(spark, data_dir))


def closeness_distribution_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closeness_distribution(_closing_at(spark, data_dir))


def closing_auc_by_house_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_auc_by_house(_closing_at(spark, data_dir))


def hard_label_auc_closing_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hard_label_auc_closing(_closing_at(spark, data_dir))


def closing_calibration_by_house_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_calibration_by_house(_closing_at(spark, data_dir))


def favourite_hit_rate_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_hit_rate(_closing_at(spark, data_dir))


def closing_brier_by_house_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_brier_by_house(_closing_at(spark, data_dir))
