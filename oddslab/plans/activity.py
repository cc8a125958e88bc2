"""Activity, integrity and data-quality reports over the odds log, and
approximate reports built on mergeable sketches.

Counts of quotes are counts of distinct ``line_id`` (copies are identical).
``countDistinct`` is planned as a two-level aggregation - first on
(group, line_id), then on the group - so a match or house holding a large
share of the log is spread over many tasks before its small partial counts
meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslab.functions.odds import implied_probability, normalize_name
from oddslab.operators.lines import bad_line_reason, in_main_markets, is_live, one_per_line
from oddslab.operators.ordered import _join_keys, running_before
from oddslab.sources.tables import (
    read_houses,
    read_match_results,
    read_matches,
    read_odds_lines,
)

# ---------------------------------------------------------------- quote counts

# Distinct quotes per match, busiest first.
QUOTE_COUNTS_SQL = """
SELECT match_ref, count(DISTINCT line_id) AS quotes FROM odds_lines
GROUP BY match_ref ORDER BY quotes DESC, match_ref
"""


def quote_counts(lines: DataFrame) -> DataFrame:
    """Distinct quotes per match, busiest match first (ties by match id)."""
    return (
        lines.groupBy("match_ref")
        .agg(F.countDistinct("line_id").alias("quotes"))
        .orderBy(F.desc("quotes"), "match_ref")
    )


def quote_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_counts(read_odds_lines(spark, data_dir))


# ------------------------------------------------------------ snapshot activity

# Quotes, opening quotes, matches, houses and check-time span per snapshot.
SNAPSHOT_ACTIVITY_SQL = """
SELECT ts_ref, count(DISTINCT line_id) AS quotes,
       count(DISTINCT CASE WHEN is_it_starting = 1 THEN line_id END) AS opening,
       count(DISTINCT match_ref) AS matches, count(DISTINCT house_ref) AS houses,
       min(snapshot_time) AS first_check, max(snapshot_time) AS last_check
FROM odds_lines GROUP BY ts_ref
"""


def snapshot_activity(lines: DataFrame) -> DataFrame:
    """Per snapshot: distinct quotes, opening quotes, matches and houses, and
    the first and last check time."""
    rows = one_per_line(lines, ["ts_ref", "is_it_starting", "match_ref", "house_ref", "snapshot_time"])
    return rows.groupBy("ts_ref").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(F.col("is_it_starting") == 1, F.lit(1))).alias("opening"),
        F.countDistinct("match_ref").alias("matches"),
        F.countDistinct("house_ref").alias("houses"),
        F.min("snapshot_time").alias("first_check"),
        F.max("snapshot_time").alias("last_check"),
    )


def snapshot_activity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_activity(read_odds_lines(spark, data_dir))


# --------------------------------------------------------------- house activity

# Per house of the dimension (and unknown quoting houses): coverage and check span.
HOUSE_ACTIVITY_SQL = """
WITH a AS (
  SELECT house_ref, count(DISTINCT line_id) AS quotes, count(DISTINCT match_ref) AS matches,
         count(DISTINCT ts_ref) AS snapshots,
         count(DISTINCT CASE WHEN is_it_starting = 1 THEN line_id END) AS opening_quotes,
         min(snapshot_time) AS first_check, max(snapshot_time) AS last_check
  FROM odds_lines GROUP BY house_ref
)
SELECT coalesce(h.house_id, a.house_ref) AS house_id, trim(h.house_name, ' ' || chr(9) || chr(10) || chr(13)) AS house_name,
       coalesce(a.quotes, 0) AS quotes, coalesce(a.matches, 0) AS matches,
       coalesce(a.snapshots, 0) AS snapshots, coalesce(a.opening_quotes, 0) AS opening_quotes,
       a.first_check, a.last_check
FROM houses h FULL OUTER JOIN a ON a.house_ref = h.house_id
"""


def house_activity(lines: DataFrame, houses: DataFrame) -> DataFrame:
    """Per house in ``houses`` plus quoting houses missing from it: quotes,
    matches, snapshots, opening quotes and first and last check time.  A
    house without quotes has zero counts and NULL times."""
    rows = one_per_line(lines, ["house_ref", "match_ref", "ts_ref", "is_it_starting", "snapshot_time"])
    activity = rows.groupBy("house_ref").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("match_ref").alias("matches"),
        F.countDistinct("ts_ref").alias("snapshots"),
        F.count(F.when(F.col("is_it_starting") == 1, F.lit(1))).alias("opening_quotes"),
        F.min("snapshot_time").alias("first_check"),
        F.max("snapshot_time").alias("last_check"),
    )
    dim = houses.select(
        F.col("house_id"), F.trim(F.regexp_replace("house_name", r"^\s+|\s+$", "")).alias("house_name")
    )
    joined = dim.join(activity, dim.house_id == activity.house_ref, "full_outer")
    return joined.select(
        F.coalesce("house_id", "house_ref").alias("house_id"),
        "house_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("quotes", "matches", "snapshots", "opening_quotes")],
        "first_check",
        "last_check",
    )


def house_activity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_activity(read_odds_lines(spark, data_dir), read_houses(spark, data_dir))


# ------------------------------------------------------- match integrity report

# Every match id seen anywhere with its quotes, name rows and result status.
MATCH_INTEGRITY_REPORT_SQL = """
WITH q AS (SELECT match_ref AS match_id, count(DISTINCT line_id) AS quotes FROM odds_lines GROUP BY 1),
n AS (SELECT match_id, count(*) AS name_rows FROM matches GROUP BY 1),
r AS (SELECT match_ref AS match_id, count(*) AS result_rows, count(DISTINCT rtv_ref) AS outcomes,
             min(rtv_ref) AS outcome FROM match_results GROUP BY 1),
ids AS (SELECT match_id FROM q UNION SELECT match_id FROM n UNION SELECT match_id FROM r)
SELECT ids.match_id, coalesce(q.quotes, 0) AS quotes, coalesce(n.name_rows, 0) AS name_rows,
       coalesce(r.result_rows, 0) AS result_rows,
       CASE WHEN r.result_rows IS NULL THEN 'none' WHEN r.outcomes = 1 THEN 'settled' ELSE 'conflict' END
         AS result_status,
       CASE WHEN r.outcomes = 1 THEN r.outcome END AS settled_outcome
FROM ids LEFT JOIN q USING (match_id) LEFT JOIN n USING (match_id) LEFT JOIN r USING (match_id)
"""


def match_integrity_report(lines: DataFrame, results: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per match id found in the log, the results or the names:
    distinct quotes, name rows, result rows and whether it is settled, in
    conflict or without a result."""
    q = lines.groupBy(F.col("match_ref").alias("match_id")).agg(F.countDistinct("line_id").alias("quotes"))
    n = matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("name_rows"))
    r = results.groupBy(F.col("match_ref").alias("match_id")).agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.countDistinct("rtv_ref").alias("_outcomes"),
        F.min("rtv_ref").alias("_outcome"),
    )
    joined = _join_keys(_join_keys(q, n, ["match_id"], "full_outer"), r, ["match_id"], "full_outer")
    return joined.select(
        "match_id",
        F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
        F.coalesce("name_rows", F.lit(0)).cast("long").alias("name_rows"),
        F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows"),
        F.when(F.col("result_rows").isNull(), "none")
        .when(F.col("_outcomes") == 1, "settled")
        .otherwise("conflict")
        .alias("result_status"),
        F.when(F.col("_outcomes") == 1, F.col("_outcome")).alias("settled_outcome"),
    )


def match_integrity_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_integrity_report(
        read_odds_lines(spark, data_dir), read_match_results(spark, data_dir), read_matches(spark, data_dir)
    )


# ----------------------------------------------------------------- late quotes


def late_quotes(lines: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Quotes checked well before quotes already delivered.

    Arrival order is ``line_id`` order and a second delivery is ignored.
    ``seen_max`` is the latest check time among smaller line ids; a quote is
    late when it was checked more than ``lateness_seconds`` before that.  The
    running maximum runs over range partitions of ``line_id``."""
    rows = one_per_line(lines, ["match_ref", "house_ref", "ts_ref", "snapshot_time"])
    seen = running_before(rows, "snapshot_time", order=["line_id"], how="max", out="seen_max")
    limit = F.col("seen_max") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    return seen.where(F.col("snapshot_time") < limit).select(
        "line_id",
        "match_ref",
        "house_ref",
        "ts_ref",
        "snapshot_time",
        "seen_max",
        F.timestamp_diff("SECOND", F.col("snapshot_time"), F.col("seen_max")).cast("long").alias("delay_seconds"),
    )


# Late quotes with one hour of allowed lateness.
LATE_QUOTES_SQL = """
WITH d AS (SELECT DISTINCT line_id, match_ref, house_ref, ts_ref, snapshot_time FROM odds_lines),
s AS (SELECT *, max(snapshot_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS seen_max FROM d)
SELECT line_id, match_ref, house_ref, ts_ref, snapshot_time, seen_max,
       CAST(floor(epoch(seen_max) - epoch(snapshot_time)) AS BIGINT) AS delay_seconds
FROM s WHERE snapshot_time < seen_max - INTERVAL 1 HOUR
"""


# ------------------------------------------------------- ingest quality report

# Per snapshot: raw rows, distinct lines, repeats, bad lines and late lines.
INGEST_QUALITY_REPORT_SQL = f"""
WITH raw AS (SELECT ts_ref, count(*) AS n_rows, count(DISTINCT line_id) AS lines FROM odds_lines GROUP BY ts_ref),
bad AS (
  SELECT ts_ref, count(DISTINCT line_id) AS bad_lines FROM odds_lines
  WHERE line_id IS NULL OR house_ref IS NULL OR match_ref IS NULL OR ts_ref IS NULL OR snapshot_time IS NULL
     OR is_it_starting IS NULL OR rtv_ref IS NULL OR is_it_starting NOT IN (0, 1) OR rtv_ref < 1
     OR line_value IS NULL OR line_value <= 1.0
  GROUP BY ts_ref
),
late AS (SELECT ts_ref, count(*) AS late_lines FROM ({LATE_QUOTES_SQL}) GROUP BY ts_ref)
SELECT raw.ts_ref, raw.n_rows AS "rows", raw.lines, raw.n_rows - raw.lines AS repeated,
       coalesce(bad.bad_lines, 0) AS bad_lines, coalesce(late.late_lines, 0) AS late_lines
FROM raw LEFT JOIN bad ON bad.ts_ref IS NOT DISTINCT FROM raw.ts_ref
LEFT JOIN late ON late.ts_ref IS NOT DISTINCT FROM raw.ts_ref
"""


def ingest_quality_report(lines: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per snapshot (NULL forms its own row): raw rows, distinct lines,
    repeated deliveries, lines that loading would quarantine, and late lines."""
    raw = lines.groupBy("ts_ref").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("lines")
    )
    bad = (
        lines.where(bad_line_reason().isNotNull())
        .groupBy("ts_ref")
        .agg(F.countDistinct("line_id").alias("bad_lines"))
    )
    late = late_quotes(lines, lateness_seconds).groupBy("ts_ref").agg(F.count(F.lit(1)).alias("late_lines"))
    joined = _join_keys(_join_keys(raw, bad, ["ts_ref"], "left"), late, ["ts_ref"], "left")
    return joined.select(
        "ts_ref",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeated"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
    )


def ingest_quality_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quality_report(read_odds_lines(spark, data_dir))


# ------------------------------------------------------------ match name search

DEFAULT_SEARCH = "vs"

# Matches whose normalised name contains the normalised search text "vs".
MATCH_NAME_SEARCH_SQL = """
WITH n AS (
  SELECT match_id, trim(regexp_replace(match_name, '\\s+', ' ', 'g')) AS match_name FROM matches
  WHERE match_name IS NOT NULL
)
SELECT match_id, min(match_name) AS match_name FROM n
WHERE contains(lower(match_name), 'vs') GROUP BY match_id
"""


def match_name_search(matches: DataFrame, text: str) -> DataFrame:
    """Matches whose name contains ``text``, ignoring case and extra white
    space (letters compared lower-cased by Unicode rules, accents kept)."""
    needle = " ".join(text.split())
    if not needle:
        raise ValueError("search text is empty after normalising white space")
    named = matches.select("match_id", normalize_name(F.col("match_name")).alias("match_name")).where(
        F.col("match_name").isNotNull()
    )
    hits = named.where(F.lower(F.col("match_name")).contains(F.lower(F.lit(needle))))
    return hits.groupBy("match_id").agg(F.min("match_name").alias("match_name"))


def match_name_search_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_name_search(read_matches(spark, data_dir), DEFAULT_SEARCH)


# ---------------------------------------------------------- approximate reports

# HyperLogLog sketches with 2^14 buckets: about 0.8% standard error, exact
# in the sketch's list mode for small counts, and mergeable across partitions.
HLL_LG_K = 14


def _pair_key(a: str, b: str) -> Column:
    return F.shiftleft(F.col(a).cast("long"), 32) + F.col(b).cast("long")


def approx_series_per_match(lines: DataFrame) -> DataFrame:
    """Estimated distinct (house, market) series per match from a mergeable
    HyperLogLog sketch; copies change nothing."""
    return lines.groupBy("match_ref").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_pair_key("house_ref", "rtv_ref"), HLL_LG_K)).alias("series")
    )


def approx_series_per_match_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_series_per_match(read_odds_lines(spark, data_dir))


def approx_house_daily_reach(lines: DataFrame) -> DataFrame:
    """Estimated distinct matches each house quoted per calendar day of check time."""
    return lines.groupBy("house_ref", F.to_date("snapshot_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("match_ref"), HLL_LG_K)).alias("matches")
    )


def approx_house_daily_reach_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_house_daily_reach(read_odds_lines(spark, data_dir))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_prob_quantiles(lines: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of live implied probabilities per main market
    (rank error about 1/accuracy), one row per (market, q)."""
    rows = one_per_line(
        lines.where(is_live() & in_main_markets() & (F.col("line_value") > 1.0)), ["rtv_ref", "line_value"]
    )
    qs = [float(q) for q in quantiles]
    per_market = rows.groupBy("rtv_ref").agg(
        F.percentile_approx(implied_probability(F.col("line_value")), qs, accuracy).alias("_probs")
    )
    q_array = F.array(*[F.lit(q) for q in qs])
    return per_market.select(
        "rtv_ref", F.inline(F.arrays_zip(q_array.alias("q"), F.col("_probs").alias("prob")))
    ).select("rtv_ref", F.col("q").cast("double").alias("q"), F.col("prob").cast("double").alias("prob"))


def approx_prob_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_prob_quantiles(read_odds_lines(spark, data_dir))


def approx_top_matches(lines: DataFrame, n: int = 20, sample: int = 4_000_000) -> DataFrame:
    """The ``n`` most-quoted matches with their estimated quote counts, ranked 1..n.

    Only quotes whose line id has a small hash are counted, about ``sample`` of them
    however long the log is; copies share the id and so the hash.  For a match with
    a third of all quotes the standard error is 0.0003 of the log's length at the
    default size, for others less.  A log of up to ``sample`` rows is counted exactly."""
    kept = min(1.0, sample / max(1, lines.count()))
    steps = 1 << 40
    chosen = lines.where(F.pmod(F.xxhash64("line_id"), F.lit(steps)) < int(kept * steps))
    counts = chosen.groupBy("match_ref").agg(F.round(F.countDistinct("line_id") / kept).cast("long").alias("est_quotes"))
    top = counts.orderBy(F.desc("est_quotes"), "match_ref").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("est_quotes"), "match_ref")).cast("int").alias("rank"),
        "match_ref",
        "est_quotes",
    )


def approx_top_matches_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_matches(read_odds_lines(spark, data_dir))
