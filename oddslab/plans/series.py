"""Per-match time series over snapshots.

A match's series are indexed by snapshot id (``ts_ref``), not clock time.
Grids are built per match - the distinct snapshots of a match joined with
the distinct houses of the same match on ``match_ref`` - so snapshots are
never paired across matches and the grid grows with each match's own size.
Gap filling inside a (match, house, market) series is a window partitioned
by the series, whose length is bounded by the snapshots a match spans; the
global fill, which crosses matches, runs over range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslab.functions.odds import MAIN_MARKETS, binary_label, implied_probability
from oddslab.operators.lines import in_main_markets, is_live, one_per_line, settled_results
from oddslab.operators.ordered import global_rank, ordered_fill
from oddslab.sources.tables import read_match_results, read_odds_lines

SERIES = ["match_ref", "house_ref", "rtv_ref"]
QUOTE_FIELDS = ["line_id", "line_value", "line_increment", "snapshot_time", "time_increment"]

_SETTLED_SQL = """settled AS (
  SELECT match_ref, min(rtv_ref) AS result FROM match_results
  GROUP BY match_ref HAVING min(rtv_ref) = max(rtv_ref)
)"""


def _markets() -> F.Column:
    return F.explode(F.array(*[F.lit(m) for m in MAIN_MARKETS])).alias("rtv_ref")


def match_grid(snapshots: DataFrame, houses: DataFrame) -> DataFrame:
    """Every (snapshot, house, main market) cell of each match.

    ``snapshots`` holds distinct (match_ref, ts_ref), ``houses`` distinct
    (match_ref, house_ref); the equi-join on ``match_ref`` pairs them only
    within a match."""
    return snapshots.join(houses, "match_ref").select("match_ref", "ts_ref", "house_ref", _markets())


# ------------------------------------------------------------------ quote grid

# Every snapshot x house x main-market cell of each match with its live quotes.
QUOTE_GRID_SQL = """
WITH main AS (SELECT * FROM odds_lines WHERE rtv_ref IN (1, 2, 3)),
s AS (SELECT DISTINCT match_ref, ts_ref FROM main),
h AS (SELECT DISTINCT match_ref, house_ref FROM main),
r AS (SELECT * FROM (VALUES (1), (2), (3)) t(rtv_ref)),
grid AS (SELECT s.match_ref, s.ts_ref, h.house_ref, r.rtv_ref FROM s JOIN h USING (match_ref) CROSS JOIN r),
live AS (SELECT DISTINCT match_ref, ts_ref, house_ref, rtv_ref, line_id, line_value, line_increment,
                snapshot_time, time_increment FROM main WHERE is_it_starting = 0)
SELECT g.match_ref, g.ts_ref, g.house_ref, g.rtv_ref, l.line_id, l.line_value, l.line_increment,
       l.snapshot_time, l.time_increment
FROM grid g LEFT JOIN live l USING (match_ref, ts_ref, house_ref, rtv_ref)
"""


def quote_grid(lines: DataFrame, match: int | None = None) -> DataFrame:
    """Every cell of each match (or of one ``match``): one row per distinct
    live quote in it, or a single row of NULL quote fields when it has none.
    Snapshots and houses come from opening and live main-market rows."""
    if match is not None:
        lines = lines.where(F.col("match_ref") == match)
    main = lines.where(in_main_markets())
    grid = match_grid(
        main.select("match_ref", "ts_ref").distinct(), main.select("match_ref", "house_ref").distinct()
    )
    live = one_per_line(main.where(is_live()), ["match_ref", "ts_ref", "house_ref", "rtv_ref", *QUOTE_FIELDS])
    return grid.join(live, ["match_ref", "ts_ref", "house_ref", "rtv_ref"], "left").select(
        "match_ref", "ts_ref", "house_ref", "rtv_ref", *QUOTE_FIELDS
    )


def quote_grid_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_grid(read_odds_lines(spark, data_dir))


# ---------------------------------------------------------- probability series

# Each house's live implied probability per market and snapshot, forward-filled.
PROBABILITY_SERIES_SQL = """
WITH main AS (SELECT DISTINCT * FROM odds_lines WHERE rtv_ref IN (1, 2, 3)),
s AS (SELECT DISTINCT match_ref, ts_ref FROM main WHERE is_it_starting = 0),
h AS (SELECT DISTINCT match_ref, house_ref FROM main),
r AS (SELECT * FROM (VALUES (1), (2), (3)) t(rtv_ref)),
grid AS (SELECT s.match_ref, s.ts_ref, h.house_ref, r.rtv_ref FROM s JOIN h USING (match_ref) CROSS JOIN r),
p AS (SELECT match_ref, ts_ref, house_ref, rtv_ref, avg(1.0 / line_value) AS prob
      FROM main WHERE is_it_starting = 0 AND line_value IS NOT NULL AND line_value <> 0
      GROUP BY 1, 2, 3, 4),
cells AS (
  SELECT g.match_ref, g.rtv_ref, g.house_ref, g.ts_ref, p.prob,
         last_value(p.prob IGNORE NULLS) OVER (PARTITION BY g.match_ref, g.house_ref, g.rtv_ref ORDER BY g.ts_ref
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_prob,
         count(p.prob) OVER (PARTITION BY g.match_ref, g.house_ref, g.rtv_ref) AS quoted
  FROM grid g LEFT JOIN p USING (match_ref, ts_ref, house_ref, rtv_ref)
)
SELECT match_ref, rtv_ref, house_ref, ts_ref, prob, filled_prob FROM cells WHERE quoted > 0
"""


def probability_series(lines: DataFrame, match: int | None = None) -> DataFrame:
    """Per match, house, main market and live snapshot: mean implied
    probability of the live quotes (NULL and 0 odds ignored) and the value
    carried forward from the latest earlier snapshot that has one.  Series
    with no probability at all are left out."""
    if match is not None:
        lines = lines.where(F.col("match_ref") == match)
    main = lines.where(in_main_markets())
    live = main.where(is_live())
    grid = match_grid(
        live.select("match_ref", "ts_ref").distinct(), main.select("match_ref", "house_ref").distinct()
    )
    probs = (
        one_per_line(
            live.where(F.col("line_value").isNotNull() & (F.col("line_value") != 0)),
            ["match_ref", "ts_ref", "house_ref", "rtv_ref", "line_value"],
        )
        .groupBy("match_ref", "ts_ref", "house_ref", "rtv_ref")
        .agg(F.avg(implied_probability(F.col("line_value"))).alias("prob"))
    )
    cells = grid.join(probs, ["match_ref", "ts_ref", "house_ref", "rtv_ref"], "left")
    series = Window.partitionBy(*SERIES)
    upto = series.orderBy("ts_ref").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cells.withColumn("filled_prob", F.last("prob", ignorenulls=True).over(upto))
        .withColumn("_quoted", F.count("prob").over(series))
        .where(F.col("_quoted") > 0)
        .select("match_ref", "rtv_ref", "house_ref", "ts_ref", "prob", "filled_prob")
    )


def probability_series_wide(series: DataFrame, match: int, market: int = 1) -> DataFrame:
    """One match's filled probabilities with one column per house, by snapshot."""
    from oddslab.operators.pivot import pivot_keys, pivot_measures

    one = series.where((F.col("match_ref") == match) & (F.col("rtv_ref") == market))
    keys = pivot_keys(one, "house_ref")
    return pivot_measures(one, ["ts_ref"], "house_ref", keys, {"filled_prob": F.first("filled_prob")})


def probability_series_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return probability_series(read_odds_lines(spark, data_dir))


# ----------------------------------------------------------- series gap report

# Per series: the match's snapshot count, quoted cells, gaps and leading gaps.
SERIES_GAP_REPORT_SQL = """
WITH main AS (SELECT * FROM odds_lines WHERE rtv_ref IN (1, 2, 3)),
s AS (SELECT DISTINCT match_ref, ts_ref FROM main),
h AS (SELECT DISTINCT match_ref, house_ref FROM main),
r AS (SELECT * FROM (VALUES (1), (2), (3)) t(rtv_ref)),
q AS (SELECT match_ref, house_ref, rtv_ref, count(DISTINCT ts_ref) AS quoted, min(ts_ref) AS first_ts
      FROM main WHERE is_it_starting = 0 GROUP BY 1, 2, 3),
n AS (SELECT match_ref, count(*) AS cells FROM s GROUP BY match_ref)
SELECT h.match_ref, h.house_ref, r.rtv_ref, n.cells, coalesce(q.quoted, 0) AS quoted,
       n.cells - coalesce(q.quoted, 0) AS missing,
       CASE WHEN q.first_ts IS NULL THEN n.cells
            ELSE (SELECT count(*) FROM s WHERE s.match_ref = h.match_ref AND s.ts_ref < q.first_ts) END
         AS leading_missing
FROM h CROSS JOIN r JOIN n USING (match_ref)
LEFT JOIN q ON q.match_ref = h.match_ref AND q.house_ref = h.house_ref AND q.rtv_ref = r.rtv_ref
"""


def series_gap_report(lines: DataFrame) -> DataFrame:
    """Per (match, house, main market): the match's snapshot count, snapshots
    with a live quote, snapshots without, and snapshots before the first quote.

    The grid is never materialised: counts come from per-series aggregates
    and each snapshot's position in the order of all matches' snapshots."""
    main = lines.where(in_main_markets())
    snaps = main.select("match_ref", "ts_ref").distinct()
    ranked = global_rank(snaps, ["match_ref", "ts_ref"])
    cells = ranked.groupBy("match_ref").agg(F.count(F.lit(1)).alias("cells"), F.min("rank").alias("_first"))
    quoted = (
        main.where(is_live())
        .groupBy(*SERIES)
        .agg(F.countDistinct("ts_ref").alias("quoted"), F.min("ts_ref").alias("first_ts"))
    )
    first_pos = quoted.join(
        ranked.select("match_ref", F.col("ts_ref").alias("first_ts"), "rank"),
        ["match_ref", "first_ts"],
    )
    series = main.select("match_ref", "house_ref").distinct().select("match_ref", "house_ref", _markets())
    out = series.join(cells, "match_ref").join(first_pos, SERIES, "left")
    quoted_n = F.coalesce(F.col("quoted"), F.lit(0)).cast("long")
    return out.select(
        *SERIES,
        "cells",
        quoted_n.alias("quoted"),
        (F.col("cells") - quoted_n).alias("missing"),
        F.coalesce(F.col("rank") - F.col("_first"), F.col("cells")).cast("long").alias("leading_missing"),
    )


def series_gap_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_gap_report(read_odds_lines(spark, data_dir))


# -------------------------------------------------------------- latest values

# Latest non-NULL value of each quote field per live main-market series.
LATEST_VALUES_SQL = """
WITH r AS (SELECT DISTINCT * FROM odds_lines WHERE is_it_starting = 0 AND rtv_ref IN (1, 2, 3)),
w AS (
  SELECT match_ref, house_ref, rtv_ref, ts_ref, line_id,
         row_number() OVER (PARTITION BY match_ref, house_ref, rtv_ref ORDER BY ts_ref DESC, line_id DESC) AS rn,
         last_value(line_value IGNORE NULLS) OVER s_all AS line_value,
         last_value(line_increment IGNORE NULLS) OVER s_all AS line_increment,
         last_value(snapshot_time IGNORE NULLS) OVER s_all AS snapshot_time,
         last_value(time_increment IGNORE NULLS) OVER s_all AS time_increment
  FROM r
  WINDOW s_all AS (PARTITION BY match_ref, house_ref, rtv_ref ORDER BY ts_ref, line_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT match_ref, house_ref, rtv_ref, ts_ref, line_id, line_value, line_increment, snapshot_time, time_increment
FROM w WHERE rn = 1
"""


def latest_values(lines: DataFrame) -> DataFrame:
    """Per live (match, house, main market) series: the latest row's snapshot
    and line id, and for each quote field its latest non-NULL value, so fields
    may come from different rows.  One aggregation; copies change nothing."""
    rows = lines.where(is_live() & in_main_markets())
    order = F.struct("ts_ref", "line_id")
    fields = ["line_value", "line_increment", "snapshot_time", "time_increment"]
    agg = rows.groupBy(*SERIES).agg(
        F.max(order).alias("_latest"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields],
    )
    return agg.select(
        *SERIES, F.col("_latest.ts_ref").alias("ts_ref"), F.col("_latest.line_id").alias("line_id"), *fields
    )


def latest_values_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(read_odds_lines(spark, data_dir))


# ------------------------------------------------------------ outcome features

_OUTCOME_CELLS_SQL = f"""
WITH {_SETTLED_SQL},
r AS (SELECT DISTINCT l.* FROM odds_lines l JOIN settled USING (match_ref)
      WHERE l.is_it_starting = 0 AND l.rtv_ref IN (1, 2, 3)),
cells AS (
  SELECT r.match_ref, r.ts_ref, r.house_ref,
         avg(CASE WHEN rtv_ref = 1 THEN line_value END) AS odds_1,
         avg(CASE WHEN rtv_ref = 2 THEN line_value END) AS odds_2,
         avg(CASE WHEN rtv_ref = 3 THEN line_value END) AS odds_3,
         count(CASE WHEN rtv_ref = 1 THEN 1 END) AS n1,
         max(s.result) AS result
  FROM r JOIN settled s USING (match_ref) GROUP BY 1, 2, 3
)"""

# Mean live odds per settled (match, snapshot, house), filled within the house's series.
OUTCOME_FEATURES_SQL = f"""
{_OUTCOME_CELLS_SQL}
SELECT match_ref, ts_ref, house_ref,
  last_value(odds_1 IGNORE NULLS) OVER w AS odds_1,
  last_value(odds_2 IGNORE NULLS) OVER w AS odds_2,
  last_value(odds_3 IGNORE NULLS) OVER w AS odds_3,
  CASE WHEN result = 1 THEN 1 ELSE 0 END AS label
FROM cells
WINDOW w AS (PARTITION BY match_ref, house_ref ORDER BY ts_ref ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# The same cells filled as one global sequence; labels leak across cells.
OUTCOME_FEATURES_GLOBAL_SQL = f"""
{_OUTCOME_CELLS_SQL}
SELECT match_ref, ts_ref, house_ref,
  last_value(odds_1 IGNORE NULLS) OVER w AS odds_1,
  last_value(odds_2 IGNORE NULLS) OVER w AS odds_2,
  last_value(odds_3 IGNORE NULLS) OVER w AS odds_3,
  last_value(CASE WHEN n1 > 0 THEN CASE WHEN result = 1 THEN 1 ELSE 0 END END IGNORE NULLS) OVER w AS label
FROM cells
WINDOW w AS (ORDER BY match_ref, ts_ref, house_ref ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def outcome_cells(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Per settled (match, snapshot, house) with live main-market rows: mean
    odds of each market, the count of market-1 rows, and the result."""
    rows = one_per_line(
        lines.where(is_live() & in_main_markets()),
        ["match_ref", "ts_ref", "house_ref", "rtv_ref", "line_value"],
    )
    cells = rows.groupBy("match_ref", "ts_ref", "house_ref").agg(
        *[F.avg(F.when(F.col("rtv_ref") == o, F.col("line_value"))).alias(f"odds_{o}") for o in (1, 2, 3)],
        F.count(F.when(F.col("rtv_ref") == 1, F.lit(1))).alias("_market1_rows"),
    )
    # Joined after aggregation: the cell table is far smaller than the log.
    return cells.join(settled_results(results), "match_ref")


def outcome_features(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Model table per settled (match, snapshot, house): mean live odds of the
    three markets, each NULL filled from the latest earlier snapshot of the
    same match and house (never across houses or matches), and the label."""
    cells = outcome_cells(lines, results)
    upto = Window.partitionBy("match_ref", "house_ref").orderBy("ts_ref").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        "match_ref",
        "ts_ref",
        "house_ref",
        *[F.last(f"odds_{o}", ignorenulls=True).over(upto).alias(f"odds_{o}") for o in (1, 2, 3)],
        binary_label(F.col("result")).alias("label"),
    )


def outcome_features_global(lines: DataFrame, results: DataFrame) -> DataFrame:
    """The same cells filled as one sequence ordered by (match, snapshot,
    house): values and labels leak across houses and matches.  The label is
    known only on cells with a market-1 row before filling.  Runs over range
    partitions rather than a single-task window."""
    cells = outcome_cells(lines, results).select(
        "match_ref",
        "ts_ref",
        "house_ref",
        "odds_1",
        "odds_2",
        "odds_3",
        F.when(F.col("_market1_rows") > 0, binary_label(F.col("result"))).alias("label"),
    )
    return ordered_fill(
        cells, ["odds_1", "odds_2", "odds_3", "label"], order=["match_ref", "ts_ref", "house_ref"]
    )


def outcome_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_features(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir))


def outcome_features_global_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_features_global(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir))
