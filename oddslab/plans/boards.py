"""Boards: houses side by side, per-snapshot model tables, quote listings and
per-cell price summaries.

Parameterised reports take the snapshot, market and instant as arguments.
Their ``*_at`` forms pick defaults from the data: the busiest snapshot (most
distinct quotes, the later one on a tie), market 1, and for the instant board
the busiest check instant whose board is well formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslab.functions.odds import binary_label, concat_key, implied_probability
from oddslab.operators.lines import (
    has_valid_odds,
    in_main_markets,
    is_live,
    is_opening,
    one_per_line,
    settled_results,
)
from oddslab.operators.ordered import ordered_fill
from oddslab.operators.pivot import pivot_keys, pivot_measures, unpivot_measures
from oddslab.sources.tables import read_match_results, read_odds_lines

LINE_COLUMNS = [
    "line_id",
    "house_ref",
    "match_ref",
    "ts_ref",
    "line_value",
    "line_increment",
    "snapshot_time",
    "is_it_starting",
    "rtv_ref",
    "time_increment",
]

_BUSIEST_SNAPSHOT_SQL = (
    "(SELECT ts_ref FROM odds_lines GROUP BY ts_ref "
    "ORDER BY count(DISTINCT line_id) DESC, ts_ref DESC LIMIT 1)"
)
_SETTLED_SQL = """settled AS (
  SELECT match_ref, min(rtv_ref) AS result FROM match_results
  GROUP BY match_ref HAVING min(rtv_ref) = max(rtv_ref)
)"""


def busiest_snapshot(lines: DataFrame) -> int:
    """The snapshot with the most distinct quotes; the later one on a tie."""
    row = (
        lines.groupBy("ts_ref")
        .agg(F.countDistinct("line_id").alias("n"))
        .orderBy(F.desc("n"), F.desc("ts_ref"))
        .first()
    )
    if row is None:
        raise ValueError("the odds log is empty")
    return int(row["ts_ref"])


# ---------------------------------------------------------------- instant board

_INSTANT_CELLS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM odds_lines WHERE ts_ref = {_BUSIEST_SNAPSHOT_SQL} AND rtv_ref = 1),
cells AS (SELECT snapshot_time, match_ref, house_ref, count(*) AS n FROM s GROUP BY 1, 2, 3),
instants AS (
  SELECT snapshot_time, sum(n) AS quotes, max(n) AS worst FROM cells GROUP BY snapshot_time
),
chosen AS (
  SELECT snapshot_time FROM instants
  ORDER BY CASE WHEN worst = 1 THEN 0 ELSE 1 END, quotes DESC, snapshot_time DESC LIMIT 1
)"""

# Odds per (match, house) at the busiest snapshot, market 1 and its busiest clean instant.
ODDS_BOARD_INSTANT_SQL = f"""
{_INSTANT_CELLS_SQL}
SELECT match_ref, house_ref, line_value FROM s WHERE snapshot_time = (SELECT snapshot_time FROM chosen)
"""


def odds_board_instant(lines: DataFrame, snapshot: int, market: int, instant) -> DataFrame:
    """Each house's odds per match at one snapshot, market and check instant.

    Opening and live quotes alike.  A (match, house) cell holding two or more
    distinct quotes makes the job fail with an error instead of guessing.
    """
    rows = one_per_line(
        lines.where(
            (F.col("ts_ref") == snapshot)
            & (F.col("rtv_ref") == market)
            & (F.col("snapshot_time") == F.lit(str(instant)).cast("timestamp_ntz"))
        ),
        ["match_ref", "house_ref", "line_value"],
    )
    cells = rows.groupBy("match_ref", "house_ref").agg(
        F.count(F.lit(1)).alias("_n"), F.first("line_value").alias("_v")
    )
    doubled = F.concat_ws(" ", F.lit("odds board cell holds several quotes: match"), "match_ref", F.lit("house"), "house_ref")
    # The check is a filter, so that it runs even if no column of the result is read.
    checked = cells.where(F.when(F.col("_n") > 1, F.raise_error(doubled).cast("boolean")).otherwise(True))
    return checked.select("match_ref", "house_ref", F.col("_v").cast("double").alias("line_value"))


def busiest_clean_instant(lines: DataFrame, snapshot: int, market: int):
    """Check instant of (snapshot, market) with the most quotes among those
    where no (match, house) cell is doubly filled; the busiest instant overall
    when none is clean.  The later instant wins a tie."""
    cells = (
        one_per_line(
            lines.where((F.col("ts_ref") == snapshot) & (F.col("rtv_ref") == market)),
            ["snapshot_time", "match_ref", "house_ref"],
        )
        .groupBy("snapshot_time", "match_ref", "house_ref")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    row = (
        cells.groupBy("snapshot_time")
        .agg(F.sum("n").alias("quotes"), F.max("n").alias("worst"))
        .orderBy((F.col("worst") > 1).cast("int"), F.desc("quotes"), F.desc("snapshot_time"))
        .first()
    )
    if row is None:
        raise ValueError(f"no quotes for snapshot {snapshot}, market {market}")
    return row["snapshot_time"]


def odds_board_instant_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    snapshot = busiest_snapshot(lines)
    instant = busiest_clean_instant(lines, snapshot, 1)
    return odds_board_instant(lines, snapshot, 1, instant)


# ------------------------------------------------------------------- mean board

# Mean odds per (match, check time, house) at the busiest snapshot, market 1.
ODDS_BOARD_MEAN_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM odds_lines WHERE ts_ref = {_BUSIEST_SNAPSHOT_SQL} AND rtv_ref = 1)
SELECT match_ref, snapshot_time, house_ref, avg(line_value) AS mean_odds, count(*) AS quotes
FROM s GROUP BY match_ref, snapshot_time, house_ref
"""


def odds_board_mean(lines: DataFrame, snapshot: int, market: int = 1) -> DataFrame:
    """Mean odds and quote count per (match, check time, house) in one snapshot and market."""
    rows = one_per_line(
        lines.where((F.col("ts_ref") == snapshot) & (F.col("rtv_ref") == market)),
        ["match_ref", "snapshot_time", "house_ref", "line_value"],
    )
    return rows.groupBy("match_ref", "snapshot_time", "house_ref").agg(
        F.avg("line_value").alias("mean_odds"), F.count(F.lit(1)).alias("quotes")
    )


def odds_board_mean_wide(board: DataFrame) -> DataFrame:
    """The same board with one mean-odds column per house (``mean_odds__{house}``)."""
    keys = pivot_keys(board, "house_ref")
    return pivot_measures(
        board, ["match_ref", "snapshot_time"], "house_ref", keys, {"mean_odds": F.first("mean_odds")}
    )


def odds_board_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    return odds_board_mean(lines, busiest_snapshot(lines), 1)


# ------------------------------------------------------------ opening vs. live

# Opening and live odds per (match, house) at the busiest snapshot, market 1.
OPEN_VS_NEXT_SQL = f"""
SELECT match_ref, house_ref,
       max(CASE WHEN is_it_starting = 1 THEN line_value END) AS start_value,
       max(CASE WHEN is_it_starting = 0 THEN line_value END) AS next_value,
       max(CASE WHEN is_it_starting = 0 THEN line_increment END) AS line_increment
FROM odds_lines WHERE ts_ref = {_BUSIEST_SNAPSHOT_SQL} AND rtv_ref = 1
GROUP BY match_ref, house_ref
"""


def open_vs_next(lines: DataFrame, snapshot: int, market: int = 1) -> DataFrame:
    """Per (match, house): highest opening odds, highest live odds and highest
    live increment in one snapshot and market (the last two may come from
    different rows).  Maxima ignore copies, so no deduplication is needed."""
    return (
        lines.where((F.col("ts_ref") == snapshot) & (F.col("rtv_ref") == market))
        .groupBy("match_ref", "house_ref")
        .agg(
            F.max(F.when(is_opening(), F.col("line_value"))).alias("start_value"),
            F.max(F.when(is_live(), F.col("line_value"))).alias("next_value"),
            F.max(F.when(is_live(), F.col("line_increment"))).alias("line_increment"),
        )
    )


def open_vs_next_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    return open_vs_next(lines, busiest_snapshot(lines), 1)


# ------------------------------------------------------------- outcome columns

# Highest odds of each main market per (match, snapshot-and-flag code, house).
OUTCOME_COLUMNS_SQL = """
SELECT match_ref, CAST(ts_ref AS VARCHAR) || CAST(is_it_starting AS VARCHAR) AS full_ts_ref, house_ref,
       max(CASE WHEN rtv_ref = 1 THEN line_value END) AS first_win,
       max(CASE WHEN rtv_ref = 2 THEN line_value END) AS no_win,
       max(CASE WHEN rtv_ref = 3 THEN line_value END) AS second_win
FROM odds_lines GROUP BY 1, 2, 3
"""


def outcome_columns(lines: DataFrame) -> DataFrame:
    """Three main markets side by side per (match, ``full_ts_ref``, house).

    Groups quoting only other markets stay, with three NULLs."""
    return lines.groupBy(
        "match_ref",
        concat_key(F.col("ts_ref"), F.col("is_it_starting")).alias("full_ts_ref"),
        "house_ref",
    ).agg(
        F.max(F.when(F.col("rtv_ref") == 1, F.col("line_value"))).alias("first_win"),
        F.max(F.when(F.col("rtv_ref") == 2, F.col("line_value"))).alias("no_win"),
        F.max(F.when(F.col("rtv_ref") == 3, F.col("line_value"))).alias("second_win"),
    )


def outcome_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_columns(read_odds_lines(spark, data_dir))


# ------------------------------------------------------- snapshot model tables

_SNAPSHOT_CELLS_SQL = f"""
WITH s AS (SELECT * FROM odds_lines WHERE ts_ref = {_BUSIEST_SNAPSHOT_SQL} AND rtv_ref = 1),
{_SETTLED_SQL},
m AS (SELECT DISTINCT s.match_ref, st.result FROM s JOIN settled st USING (match_ref)),
h AS (SELECT DISTINCT house_ref FROM s),
v AS (
  SELECT match_ref, house_ref,
         max(CASE WHEN is_it_starting = 1 THEN line_value END) AS start_value,
         max(CASE WHEN is_it_starting = 0 THEN line_value END) AS next_value
  FROM s GROUP BY match_ref, house_ref
),
cells AS (
  SELECT m.match_ref, h.house_ref, v.start_value, v.next_value,
         CASE WHEN m.result = 1 THEN 1 ELSE 0 END AS label
  FROM m CROSS JOIN h LEFT JOIN v ON v.match_ref = m.match_ref AND v.house_ref = h.house_ref
)"""

# Zero-filled opening and live market-1 odds per settled match and house.
SNAPSHOT_FEATURES_SQL = f"""
{_SNAPSHOT_CELLS_SQL}
SELECT match_ref, house_ref, coalesce(start_value, 0.0) AS start_value,
       coalesce(next_value, 0.0) AS next_value, label
FROM cells
"""

# The same table with each house column filled down, then up, in match order.
FILL_BOTH_WAYS_BOARD_SQL = f"""
{_SNAPSHOT_CELLS_SQL}
SELECT match_ref, house_ref,
  coalesce(
    last_value(start_value IGNORE NULLS) OVER (PARTITION BY house_ref ORDER BY match_ref
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(start_value IGNORE NULLS) OVER (PARTITION BY house_ref ORDER BY match_ref
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS start_value,
  coalesce(
    last_value(next_value IGNORE NULLS) OVER (PARTITION BY house_ref ORDER BY match_ref
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(next_value IGNORE NULLS) OVER (PARTITION BY house_ref ORDER BY match_ref
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS next_value,
  label
FROM cells
"""


def opening_and_live(include_increment: bool = False) -> dict[str, Column]:
    """Aggregates by name: highest opening and live odds, and highest live increment if asked for."""
    measures = {
        "start_value": F.max(F.when(is_opening(), F.col("line_value"))),
        "next_value": F.max(F.when(is_live(), F.col("line_value"))),
    }
    if include_increment:
        measures["line_increment"] = F.max(F.when(is_live(), F.col("line_increment")))
    return measures


def snapshot_table(
    lines: DataFrame,
    results: DataFrame,
    snapshot: int,
    market: int = 1,
    houses: list | None = None,
    include_increment: bool = False,
) -> DataFrame:
    """Per settled match x house of one snapshot: highest opening and live odds,
    and live increment if asked for (NULL when absent), and the label (outcome == market).

    Houses are those quoting the market in the snapshot unless ``houses`` is
    given (scoring reuses the training houses).  Built as a pivot over the
    bounded house list and unpivoted back, so the match x house product never
    comes from a join."""
    rows = lines.where((F.col("ts_ref") == snapshot) & (F.col("rtv_ref") == market))
    keys = houses if houses is not None else pivot_keys(rows, "house_ref")
    settled = settled_results(results)
    measures = opening_and_live(include_increment)
    wide = pivot_measures(rows.join(settled, "match_ref"), ["match_ref", "result"], "house_ref", keys, measures)
    long = unpivot_measures(wide, ["match_ref", "result"], "house_ref", keys, list(measures))
    return long.select(
        "match_ref",
        "house_ref",
        *[F.col(m).cast("double").alias(m) for m in measures],
        binary_label(F.col("result"), market).alias("label"),
    )


def snapshot_features(
    lines: DataFrame, results: DataFrame, snapshot: int, include_increment: bool = False
) -> DataFrame:
    """Model table for one snapshot: missing odds and increments as 0."""
    table = snapshot_table(lines, results, snapshot, include_increment=include_increment)
    return table.fillna(0.0, list(opening_and_live(include_increment)))


def fill_both_ways_board(lines: DataFrame, results: DataFrame, snapshot: int) -> DataFrame:
    """Model table for one snapshot with each house's missing odds filled from
    the nearest earlier match (by ``match_ref``), else the nearest later one.

    Filling follows match order inside each house over range partitions, so a
    house that quotes most matches is not scanned by one task."""
    table = snapshot_table(lines, results, snapshot)
    down = ordered_fill(table, ["start_value", "next_value"], order=["match_ref"], by=["house_ref"])
    return ordered_fill(
        down, ["start_value", "next_value"], order=["match_ref"], by=["house_ref"], descending=True
    )


def snapshot_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    return snapshot_features(lines, read_match_results(spark, data_dir), busiest_snapshot(lines))


def fill_both_ways_board_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    return fill_both_ways_board(lines, read_match_results(spark, data_dir), busiest_snapshot(lines))


# -------------------------------------------------------------- quote listings

# First 1000 quotes of the busiest snapshot: live first, then check time, line id.
TOP_QUOTES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM odds_lines WHERE ts_ref = {_BUSIEST_SNAPSHOT_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY is_it_starting, snapshot_time, line_id) AS INTEGER) AS position
FROM s ORDER BY is_it_starting, snapshot_time, line_id LIMIT 1000
"""


def top_quotes(lines: DataFrame, snapshot: int, n: int = 1000) -> DataFrame:
    """First ``n`` distinct quotes of a snapshot, live before opening, then by
    check time and line id, numbered from 1.  Planned as a per-partition
    top-n (TakeOrderedAndProject); only ``n`` rows are ever ranked together."""
    order = [F.col("is_it_starting"), F.col("snapshot_time"), F.col("line_id")]
    first_n = (
        one_per_line(lines.where(F.col("ts_ref") == snapshot), LINE_COLUMNS)
        .orderBy(*order)
        .limit(n)
    )
    return first_n.select(
        *LINE_COLUMNS, F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    )


def top_quotes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    return top_quotes(lines, busiest_snapshot(lines), 1000)


QUOTE_HISTORY_QUERY = """
SELECT DISTINCT line_id, house_ref, match_ref, ts_ref, line_value, line_increment,
       snapshot_time, is_it_starting, rtv_ref, time_increment
FROM {lines}
WHERE match_ref = :match AND ts_ref = :snapshot AND rtv_ref = :market
ORDER BY house_ref, line_id
"""

_HISTORY_PICK_SQL = """
WITH m AS (SELECT match_ref FROM odds_lines GROUP BY match_ref
           ORDER BY count(DISTINCT line_id) DESC, match_ref LIMIT 1),
s AS (SELECT ts_ref FROM odds_lines WHERE match_ref = (SELECT match_ref FROM m) AND rtv_ref = 1
      GROUP BY ts_ref ORDER BY count(DISTINCT line_id) DESC, ts_ref DESC LIMIT 1)"""

# Quotes of the busiest match at its busiest market-1 snapshot.
QUOTE_HISTORY_SQL = f"""
{_HISTORY_PICK_SQL}
SELECT DISTINCT * FROM odds_lines
WHERE match_ref = (SELECT match_ref FROM m) AND ts_ref = (SELECT ts_ref FROM s) AND rtv_ref = 1
ORDER BY house_ref, line_id
"""


def quote_history(lines: DataFrame, match: int, snapshot: int, market: int) -> DataFrame:
    """Raw quotes of one match, snapshot and market, by house then line id.

    The values are bound as SQL parameters, never pasted into the text."""
    return lines.sparkSession.sql(
        QUOTE_HISTORY_QUERY,
        args={"match": int(match), "snapshot": int(snapshot), "market": int(market)},
        lines=lines,
    )


def quote_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_odds_lines(spark, data_dir)
    busiest = (
        lines.groupBy("match_ref")
        .agg(F.countDistinct("line_id").alias("n"))
        .orderBy(F.desc("n"), "match_ref")
        .first()["match_ref"]
    )
    snap = (
        lines.where((F.col("match_ref") == busiest) & (F.col("rtv_ref") == 1))
        .groupBy("ts_ref")
        .agg(F.countDistinct("line_id").alias("n"))
        .orderBy(F.desc("n"), F.desc("ts_ref"))
        .first()["ts_ref"]
    )
    return quote_history(lines, busiest, snap, 1)


# ------------------------------------------------------ per-cell price reports

_PRICED_SQL = (
    "(SELECT DISTINCT * FROM odds_lines WHERE is_it_starting = 0 AND rtv_ref IN (1, 2, 3) "
    "AND line_value > 1.0)"
)

# Best odds per main market at each match's closing snapshot, and who offers them.
BEST_PRICE_BOARD_SQL = f"""
WITH p AS {_PRICED_SQL},
c AS (SELECT match_ref, max(ts_ref) AS ts_ref FROM p GROUP BY match_ref),
x AS (SELECT p.* FROM p JOIN c USING (match_ref, ts_ref)),
b AS (SELECT match_ref, rtv_ref, max(line_value) AS best_odds, count(DISTINCT house_ref) AS houses,
             max(ts_ref) AS closing_ts_ref FROM x GROUP BY match_ref, rtv_ref)
SELECT b.match_ref, b.rtv_ref, b.closing_ts_ref, b.best_odds,
       (SELECT min(house_ref) FROM x WHERE x.match_ref = b.match_ref AND x.rtv_ref = b.rtv_ref
          AND x.line_value = b.best_odds) AS best_house,
       b.houses
FROM b
"""


def _priced_live(lines: DataFrame) -> DataFrame:
    return lines.where(is_live() & in_main_markets() & has_valid_odds())


def best_price_board(lines: DataFrame) -> DataFrame:
    """At each match's closing snapshot (greatest ``ts_ref`` of its priced live
    main-market rows): best odds per market, the smallest house offering them,
    and how many houses quote the market there."""
    priced = _priced_live(lines)
    closing = priced.join(
        priced.groupBy("match_ref").agg(F.max("ts_ref").alias("ts_ref")), ["match_ref", "ts_ref"], "left_semi"
    )
    best = closing.groupBy("match_ref", "rtv_ref").agg(
        F.max("ts_ref").alias("closing_ts_ref"),
        F.max(F.struct(F.col("line_value"), (-F.col("house_ref")).alias("neg_house"))).alias("_best"),
        F.countDistinct("house_ref").alias("houses"),
    )
    return best.select(
        "match_ref",
        "rtv_ref",
        "closing_ts_ref",
        F.col("_best.line_value").alias("best_odds"),
        (-F.col("_best.neg_house")).cast("int").alias("best_house"),
        "houses",
    )


def best_price_board_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_price_board(read_odds_lines(spark, data_dir))


# Sum of implied probabilities of the three main markets per (match, snapshot, house).
HOUSE_MARGIN_SQL = f"""
WITH p AS {_PRICED_SQL},
c AS (
  SELECT match_ref, ts_ref, house_ref,
         avg(CASE WHEN rtv_ref = 1 THEN 1.0 / line_value END) AS p1,
         avg(CASE WHEN rtv_ref = 2 THEN 1.0 / line_value END) AS p2,
         avg(CASE WHEN rtv_ref = 3 THEN 1.0 / line_value END) AS p3
  FROM p GROUP BY match_ref, ts_ref, house_ref
)
SELECT match_ref, ts_ref, house_ref, p1, p2, p3, p1 + p2 + p3 - 1 AS overround
FROM c WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL
"""


def house_margin(lines: DataFrame) -> DataFrame:
    """Overround of each house's live prices per (match, snapshot, house)."""
    rows = one_per_line(
        _priced_live(lines), ["match_ref", "ts_ref", "house_ref", "rtv_ref", "line_value"]
    )
    prob = implied_probability(F.col("line_value"))
    cells = rows.groupBy("match_ref", "ts_ref", "house_ref").agg(
        *[F.avg(F.when(F.col("rtv_ref") == o, prob)).alias(f"p{o}") for o in (1, 2, 3)]
    )
    return cells.where(
        F.col("p1").isNotNull() & F.col("p2").isNotNull() & F.col("p3").isNotNull()
    ).withColumn("overround", F.col("p1") + F.col("p2") + F.col("p3") - 1)


def house_margin_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_margin(read_odds_lines(spark, data_dir))


# How far houses agree per (match, snapshot, market).
HOUSE_CONSENSUS_SQL = f"""
WITH p AS {_PRICED_SQL},
h AS (SELECT match_ref, ts_ref, rtv_ref, house_ref, avg(1.0 / line_value) AS prob
      FROM p GROUP BY 1, 2, 3, 4)
SELECT match_ref, ts_ref, rtv_ref, count(*) AS houses, avg(prob) AS mean_prob,
       min(prob) AS min_prob, max(prob) AS max_prob, max(prob) - min(prob) AS spread
FROM h GROUP BY 1, 2, 3
"""


def house_consensus(lines: DataFrame) -> DataFrame:
    """Mean, lowest and highest house probability per (match, snapshot, market)."""
    rows = one_per_line(
        _priced_live(lines), ["match_ref", "ts_ref", "rtv_ref", "house_ref", "line_value"]
    )
    per_house = rows.groupBy("match_ref", "ts_ref", "rtv_ref", "house_ref").agg(
        F.avg(implied_probability(F.col("line_value"))).alias("prob")
    )
    return per_house.groupBy("match_ref", "ts_ref", "rtv_ref").agg(
        F.count(F.lit(1)).alias("houses"),
        F.avg("prob").alias("mean_prob"),
        F.min("prob").alias("min_prob"),
        F.max("prob").alias("max_prob"),
    ).withColumn("spread", F.col("max_prob") - F.col("min_prob"))


def house_consensus_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_consensus(read_odds_lines(spark, data_dir))


# Price move from each house's first opening quote to its last live quote.
OPENING_TO_CLOSING_DRIFT_SQL = """
WITH p AS (SELECT DISTINCT * FROM odds_lines WHERE rtv_ref IN (1, 2, 3) AND line_value > 1.0),
o AS (SELECT match_ref, house_ref, rtv_ref, line_value AS open_odds,
             row_number() OVER (PARTITION BY match_ref, house_ref, rtv_ref
                                ORDER BY ts_ref, snapshot_time, line_id) AS rn
      FROM p WHERE is_it_starting = 1),
c AS (SELECT match_ref, house_ref, rtv_ref, line_value AS close_odds,
             row_number() OVER (PARTITION BY match_ref, house_ref, rtv_ref
                                ORDER BY ts_ref DESC, snapshot_time DESC, line_id DESC) AS rn
      FROM p WHERE is_it_starting = 0)
SELECT o.match_ref, o.house_ref, o.rtv_ref, o.open_odds, c.close_odds,
       1.0 / c.close_odds - 1.0 / o.open_odds AS prob_change
FROM o JOIN c USING (match_ref, house_ref, rtv_ref) WHERE o.rn = 1 AND c.rn = 1
"""


def opening_to_closing_drift(lines: DataFrame) -> DataFrame:
    """Per (match, house, main market): first opening odds, last live odds and
    the change in implied probability (positive when the price shortened).
    ``min_by``/``max_by`` over (snapshot, time, line id) ignore copies."""
    rows = lines.where(in_main_markets() & has_valid_odds())
    when_order = F.struct("ts_ref", "snapshot_time", "line_id")
    series = rows.groupBy("match_ref", "house_ref", "rtv_ref").agg(
        F.min_by("line_value", F.when(is_opening(), when_order)).alias("open_odds"),
        F.max_by("line_value", F.when(is_live(), when_order)).alias("close_odds"),
    )
    return series.where(F.col("open_odds").isNotNull() & F.col("close_odds").isNotNull()).withColumn(
        "prob_change", 1.0 / F.col("close_odds") - 1.0 / F.col("open_odds")
    )


def opening_to_closing_drift_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_to_closing_drift(read_odds_lines(spark, data_dir))
