"""Houses compared over time: who leads, where prices contradict each other, and what
betting on it would have paid.

Prices follow the rules of ``operators.prices``.  Joins between houses are on (match,
market, snapshot), where each house has one row, and are reduced to counts in the same
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslab.functions.odds import MAIN_MARKETS
from oddslab.operators.lines import settled_results
from oddslab.operators.ordered import global_rank
from oddslab.operators.prices import at_each_position, match_snapshots, price_spans, priced_quotes, snapshot_prices
from oddslab.sources.tables import read_match_results, read_odds_lines
from oddslab.storage import new_run_dir

#: Differences up to this count as equal when a profit is looked for.
TOLERANCE = 1e-9

_PRICES_SQL = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_ref, rtv_ref, house_ref, ts_ref
                               ORDER BY snapshot_time DESC, line_id DESC) AS newest
  FROM odds_lines WHERE is_it_starting = 0 AND rtv_ref IN (1, 2, 3) AND line_value > 1.0
),
prices AS (
  SELECT match_ref, rtv_ref, house_ref, ts_ref, line_value AS price,
         lag(line_value) OVER w AS previous_price, lead(line_value) OVER w AS next_price, lead(ts_ref) OVER w AS next_ts
  FROM ranked WHERE newest = 1
  WINDOW w AS (PARTITION BY match_ref, rtv_ref, house_ref ORDER BY ts_ref)
)"""

_SETTLED_SQL = """settled AS (
  SELECT match_ref, min(rtv_ref) AS result FROM match_results
  GROUP BY match_ref HAVING min(rtv_ref) = max(rtv_ref)
)"""


# ------------------------------------------------------------ who moves first

# Per ordered pair of houses: how the second's next price answers the first's moves.
HOUSE_LEAD_LAG_SQL = f"""
WITH {_PRICES_SQL},
moves AS (SELECT *, sign(price - previous_price) AS direction FROM prices WHERE price <> previous_price)
SELECT m.house_ref AS leader, f.house_ref AS follower, count(*) AS moves,
       count(*) FILTER (sign(f.next_price - f.price) = m.direction) AS followed,
       count(*) FILTER (sign(f.next_price - f.price) = -m.direction) AS opposed,
       count(*) FILTER (sign(f.next_price - f.price) = m.direction) / count(*) AS follow_rate
FROM moves m JOIN prices f
  ON f.match_ref = m.match_ref AND f.rtv_ref = m.rtv_ref AND f.house_ref <> m.house_ref
 AND f.ts_ref <= m.ts_ref AND f.next_ts > m.ts_ref
GROUP BY 1, 2
"""


def house_lead_lag(lines: DataFrame) -> DataFrame:
    """For every ordered pair of houses, how often the second house's next price goes the
    way of the first house's move.

    A house moves at a snapshot where its price differs from its previous one.  The move
    counts for each other house that has a price in force then and another one later."""
    spans = price_spans(lines)
    move = F.signum(F.col("price") - F.col("previous_price"))
    moves = spans.where(move != 0).select("match_ref", "rtv_ref", "position", F.col("house_ref").alias("leader"), move.alias("move"))
    answers = at_each_position(spans.where("next_price IS NOT NULL")).select(
        "match_ref",
        "rtv_ref",
        "position",
        F.col("house_ref").alias("follower"),
        F.signum(F.col("next_price") - F.col("price")).alias("answer"),
    )
    pairs = moves.join(answers, ["match_ref", "rtv_ref", "position"]).where("leader != follower")
    return (
        pairs.groupBy("leader", "follower")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count_if(F.col("answer") == F.col("move")).alias("followed"),
            F.count_if(F.col("answer") == -F.col("move")).alias("opposed"),
        )
        .withColumn("follow_rate", F.col("followed") / F.col("moves"))
    )


def house_lead_lag_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_lead_lag(read_odds_lines(spark, data_dir))


# ------------------------------------------------------------------ sure bets

# Runs of snapshots in which the best prices in force for all three markets guarantee a profit.
SURE_BET_EPISODES_SQL = f"""
WITH {_PRICES_SQL},
snapshots AS (
  SELECT match_ref, ts_ref, row_number() OVER (PARTITION BY match_ref ORDER BY ts_ref) AS position
  FROM (SELECT DISTINCT match_ref, ts_ref FROM prices)
),
best AS (
  SELECT s.match_ref, s.ts_ref, s.position, p.rtv_ref, max(p.price) AS price
  FROM snapshots s JOIN prices p
    ON p.match_ref = s.match_ref AND p.ts_ref <= s.ts_ref AND (p.next_ts > s.ts_ref OR p.next_ts IS NULL)
  GROUP BY ALL
),
sure AS (
  SELECT match_ref, ts_ref, position, sum(1 / price) AS cost FROM best
  GROUP BY ALL HAVING count(*) = 3 AND sum(1 / price) < 1 - 1e-9
),
runs AS (SELECT *, position - row_number() OVER (PARTITION BY match_ref ORDER BY position) AS run FROM sure)
SELECT match_ref, min(ts_ref) AS first_ts_ref, max(ts_ref) AS last_ts_ref, count(*) AS snapshots, min(cost) AS lowest_cost
FROM runs GROUP BY match_ref, run
"""


def sure_bet_episodes(lines: DataFrame) -> DataFrame:
    """Unbroken runs of a match's snapshots in which backing all three outcomes, each at the
    house with the best price in force, costs less than it returns."""
    held = at_each_position(price_spans(lines).select("match_ref", "rtv_ref", "ts_ref", "price", "position", "until"))
    best = [F.max(F.when(F.col("rtv_ref") == m, F.col("price"))) for m in MAIN_MARKETS]
    costs = held.groupBy("match_ref", "position").agg(sum(F.lit(1.0) / b for b in best).alias("cost"))
    sure = costs.where(F.col("cost") < 1 - TOLERANCE)
    # Ranks over the whole table grow by one along a run, as positions do.
    ranked = global_rank(sure, ["match_ref", "position"]).withColumn("run", F.col("position") - F.col("rank"))
    return (
        ranked.join(match_snapshots(lines).drop("last"), ["match_ref", "position"])
        .groupBy("match_ref", "run")
        .agg(
            F.min("ts_ref").alias("first_ts_ref"),
            F.max("ts_ref").alias("last_ts_ref"),
            F.count(F.lit(1)).alias("snapshots"),
            F.min("cost").alias("lowest_cost"),
        )
        .drop("run")
    )


def sure_bet_episodes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sure_bet_episodes(read_odds_lines(spark, data_dir))


# ----------------------------------------------------------------- value bets

# Per house and market: what one unit paid wherever a price beat the other houses' mean chance.
VALUE_BET_BACKTEST_SQL = f"""
WITH {_PRICES_SQL}, {_SETTLED_SQL},
trios AS (
  SELECT match_ref, ts_ref, house_ref, sum(1 / price) AS total FROM prices GROUP BY ALL HAVING count(*) = 3
),
chances AS (
  SELECT p.match_ref, p.ts_ref, p.house_ref, p.rtv_ref, p.price, 1 / p.price / t.total AS chance
  FROM prices p JOIN trios t USING (match_ref, ts_ref, house_ref)
),
fair AS (
  SELECT c.match_ref, c.ts_ref, c.house_ref, c.rtv_ref, c.price, avg(o.chance) AS fair
  FROM chances c JOIN chances o
    ON o.match_ref = c.match_ref AND o.ts_ref = c.ts_ref AND o.rtv_ref = c.rtv_ref AND o.house_ref <> c.house_ref
  GROUP BY ALL
),
bets AS (
  SELECT *, row_number() OVER (PARTITION BY match_ref, house_ref, rtv_ref ORDER BY ts_ref) AS nth
  FROM fair WHERE price * fair > 1 + 1e-9
)
SELECT b.house_ref, b.rtv_ref, count(*) AS bets, count(*) FILTER (s.result = b.rtv_ref) AS wins,
       sum(CASE WHEN s.result = b.rtv_ref THEN b.price ELSE 0 END) AS returned,
       sum(CASE WHEN s.result = b.rtv_ref THEN b.price ELSE 0 END) / count(*) AS return_per_unit
FROM bets b JOIN settled s USING (match_ref) WHERE b.nth = 1 GROUP BY 1, 2
"""


def house_chances(prices: DataFrame, by: list[str]) -> DataFrame:
    """``by``, ``prices`` and ``chances`` (one entry for each main market) of every group
    that has a price for all three; the chances are 1 / price, scaled to add up to 1."""
    quoted = prices.groupBy(*by).agg(
        F.array(*[F.max(F.when(F.col("rtv_ref") == m, F.col("price"))) for m in MAIN_MARKETS]).alias("prices")
    )
    whole = quoted.where(~F.exists("prices", F.isnull))
    total = F.aggregate("prices", F.lit(0.0), lambda acc, p: acc + 1 / p)
    return whole.withColumn("_total", total).select(
        *by, "prices", F.transform("prices", lambda p: 1 / p / F.col("_total")).alias("chances")
    )


def value_bets(lines: DataFrame, results: DataFrame) -> DataFrame:
    """The ledger: one unit bet per match, house and market, at the first snapshot where the
    house's price is above fair by the other houses' mean chance, on settled matches.

    Columns ``match_ref, house_ref, rtv_ref, ts_ref, price, fair, won, returned``."""
    chances = house_chances(snapshot_prices(lines), ["match_ref", "ts_ref", "house_ref"])
    rows = chances.select(
        "match_ref", "ts_ref", "house_ref", F.explode(F.arrays_zip(F.array(*map(F.lit, MAIN_MARKETS)).alias("rtv_ref"), "prices", "chances")).alias("m")
    ).select("match_ref", "ts_ref", "house_ref", "m.rtv_ref", F.col("m.prices").alias("price"), F.col("m.chances").alias("chance"))
    # One row for each house: a small window, whatever a match's share of the log.
    board = Window.partitionBy("match_ref", "ts_ref", "rtv_ref")
    others = F.count(F.lit(1)).over(board) - 1
    fair = F.when(others > 0, (F.sum("chance").over(board) - F.col("chance")) / others)
    good = rows.withColumn("fair", fair).where(F.col("price") * F.col("fair") > 1 + TOLERANCE)
    first = good.groupBy("match_ref", "house_ref", "rtv_ref").agg(F.min(F.struct("ts_ref", "price", "fair")).alias("bet"))
    won = F.col("result") == F.col("rtv_ref")
    return first.join(settled_results(results), "match_ref").select(
        "match_ref", "house_ref", "rtv_ref", "bet.*", won.alias("won"), F.when(won, F.col("bet.price")).otherwise(0.0).alias("returned")
    )


def value_bet_backtest(lines: DataFrame, results: DataFrame, out_dir: str) -> DataFrame:
    """What the value bets returned for each house and market; every bet is written to
    ``bets`` under ``out_dir``."""
    value_bets(lines, results).write.parquet(f"{out_dir}/bets")
    bets = lines.sparkSession.read.parquet(f"{out_dir}/bets")
    return (
        bets.groupBy("house_ref", "rtv_ref")
        .agg(F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("wins"), F.sum("returned").alias("returned"))
        .withColumn("return_per_unit", F.col("returned") / F.col("bets"))
    )


def value_bet_backtest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_bet_backtest(
        read_odds_lines(spark, data_dir), read_match_results(spark, data_dir), new_run_dir(spark, "value_bet_backtest")
    )


# ------------------------------------------------------- accuracy by lead time

# Squared error of the houses' mean chances by number of snapshots before the match's last.
ACCURACY_BY_LEAD_TIME_SQL = f"""
WITH {_PRICES_SQL}, {_SETTLED_SQL},
snapshots AS (
  SELECT match_ref, ts_ref, row_number() OVER (PARTITION BY match_ref ORDER BY ts_ref DESC) - 1 AS lead
  FROM (SELECT DISTINCT match_ref, ts_ref FROM prices)
),
held AS (
  SELECT s.match_ref, s.lead, p.house_ref, p.rtv_ref, 1 / p.price AS inverse,
         sum(1 / p.price) OVER w AS total, count(*) OVER w AS markets
  FROM snapshots s JOIN prices p
    ON p.match_ref = s.match_ref AND p.ts_ref <= s.ts_ref AND (p.next_ts > s.ts_ref OR p.next_ts IS NULL)
  WINDOW w AS (PARTITION BY s.match_ref, s.lead, p.house_ref)
),
means AS (SELECT match_ref, lead, rtv_ref, avg(inverse / total) AS chance FROM held WHERE markets = 3 GROUP BY ALL),
errors AS (
  SELECT match_ref, lead, sum(power(chance - CASE WHEN result = rtv_ref THEN 1 ELSE 0 END, 2)) AS error
  FROM means JOIN settled USING (match_ref) GROUP BY ALL
)
SELECT e.lead, count(*) AS matches, avg(e.error) AS mean_error, avg(c.error) AS mean_error_at_close
FROM errors e JOIN errors c ON c.match_ref = e.match_ref AND c.lead = 0 GROUP BY e.lead
"""


def accuracy_by_lead_time(lines: DataFrame, results: DataFrame) -> DataFrame:
    """How far the houses' mean chances are from the outcome, by how many snapshots of the
    match were still to come; next to it the same matches' error at their close."""
    newest = F.struct("snapshot_time", "line_id")
    quoted = priced_quotes(lines).where("ts_ref IS NOT NULL").groupBy("match_ref", "house_ref", "ts_ref").agg(
        *[F.max_by(F.when(F.col("rtv_ref") == m, F.col("line_value")), F.when(F.col("rtv_ref") == m, newest)).alias(f"price_{m}") for m in MAIN_MARKETS]
    )
    # A house's chances change at its own quotes alone, so their sum over the houses at a
    # snapshot is that of all changes so far: no price is repeated while it is in force.
    house = Window.partitionBy("match_ref", "house_ref").orderBy("ts_ref")
    held = quoted.select("match_ref", "house_ref", "ts_ref", *[(1 / F.last(f"price_{m}", ignorenulls=True).over(house)).alias(f"inverse_{m}") for m in MAIN_MARKETS])
    total = sum(F.col(f"inverse_{m}") for m in MAIN_MARKETS)  # NULL without all three prices
    chances = {f"chance_{m}": F.coalesce(F.col(f"inverse_{m}") / total, F.lit(0.0)) for m in MAIN_MARKETS}
    state = held.select("match_ref", "house_ref", "ts_ref", *[c.alias(name) for name, c in chances.items()], total.isNotNull().cast("int").alias("houses"))
    sums = [*chances, "houses"]
    moved = state.select("match_ref", "ts_ref", *[(F.col(c) - F.coalesce(F.lag(c).over(house), F.lit(0))).alias(c) for c in sums])
    snapshots = moved.groupBy("match_ref", "ts_ref").agg(*[F.sum(c).alias(c) for c in sums]).join(settled_results(results), "match_ref")
    so_far = Window.partitionBy("match_ref").orderBy("ts_ref").rowsBetween(Window.unboundedPreceding, 0)
    match = Window.partitionBy("match_ref").orderBy("ts_ref").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = snapshots.select("match_ref", "ts_ref", "result", F.count(F.lit(1)).over(so_far).alias("_number"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    error = sum((F.col(f"chance_{m}") / F.col("houses") - (F.col("result") == m).cast("int")) ** 2 for m in MAIN_MARKETS)
    errors = running.withColumn("error", F.when(F.col("houses") > 0, error))
    by_lead = errors.select((F.max("_number").over(match) - F.col("_number")).alias("lead"), "error", F.last("error").over(match).alias("at_close"))
    return by_lead.where("error IS NOT NULL").groupBy("lead").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("error").alias("mean_error"), F.avg("at_close").alias("mean_error_at_close")
    )


def accuracy_by_lead_time_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_by_lead_time(read_odds_lines(spark, data_dir), read_match_results(spark, data_dir))
