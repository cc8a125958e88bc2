"""Hygiene and slicing of the odds log.

Rows of the log that share a ``line_id`` are identical copies (re-deliveries).
Aggregates that are insensitive to copies (max, min, distinct counts) read the
log as is; sums, means and row counts first keep one row per ``line_id``.
Deduplication happens after filters and projections, so the shuffle on
``line_id`` carries only the needed columns of the needed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslab.functions.odds import MAIN_MARKETS


def one_per_line(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``line_id`` (copies are identical), after projecting."""
    if columns is not None:
        cols = list(dict.fromkeys(["line_id", *columns]))
        lines = lines.select(*cols)
    return lines.dropDuplicates(["line_id"])


def is_live() -> Column:
    return F.col("is_it_starting") == 0


def is_opening() -> Column:
    return F.col("is_it_starting") == 1


def in_main_markets() -> Column:
    return F.col("rtv_ref").isin(*MAIN_MARKETS)


def has_valid_odds() -> Column:
    """Decimal odds that carry a price: above 1.0 (NULL, 0 and 1.0 fail)."""
    return F.col("line_value") > F.lit(1.0)


def settled_results(results: DataFrame) -> DataFrame:
    """One row per settled match: ``match_ref``, ``result``.

    A match is settled with outcome R when all its result rows give R; matches
    whose rows disagree are unsettled and absent.  Partial aggregation makes
    this a small shuffle whatever the size of the results table.
    """
    return (
        results.groupBy("match_ref")
        .agg(F.min("rtv_ref").alias("_lo"), F.max("rtv_ref").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("match_ref", F.col("_lo").alias("result"))
    )


def last_snapshot(lines: DataFrame, by: Iterable[str] = ("match_ref",)) -> DataFrame:
    """Greatest ``ts_ref`` per key: one small row per match after partial aggregation."""
    return lines.groupBy(*by).agg(F.max("ts_ref").alias("ts_ref"))


def at_last_snapshot(lines: DataFrame, by: Iterable[str] = ("match_ref",)) -> DataFrame:
    """Rows of ``lines`` at their match's greatest ``ts_ref``, ties all kept.

    A semi-join on (match, snapshot) against the per-match maximum, rather
    than a window partitioned by match: a long-running match with a large
    share of the log would put all its rows in one window task, while the
    join key (match, snapshot) spreads it over its snapshots.
    """
    by = list(by)
    return lines.join(last_snapshot(lines, by), [*by, "ts_ref"], "left_semi")


KEY_COLUMNS = ("line_id", "house_ref", "match_ref", "ts_ref", "snapshot_time", "is_it_starting", "rtv_ref")


def bad_line_reason() -> Column:
    """Why a log row cannot be loaded, or NULL for a good row.

    Bad rows: a NULL key column, an opening flag other than 0 or 1, a market
    code below 1, or odds that are NULL or not above 1.0."""
    checks = [
        (F.col(c).isNull(), F.lit(f"null {c}")) for c in KEY_COLUMNS
    ] + [
        (~F.col("is_it_starting").isin(0, 1), F.lit("bad is_it_starting")),
        (F.col("rtv_ref") < 1, F.lit("bad rtv_ref")),
        (F.col("line_value").isNull(), F.lit("null line_value")),
        (F.col("line_value") <= 1.0, F.lit("line_value not above 1.0")),
    ]
    expr = None
    for cond, reason in reversed(checks):
        expr = F.when(cond, reason) if expr is None else F.when(cond, reason).otherwise(expr)
    return expr
