"""Prices of houses over the snapshots of a match.

A house's price for a match, market and snapshot is its latest quote there.  The log
records changes, so a price stays in force until the house's next one.  Snapshots are
numbered within their match; a price in force then covers a run of numbers, which is
written out row by row without pairing a match's quotes with its snapshots.  The only
thing gathered per match is the list of its snapshot ids; everything else is keyed by
series or by (match, snapshot), so a match with a large share of the log is spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslab.operators.lines import has_valid_odds, in_main_markets, is_live

SERIES = ["match_ref", "rtv_ref", "house_ref"]


def priced_quotes(lines: DataFrame) -> DataFrame:
    """Live main-market quotes that carry a price."""
    return lines.where(is_live() & in_main_markets() & has_valid_odds())


def snapshot_prices(lines: DataFrame) -> DataFrame:
    """``match_ref, rtv_ref, house_ref, ts_ref, price``: the latest quote of each cell by
    check time, then line id.  Copies change nothing."""
    latest = F.max_by("line_value", F.struct("snapshot_time", "line_id")).alias("price")
    return priced_quotes(lines).groupBy(*SERIES, "ts_ref").agg(latest)


def match_snapshots(lines: DataFrame) -> DataFrame:
    """``match_ref, ts_ref, position, last``: a match's snapshots with a priced quote,
    numbered from 0 to ``last``."""
    listed = priced_quotes(lines).groupBy("match_ref").agg(F.array_sort(F.collect_set("ts_ref")).alias("_all"))
    return listed.select(
        "match_ref", F.posexplode("_all").alias("position", "ts_ref"), (F.size("_all") - 1).alias("last")
    )


def price_spans(lines: DataFrame) -> DataFrame:
    """Each snapshot price with the positions at which it is in force.

    Adds to :func:`snapshot_prices` the match's ``last`` position, the price's own
    ``position``, the final one before the house's next price as ``until``, and the
    series' previous and next price (NULL at its ends)."""
    series = Window.partitionBy(*SERIES).orderBy("ts_ref")
    return (
        snapshot_prices(lines)
        .join(match_snapshots(lines), ["match_ref", "ts_ref"])
        .withColumns(
            {
                "until": F.coalesce(F.lead("position").over(series) - 1, F.col("last")),
                "previous_price": F.lag("price").over(series),
                "next_price": F.lead("price").over(series),
            }
        )
    )


def at_each_position(spans: DataFrame) -> DataFrame:
    """``spans`` once for each position at which the price is in force."""
    return spans.withColumn("position", F.explode(F.sequence("position", "until"))).drop("until", "ts_ref")
