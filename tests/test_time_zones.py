"""Zone-less times give the same rows under every session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oddslab.plans import activity, boards
from oddslab.sources.tables import ODDS_LINES_SCHEMA
from oddslab.streaming import common, jobs
from oddslab.storage import new_run_dir

ZONES = ("UTC", "America/Los_Angeles", "Europe/Berlin")
# An hour that clocks in Berlin skip.
NIGHT = dt.datetime(2031, 3, 30, 2, 30)


def _line(line_id: int, house: int = 1, value: float = 2.0, at: dt.datetime = NIGHT) -> tuple:
    return (line_id, house, 10, 5, value, 0.0, at, 0, 1, 0)


@pytest.fixture
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_instant_board_and_hourly_counts(spark, zone):
    lines = spark.createDataFrame([_line(1), _line(2, house=2, value=3.0)], ODDS_LINES_SCHEMA)
    board = boards.odds_board_instant(lines, 5, 1, NIGHT)
    assert sorted(map(tuple, board.collect())) == [(10, 1, 2.0), (10, 2, 3.0)]
    source = new_run_dir(spark, "night_lines")
    lines.write.parquet(source)
    counts = jobs.stream_hourly_quote_counts(spark, source, new_run_dir(spark, "night_counts")).collect()
    assert {r["window_start"] for r in counts} == {dt.datetime(2031, 3, 30, 2)}


def test_doubled_cell_fails_every_action(spark):
    board = boards.odds_board_instant(spark.createDataFrame([_line(1), _line(2, value=3.0)], ODDS_LINES_SCHEMA), 5, 1, NIGHT)
    for action in (board.count, board.collect):
        with pytest.raises(Exception, match="several quotes"):
            action()


def test_integrity_report_names_orphans(spark):
    lines = spark.createDataFrame([_line(1)], ODDS_LINES_SCHEMA)
    results = spark.createDataFrame([(20, 1)], "match_ref long, rtv_ref int")
    names = spark.createDataFrame([(30, "a vs b")], "match_id long, match_name string")
    assert sorted(r["match_id"] for r in activity.match_integrity_report(lines, results, names).collect()) == [10, 20, 30]


def test_read_errors_are_not_taken_for_an_empty_table(spark):
    folder = new_run_dir(spark, "versions")
    assert common.read_changes(spark, folder) is None
    # A folder of text files stands for storage that can't be read as a table.
    spark.range(1).select(F.lit("no table").alias("value")).write.text(f"{folder}/batch=0")
    with pytest.raises(Exception):
        common.read_changes(spark, folder)
