"""Streaming jobs against their batch definitions, including a restart:
the log is split into files, half of them streamed, the rest added, and the
job resumed from its checkpoints."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oddslab.plans import activity
from oddslab.sources.tables import read_odds_lines
from oddslab.streaming import jobs
from tests.compare import assert_same_rows

HOURLY_SQL = jobs.HOURLY_QUOTE_COUNTS_SQL
ACTIVITY_SQL = jobs.MATCH_ACTIVITY_SQL


@pytest.fixture(scope="module")
def split_log(spark, odd_dir):
    """The odd log cut into six files in arrival (line id) order, with the
    repeated deliveries in the last files."""
    from pyspark.sql import Window

    folder = tempfile.mkdtemp(prefix="oddslab-stream-src-")
    raw = read_odds_lines(spark, odd_dir)
    copy_rank = F.row_number().over(Window.partitionBy("line_id").orderBy("line_id"))
    ranked = raw.withColumn("_copy", (copy_rank > 1).cast("int"))
    lines = ranked.withColumn("_pos", F.row_number().over(Window.orderBy("_copy", "line_id"))).drop("_copy")
    cuts = lines.approxQuantile("_pos", [i / 6 for i in range(1, 6)], 0.0)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(6):
        part = lines
        if bounds[i] is not None:
            part = part.where(F.col("_pos") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_pos") <= bounds[i + 1])
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        part.drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing(tmp, paths):
    os.makedirs(tmp, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(tmp, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, f), target)
    return tmp


def _resumed(job, split_log, **kw):
    landing = tempfile.mkdtemp(prefix="oddslab-landing-")
    out = tempfile.mkdtemp(prefix="oddslab-stream-out-")
    _landing(landing, split_log[:3])
    job(landing_spark(), landing, out, files_per_batch=1, **kw)
    _landing(landing, split_log)
    return job(landing_spark(), landing, out, files_per_batch=2, **kw)


_SPARK = {}


def landing_spark():
    return _SPARK["spark"]


@pytest.fixture(autouse=True)
def _share_spark(spark):
    _SPARK["spark"] = spark


def test_hourly_counts_after_restart(spark, odd_dir, split_log):
    got = _resumed(jobs.stream_hourly_quote_counts, split_log)
    assert_same_rows(got, odd_dir, HOURLY_SQL)


def test_match_activity_after_restart(spark, odd_dir, split_log):
    got = _resumed(jobs.stream_match_activity, split_log)
    assert_same_rows(got, odd_dir, ACTIVITY_SQL)


def test_late_quotes_after_restart(spark, odd_dir, split_log):
    got = _resumed(jobs.stream_late_quotes, split_log)
    assert_same_rows(got, odd_dir, activity.LATE_QUOTES_SQL)


def test_late_quotes_from_files_out_of_id_order(spark, odd_dir, split_log):
    landing = _landing(tempfile.mkdtemp(prefix="oddslab-landing-"), [split_log[1], split_log[4]])
    out = tempfile.mkdtemp(prefix="oddslab-stream-out-")
    jobs.stream_late_quotes(spark, landing, out, files_per_batch=1)
    _landing(landing, split_log[:3])
    jobs.stream_late_quotes(spark, landing, out, files_per_batch=1)
    _landing(landing, split_log)
    assert_same_rows(jobs.stream_late_quotes(spark, landing, out), odd_dir, activity.LATE_QUOTES_SQL)


def test_single_file_source(spark, sf_small):
    got = jobs.stream_match_activity_at(spark, sf_small)
    assert_same_rows(got, sf_small, ACTIVITY_SQL)
