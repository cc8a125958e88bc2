"""The streaming jobs.  Each takes a stream source path and an output folder
holding its tables and checkpoints; running it again with the same folder
resumes from the checkpoints and adds nothing twice.  The ``*_at`` forms
stream a data folder's odds log into a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslab.operators.lines import bad_line_reason
from oddslab.operators.ordered import running_before
from oddslab.plans.loaders import CURRENT_COLUMNS, ODDS_COLUMNS, latest_per_key
from oddslab.sources.tables import ODDS_LINES_SCHEMA
from oddslab.storage import new_run_dir
from oddslab.streaming.common import (
    newest_rows,
    read_changes,
    read_odds_stream,
    run_until_caught_up,
    stream_path,
    use_rocksdb_state,
    write_changes,
)

# ------------------------------------------------------------------ ingest


def stream_odds_ingest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate each row, quarantine bad ones with a reason, drop re-delivered
    line ids however late they come (the state store remembers every id) and
    append good rows to the clean table, partitioned by ``ts_ref``.  The file
    sink's commit log makes the append exactly-once across restarts."""
    use_rocksdb_state(spark)
    stream = read_odds_stream(spark, source, files_per_batch).withColumn("reason", bad_line_reason())
    good = stream.where(F.col("reason").isNull()).select(*ODDS_COLUMNS).dropDuplicates(["line_id"])
    bad = stream.where(F.col("reason").isNotNull())
    run_until_caught_up(
        good.writeStream.format("parquet")
        .partitionBy("ts_ref")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/clean")
        .option("path", f"{out_dir}/odds_lines")
        .outputMode("append")
    )
    run_until_caught_up(
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .option("path", f"{out_dir}/odds_lines_quarantine")
        .outputMode("append")
    )
    return spark.read.schema(ODDS_LINES_SCHEMA).parquet(f"{out_dir}/odds_lines").select(*ODDS_COLUMNS)


def stream_odds_ingest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_odds_ingest(spark, stream_path(data_dir), new_run_dir(spark, "stream_odds_ingest"))


# ---------------------------------------------------------- current quotes


def stream_current_quotes(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest priced live quote per (match, house, market), by (snapshot,
    check time, line id), kept as streaming aggregate state.  Each micro-batch
    writes the keys that changed, and reading takes the latest row per key; a late
    row never replaces a later one because both are a maximum over that order."""
    use_rocksdb_state(spark)
    stream = read_odds_stream(spark, source, files_per_batch)
    live = stream.where((F.col("is_it_starting") == 0) & (F.col("line_value") > 1.0)).select(*CURRENT_COLUMNS)
    path = f"{out_dir}/current_quotes"
    run_until_caught_up(
        latest_per_key(live)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, path))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/current_quotes")
    )
    changes = read_changes(spark, path)
    if changes is None:
        changes = spark.read.schema(ODDS_LINES_SCHEMA).parquet(source).limit(0)
    return latest_per_key(changes.select(*CURRENT_COLUMNS)).select(*CURRENT_COLUMNS)


def stream_current_quotes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_current_quotes(spark, stream_path(data_dir), new_run_dir(spark, "stream_current_quotes"))


# ------------------------------------------------------ hourly quote counts

HOURLY_KEY = ["house_ref", "window_start"]

# Quotes, quoted matches and opening quotes per house and clock hour.
HOURLY_QUOTE_COUNTS_SQL = """
SELECT house_ref, date_trunc('hour', snapshot_time) AS window_start, count(DISTINCT line_id) AS quotes,
       count(DISTINCT match_ref) AS matches, count(DISTINCT CASE WHEN is_it_starting = 1 THEN line_id END) AS opening
FROM odds_lines GROUP BY 1, 2
"""


def _run_aggregates(spark: SparkSession, aggregates: dict[str, DataFrame], key: list[str], out_dir: str) -> list[DataFrame]:
    """Bring each streaming aggregate up to date under ``out_dir`` and return its rows."""
    tables = []
    for name, rows in aggregates.items():
        path = f"{out_dir}/{name}"
        run_until_caught_up(
            rows.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id, path=path: write_changes(batch, batch_id, path))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        )
        tables.append(newest_rows(read_changes(spark, path), key))
    return tables


def stream_hourly_quote_counts(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Quotes, opening quotes and quoted matches per house and clock hour of
    check time.  No watermark: a late row, however late, still counts in its
    hour.  Quote counts deduplicate line ids; match counts deduplicate
    (house, hour, match); both are update-mode aggregates of which each
    micro-batch writes the changed rows."""
    use_rocksdb_state(spark)
    stream = read_odds_stream(spark, source, files_per_batch).withColumn(
        "window_start",
        # date_trunc would go through the session's time zone and shift hours at clock changes.
        F.expr("snapshot_time - make_dt_interval(0, 0, minute(snapshot_time), extract(SECOND FROM snapshot_time))"),
    )
    quotes = (
        stream.dropDuplicates(["line_id"])
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count(F.when(F.col("is_it_starting") == 1, F.lit(1))).alias("opening"),
        )
    )
    matches = (
        stream.select(*HOURLY_KEY, "match_ref")
        .dropDuplicates([*HOURLY_KEY, "match_ref"])
        .groupBy(*HOURLY_KEY)
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    q, m = _run_aggregates(spark, {"quotes": quotes, "matches": matches}, HOURLY_KEY, out_dir)
    return q.join(m, HOURLY_KEY).select("house_ref", "window_start", "quotes", "matches", "opening")


def stream_hourly_quote_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_hourly_quote_counts(spark, stream_path(data_dir), new_run_dir(spark, "stream_hourly_quote_counts"))


# -------------------------------------------------------------- late quotes

LATE_COLUMNS = ["line_id", "match_ref", "house_ref", "ts_ref", "snapshot_time", "seen_max", "delay_seconds"]


def stream_late_quotes(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness_seconds: int = 3600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route quotes checked more than ``lateness_seconds`` before the latest
    check time already delivered to a side table.

    Arrival order is line-id order, whatever the order of the files.  Each
    micro-batch stores the lines it sees for the first time and works out the
    late ones from its smallest new id on; rows below that id can't change.  In
    a log delivered in id order these are the new rows only.  If a file comes
    too late, the rows above its ids are judged again, and the newer verdict
    counts.  A replayed batch recomputes exactly the same output."""
    stream = read_odds_stream(spark, source, files_per_batch)
    late_path, seen_path, progress_path = (f"{out_dir}/{n}" for n in ("late_quotes", "seen", "progress"))

    def route(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*LATE_COLUMNS[:5]).dropDuplicates(["line_id"])
        earlier = read_changes(spark, seen_path)
        if earlier is not None:
            earlier = earlier.where(F.col("batch") < batch_id).drop("batch")
            new = new.join(earlier.select("line_id"), "line_id", "left_anti")
        write_changes(new, batch_id, seen_path)
        rows = spark.read.parquet(f"{seen_path}/batch={batch_id}")
        first_id = rows.agg(F.min("line_id")).first()[0]
        carried = None
        if earlier is not None and first_id is not None:
            rows = rows.unionByName(earlier.where(F.col("line_id") >= first_id))
            carried = earlier.where(F.col("line_id") < first_id).agg(F.max("snapshot_time").cast("string")).first()[0]
        running = running_before(rows, "snapshot_time", order=["line_id"], how="max", out="_running")
        seen = running.withColumn("seen_max", F.greatest("_running", F.lit(carried).cast("timestamp_ntz")))
        limit = F.col("seen_max") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
        late = seen.where(F.col("snapshot_time") < limit).select(
            *LATE_COLUMNS[:-1],
            F.timestamp_diff("SECOND", F.col("snapshot_time"), F.col("seen_max")).cast("long").alias("delay_seconds"),
        )
        write_changes(late, batch_id, late_path)
        write_changes(spark.createDataFrame([(first_id,)], "first_id long"), batch_id, progress_path)

    run_until_caught_up(
        stream.writeStream.foreachBatch(route).option("checkpointLocation", f"{out_dir}/_checkpoints/late_quotes")
    )
    batches = read_changes(spark, progress_path)
    if batches is None:
        return spark.createDataFrame([], "line_id long, match_ref long, house_ref int, ts_ref long, "
                                     "snapshot_time timestamp_ntz, seen_max timestamp_ntz, delay_seconds long")
    # One row per micro-batch: its verdicts hold below the ids that later batches judged again.
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    valid = batches.select("batch", F.min("first_id").over(later).alias("judged_again"))
    late = spark.read.parquet(late_path).join(valid, "batch")
    return late.where("judged_again IS NULL OR line_id < judged_again").select(*LATE_COLUMNS)


def stream_late_quotes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_late_quotes(spark, stream_path(data_dir), new_run_dir(spark, "stream_late_quotes"))


# ----------------------------------------------------------- match activity

# Running activity per match over the whole log.
MATCH_ACTIVITY_SQL = """
SELECT match_ref, count(DISTINCT line_id) AS quotes, count(DISTINCT house_ref) AS houses,
       count(DISTINCT rtv_ref) AS markets, min(snapshot_time) AS first_check, max(snapshot_time) AS last_check,
       max(ts_ref) AS last_ts_ref
FROM odds_lines GROUP BY match_ref
"""


def stream_match_activity(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running activity per match: distinct quotes, houses and markets, first
    and last check time and latest snapshot.  Each distinct count is its own
    deduplicate-then-count aggregate, of which each micro-batch writes the
    changed matches."""
    use_rocksdb_state(spark)
    stream = read_odds_stream(spark, source, files_per_batch)
    aggs = {
        "quotes": stream.dropDuplicates(["line_id"])
        .groupBy("match_ref")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.min("snapshot_time").alias("first_check"),
            F.max("snapshot_time").alias("last_check"),
            F.max("ts_ref").alias("last_ts_ref"),
        ),
        "houses": stream.select("match_ref", "house_ref")
        .dropDuplicates(["match_ref", "house_ref"])
        .groupBy("match_ref")
        .agg(F.count(F.lit(1)).alias("houses")),
        "markets": stream.select("match_ref", "rtv_ref")
        .dropDuplicates(["match_ref", "rtv_ref"])
        .groupBy("match_ref")
        .agg(F.count(F.lit(1)).alias("markets")),
    }
    q, h, m = _run_aggregates(spark, aggs, ["match_ref"], out_dir)
    return q.join(h, "match_ref").join(m, "match_ref").select(
        "match_ref", "quotes", "houses", "markets", "first_check", "last_check", "last_ts_ref"
    )


def stream_match_activity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_match_activity(spark, stream_path(data_dir), new_run_dir(spark, "stream_match_activity"))
