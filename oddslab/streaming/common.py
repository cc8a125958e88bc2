"""Shared pieces of the streaming jobs: the fixed-schema source and a
tables that ``foreachBatch`` feeds with the changed rows of each micro-batch.

Streaming state (deduplication keys, aggregates) lives in the state store
under each query's checkpoint.  Where the session has not chosen a state
store, the RocksDB provider is used so that state larger than memory spills
to local disk and is snapshotted to the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.sources.tables import ODDS_LINES_SCHEMA

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    current = spark.conf.get(_STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def stream_path(data_dir: str, name: str = "odds_lines") -> str:
    """A file-stream path for ``<data_dir>/<name>.parquet``, file or folder.

    A single-alternative glob: the file source accepts globs, not bare files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_odds_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ODDS_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def run_until_caught_up(writer) -> None:
    """Start a query that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows that a micro-batch added or changed, in a folder of its own.

    A batch that is repeated after a failure writes the same folder again."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_changes(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of :func:`write_changes` with their ``batch``; None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # Only a missing path means that nothing was written yet.
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key: the current state of an update-mode
    aggregate, whose rows carry the new totals."""
    others = [c for c in changes.columns if c not in (*key, "batch")]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*others), "batch").alias("_newest"))
    return newest.select(*key, "_newest.*")
