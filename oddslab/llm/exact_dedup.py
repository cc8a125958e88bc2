"""Exact duplicate texts, found by merging sorted digest runs in a tree.

Every document contributes (SHA-256, byte length, id).  Documents are dealt to
runs by a hash of their id, so a text with millions of copies starts out as one
short entry per run.  The runs then exchange entries in rounds: in each round a
run trades with the runs whose number differs in one digit, keeps the entries
whose digest belongs to its side, and merges what arrives in sorted order, where equal
digests are neighbours.  After
``log(runs) / log(fan_in)`` rounds every digest has met in exactly one run.  No
run ever holds the whole corpus, and no group of copies meets in one task before
it has been merged down to one entry per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.storage import new_run_dir

#: Reference result of :func:`exact_copies_at` for DuckDB.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _sorted_merge(entries: DataFrame, keys: list[str], best: str, count: str, largest: bool) -> DataFrame:
    """One entry per run and key: its best identifier and the summed count.

    Each run arrives sorted by key, best identifier first, and is read once.  Equal keys are
    neighbours then, and only one entry is held back between batches."""
    order = F.col(best).desc_nulls_last() if largest else F.col(best).asc_nulls_last()
    runs = entries.select("run", *keys, best, count).repartition("run", *keys).sortWithinPartitions("run", *keys, order)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            new = np.zeros(len(table), bool)
            new[0] = True
            for key in ["run", *keys]:
                column = table[key].chunk(0)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            sums = pa.array(np.add.reduceat(table[count].to_numpy(), first))
            merged = table.take(pa.array(first)).set_column(len(keys) + 2, table.field(count), sums).combine_chunks()
            yield from merged.slice(0, len(first) - 1).to_batches()
            held = merged.slice(len(first) - 1).to_batches()
        yield from held

    return runs.mapInArrow(merge, runs.schema)


def merge_runs(runs: DataFrame, keys: list[str], best: str, count: str, run_count: int, fan_in: int, largest: bool = True) -> DataFrame:
    """Merge digest runs into one entry per key.

    ``runs`` has a long column ``run`` in ``[0, run_count)``, the ``keys`` (the
    first one a hex digest), the best identifier so far and a count.  Returns the
    keys with the best identifier and the summed count.
    """
    rounds = max(1, math.ceil(math.log(max(run_count, 2)) / math.log(fan_in)))
    home = F.pmod(F.conv(F.substring(keys[0], 1, 12), 16, 10).cast("long"), F.lit(fan_in**rounds))

    def digit(number: Column, place: int) -> Column:
        return F.floor(number / F.lit(fan_in**place)).cast("long") % fan_in

    for place in range(rounds):
        moved = runs.withColumn("run", F.col("run") + (digit(home, place) - digit(F.col("run"), place)) * F.lit(fan_in**place))
        runs = _sorted_merge(moved, keys, best, count, largest)
    return runs.drop("run")


def copy_groups(entries: DataFrame, id_col: str, keys: list[str], fan_in: int = 8, largest: bool = True) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows that carry an id and a digest.

    Rows with equal ``keys`` are copies.  ``keep_id`` is the largest (or smallest)
    id of the group; null ids never win, and a group with null ids only has a null
    ``keep_id``.  A hot group is spread over the runs on the way up and on the way
    back, so neither direction gathers it in one task.  The entries are written
    first, so that the texts behind them are read and hashed once; so are the first runs.
    """
    spark = entries.sparkSession
    folder = new_run_dir(spark, "digests")
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    run_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.withColumn("run", F.pmod(F.xxhash64(id_col), F.lit(run_count))).repartition("run", *keys)
    single = dealt.select("run", *keys, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    _sorted_merge(single, keys, "keep_id", "group_size", largest).write.parquet(f"{folder}/runs")
    heads = spark.read.parquet(f"{folder}/runs")
    merged = merge_runs(heads, keys, "keep_id", "group_size", run_count, fan_in, largest).where("group_size > 1")
    answers = heads.select("run", *keys).join(merged, keys)
    joined = dealt.join(answers, ["run", *keys], "left")
    return joined.select(
        *entries.columns,
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def exact_copies(docs: DataFrame, fan_in: int = 8, largest: bool = True) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as empty.  Two texts must agree in
    digest and byte length to count as copies.  Rows that repeat both id and text
    are one document: they count towards ``group_size`` and are marked alike.
    Columns other than ``doc_id`` and ``text`` are ignored; an empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    entries = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"))
    return copy_groups(entries, "doc_id", ["text_sha256", "n_bytes"], fan_in, largest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row of ``docs`` for each distinct text: that with the largest ``doc_id``.

    A row delivered twice stays once.  If an id has several texts, each is judged for
    itself.  A text whose rows all lack an id stays once too."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    once = docs.withColumn("_text_digest", digest).dropDuplicates(["doc_id", "_text_digest"])
    dropped = exact_copies(docs, fan_in).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_digest") == F.col("_digest"))
    return once.join(dropped, same, "left_anti").select(*docs.columns)


def exact_copies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents`` of a data folder."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
