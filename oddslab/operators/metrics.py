"""Exact ranking and classification metrics as grouped DataFrame jobs.

ROC AUC is computed exactly, ties counting one half, for any number of
groups at once (houses, or (C, fold) pairs of a parameter sweep): positives
and negatives are counted per distinct score and dealt over ranges of scores.
Each batch of a range is reduced to a few numbers, from which the pairs across
batches follow, so the scores are moved once to count and once to sort them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _won_pairs(counts: DataFrame, by: list[str]) -> DataFrame:
    """For stretches of each group in the order of ``_score``: its positives and negatives,
    and the pairs of them in which the positive's score is higher, ties counting one half.

    ``_range`` and ``_batch`` give the order of the stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if not len(batch):
                continue
            new = np.arange(len(batch)) == 0
            for c in by:
                code = batch.column(c).dictionary_encode(null_encoding="encode").indices.to_numpy()
                new[1:] |= code[1:] != code[:-1]
            start = np.flatnonzero(new)
            positives, negatives = batch.column("_pos").to_numpy(), batch.column("_neg").to_numpy()
            before = np.cumsum(negatives) - negatives
            before -= np.repeat(before[start], np.diff(start, append=len(batch)))
            sums = [np.add.reduceat(x, start) for x in (positives, negatives, positives * (before + negatives / 2))]
            kept = batch.select([*by, "_range"]).take(pa.array(start))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(np.full(len(start), number)), *map(pa.array, sums)], [*by, "_range", "_batch", "_pos", "_neg", "_won"]
            )

    order = [*by, "_score"]
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id())
    types = [f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in by]
    return ranged.drop("_score").mapInArrow(run, ", ".join([*types, "_range int, _batch long, _pos long, _neg long, _won double"]))


def exact_auc(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    out: str = "auc",
) -> DataFrame:
    """ROC AUC per group: P(score of a positive > score of a negative) + ties / 2.

    Returns ``by`` columns, ``positives``, ``negatives`` and ``out``; the AUC
    is NULL for a group lacking positives or negatives.  Rows with a NULL
    score or label are ignored.
    """
    by = list(by)
    counts = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("_score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"),
        )
    )
    earlier = Window.partitionBy(*by).orderBy("_range", "_batch").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    agg = _won_pairs(counts, by).withColumn("_below", below).groupBy(*by).agg(
        F.sum(F.col("_won") + F.col("_pos").cast("double") * F.col("_below")).alias("_num"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    )
    return agg.select(
        *by,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias(out),
    )


def hard_label_rates(df: DataFrame, call: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """TPR, TNR and their mean (the AUC of 0/1 calls) per group.

    Each rate is NULL when its label class is absent, and so is the mean.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.when(F.col(label) == 1, F.col(call).cast("double"))).alias("tpr"),
        F.avg(F.when(F.col(label) == 0, 1.0 - F.col(call).cast("double"))).alias("tnr"),
    ).withColumn("hard_auc", (F.col("tpr") + F.col("tnr")) / 2.0)


def r2_score(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Coefficient of determination per group: 1 - SSE / SST around the group mean."""
    stats = df.groupBy(*by).agg(
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias("_sse"),
        F.sum(F.col(label) * F.col(label)).alias("_s2"),
        F.sum(F.col(label)).alias("_s1"),
        F.count(F.lit(1)).alias("_n"),
    )
    sst = F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n")
    return stats.select(*by, F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"))
