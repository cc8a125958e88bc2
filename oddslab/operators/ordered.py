"""Scans over a global order without funnelling data into one task.

A window with no ``partitionBy`` sends every row to a single task.  These
operators instead range-partition the rows on the sort key, store them, scan each range
in parallel with a partitioned window, summarise each range in one small row,
carry those summaries across ranges, and join the carry back.  The summary
table has at most (number of ranges) x (number of groups in a range) rows.

Used for: global ranks (exact-size folds and samples), forward and backward
fills across long sequences and running maxima for late-arrival detection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslab.storage import new_run_dir

_BUCKET = "_range_bucket"


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_partition(df: DataFrame, sort_cols: Sequence[Column], buckets: int | None) -> DataFrame:
    """The rows of ``df``, stored with the index of their key range.

    Range indexes increase with the sort order of ``sort_cols`` (ascending, NULL
    first; negate a numeric column to scan it descending), and equal keys share a
    range.  Storing the rows keeps the plan behind them from running again for each
    later step, and a row's range from changing when a lost task is repeated."""
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(_buckets(df, buckets), *sort_cols).withColumn(_BUCKET, F.spark_partition_id())
    ranged.write.parquet(folder)
    return spark.read.schema(ranged.schema).parquet(folder)


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value; rows found on one side only keep
    that side's keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how == "full_outer":
        joined = joined.withColumns({k: F.coalesce(k, f"_r_{k}") for k in keys})
    return joined.drop(*[f"_r_{k}" for k in keys])


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 0-based position of each row in ``order``.

    ``order`` must be a total order (include a unique key) so that ranks are
    repeatable when a lost partition is recomputed.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base_cols = df.columns
    b = _range_partition(df, order_cols, buckets)
    local = b.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_cols)) - 1
    )
    sizes = b.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the bucket count, so broadcasting is safe.
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), _BUCKET).select(
        *base_cols, (F.col("_offset") + F.col("_local_rank")).alias(rank_col)
    )


def ordered_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Fill NULLs in ``columns`` with the nearest earlier non-NULL in ``order``.

    Within each ``by`` group (the whole table when ``by`` is empty); with
    ``descending=True`` the fill runs the other way (nearest later value).
    Leading NULLs stay.  ``order`` must be unique within a group.
    """
    by = list(by)
    order = list(order)
    sort_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    range_key = [-F.col(c) if descending else F.col(c) for c in order]
    b = _range_partition(df, [*[F.col(c) for c in by], *range_key], buckets)
    upto = Window.partitionBy(_BUCKET, *by).orderBy(*sort_order).rowsBetween(Window.unboundedPreceding, 0)
    for c in columns:
        b = b.withColumn(f"_fill_{c}", F.last(c, ignorenulls=True).over(upto))
    rank_struct = F.struct(*[F.col(c) for c in order])
    pick_last = F.min_by if descending else F.max_by
    summary = b.groupBy(_BUCKET, *by).agg(
        *[pick_last(f"_fill_{c}", rank_struct).alias(f"_sum_{c}") for c in columns]
    )
    earlier = (
        Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        if by
        else Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        _BUCKET, *by, *[F.last(f"_sum_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns]
    )
    joined = _join_keys(b, carry, [_BUCKET, *by], "left")
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(F.col(f"_fill_{c}"), F.col(f"_carry_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def running_before(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    how: str = "sum",
    out: str = "before",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: sum or max of ``value`` over rows strictly earlier in ``order``.

    Within each ``by`` group.  A sum over no rows is 0; a max over no rows is NULL.
    """
    by = list(by)
    order_cols = [F.col(c) for c in order]
    agg = {"sum": F.sum, "max": F.max}[how]
    b = _range_partition(df, [*[F.col(c) for c in by], *order_cols], buckets)
    prior = Window.partitionBy(_BUCKET, *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local_before", agg(value).over(prior))
    summary = b.groupBy(_BUCKET, *by).agg(agg(value).alias("_range_total"))
    earlier = (
        Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        if by
        else Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(_BUCKET, *by, agg("_range_total").over(earlier).alias("_carry"))
    if not by:  # one row per range: the rows needn't be moved again to meet it
        carry = F.broadcast(carry)
    joined = _join_keys(b, carry, [_BUCKET, *by], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_local_before"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local_before"), F.col("_carry"))
    return joined.select(*df.columns, combined.alias(out))
