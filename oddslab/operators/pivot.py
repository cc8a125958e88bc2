"""Pivots over a bounded key set, and their inverse.

Spark keeps all-NULL pivot columns and names them ``{key}_{alias}``.  The key
list is therefore always passed explicitly: it is computed from the data,
size-checked (the keys become columns), and kept sorted so the wide layout
is repeatable.  Only bounded dimensions - houses and markets - are pivoted,
never matches or snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PIVOT_KEYS = 10_000


def pivot_keys(df: DataFrame, column: str, limit: int = MAX_PIVOT_KEYS) -> list:
    """Sorted distinct non-NULL values of ``column``; fails above ``limit``."""
    keys = (
        df.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    values = sorted(r[0] for r in keys)
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values; refusing to pivot")
    return values


def pivot_measures(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    keys: Sequence,
    measures: dict[str, Column],
) -> DataFrame:
    """One row per ``index``; one column ``{measure}__{key}`` per measure and key."""
    wide = df.groupBy(*index).pivot(column, list(keys)).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    renames = []
    for c in wide.columns:
        if c in index:
            renames.append(F.col(c))
            continue
        key, _, name = c.partition("_") if len(measures) > 1 else (c, "", next(iter(measures)))
        if len(measures) > 1:
            # Spark names multi-measure pivot columns "{key}_{alias}".
            for m in measures:
                if c.endswith("_" + m):
                    key, name = c[: -len(m) - 1], m
                    break
        renames.append(F.col(f"`{c}`").alias(f"{name}__{key}"))
    return wide.select(*renames)


def unpivot_measures(
    wide: DataFrame,
    index: Sequence[str],
    column: str,
    keys: Sequence,
    measures: Sequence[str],
    key_type: str = "int",
) -> DataFrame:
    """Inverse of :func:`pivot_measures`: one row per index and key."""
    entries = [
        F.struct(
            F.lit(k).cast(key_type).alias(column),
            *[F.col(f"`{m}__{k}`").alias(m) for m in measures],
        )
        for k in keys
    ]
    return wide.select(*index, F.inline(F.array(*entries)))
