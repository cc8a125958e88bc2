"""Scalar column functions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest single-precision float; tree models can isolate it from real values.
FLOAT32_LOWEST = -3.4028234663852886e38

MAIN_MARKETS = (1, 2, 3)  # 1 first team wins, 2 draw, 3 second team wins


def implied_probability(odds: Column) -> Column:
    """1 / decimal odds, with no margin removed.  Zero or NULL odds give NULL."""
    return F.try_divide(F.lit(1.0), odds.cast("double"))


def probability_side(p: Column) -> Column:
    """Side of one half: -1, 0 or 1 as an integer; NULL stays NULL."""
    return F.signum(p - F.lit(0.5)).cast("int")


def concat_key(a: Column, b: Column) -> Column:
    """Text of ``a`` directly followed by text of ``b`` (no separator)."""
    return F.concat(a.cast("string"), b.cast("string"))


def binary_label(c: Column, positive: int = 1) -> Column:
    """1 when ``c`` equals ``positive``, else 0 (NULL gives 0)."""
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def outcome_distance(a: Column, b: Column) -> Column:
    """Absolute difference of two outcome codes."""
    return F.abs(a - b)


def parse_timestamp(text: Column) -> Column:
    """Zone-less timestamp from text such as ``2031-03-13 10:39:00.000``."""
    return F.to_timestamp_ntz(text)


def normalize_name(c: Column) -> Column:
    """Trim surrounding white space and squeeze inner runs of it to one blank."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))
