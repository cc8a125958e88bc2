"""File sources other than the table folders: CSV exports keyed by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Read CSV with a header row.

    Pass ``schema`` in production: inference reads the data twice and can
    change types between files.  Without it, types are inferred.  ``key``
    names the row key, which must be one of the columns; rows with an empty key
    are kept."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if key is not None and key not in df.columns:
        raise ValueError(f"key column {key!r} not in {df.columns}")
    return df
