"""Extraction from an operational database over JDBC, in parallel ranges.

The connection URL, driver and credentials are supplied by the caller (for
example from a secret store); nothing is embedded here.  Whole tables and
queries are read in ``num_partitions`` ranges of a numeric column so that
many executors pull from the database at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a whole table, split into ranges of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read the result of a query; with a partition column it is wrapped as a
    derived table so the database runs one range of it per partition."""
    if partition_column is None:
        return spark.read.format("jdbc").options(url=url, query=query, **properties).load()
    return jdbc_table_scan(
        spark, url, f"({query}) extract_query", properties, partition_column, lower_bound, upper_bound, num_partitions
    )


def odds_extract(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    lines_table: str = "Lines",
    results_table: str = "Match_results",
    num_partitions: int = 64,
) -> tuple[DataFrame, DataFrame]:
    """The odds log and results, read in ``num_partitions`` line-id ranges,
    with lower-cased column names.  The bounds come from one small query."""
    bounds = jdbc_query_scan(
        spark, url, f"SELECT MIN(line_ID) AS lo, MAX(line_ID) AS hi FROM {lines_table}", properties
    ).first()
    lines = jdbc_table_scan(
        spark, url, lines_table, properties, "line_ID", int(bounds["lo"]), int(bounds["hi"]) + 1, num_partitions
    )
    results = jdbc_table_scan(spark, url, results_table, properties)
    return _lower_names(lines), _lower_names(results)


def _lower_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
