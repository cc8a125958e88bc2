"""Fixed-schema readers for the tables in a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
The odds log and its dimensions have fixed schemas, so they are read without
inference; a file whose columns do not match fails at read time instead of
producing silently wrong types.  The two game tables are wide and read with
the schema stored in their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ODDS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("house_ref", T.IntegerType()),
        T.StructField("match_ref", T.LongType()),
        T.StructField("ts_ref", T.LongType()),
        T.StructField("line_value", T.DoubleType()),
        T.StructField("line_increment", T.DoubleType()),
        T.StructField("snapshot_time", T.TimestampNTZType()),
        T.StructField("is_it_starting", T.IntegerType()),
        T.StructField("rtv_ref", T.IntegerType()),
        T.StructField("time_increment", T.LongType()),
    ]
)

MATCH_RESULTS_SCHEMA = T.StructType(
    [T.StructField("match_ref", T.LongType()), T.StructField("rtv_ref", T.IntegerType())]
)

MATCHES_SCHEMA = T.StructType(
    [T.StructField("match_id", T.LongType()), T.StructField("match_name", T.StringType())]
)

HOUSES_SCHEMA = T.StructType(
    [T.StructField("house_id", T.IntegerType()), T.StructField("house_name", T.StringType())]
)

GAME_TABLES = ("game_features", "game_features_test")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_odds_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ODDS_LINES_SCHEMA).parquet(table_path(data_dir, "odds_lines"))


def read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MATCH_RESULTS_SCHEMA).parquet(table_path(data_dir, "match_results"))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MATCHES_SCHEMA).parquet(table_path(data_dir, "matches"))


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(HOUSES_SCHEMA).parquet(table_path(data_dir, "houses"))


def read_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "game_features"))


def read_game_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "game_features_test"))
