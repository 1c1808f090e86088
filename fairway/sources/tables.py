"""Reading the stored Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``); filters and projections push down."""
    return spark.read.parquet(table_path(root, name))


def player_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_results")


def result_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_lines")


def result_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_changes")
