"""Parquet tables of the coupon and settlement stores and their raw inputs."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
