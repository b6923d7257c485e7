"""Loading the event tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Column pruning and filters of later steps reach the Parquet scan, so a
    job reads only the columns and row groups it needs.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
