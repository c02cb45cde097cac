"""Access to the parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (filters and projections push
    down into the parquet scan)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
