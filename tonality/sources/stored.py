"""Stored splits and reports.

Splits are one Parquet table partitioned by ``split``, so a reader of one
split prunes the others' files. Reports are small tables written as JSON.
Writers never replace existing output: each run writes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_splits(df: DataFrame, path: str, split: str = "split") -> str:
    """Store rows partitioned by split (train, validation, test) under a new folder."""
    df.write.mode("errorifexists").partitionBy(split).parquet(path)
    return path


def read_splits(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Reload stored splits; with ``split`` only that partition's files are read."""
    df = spark.read.parquet(path)
    return df.where(F.col("split") == split) if split else df


def write_report(df: DataFrame, path: str, fmt: str = "json", partition_by: str | None = None) -> str:
    """Store a small report table (metrics, winning parameters) under a new folder."""
    w = df.coalesce(1).write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Store a result table as Parquet under a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path
