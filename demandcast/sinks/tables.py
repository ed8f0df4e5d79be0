"""Partitioned Parquet tables that each run replaces only its own slice of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def partition_path(path: str, partition: dict) -> str:
    """The folder of one slice of the table at ``path``."""
    parts = [f"{key}={value.isoformat() if isinstance(value, dt.date) else value}" for key, value in partition.items()]
    return "/".join([path.rstrip("/"), *parts])


def write_partition(df: DataFrame, path: str, partition: dict, split_by: str | None = None) -> None:
    """Write ``df`` as the slice ``partition`` of the table at ``path``.

    The slice's own folder is replaced, also by an empty result, and every
    other slice stays untouched.  With ``split_by`` the slice has one folder
    per value of that column, so that readers skip the values they don't
    need; rows are first gathered by value, and values with many rows shared
    out over several tasks, which keeps files few and of like size.
    """
    rows = df.drop(*partition)
    if split_by:
        rows = rows.hint("rebalance", F.col(split_by))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.partitionBy(split_by) if split_by else writer
    writer.parquet(partition_path(path, partition))


def read_partition(spark: SparkSession, path: str, partition: dict, schema: StructType) -> DataFrame:
    """Read one slice back, without its partition columns; raises if it was never written."""
    return spark.read.schema(schema).parquet(partition_path(path, partition)).select(*schema.names)


def replace_slice(df: DataFrame, path: str, partition: dict, split_by: str | None = None) -> DataFrame:
    """Write a slice and return it as read back from storage."""
    write_partition(df, path, partition, split_by)
    return read_partition(df.sparkSession, path, partition, df.schema)
