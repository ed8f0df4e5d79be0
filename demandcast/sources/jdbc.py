"""Parallel reads of source-database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip; the drivers' defaults (often 10 or all rows) are too small or unbounded.
DEFAULT_FETCH_SIZE = "10000"


def connection_properties(url: str, properties: dict | None = None) -> dict:
    """Connection properties with a sane fetch size; date-times without zone stay so; MySQL zero dates arrive as null."""
    merged = {"fetchsize": DEFAULT_FETCH_SIZE, "preferTimestampNTZ": "true", **(properties or {})}
    if url.startswith("jdbc:mysql:"):
        merged.setdefault("zeroDateTimeBehavior", "CONVERT_TO_NULL")
    return merged


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str = "id",
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``id_column``.

    The range bounds come from one ``min``/``max`` query; each task then
    reads its own id range, so no single connection carries the table.
    """
    properties = connection_properties(url, properties)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    low, high = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=low,
        upperBound=high + 1,
        numPartitions=max(1, num_partitions),
        properties=properties,
    )
