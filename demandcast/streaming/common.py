"""Shared pieces of the incremental jobs: sources, batch-keyed idempotent writes, state folders.

Every streaming job here uses ``foreachBatch`` and writes each micro-batch
into partitions keyed by its batch id with dynamic partition overwrite.
Together with the query checkpoint this makes effects exactly-once: a batch
replayed after a failure replaces its own partial output instead of adding
to it, and a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from demandcast.session import job_dir


def stream_table(
    spark: SparkSession, source_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table ``<source_dir>/<name>.parquet``: a single file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob, so that a single-file table is accepted as a stream source.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def stream_state_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str:
    """Folder holding a stream's checkpoint and tables: one per job and source."""
    return job_dir(spark, f"streams/{job}", out_dir, source_dir)


def write_batch(df: DataFrame, path: str, partition_columns: list[str]) -> None:
    """Write rows into their partitions, replacing exactly the partitions written.

    Rows are rebalanced by the partition columns first: adaptive execution
    then sizes the write tasks, so each partition gets a few right-sized
    files, and a hot partition is split over several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned table's rows, or no rows when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def load_once(spark: SparkSession, path: str, load: Callable[[], int]) -> int:
    """Run ``load`` unless an earlier run finished it; returns the number it gave then or now.

    The number is written last, so a load that was cut short runs again whole.
    """
    done = read_or_empty(spark, path, StructType([StructField("value", LongType())])).first()
    if done is not None:
        return done["value"]
    value = load()
    spark.range(1).select(F.lit(value).cast("long").alias("value")).write.mode("overwrite").parquet(path)
    return value


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition equating every listed column, null equal to null."""
    condition = None
    for name in columns:
        equal = left[name].eqNullSafe(right[name])
        condition = equal if condition is None else condition & equal
    return condition


def run_to_completion(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` on the next call."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def month_key(column: str = "observed_at") -> Column:
    return F.date_format(F.col(column), "yyyy-MM")
