"""Incremental loading of raw feed lines with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from demandcast.session import read_table
from demandcast.sources import delimited
from demandcast.streaming.common import read_or_empty, run_to_completion, stream_state_dir, stream_table, write_batch


class LineLoad:
    """Classified lines of every batch in one table partitioned by status and batch id."""

    def __init__(self, spark: SparkSession, state_dir: str, classified_schema: StructType):
        self.spark = spark
        self.path = f"{state_dir}/lines"
        self.schema = StructType(
            list(classified_schema.fields) + [StructField("status", StringType()), StructField("batch_id", LongType())]
        )

    def load(self, lines: DataFrame, batch_id: int) -> None:
        classified = delimited.classify_feed_lines(lines)
        status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
        stamped = classified.withColumn("status", status).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(stamped, self.path, ["status", "batch_id"])

    def rows(self, status: str) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema).where(F.col("status") == status)

    def valid(self) -> DataFrame:
        return delimited.valid_feed_rows(self.rows("valid"))

    def quarantine(self) -> DataFrame:
        return delimited.quarantined_lines(self.rows("quarantine"))


def stream_line_quarantine(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Classify raw feed lines as they stream in; return the quarantine after the stream."""
    lines = read_table(spark, source_dir, "feed_dump_lines")
    classified_schema = delimited.classify_feed_lines(lines).schema
    state_dir = stream_state_dir(spark, "line_quarantine", source_dir, out_dir)
    load = LineLoad(spark, state_dir, classified_schema)
    incoming = stream_table(spark, source_dir, "feed_dump_lines", lines.schema, max_files_per_trigger)
    run_to_completion(incoming.writeStream.foreachBatch(lambda batch, batch_id: load.load(batch, batch_id)), f"{state_dir}/checkpoint")
    return load.quarantine()
