"""Incremental feed jobs: merging new captures as they stream in, and keeping monthly sums current.

The merged feed is an append-only table partitioned by observed month
(``yyyy-MM``) and batch id.  A batch's rows are de-duplicated within the
batch and then anti-joined, null-safely on all seven columns, against the
rows earlier batches stored for the same months only, so each batch reads
the partitions it can collide with instead of the whole table.  Late rows
simply land in their old month's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from demandcast.config import DEFAULT_AS_OF, ForecastConfig
from demandcast.operators import feeds
from demandcast.operators.feeds import FEED_COLUMNS
from demandcast.session import read_table
from demandcast.streaming.common import (
    load_once,
    month_key,
    null_safe_match,
    read_or_empty,
    run_to_completion,
    stream_state_dir,
    stream_table,
    write_batch,
)

LOG_PARTITIONS = ["observed_month", "batch_id"]
BASE_BATCH = -1


def _log_schema(feed_schema: StructType) -> StructType:
    fields = [feed_schema[name] for name in FEED_COLUMNS]
    return StructType(fields + [StructField("observed_month", StringType()), StructField("batch_id", LongType())])


class DistinctRowLog:
    """Append-only table of distinct feed rows, partitioned by observed month and batch."""

    def __init__(self, spark: SparkSession, path: str, feed_schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = _log_schema(feed_schema)

    def rows(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def append(self, rows: DataFrame, batch_id: int, first: bool = False) -> DataFrame:
        """Store the rows of ``rows`` not stored by an earlier batch; return the rows stored now.

        Only the month partitions the batch touches are read back, found
        from the batch's distinct months (at most one per calendar month).
        With ``first`` no earlier batch exists, so nothing is read back.
        """
        keyed = rows.select(*FEED_COLUMNS).distinct().withColumn("observed_month", month_key())
        stamp = F.lit(batch_id).cast("long")
        if first:
            write_batch(keyed.withColumn("batch_id", stamp), self.path, LOG_PARTITIONS)
            return self.rows().where(F.col("batch_id") == batch_id).select(*FEED_COLUMNS)
        months = [row[0] for row in keyed.select("observed_month").distinct().collect()]
        wanted = F.col("observed_month").isin([m for m in months if m is not None])
        if None in months:
            wanted = wanted | F.col("observed_month").isNull()
        earlier = self.rows().where(wanted & (F.col("batch_id") < batch_id))
        fresh = keyed.join(earlier, null_safe_match(keyed, earlier, FEED_COLUMNS + ["observed_month"]), "left_anti")
        write_batch(fresh.withColumn("batch_id", stamp), self.path, LOG_PARTITIONS)
        stored = self.rows().where(wanted & (F.col("batch_id") == batch_id))
        return stored.select(*FEED_COLUMNS)


def stream_merge_into(
    spark: SparkSession,
    start_rows: DataFrame,
    incoming: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Merge a stream of feed rows into a table that starts as ``start_rows``; return the table.

    The result after the stream equals the batch merge: one row per distinct
    seven-column tuple.  Restarting with the same ``state_dir`` resumes after
    the last committed batch.
    """
    log = DistinctRowLog(spark, f"{state_dir}/merged", start_rows.schema)
    load_once(spark, f"{state_dir}/loaded", lambda: log.append(start_rows, BASE_BATCH, first=True).count())

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    run_to_completion(incoming.writeStream.foreachBatch(merge_batch), f"{state_dir}/checkpoint")
    return log.rows().select(*FEED_COLUMNS)


def stream_merge_feeds(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stream new-feed captures into the merged feed that starts from the cut legacy feed."""
    old = read_table(spark, source_dir, "volume_feed_old")
    start = feeds.cut_before(old, ForecastConfig().import_cut)
    incoming = stream_table(spark, source_dir, "volume_feed_new", old.schema, max_files_per_trigger)
    state_dir = stream_state_dir(spark, "merge_feeds", source_dir, out_dir)
    return stream_merge_into(spark, start, incoming, state_dir)


def _monthly_schema(feed_schema: StructType) -> StructType:
    return StructType(
        [
            feed_schema["keyword_id"],
            feed_schema["keyword"],
            StructField("volume", LongType()),
            StructField("month", StringType()),
        ]
    )


def stream_monthly_sums(
    spark: SparkSession,
    incoming: DataFrame,
    feed_schema: StructType,
    config: ForecastConfig,
    state_dir: str,
    start_rows: DataFrame | None = None,
) -> DataFrame:
    """Keep keyword monthly sums of a stream of feed rows current; return the sums table.

    Each batch stores its unseen in-window rows in a distinct-row log and
    writes the sums of just those rows; a month's sum is the total over its
    batches.  An exact repeat of a seen row is not counted again, and a row
    arriving months late adds to its month.  Both writes replace the batch's
    own partitions, so a replayed batch changes nothing.  ``start_rows`` are
    counted once, before the first batch.
    """
    log = DistinctRowLog(spark, f"{state_dir}/seen", feed_schema)
    out_path = f"{state_dir}/batch_sums"
    key = ["keyword_id", "keyword"]

    def update(batch: DataFrame, batch_id: int, first: bool = False) -> None:
        stored = log.append(feeds.trailing_months(batch, config), batch_id, first)
        sums = stored.groupBy(*key, month_key().alias("month")).agg(F.sum("volume").alias("volume"))
        write_batch(sums.withColumn("batch_id", F.lit(batch_id).cast("long")), out_path, ["month", "batch_id"])

    def load_start() -> int:
        if start_rows is not None:
            update(start_rows, BASE_BATCH, first=True)
        return BASE_BATCH

    load_once(spark, f"{state_dir}/loaded", load_start)
    run_to_completion(incoming.writeStream.foreachBatch(update), f"{state_dir}/checkpoint")
    month = F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("month")
    sums = read_or_empty(spark, out_path, _monthly_schema(feed_schema))
    return sums.groupBy(*key, month).agg(F.sum("volume").alias("volume"))


def stream_keyword_monthly(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Monthly keyword sums kept current while new-feed captures stream in.

    Starts from the cut legacy feed; each later call adds the captures that
    have arrived in the new feed since.
    """
    config = ForecastConfig(as_of=as_of)
    old = read_table(spark, source_dir, "volume_feed_old")
    incoming = stream_table(spark, source_dir, "volume_feed_new", old.schema, max_files_per_trigger)
    state_dir = stream_state_dir(spark, "keyword_monthly", source_dir, out_dir)
    start = feeds.cut_before(old, config.import_cut)
    return stream_monthly_sums(spark, incoming, old.schema, config, state_dir, start)
