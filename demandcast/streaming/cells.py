"""Incremental cell upserts: applying a stream of puts to the member table.

The table is kept in row-key buckets with two slots each.  A batch merges its
puts with the current slot of the buckets it touches and writes the result to
the other slot, so it reads and writes those buckets only, and a batch cut
short leaves every current slot whole.  A slot's rows carry the batch that
wrote them; the newest slot of a bucket is the current one.  A replayed batch
starts again from the slots of earlier batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from demandcast.operators.cells import CELL_COLUMNS, newest_versions
from demandcast.session import read_table
from demandcast.streaming.common import (
    load_once,
    read_or_empty,
    run_to_completion,
    stream_state_dir,
    stream_table,
    write_batch,
)

BASE_BATCH = -1
CELLS_PER_BUCKET = 1_000_000
SLOT = ["bucket", "slot"]


class BucketedCells:
    """The newest version of every cell, in ``buckets`` row-key buckets."""

    def __init__(self, spark: SparkSession, path: str, cell_schema: StructType, buckets: int):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        added = [StructField("batch_id", LongType()), StructField("bucket", IntegerType()), StructField("slot", IntegerType())]
        self.schema = StructType([cell_schema[name] for name in CELL_COLUMNS] + added)

    def _slots(self, before: int | None = None) -> dict[int, int]:
        """Current slot of each bucket, as of the batches before ``before``; reads only the batch column."""
        rows = read_or_empty(self.spark, self.path, self.schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        written = rows.groupBy(*SLOT).agg(F.max("batch_id").alias("batch_id"))
        newest = written.groupBy("bucket").agg(F.max_by("slot", "batch_id").alias("slot"))
        return {row["bucket"]: row["slot"] for row in newest.collect()}

    def _read(self, slots: dict[int, int]) -> DataFrame:
        """Cells of the given slots; the condition is on partition columns, so other slots are not read."""
        first, second = ([b for b, slot in slots.items() if slot == n] for n in (0, 1))
        wanted = _in_slot(first, 0) | _in_slot(second, 1)
        return read_or_empty(self.spark, self.path, self.schema).where(wanted).select(*CELL_COLUMNS)

    def current(self) -> DataFrame:
        return self._read(self._slots())

    def apply(self, puts: DataFrame, batch_id: int) -> None:
        """Merge a batch of puts into the buckets it touches."""
        bucket = F.pmod(F.xxhash64("row_key"), F.lit(self.buckets)).cast("int")
        puts = puts.select(*CELL_COLUMNS)
        touched = {row[0] for row in puts.select(bucket).distinct().collect()}
        slots = {b: slot for b, slot in self._slots(before=batch_id).items() if b in touched}
        merged = newest_versions(self._read(slots).unionByName(puts)).select(
            *CELL_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"), bucket.alias("bucket")
        )
        to_second = F.col("bucket").isin([b for b, slot in slots.items() if slot == 0])
        write_batch(merged.withColumn("slot", F.when(to_second, 1).otherwise(0)), self.path, SLOT)


def _in_slot(buckets: list[int], slot: int) -> Column:
    return F.col("bucket").isin(buckets) & (F.col("slot") == slot)


def stream_cell_upsert(
    spark: SparkSession,
    source_dir: str,
    buckets: int | None = None,
    max_files_per_trigger: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``member_puts``, read as a stream, to ``member_cells``; return the current table.

    ``buckets`` is fixed by the first run and kept with the state; by default
    there is one for every ``CELLS_PER_BUCKET`` cells, and at least eight.
    """
    cells = read_table(spark, source_dir, "member_cells")
    state_dir = stream_state_dir(spark, "cell_upsert", source_dir, out_dir)
    table = partial(BucketedCells, spark, f"{state_dir}/cells", cells.schema)

    def load() -> int:
        count = buckets or max(8, cells.count() // CELLS_PER_BUCKET)
        table(count).apply(cells, BASE_BATCH)
        return count

    stored = table(load_once(spark, f"{state_dir}/loaded", load))
    incoming = stream_table(spark, source_dir, "member_puts", cells.schema, max_files_per_trigger)
    run_to_completion(incoming.writeStream.foreachBatch(stored.apply), f"{state_dir}/checkpoint")
    return stored.current()
