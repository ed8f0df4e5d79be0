"""Streaming jobs over several micro-batches equal their batch counterparts, also across restarts."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandcast.config import ForecastConfig
from demandcast.operators import cells as cell_ops
from demandcast.operators import feeds
from demandcast.plans.forecast import ForecastStages
from demandcast.session import read_table
from demandcast.sources import delimited
from demandcast.streaming import cells as cell_streams
from demandcast.streaming import feeds as feed_streams
from demandcast.streaming import lines as line_streams
from demandcast.streaming.feeds import DistinctRowLog
from oracle import _norm

STREAMED = {"volume_feed_new": "id", "member_puts": "seq", "feed_dump_lines": "line_no"}


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _copy_tables(spark, source, target, parts, keep_parts=None):
    """Copy every table; streamed tables are split into ``parts`` files, of which ``keep_parts`` are written."""
    for name in ["volume_feed_old", "volume_feed_new", "taxonomy", "segment_renames", "member_cells", "member_puts", "feed_dump_lines"]:
        df = read_table(spark, source, name)
        if name in STREAMED:
            bucket = F.pmod(F.xxhash64(STREAMED[name]), F.lit(parts))
            for part in range(parts if keep_parts is None else keep_parts):
                df.where(bucket == part).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
        else:
            df.write.parquet(f"{target}/{name}.parquet")


@pytest.fixture(scope="module")
def source(odd_dir):
    return odd_dir


def test_merge_stream_in_batches_equals_batch_merge(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, source, f"{work}/in", parts=4)
    streamed = feed_streams.stream_merge_feeds(spark, f"{work}/in", max_files_per_trigger=1, out_dir=f"{work}/state")
    expected = ForecastStages.from_tables(spark, source).merged
    assert _rows(streamed) == _rows(expected)


def test_merge_stream_resumes_after_restart(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, source, f"{work}/in", parts=4, keep_parts=2)
    first = feed_streams.stream_merge_feeds(spark, f"{work}/in", max_files_per_trigger=1, out_dir=f"{work}/state").count()
    full = read_table(spark, source, "volume_feed_new")
    bucket = F.pmod(F.xxhash64("id"), F.lit(4))
    for part in (2, 3):
        full.where(bucket == part).coalesce(1).write.mode("append").parquet(f"{work}/in/volume_feed_new.parquet")
    streamed = feed_streams.stream_merge_feeds(spark, f"{work}/in", max_files_per_trigger=1, out_dir=f"{work}/state")
    expected = ForecastStages.from_tables(spark, source).merged
    assert first <= streamed.count()
    assert _rows(streamed) == _rows(expected)


def test_replayed_batch_changes_nothing(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    new = read_table(spark, source, "volume_feed_new")
    log = DistinctRowLog(spark, f"{work}/log", new.schema)
    log.append(new, 0)
    once = _rows(log.rows())
    log.append(new, 0)
    log.append(new, 1)
    assert _rows(log.rows()) == once


def test_monthly_sums_stream_counts_each_row_once(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stages = ForecastStages.from_tables(spark, source)
    merged = stages.merged
    # Every merged row arrives twice, in different batches, to show repeats are not counted again.
    doubled = merged.unionByName(merged)
    bucket = F.pmod(F.xxhash64(*feeds.FEED_COLUMNS), F.lit(3))
    for part in range(3):
        doubled.where(bucket == part).write.mode("append").parquet(f"{work}/merged")
    incoming = spark.readStream.schema(merged.schema).option("maxFilesPerTrigger", 2).parquet(f"{work}/merged")
    sums = feed_streams.stream_monthly_sums(spark, incoming, merged.schema, ForecastConfig(), f"{work}/state")
    assert _rows(sums) == _rows(stages.keyword_monthly)


def test_cell_stream_equals_batch_upsert(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, source, f"{work}/in", parts=3)
    streamed = cell_streams.stream_cell_upsert(spark, f"{work}/in", buckets=4, max_files_per_trigger=1, out_dir=f"{work}/state")
    expected = cell_ops.cell_upsert(read_table(spark, source, "member_cells"), read_table(spark, source, "member_puts"))
    assert _rows(streamed) == _rows(expected)


def test_line_stream_equals_batch_quarantine(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, source, f"{work}/in", parts=3)
    state = f"{work}/state"
    streamed = line_streams.stream_line_quarantine(spark, f"{work}/in", max_files_per_trigger=1, out_dir=state)
    again = line_streams.stream_line_quarantine(spark, f"{work}/in", max_files_per_trigger=1, out_dir=state)
    classified = delimited.classify_feed_lines(read_table(spark, source, "feed_dump_lines"))
    assert _rows(streamed) == _rows(again) == _rows(delimited.quarantined_lines(classified))


def test_monthly_sums_take_in_captures_that_arrive_later(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, source, f"{work}/in", parts=2, keep_parts=1)
    feed_streams.stream_keyword_monthly(spark, f"{work}/in", out_dir=f"{work}/state")
    later = read_table(spark, source, "volume_feed_new").where(F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    later.write.mode("append").parquet(f"{work}/in/volume_feed_new.parquet")
    sums = feed_streams.stream_keyword_monthly(spark, f"{work}/in", out_dir=f"{work}/state")
    assert _rows(sums) == _rows(ForecastStages.from_tables(spark, source).keyword_monthly)


def test_streams_repeat_a_first_load_that_was_cut_short(spark, source):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cells = read_table(spark, source, "member_cells")
    half = cells.where(F.pmod(F.xxhash64("row_key"), F.lit(2)) == 0)
    cell_streams.BucketedCells(spark, f"{work}/cells/cells", cells.schema, 512).apply(half, cell_streams.BASE_BATCH)
    streamed = cell_streams.stream_cell_upsert(spark, source, buckets=512, out_dir=f"{work}/cells")
    assert _rows(streamed) == _rows(cell_ops.cell_upsert(cells, read_table(spark, source, "member_puts")))

    start = feeds.cut_before(read_table(spark, source, "volume_feed_old"), ForecastConfig().import_cut)
    DistinctRowLog(spark, f"{work}/feeds/merged", start.schema).append(start.limit(20), feed_streams.BASE_BATCH, first=True)
    merged = feed_streams.stream_merge_feeds(spark, source, out_dir=f"{work}/feeds")
    assert _rows(merged) == _rows(ForecastStages.from_tables(spark, source).merged)
