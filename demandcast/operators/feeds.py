"""Keyword search-volume feeds: import cut, merge, trailing window and monthly sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import ForecastConfig
from demandcast.functions.dates import month_start, ntz_literal, parse_datetime_text

# Columns of a volume feed, in file order.
FEED_COLUMNS = ["id", "keyword_id", "keyword", "observed_at", "volume", "created_at", "modified_at"]

# Month of ``observed_at``, by which stored feeds are split.
OBSERVED_MONTH = "observed_month"


def with_observed_month(feed: DataFrame) -> DataFrame:
    """The feed with the month that its stored form is split by."""
    return feed.withColumn(OBSERVED_MONTH, month_start(F.col("observed_at")))


def cut_before(feed: DataFrame, cut: dt.date) -> DataFrame:
    """Captures observed before ``cut``; a null ``observed_at`` is cut too."""
    return feed.where(F.col("observed_at") < ntz_literal(cut))


def merge_feeds(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct union of two feeds on all seven columns, null equal to null.

    Rows that differ anywhere, even only in ``id`` or an audit time, all
    stay.  The aggregation behind ``distinct`` is partial, so repeated rows
    collapse before the shuffle however hot one key is.
    """
    return old.select(*FEED_COLUMNS).unionByName(new.select(*FEED_COLUMNS)).distinct()


def flag_superseded(merged: DataFrame) -> DataFrame:
    """Add ``superseded``: whether the feed holds a later version of the same capture.

    Versions of a capture share its ``id``; a missing or unreadable
    ``modified_at`` is earlier than any time.  Rows that share the latest time
    all stay current, and so do rows without an id.  Only ids with different
    times take part in the join, so a hot id or many unrevised captures cost
    no more than their partial aggregation.  Exact copies change none of the
    aggregates per id, so the planner takes the times straight from the feeds
    and leaves out the merge's ``distinct`` there.
    """
    time = F.col("_time")
    timed = merged.withColumn("_time", parse_datetime_text(F.col("modified_at")))
    times = timed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(time).alias("_latest"), F.min(time).alias("_first"), F.bool_or(time.isNull()).alias("_unknown")
    )
    revised = times.where((F.col("_first") < F.col("_latest")) | (F.col("_latest").isNotNull() & F.col("_unknown")))
    flagged = timed.join(revised.select("id", "_latest"), "id", "left")
    older = F.col("_latest").isNotNull() & (time.isNull() | (time < F.col("_latest")))
    return flagged.withColumn("superseded", older).drop("_latest", "_time")


def trailing_months(feed: DataFrame, config: ForecastConfig) -> DataFrame:
    """Rows observed in the ``history_months`` full months before the as-of month.

    The bounds are literals, so the predicate reaches the Parquet scan; of a
    feed stored by observed month only the window's months are read.
    """
    if OBSERVED_MONTH in feed.columns:
        month = F.col(OBSERVED_MONTH)
        feed = feed.where((month >= F.lit(config.window_start)) & (month < F.lit(config.window_end))).drop(OBSERVED_MONTH)
    return feed.where(
        (F.col("observed_at") >= ntz_literal(config.window_start))
        & (F.col("observed_at") < ntz_literal(config.window_end))
    )


def keyword_monthly(window_rows: DataFrame) -> DataFrame:
    """Sum volume per keyword id, exact keyword spelling and calendar month."""
    return (
        window_rows.groupBy("keyword_id", "keyword", month_start(F.col("observed_at")).alias("month"))
        .agg(F.sum("volume").alias("volume"))
    )
