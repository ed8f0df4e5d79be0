"""Calendar enrichment jobs over the feeds, the taxonomy and the forecast.

Each function takes ``(spark, source_dir)`` and returns one enriched table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from demandcast.config import DEFAULT_RUN_TS, utc_date_of
from demandcast.operators import calendar
from demandcast.plans.forecast import stages_for, demand_forecast
from demandcast.session import read_table


def add_lookback_dates(spark: SparkSession, source_dir: str):
    """New-feed captures with the dates one day, month and year before their day."""
    return calendar.add_lookback_dates(read_table(spark, source_dir, "volume_feed_new"))


def add_period_bounds(spark: SparkSession, source_dir: str):
    """New-feed captures with previous-week, previous-month, month-length and quarter bounds."""
    return calendar.add_period_bounds(read_table(spark, source_dir, "volume_feed_new"))


def normalize_dates(spark: SparkSession, source_dir: str):
    """Legacy-feed audit texts parsed and rewritten in one format."""
    return calendar.normalize_dates(read_table(spark, source_dir, "volume_feed_old"))


def decode_epoch_millis(spark: SparkSession, source_dir: str):
    """Taxonomy epoch-millisecond times as UTC timestamps, dates and text."""
    return calendar.decode_epoch_millis(read_table(spark, source_dir, "taxonomy"))


def extract_dates(spark: SparkSession, source_dir: str):
    """First loose date and year-month of every raw feed line."""
    return calendar.extract_dates(read_table(spark, source_dir, "feed_dump_lines"))


def round_measures(spark: SparkSession, source_dir: str):
    """Seasonal ratios rounded half up to two places."""
    return calendar.round_measures(stages_for(spark, source_dir).index)


def stamp_run_date(spark: SparkSession, source_dir: str, run_ts: int = DEFAULT_RUN_TS, work_dir=None):
    """Final forecast of the run's date, stamped with that date, its parts and folder name."""
    final = demand_forecast(spark, source_dir, as_of=utc_date_of(run_ts), work_dir=work_dir)
    return calendar.stamp_run_date(final, run_ts)
