"""Calendar enrichment of capture and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import utc_date_of
from demandcast.functions import dates
from demandcast.functions.numeric import round_half_up


def add_lookback_dates(captures: DataFrame) -> DataFrame:
    """The observed day and the days one day, one month and one year before it."""
    day = F.col("observed_at").cast("date")
    return captures.select(
        "id",
        day.alias("day"),
        dates.days_before(day, 1).alias("day_before"),
        dates.months_before(day, 1).alias("month_before"),
        dates.months_before(day, 12).alias("year_before"),
    )


def add_period_bounds(captures: DataFrame) -> DataFrame:
    """Previous week (Monday to Sunday), previous month's end, month length, quarter start."""
    day = F.col("observed_at").cast("date")
    week_start = dates.previous_week_start(day)
    return captures.select(
        "id",
        day.alias("day"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        dates.previous_month_end(day).alias("prev_month_end"),
        dates.days_in_month(day).alias("days_in_month"),
        dates.quarter_start(day).alias("quarter_start"),
    )


def normalize_dates(feed: DataFrame) -> DataFrame:
    """Audit texts parsed to timestamps, and the creation time written in one format."""
    created = dates.parse_datetime_text(F.col("created_at"))
    modified = dates.parse_datetime_text(F.col("modified_at"))
    return feed.select("id", created.alias("created"), modified.alias("modified")).withColumn(
        "created_text", dates.format_datetime(F.col("created"))
    )


def decode_epoch_millis(taxonomy: DataFrame) -> DataFrame:
    """Epoch-millisecond ``added_at`` as UTC wall-clock timestamp, date and text."""
    added = dates.epoch_millis_to_ntz(F.col("added_at"))
    return taxonomy.select(
        "id",
        added.alias("added_ts"),
        added.cast("date").alias("added_day"),
        dates.format_datetime(added).alias("added_text"),
    )


def extract_dates(lines: DataFrame) -> DataFrame:
    """First loose date and year-month in each raw line, unvalidated."""
    return lines.select(
        "file",
        "line_no",
        dates.first_loose_date(F.col("line")).alias("first_date"),
        dates.first_loose_year_month(F.col("line")).alias("first_year_month"),
    )


def stamp_run_date(df: DataFrame, run_ts: int) -> DataFrame:
    """Add the run's UTC date, its year, month and day, and its ``yyyyMM/dd`` folder name."""
    run_date = utc_date_of(run_ts)
    day = dates.date_literal(run_date)
    return df.select(
        "*",
        day.alias("run_date"),
        F.year(day).alias("run_year"),
        F.month(day).alias("run_month"),
        F.dayofmonth(day).alias("run_day"),
        F.date_format(day, "yyyyMM/dd").alias("run_dir"),
    )


def round_measures(index: DataFrame, places: int = 2) -> DataFrame:
    """Seasonal ratios with a copy rounded half up to ``places`` decimals."""
    return index.select(
        "segment",
        "month_of_year",
        "season_ratio",
        round_half_up(F.col("season_ratio"), places).alias(f"season_ratio_{places}dp"),
    )
