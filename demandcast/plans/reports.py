"""Report jobs: feed quality, taxonomy integrity, allocation effects and segment analytics.

Each function takes ``(spark, source_dir)`` and returns one report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from demandcast.config import DEFAULT_AS_OF
from demandcast.operators import feeds, forecast, reports
from demandcast.plans.forecast import stages_for
from demandcast.session import read_table


def late_arrival_report(spark: SparkSession, source_dir: str):
    """Merged-feed captures recorded more than 30 days after their day, per month."""
    return reports.late_arrival_report(stages_for(spark, source_dir).merged)


def feed_overlap_reconciliation(spark: SparkSession, source_dir: str):
    """Old, new and merged feeds reconciled month by month."""
    stages = stages_for(spark, source_dir)
    old = feeds.cut_before(stages.old_feed, stages.config.import_cut)
    return reports.feed_overlap_reconciliation(old, stages.new_feed)


def feed_duplicate_audit(spark: SparkSession, source_dir: str):
    """Exact repeats and conflicting versions of row ids in each raw feed."""
    return reports.feed_duplicate_audit(
        {"old": read_table(spark, source_dir, "volume_feed_old"), "new": read_table(spark, source_dir, "volume_feed_new")}
    )


def segment_yoy_growth(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Year-over-year change of each segment's monthly volume."""
    return reports.segment_yoy_growth(stages_for(spark, source_dir, as_of).series)


def segment_share_of_search(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Each segment's share of the month's total search volume."""
    return reports.segment_share_of_search(stages_for(spark, source_dir, as_of).series)


def segment_top_keywords(spark: SparkSession, source_dir: str, k: int = 10, as_of: dt.date = DEFAULT_AS_OF):
    """Top keywords by allocated volume in each segment."""
    return reports.segment_top_keywords(stages_for(spark, source_dir, as_of).recombined, k)


def segment_rising_keywords(spark: SparkSession, source_dir: str, k: int = 10, as_of: dt.date = DEFAULT_AS_OF):
    """Keywords whose volume grew most over the last year in each segment."""
    stages = stages_for(spark, source_dir, as_of)
    return reports.segment_rising_keywords(stages.recombined, stages.config.window_end, k)


def segment_month_gaps(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Months missing inside each segment's series."""
    return reports.segment_month_gaps(stages_for(spark, source_dir, as_of).series)


def orphan_volume_report(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Keyword volume lost for want of a complete taxonomy path."""
    stages = stages_for(spark, source_dir, as_of)
    return reports.orphan_volume_report(stages.keyword_monthly, stages.paths)


def taxonomy_integrity_report(spark: SparkSession, source_dir: str):
    """Orphan, childless and cut-off taxonomy nodes."""
    return reports.taxonomy_integrity_report(read_table(spark, source_dir, "taxonomy"))


def allocation_loss_report(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Shared volume dropped with weightless segments or lost to truncation, per month."""
    stages = stages_for(spark, source_dir, as_of)
    return reports.allocation_loss_report(stages.shared, stages.weighted, stages.allocated)


def keyword_sharing_history(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Months each keyword name was shared or exclusive."""
    return reports.keyword_sharing_history(stages_for(spark, source_dir, as_of).counted)


def keyword_name_variants(spark: SparkSession, source_dir: str):
    """Keyword ids with several spellings in the merged feed."""
    return reports.keyword_name_variants(stages_for(spark, source_dir).merged)


def subsegment_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Keyword volume per subsegment and month, before allocation."""
    return reports.subsegment_monthly(stages_for(spark, source_dir, as_of).tagged)


def approx_distinct_keywords(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Estimated distinct keywords per segment and month."""
    return reports.approx_distinct_keywords(stages_for(spark, source_dir, as_of).collapsed)


def approx_volume_quantiles(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Approximate median and 90th percentile of keyword monthly volume per segment."""
    return reports.approx_volume_quantiles(stages_for(spark, source_dir, as_of).collapsed)


def segment_seasonality_strength(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Peak and trough month of year and seasonal amplitude per segment."""
    return reports.segment_seasonality_strength(stages_for(spark, source_dir, as_of).index)


def subsegment_share_of_segment(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Each subsegment's share of its segment's tagged keyword volume per month."""
    return reports.subsegment_share_of_segment(reports.subsegment_monthly(stages_for(spark, source_dir, as_of).tagged))


def keyword_capture_gaps(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Months missing inside each keyword spelling's captured span."""
    return reports.keyword_capture_gaps(stages_for(spark, source_dir, as_of).keyword_monthly)


def segment_forecast_bands(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Forecast volumes with a band from each segment's backtest error."""
    stages = stages_for(spark, source_dir, as_of)
    backtest = forecast.forecast_backtest(stages.trend, stages.config.window, stages.config.horizon)
    return reports.segment_forecast_bands(stages.final, backtest, stages.segment_bound)


def keyword_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Six-month recursive-mean forecast of allocated volume per segment keyword."""
    return reports.keyword_forecast(stages_for(spark, source_dir, as_of).recombined)
