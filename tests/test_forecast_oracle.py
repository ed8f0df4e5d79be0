"""Every forecast stage equals its reference SQL run in DuckDB, on clean and on odd data."""

import os

import pytest

from demandcast.plans import forecast as jobs
from demandcast.plans import forecast_sql as sql
from oracle import assert_same_rows

STAGES = [
    (jobs.merge_feeds, sql.MERGED_FEED_SQL),
    (jobs.trailing_months, sql.TRAILING_WINDOW_ROWS_SQL),
    (jobs.keyword_monthly, sql.KEYWORD_MONTHLY_VOLUME_SQL),
    (jobs.taxonomy_levels, sql.TAXONOMY_LEVELS_SQL),
    (jobs.rename_segments, sql.SEGMENT_REPORTING_NAMES_SQL),
    (jobs.flatten_taxonomy, sql.TAXONOMY_PATHS_SQL),
    (jobs.tag_volumes, sql.TAGGED_VOLUMES_SQL),
    (jobs.segment_keyword_max, sql.SEGMENT_KEYWORD_MAX_SQL),
    (jobs.keyword_multiplicity, sql.KEYWORD_MULTIPLICITY_SQL),
    (jobs.split_shared_exclusive, sql.SHARED_EXCLUSIVE_FLAGS_SQL),
    (jobs.segment_weights, sql.SEGMENT_WEIGHTS_SQL),
    (jobs.attach_weights, sql.WEIGHTED_SHARED_ROWS_SQL),
    (jobs.allocate_shared, sql.ALLOCATED_SHARES_SQL),
    (jobs.recombine_volumes, sql.RECOMBINED_VOLUMES_SQL),
    (jobs.segment_monthly, sql.SEGMENT_SERIES_SQL),
    (jobs.seasonal_index, sql.SEASONAL_INDEX_SQL),
    (jobs.deseasonalize, sql.TREND_SQL),
    (jobs.last_n_months, sql.LAST_TWELVE_TREND_ROWS_SQL),
    (jobs.forecast_next_month, sql.NEXT_MONTH_FORECAST_SQL),
    (jobs.forecast_recursive, sql.RECURSIVE_FORECAST_SQL),
    (jobs.trend_timeline, sql.TREND_TIMELINE_SQL),
    (jobs.reseasonalize, sql.FINAL_FORECAST_SQL),
    (jobs.demand_forecast, sql.FINAL_FORECAST_SQL),
    (jobs.forecast_backtest, sql.BACKTEST_ERRORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", STAGES, ids=[job.__name__ for job, _ in STAGES])
def test_stage_matches_reference_sql(spark, scale, job, reference):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = assert_same_rows(job(spark, source), reference, source)
    assert rows > 0


def test_ordered_export_is_in_total_order(spark, sf0001):
    df = jobs.ordered_export(spark, sf0001)
    assert_same_rows(df.orderBy("row_no"), sql.ORDERED_FINAL_FORECAST_SQL + " ORDER BY row_no", sf0001, ordered=True)


@pytest.mark.parametrize("time_zone,ansi", [("Asia/Tokyo", "false"), ("America/Los_Angeles", "true")])
def test_forecast_ignores_session_zone_and_ansi_mode(spark, sf0001, time_zone, ansi):
    saved = {key: spark.conf.get(key) for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", time_zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert_same_rows(jobs.demand_forecast(spark, sf0001, work_dir=None), sql.FINAL_FORECAST_SQL, sf0001)
        assert_same_rows(jobs.keyword_monthly(spark, sf0001), sql.KEYWORD_MONTHLY_VOLUME_SQL, sf0001)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
