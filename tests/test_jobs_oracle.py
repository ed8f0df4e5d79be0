"""Cell, calendar, ingestion, report and run jobs equal their reference SQL in DuckDB."""

import os

import pytest

from demandcast.plans import calendar as calendar_jobs
from demandcast.plans import calendar_sql
from demandcast.plans import forecast_sql
from demandcast.plans import cells as cell_jobs
from demandcast.plans import cells_sql
from demandcast.plans import evaluation as evaluation_jobs
from demandcast.plans import evaluation_sql
from demandcast.plans import ingest as ingest_jobs
from demandcast.plans import ingest_sql
from demandcast.plans import reports as report_jobs
from demandcast.plans import reports_sql
from demandcast.plans import runs as run_jobs
from demandcast.plans import runs_sql
from oracle import assert_same_rows

JOBS = [
    (calendar_jobs.add_lookback_dates, calendar_sql.LOOKBACK_DATES_SQL),
    (calendar_jobs.add_period_bounds, calendar_sql.PERIOD_BOUNDS_SQL),
    (calendar_jobs.normalize_dates, calendar_sql.PARSED_AUDIT_TIMES_SQL),
    (calendar_jobs.decode_epoch_millis, calendar_sql.DECODED_ADDED_TIMES_SQL),
    (calendar_jobs.extract_dates, calendar_sql.FIRST_LOOSE_DATES_SQL),
    (calendar_jobs.round_measures, calendar_sql.ROUNDED_SEASON_RATIOS_SQL),
    (calendar_jobs.stamp_run_date, calendar_sql.STAMPED_FINAL_FORECAST_SQL),
    (cell_jobs.cell_upsert, cells_sql.UPSERTED_CELLS_SQL),
    (cell_jobs.cell_get, cells_sql.MEMBER_PROVINCE_BIRTHDAY_SQL),
    (cell_jobs.cell_prefix_scan, cells_sql.PREFIX_SCAN_CELLS_SQL),
    (cell_jobs.cell_qualifiers, cells_sql.ADDRESS_QUALIFIERS_SQL),
    (cell_jobs.cell_retain_versions, cells_sql.NEWEST_THREE_VERSIONS_SQL),
    (cell_jobs.cell_drop_family, cells_sql.CELLS_WITHOUT_CONTACT_SQL),
    (cell_jobs.cell_snapshot_as_of, cells_sql.CELLS_AS_OF_END_2015_SQL),
    (cell_jobs.cell_row_view, cells_sql.CURRENT_ROW_MAPS_SQL),
    (cell_jobs.cell_change_history, cells_sql.CELL_CHANGES_SQL),
    (evaluation_jobs.segment_forecast_accuracy_trend, evaluation_sql.ACCURACY_TREND_SQL),
    (evaluation_jobs.forecast_revision_impact, evaluation_sql.REVISION_IMPACT_SQL),
    (ingest_jobs.jdbc_snapshot, ingest_sql.OLD_FEED_SNAPSHOT_SQL),
    (ingest_jobs.delimited_scan, ingest_sql.DELIMITED_FEED_FIELDS_SQL),
    (ingest_jobs.field_count_profile, ingest_sql.FIELD_COUNT_PROFILE_SQL),
    (ingest_jobs.trim_columns, ingest_sql.TRIMMED_TAXONOMY_SQL),
    (ingest_jobs.named_view, ingest_sql.SOURCE_NAMED_NEW_FEED_SQL),
    (ingest_jobs.delimited_sink, ingest_sql.NEW_FEED_TEXT_LINES_SQL),
    (ingest_jobs.feed_lines_quarantine, ingest_sql.QUARANTINED_FEED_LINES_SQL),
    (ingest_jobs.text_feed_keyword_monthly, ingest_sql.TEXT_FEED_KEYWORD_MONTHLY_SQL),
    (ingest_jobs.select_where, ingest_sql.BIG_NEW_FEED_CAPTURES_SQL),
    (ingest_jobs.order_limit, ingest_sql.TOP_100_NEW_FEED_CAPTURES_SQL),
    (run_jobs.publish_run, runs_sql.PUBLISHED_ROW_COUNTS_SQL),
    (run_jobs.nightly_forecast_run, runs_sql.NIGHTLY_PUBLISHED_FORECAST_SQL),
    (run_jobs.forecast_run_compare, runs_sql.RUN_COMPARISON_SQL),
    (run_jobs.delimited_forecast_run, runs_sql.TEXT_FORECAST_SQL),
    (report_jobs.late_arrival_report, reports_sql.LATE_ARRIVALS_PER_MONTH_SQL),
    (report_jobs.feed_overlap_reconciliation, reports_sql.FEED_RECONCILIATION_SQL),
    (report_jobs.feed_duplicate_audit, reports_sql.FEED_DUPLICATES_SQL),
    (report_jobs.segment_yoy_growth, reports_sql.SEGMENT_YOY_GROWTH_SQL),
    (report_jobs.segment_share_of_search, reports_sql.SEGMENT_SHARE_OF_SEARCH_SQL),
    (report_jobs.segment_top_keywords, reports_sql.SEGMENT_TOP_TEN_KEYWORDS_SQL),
    (report_jobs.segment_rising_keywords, reports_sql.RISING_KEYWORDS_SQL),
    (report_jobs.segment_month_gaps, reports_sql.SEGMENT_MONTH_GAPS_SQL),
    (report_jobs.orphan_volume_report, reports_sql.ORPHAN_KEYWORD_VOLUME_SQL),
    (report_jobs.taxonomy_integrity_report, reports_sql.TAXONOMY_INTEGRITY_SQL),
    (report_jobs.allocation_loss_report, reports_sql.ALLOCATION_LOSS_SQL),
    (report_jobs.keyword_sharing_history, reports_sql.KEYWORD_SHARING_HISTORY_SQL),
    (report_jobs.keyword_name_variants, reports_sql.KEYWORD_SPELLING_VARIANTS_SQL),
    (report_jobs.subsegment_monthly, reports_sql.SUBSEGMENT_MONTHLY_SQL),
    (report_jobs.segment_seasonality_strength, reports_sql.SEASONALITY_STRENGTH_SQL),
    (report_jobs.subsegment_share_of_segment, reports_sql.SUBSEGMENT_SHARE_SQL),
    (report_jobs.keyword_capture_gaps, reports_sql.KEYWORD_CAPTURE_GAPS_SQL),
    (report_jobs.segment_forecast_bands, forecast_sql.FORECAST_BANDS_SQL),
    (report_jobs.keyword_forecast, reports_sql.KEYWORD_FORECAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, scale, job, reference):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, source), reference, source)
