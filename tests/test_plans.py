"""Physical plans stay native and distributed: no Python evaluation, no cartesian products,
no single-partition exchanges, and filters and projections reach the Parquet scan."""

import contextlib
import datetime as dt
import io
import tempfile

import pytest

from demandcast.plans import calendar as calendar_jobs
from demandcast.plans import cells as cell_jobs
from demandcast.plans import forecast as forecast_jobs
from demandcast.plans import ingest as ingest_jobs
from demandcast.plans import reports as report_jobs
from demandcast.config import ForecastConfig
from demandcast.operators import cells, feeds
from demandcast.session import read_table

LAZY_JOBS = [
    forecast_jobs.trailing_months,
    forecast_jobs.keyword_monthly,
    forecast_jobs.flatten_taxonomy,
    forecast_jobs.tag_volumes,
    forecast_jobs.allocate_shared,
    forecast_jobs.segment_monthly,
    forecast_jobs.forecast_recursive,
    forecast_jobs.reseasonalize,
    forecast_jobs.forecast_backtest,
    calendar_jobs.add_period_bounds,
    calendar_jobs.normalize_dates,
    cell_jobs.cell_get,
    cell_jobs.cell_row_view,
    cell_jobs.cell_qualifiers,
    ingest_jobs.delimited_scan,
    ingest_jobs.text_feed_keyword_monthly,
    report_jobs.feed_overlap_reconciliation,
    report_jobs.feed_duplicate_audit,
    report_jobs.taxonomy_integrity_report,
    report_jobs.segment_month_gaps,
    report_jobs.keyword_name_variants,
    report_jobs.approx_volume_quantiles,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[job.__name__ for job in LAZY_JOBS])
def test_plan_is_native_and_partitioned(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(forecast_jobs.trailing_months(spark, sf001))
    assert "GreaterThanOrEqual(observed_at" in plan and "LessThan(observed_at" in plan


def test_stored_feed_is_read_by_month(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    forecast_jobs.merge_feeds(spark, sf001, out_dir=out)
    stored = spark.read.parquet(f"{out}/merged/snapshot_date=2016-03-15")
    config = ForecastConfig(as_of=dt.date(2016, 3, 15), history_months=2)
    rows = feeds.trailing_months(stored, config)
    assert "PartitionFilters: [isnotnull(observed_month" in plan_text(rows)
    merged = forecast_jobs.stages_for(spark, sf001).merged
    assert rows.count() == feeds.trailing_months(merged, config).count() > 0


def test_projection_prunes_columns(spark, sf001):
    plan = plan_text(ingest_jobs.select_where(spark, sf001))
    assert "ReadSchema: struct<keyword_id:bigint,keyword:string,observed_at:timestamp_ntz,volume:bigint>" in plan
    assert "GreaterThan(volume,1000000)" in plan


def test_version_times_skip_the_merge(spark, sf001):
    plan = plan_text(feeds.flag_superseded(forecast_jobs.stages_for(spark, sf001).merged))
    # One distinct of the merged feed, partial and final: the times per id are taken from the feeds themselves.
    assert plan.count("Keys [7]") == 2


def test_top_k_is_planned_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(ingest_jobs.order_limit(spark, sf001))


def test_version_limits_cut_before_the_shuffle(spark, sf001):
    plan = plan_text(cells.cell_retain_versions(read_table(spark, sf001, "member_cells"), 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_newest_versions_combine_map_side(spark, sf001):
    plan = plan_text(cells.newest_versions(read_table(spark, sf001, "member_cells")))
    assert "partial_max" in plan


def test_broadcast_only_behind_a_size_check(spark):
    from demandcast.operators.joins import join_small

    large = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "BroadcastHashJoin" in plan_text(join_small(large, small, "k"))
        assert "BroadcastHashJoin" not in plan_text(join_small(large, small, "k", max_rows=2))
        assert "BroadcastHashJoin" in plan_text(join_small(large, small, "k", max_rows=2, row_bound=2))
        assert "BroadcastHashJoin" in plan_text(join_small(large, small, "k", max_rows=5, row_bound=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
