"""A segment without a name is a segment like any other: joins on segments match it."""

import datetime as dt
import tempfile

import pytest

from builders import feed, renames, taxonomy
from demandcast.config import ForecastConfig
from demandcast.operators import reports
from demandcast.plans.forecast import ForecastStages
from demandcast.plans.runs import forecast_run_compare

TREE = [(1, 47, "0", None, "1"), (2, 48, "1", "D", "2"), (3, 49, "2", "k", "3")]
ROWS = [(1, 3, "k", "2014-05-01", 10), (2, 3, "k", "2015-05-01", 30), (3, 3, "k", "2015-07-01", 20)]
MAY_14, MAY_15, JULY_15 = dt.date(2014, 5, 1), dt.date(2015, 5, 1), dt.date(2015, 7, 1)


@pytest.fixture(scope="module")
def stages(spark, scratch_dir):
    return ForecastStages(
        feed(spark, []), feed(spark, ROWS), taxonomy(spark, TREE), renames(spark, []),
        ForecastConfig(as_of=dt.date(2015, 12, 3)), work_dir=f"{scratch_dir}/unnamed",
    )


def test_trend_uses_its_seasonal_ratios(stages):
    trend = {(r.segment, r.month): (r.season_ratio, r.trend) for r in stages.trend.collect()}
    assert trend == {(None, MAY_14): (1.0, 10), (None, MAY_15): (1.0, 30), (None, JULY_15): (1.0, 20)}


def test_growth_finds_the_year_before(stages):
    growth = {r.month: (r.prev_year_volume, r.growth) for r in reports.segment_yoy_growth(stages.series).collect()}
    assert growth == {MAY_14: (None, None), MAY_15: (10, 2.0), JULY_15: (None, None)}


def test_only_missing_months_are_gaps(stages):
    gaps = sorted(r.month for r in reports.segment_month_gaps(stages.series).collect())
    assert gaps == [dt.date(2014, m, 1) for m in range(6, 13)] + [dt.date(2015, m, 1) for m in (1, 2, 3, 4, 6)]


def test_two_runs_meet_in_one_row_a_month(spark, stages):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in [
        ("volume_feed_old", stages.old_feed), ("volume_feed_new", stages.new_feed),
        ("taxonomy", stages.taxonomy_rows), ("segment_renames", stages.renames),
    ]:
        table.write.parquet(f"{source}/{name}.parquet")
    rows = forecast_run_compare(spark, source).collect()
    # Both runs see the same three months and forecast the same six.
    assert len(rows) == len({r.month for r in rows}) == 9
    assert {r.change for r in rows} == {0}


def test_empty_feed_is_audited_with_zeros(stages):
    audit = reports.feed_duplicate_audit({"old": stages.old_feed, "new": stages.new_feed})
    assert {tuple(r) for r in audit.collect()} == {("old", 0, 0, 0, 0), ("new", 3, 3, 3, 0)}


def test_saved_stages_do_not_read_the_feeds_again(spark, stages, scratch_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stages.new_feed.write.parquet(f"{source}/new")
    saved = ForecastStages(
        stages.old_feed, spark.read.parquet(f"{source}/new"), stages.taxonomy_rows, stages.renames,
        stages.config, work_dir=f"{scratch_dir}/saved",
    )
    saved.keep_tagged = True
    assert not [name for name, table in saved.stage_tables().items() if table.inputFiles()]
