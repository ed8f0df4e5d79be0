"""Jobs that judge the forecast, on hand-written rows: revisions, model without foresight, long cell histories."""

import datetime as dt
import tempfile

import pytest

from builders import cells, feed, renames, taxonomy
from demandcast.operators import allocation
from demandcast.operators.cells import cell_change_history
from demandcast.operators.feeds import flag_superseded, merge_feeds
from demandcast.plans import evaluation, forecast, runs

TREE = [
    (1, 47, "0", "Shoes", "1"), (2, 48, "1", "D", "2"), (3, 49, "2", "boots", "3"), (6, 49, "2", "both", "6"),
    (4, 47, "0", None, "4"), (5, 48, "4", "E", "5"), (7, 49, "5", "hats", "7"), (8, 49, "5", "both", "8"),
]


def tables(spark, rows):
    """A folder of input tables with the given new-feed rows."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in [
        ("volume_feed_old", feed(spark, [])), ("volume_feed_new", feed(spark, rows)),
        ("taxonomy", taxonomy(spark, TREE)), ("segment_renames", renames(spark, [])),
    ]:
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def monthly_rows(first, last, volume=lambda n: 100 + 10 * (n % 12)):
    """One capture a month of the exclusive keyword of each segment."""
    out = []
    for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        day = f"{n // 12}-{n % 12 + 1:02d}-05"
        out += [(2 * n, 3, "boots", day, volume(n)), (2 * n + 1, 7, "hats", day, 3 * volume(n))]
    return out


def test_shared_keyword_of_the_segment_without_a_name_is_allocated(spark):
    rows = [(1, 3, "boots", "2015-05-01", 30), (2, 7, "hats", "2015-05-01", 10), (3, 6, "both", "2015-06-01", 8), (4, 8, "both", "2015-06-01", 8)]
    shares = {r.segment: r.allocated for r in forecast.allocate_shared(spark, tables(spark, rows)).collect()}
    # Weights 30 and 10: three quarters and one quarter of each row's 8 searches.
    assert shares == {"Shoes": 6, None: 2}


def version(ident, modified):
    return (ident, 3, "boots", dt.datetime(2015, 5, 1), 10, None, modified)


def test_newest_versions_stay_with_ties(spark):
    times = ["2015-01-01 00:00:00.0", "2015-01-02 00:00:00", "2015-01-02 00:00:00.0", "soon", None]
    rows = [version(1, t) for t in times] + [version(2, None), version(2, "soon"), version(3, times[0])]
    flagged = flag_superseded(feed(spark, rows)).collect()
    current = sorted((r.id, r.modified_at or "") for r in flagged if not r.superseded)
    assert current == [(1, times[1]), (1, times[2]), (2, ""), (2, "soon"), (3, times[0])]
    assert len(flagged) == len(rows)


def test_copies_and_rows_without_an_id_stay_current(spark):
    times = ["2015-01-01 00:00:00", "2015-01-02 00:00:00", None]
    old = feed(spark, [version(1, times[0]), version(1, times[1]), version(2, None), version(None, times[0])])
    new = feed(spark, [version(1, times[1]), version(1, times[1]), version(2, None), version(None, times[1]), version(None, None)])
    flagged = flag_superseded(merge_feeds(old, new))
    assert flagged.columns == [*old.columns, "superseded"]
    found = {(r.id, r.modified_at): r.superseded for r in flagged.collect()}
    assert found == {(1, times[0]): True, (1, times[1]): False, (2, None): False, **{(None, t): False for t in times}}
    assert flagged.count() == len(found)


def test_revised_capture_counts_once(spark):
    rows = monthly_rows(dt.date(2015, 3, 1), dt.date(2016, 2, 1), lambda n: 120)
    rows += [(9, 3, "boots", dt.datetime(2016, 2, 1), 1000, None, "2016-02-02 00:00:00"), (9, 3, "boots", dt.datetime(2016, 2, 1), 7, None, "2016-02-03 00:00:00")]
    found = {(r.segment, r.month, r.flag_all): (r.volume_all, r.volume_newest, r.change) for r in evaluation.forecast_revision_impact(spark, tables(spark, rows)).collect()}
    february = found["Shoes", dt.date(2016, 2, 1), "actual"]
    # The final forecast is truncated twice, so it may fall one short of the observed sum.
    assert 1126 <= february[0] <= 1127 and 126 <= february[1] <= 127
    assert all(change == new - old for old, new, change in found.values())
    assert {change for (segment, _, _), (_, _, change) in found.items() if segment is None} == {0}


def test_revision_that_moves_a_capture_changes_who_shares_it(spark):
    first, later = "2016-03-01 00:00:00", "2016-03-02 00:00:00"
    february, june = dt.datetime(2016, 2, 1), dt.datetime(2015, 6, 1)
    rows = monthly_rows(dt.date(2015, 3, 1), dt.date(2016, 2, 1), lambda n: 120)
    rows += [(1, 6, "both", february, 400, None, first), (1, 6, "both", june, 0, None, later), (2, 8, "both", february, 400, None, first)]
    rows += [(3, 3, "boots", dt.datetime(2014, 1, 1), 0, None, first), (3, 3, "boots", june, 0, None, later)]
    found = {(r.segment, r.month): r for r in evaluation.forecast_revision_impact(spark, tables(spark, rows)).collect()}
    # Weights 1440 and 4320 divide each capture of February, 400 searches, until one of them moves to June.
    # The final forecast is truncated twice, so it may fall short of the sums by a few.
    for segment, every, newest in [("Shoes", 120 + 100, 120), (None, 360 + 300, 360 + 400)]:
        row = found[segment, february.date()]
        assert 0 <= every - row.volume_all <= 3 and 0 <= newest - row.volume_newest <= 3
    # The only capture of January 2014 has moved, so its month is in the first forecast alone.
    moved = found["Shoes", dt.date(2014, 1, 1)]
    assert (moved.flag_all, moved.flag_newest, moved.volume_newest, moved.change) == ("actual", None, None, None)


def test_latest_accuracy_equals_the_backtest(spark, sf0001):
    trend = evaluation.segment_forecast_accuracy_trend(spark, sf0001)
    latest = {tuple(r)[1:] for r in trend.where("as_of_month = '2016-03-01'").collect()}
    assert latest == {tuple(r) for r in forecast.forecast_backtest(spark, sf0001).collect()}
    assert trend.select("as_of_month").distinct().count() == 12


def test_each_as_of_month_equals_its_own_backtest(spark):
    rows = monthly_rows(dt.date(2009, 12, 1), dt.date(2016, 2, 1), lambda n: 100 + n * n % 37)
    # A keyword in both segments, one capture without a keyword, one repeated and one without a date.
    rows += [(n, 6 + 2 * (n % 2), "both", f"201{n % 6}-{n % 12 + 1:02d}-09", 50 + n) for n in range(60)]
    rows += [(60, 3, None, "2015-03-09", 70), (61, 7, None, "2015-03-09", 80), rows[0], (62, 3, "boots", None, 90)]
    folder = tables(spark, rows)
    trend = evaluation.segment_forecast_accuracy_trend(spark, folder).collect()
    assert len({tuple(r)[2:] for r in trend}) > 12
    for as_of in (dt.date(2015, 4, 15), dt.date(2015, 11, 15)):
        own = {tuple(r) for r in forecast.forecast_backtest(spark, folder, as_of).collect()}
        assert {tuple(r)[1:] for r in trend if r.as_of_month == as_of.replace(day=1)} == own


@pytest.mark.parametrize("job", [evaluation.segment_forecast_accuracy_trend, evaluation.forecast_revision_impact])
def test_forecasts_side_by_side_share_keyword_months(spark, monkeypatch, job):
    tagged, collapse = [], allocation.segment_keyword_max
    monkeypatch.setattr(allocation, "segment_keyword_max", lambda rows, *columns: tagged.append(rows) or collapse(rows, *columns))
    rows = monthly_rows(dt.date(2015, 1, 1), dt.date(2016, 2, 1))
    assert job(spark, tables(spark, rows)).count() > 0
    # A keyword's month is shuffled once, not once per forecast that counts it.
    assert [table.count() for table in tagged] == [len(rows)]


def test_model_cannot_see_past_its_cut(spark):
    past, later = monthly_rows(dt.date(2012, 1, 1), dt.date(2015, 8, 1)), monthly_rows(dt.date(2015, 9, 1), dt.date(2016, 2, 1))
    changed = [(ident, keyword_id, "hats", day, 999_999) for ident, keyword_id, _, day, _ in later[::2]]

    def contest(rows):
        found = evaluation.forecast_model_contest(spark, tables(spark, rows)).collect()
        return {(r.segment, r.month): (r.rule_volume, round(r.model_volume, 6)) for r in found}, found

    expected, found = contest(past + later)
    assert len(expected) == 12 and expected == contest(past + changed)[0] == contest(past)[0]
    # Every year is alike here, so a model that learned anything is close.
    assert all(abs(r.model_volume - r.actual_volume) < 0.1 * r.actual_volume for r in found)


def test_model_serves_series_of_one_month(spark):
    found = evaluation.forecast_model_contest(spark, tables(spark, [(1, 3, "boots", "2015-05-01", 30)])).collect()
    assert [r.model_volume for r in found] == [pytest.approx(30)] * 6
    assert evaluation.forecast_model_contest(spark, tables(spark, [])).count() == 0


@pytest.mark.parametrize("long_history", [1_000_000, 3])
def test_cell_changes(spark, long_history):
    rows = [("1", "info", "city", f"2015-01-{day:02d}", day, value) for day, value in enumerate("aabbbaa  a", start=1)]
    rows += [rows[0], rows[4], ("1", "info", "city", "2015-01-10", 0, "tie"), ("1", "info", "", "2015-01-01", 50, "")]
    found = sorted(tuple(r)[2:3] + tuple(r)[4:] for r in cell_change_history(cells(spark, rows), long_history).collect())
    assert found == [
        ("", 50, None, ""), ("city", 0, " ", "tie"), ("city", 1, None, "a"), ("city", 3, "a", "b"),
        ("city", 6, "b", "a"), ("city", 8, "a", " "), ("city", 10, "tie", "a"),
    ]


def test_text_run_publishes_text_and_replaces_it(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    held = runs.delimited_forecast_run(spark, sf0001, save_stages=True, out_dir=out)
    lines = [r.value.split("\t") for r in spark.read.text(f"{out}/final").collect()]
    assert sorted((r.segment, f"{r.month:%Y-%m}", str(r.trend)) for r in held.collect()) == sorted(tuple(line[:3]) for line in lines)
    assert spark.read.text(f"{out}/stages/segment_weights").count() > 0
    empty = runs.delimited_forecast_run(spark, sf0001, as_of=dt.date(1990, 1, 15), out_dir=out)
    assert empty.count() == spark.read.text(f"{out}/final").count() == spark.read.text(f"{out}/trend").count() == 0
    assert held.count() == len(lines)


def test_held_comparison_survives_other_runs(spark, sf0001):
    held = runs.forecast_run_compare(spark, sf0001)
    forecast.demand_forecast(spark, sf0001)
    runs.forecast_run_compare(spark, sf0001)
    assert held.count() > 0
