"""Edge cases of parsing, sharing, ties, text output, views, cell versions and calendar math."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import cells, day, feed, lines, renames, taxonomy
from demandcast.config import ForecastConfig
from demandcast.operators import calendar, forecast
from demandcast.operators import cells as cell_ops
from demandcast.plans.forecast import ForecastStages
from demandcast.sinks.delimited import to_lines
from demandcast.sources import delimited
from demandcast.sources.views import named_view


def test_field_splitting_drops_trailing_empties(spark):
    # Made-up lines, malformed on purpose.
    texts = ["a\tb\tc", "a\tb\tc\t", "a\tb", "a\tb\t", "a\tb\tc\td", "a\t\tc", "", "\t\t"]
    df = lines(spark, texts)
    kept = delimited.delimited_scan(df, ["x", "y", "z"]).orderBy("line_no").collect()
    assert [(r.line_no, r.x, r.y, r.z) for r in kept] == [(1, "a", "b", "c"), (2, "a", "b", "c"), (6, "a", "", "c")]
    profile = {r.field_count: r.lines for r in delimited.field_count_profile(df).collect()}
    assert profile == {3: 3, 2: 2, 4: 1, 1: 1, 0: 1}


def test_trim_removes_only_low_characters(spark):
    df = spark.createDataFrame([("\x01 a b \t",), ("　x ",), ("  ",), (None,)], "s string")
    assert [r.s for r in delimited.trim_columns(df).collect()] == ["a b ", "　x", "", None]


def test_quarantine_reasons(spark):
    # Made-up feed lines; most are corrupted on purpose.
    good = "1\t7\tkw\t2015-06-01 13:00:00.0\t5\tc\tm"
    texts = [
        good,
        "1\t7\tkw\tnull\t5\tnull\tnull",
        "1\t7\tkw\t2015-06-01 13:00:00\t5\tc\t",
        "x1\t7\tkw\t2015-06-01 13:00:00\t5\tc\tm",
        "1\t7\tkw\t2015-06-01 13:00:00\t123.5\tc\tm",
        "1\t7\tkw\t2015-06-01 13:00:00\tnull\tc\tm",
        "1\t7\tkw\t2015-02-30 00:00:00\t5\tc\tm",
        "1\t7\tkw\t2015-06-01 24:00:00\t5\tc\tm",
        "",
        " 1 \t7\tkw\t2015-06-01 13:00:00\t5\tc\tm\t\t",
    ]
    classified = delimited.classify_feed_lines(lines(spark, texts))
    reasons = {r.line_no: r.reason for r in delimited.quarantined_lines(classified).collect()}
    assert reasons == {3: "field_count", 4: "bad_id", 5: "bad_volume", 6: "bad_volume", 7: "bad_date", 8: "bad_date", 9: "field_count"}
    valid = delimited.valid_feed_rows(classified).collect()
    assert len(valid) == 3
    nulls = [r for r in valid if r.observed_at is None][0]
    assert nulls.created_at is None and nulls.modified_at is None and nulls.volume == 5
    assert {r.observed_at for r in valid if r.observed_at} == {dt.datetime(2015, 6, 1, 13)}


def _stages(spark, scratch_dir, tree, rows, rules=(), as_of=dt.date(2015, 12, 3)):
    return ForecastStages(
        feed(spark, []), feed(spark, rows), taxonomy(spark, tree), renames(spark, list(rules)),
        ForecastConfig(as_of=as_of), work_dir=f"{scratch_dir}/edge",
    )


def test_window_bounds_and_null_times(spark, scratch_dir):
    tree = [(1, 47, "0", "S", "1"), (2, 48, "1", "D", "2"), (3, 49, "2", "k", "3")]
    rows = [
        (1, 3, "k", "2010-11-01", 10),
        (2, 3, "k", "2015-11-30", 20),
        (3, 3, "k", "2015-12-01", 40),
        (4, 3, "k", "2010-10-31", 80),
        (5, 3, "k", None, 160),
    ]
    stages = _stages(spark, scratch_dir, tree, rows)
    assert sorted(r.volume for r in stages.keyword_monthly.collect()) == [10, 20]


def test_rename_collapses_to_max_and_sharing_is_monthly(spark, scratch_dir):
    tree = [
        (1, 47, "0", "A1", "a1"), (2, 47, "0", "A2", "a2"), (3, 47, "0", "B", "b"),
        (11, 48, "a1", "x", "x1"), (12, 48, "a2", "y", "y1"), (13, 48, "b", "z", "z1"),
        (21, 49, "x1", "leaf", "l1"), (22, 49, "y1", "leaf", "l2"), (23, 49, "z1", "leaf", "l3"),
    ]
    rows = [
        (1, 21, "kw", "2015-05-03", 10), (2, 22, "kw", "2015-05-04", 30), (3, 23, "kw", "2015-05-05", 7),
        (4, 21, "kw", "2015-06-03", 5),
    ]
    stages = _stages(spark, scratch_dir, tree, rows, [("A1", "A"), ("A2", "A")])
    assert {r.keyword for r in stages.tagged.collect()} == {"kw"}
    flags = {(r.segment, r.month.month): (r.volume, r.shared) for r in stages.flagged.collect()}
    assert flags == {("A", 5): (30, True), ("B", 5): (7, True), ("A", 6): (5, False)}


def test_all_zero_segment_gives_zero_trend(spark, scratch_dir):
    tree = [(1, 47, "0", "S", "1"), (2, 48, "1", "D", "2"), (3, 49, "2", "k", "3")]
    rows = [(i, 3, "k", f"2015-0{i}-01", 0) for i in range(1, 6)]
    final = _stages(spark, scratch_dir, tree, rows).final.collect()
    assert len(final) == 11
    assert {r.trend for r in final} == {0} and {r.volume for r in final} == {0}


def test_last_n_months_keeps_ties(spark):
    months = [dt.date(2015, 5, 1), dt.date(2015, 5, 1), dt.date(2015, 4, 1), dt.date(2015, 4, 1), dt.date(2015, 3, 1)]
    trend = spark.createDataFrame([("S", m, i) for i, m in enumerate(months)], "segment string, month date, trend bigint")
    assert forecast.last_n_months(trend, 3).count() == 4
    assert forecast.last_n_months(trend, 2).count() == 2


def test_each_segment_forecasts_after_its_own_last_month(spark):
    trend = spark.createDataFrame(
        [("A", dt.date(2015, 1, 1), 5), ("A", dt.date(2015, 3, 1), 7), ("B", dt.date(2014, 12, 1), 9)],
        "segment string, month date, trend bigint",
    )
    first = forecast.forecast_recursive(trend).groupBy("segment").agg(F.min("month").alias("m")).collect()
    assert {r.segment: r.m for r in first} == {"A": dt.date(2015, 4, 1), "B": dt.date(2015, 1, 1)}


def test_text_lines_write_nulls(spark):
    df = spark.createDataFrame([("a", None, "b", dt.datetime(2015, 6, 1, 13, 5))], "x string, y string, z string, t timestamp_ntz")
    assert to_lines(df).first().line == "a\tnull\tb\t2015-06-01 13:05:00"


def test_view_reregistration_reads_newest_data(spark):
    first = spark.createDataFrame([(1,)], "a int")
    second = spark.createDataFrame([(2,), (3,)], "a int")
    named_view(first, "edge_view", ["b"])
    named_view(second, "edge_view", ["b"])
    assert sorted(r.b for r in spark.sql("SELECT b FROM edge_view").collect()) == [2, 3]


def test_equal_version_times_resolve_by_sequence(spark):
    table = cells(spark, [("0001", "info", "name", "2015-01-01", 1, "old"), ("0001", "info", "name", "2015-01-01", 2, "new")])
    assert cell_ops.newest_versions(table).first().value == "new"


def test_late_put_does_not_replace_newer_cell(spark):
    stored = cells(spark, [("0001", "info", "name", "2016-01-01", 5, "current")])
    puts = cells(spark, [("0001", "info", "name", "2015-01-01", 9, "late"), ("0002", "info", "name", "2015-01-01", 1, "added")])
    result = {r.row_key: r.value for r in cell_ops.cell_upsert(stored, puts).collect()}
    assert result == {"0001": "current", "0002": "added"}
    twice = cell_ops.cell_upsert(cell_ops.cell_upsert(stored, puts), puts)
    assert {r.row_key: r.value for r in twice.collect()} == result


def _capture(spark, day_text):
    return feed(spark, [(1, 1, "k", day_text, 1)])


@pytest.mark.parametrize(
    "observed,month_before,year_before",
    [("2015-03-31", dt.date(2015, 2, 28), dt.date(2014, 3, 31)), ("2016-02-29", dt.date(2016, 1, 29), dt.date(2015, 2, 28))],
)
def test_lookback_dates_clamp_month_ends(spark, observed, month_before, year_before):
    row = calendar.add_lookback_dates(_capture(spark, observed)).first()
    assert (row.month_before, row.year_before) == (month_before, year_before)
    assert row.day_before == day(observed).date() - dt.timedelta(days=1)


@pytest.mark.parametrize("observed,week_start", [("2015-12-06", dt.date(2015, 11, 23)), ("2015-12-07", dt.date(2015, 11, 30))])
def test_previous_week_bounds(spark, observed, week_start):
    row = calendar.add_period_bounds(_capture(spark, observed)).first()
    assert row.week_start == week_start and row.week_end == week_start + dt.timedelta(days=6)
    assert row.prev_month_end == dt.date(2015, 11, 30) and row.days_in_month == 31
    assert row.quarter_start == dt.date(2015, 10, 1)


def test_loose_date_extraction(spark):
    rows = calendar.extract_dates(lines(spark, ["x 2015/4-3 y", "none", "2015-99 then 2016-01-02"])).orderBy("line_no").collect()
    assert [(r.first_date, r.first_year_month) for r in rows] == [("2015/4-3", "2015/4"), ("", ""), ("2016-01-02", "2015-99")]


def test_rounding_is_half_up_on_shortest_form(spark):
    df = spark.createDataFrame([("S", 1, 1.005), ("S", 2, 0.285), ("S", 3, None)], "segment string, month_of_year int, season_ratio double")
    assert [r.season_ratio_2dp for r in calendar.round_measures(df).orderBy("month_of_year").collect()] == [1.01, 0.29, None]
    assert spark.range(1).select(F.round(F.lit(-2.5), 0).alias("v")).first().v == -3.0


def test_audit_time_parsing_rejects_impossible_dates(spark):
    # Made-up audit times, some impossible on purpose.
    rows = [
        (1, 1, "k", None, 1, "2015-06-01 13:00:00.0", "2015-02-30 00:00:00"),
        (2, 1, "k", None, 1, "2015-13-01 00:00:00", "null"),
    ]
    parsed = calendar.normalize_dates(feed(spark, rows)).orderBy("id").collect()
    assert parsed[0].created == dt.datetime(2015, 6, 1, 13) and parsed[0].modified is None
    assert parsed[0].created_text == "2015-06-01 13:00:00"
    assert parsed[1].created is None and parsed[1].created_text is None


def test_epoch_millis_ignore_session_time_zone(spark):
    tree = taxonomy(spark, [(1, 47, "0", "S", "1")]).withColumn("added_at", F.lit(1458000000123))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = calendar.decode_epoch_millis(tree).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.added_ts == dt.datetime(2016, 3, 15, 0, 0, 0, 123000)
    assert row.added_day == dt.date(2016, 3, 15) and row.added_text == "2016-03-15 00:00:00"


def test_run_stamp(spark):
    df = spark.createDataFrame([("S",)], "segment string")
    row = calendar.stamp_run_date(df, 1458000000).first()
    assert (row.run_date, row.run_year, row.run_month, row.run_day, row.run_dir) == (dt.date(2016, 3, 15), 2016, 3, 15, "201603/15")


def test_generic_time_shifts(spark):
    from demandcast.functions import dates

    ts = F.lit(dt.datetime(2016, 3, 31, 10, 30)).cast("timestamp_ntz")
    day = F.lit(dt.date(2015, 12, 6))
    row = spark.range(1).select(
        dates.shift_time(ts, 1, "month").alias("month"),
        dates.shift_time(ts, 90, "minute").alias("minutes"),
        dates.shift_time(ts, -1, "year").alias("ahead"),
        dates.previous_week_start(day, 2).alias("two_weeks"),
        dates.previous_month_end(day, 3).alias("three_months"),
    ).first()
    assert row.month == dt.datetime(2016, 2, 29, 10, 30)
    assert row.minutes == dt.datetime(2016, 3, 31, 9, 0)
    assert row.ahead == dt.datetime(2017, 3, 31, 10, 30)
    assert row.two_weeks == dt.date(2015, 11, 16)
    assert row.three_months == dt.date(2015, 9, 30)


def test_row_view_keys_that_collide_keep_the_newest(spark):
    # Made-up cells whose family and qualifier join to the same column name.
    table = cells(spark, [("0001", "a:b", "c", "2015-01-01", 1, "older"), ("0001", "a", "b:c", "2015-02-01", 2, "newer")])
    row = cell_ops.cell_row_view(table).first()
    assert row.cells == {"a:b:c": "newer"}


def test_text_files_load_with_quarantine(spark, scratch_dir):
    # Made-up export lines; the second is malformed on purpose.
    folder = f"{scratch_dir}/text_lines"
    spark.createDataFrame([("1\t7\tkw\t2015-06-01 13:00:00.0\t5\tc\tm",), ("1\t7\tkw",)], "value string").coalesce(1).write.mode("overwrite").text(folder)
    classified = delimited.classify_feed_lines(delimited.read_lines(spark, folder))
    assert delimited.valid_feed_rows(classified).count() == 1
    bad = delimited.quarantined_lines(classified).collect()
    assert [(r.reason, r.line) for r in bad] == [("field_count", "1\t7\tkw")]
    assert bad[0].file.endswith(".txt")


def test_generic_select_where_and_order_limit(spark):
    from demandcast.operators import relational

    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id long, volume long")
    picked = relational.select_where(df, ["id", "volume * 2 AS doubled"], "volume > 4").orderBy("id").collect()
    assert [(r.id, r.doubled) for r in picked] == [(1, 10), (2, 18), (3, 18)]
    assert relational.select_where(df).count() == 4
    top = relational.order_limit(df, [F.col("volume").desc(), F.col("id").asc()], 3, "position").collect()
    assert [(r.id, r.position) for r in top] == [(2, 1), (3, 2), (1, 3)]
    with pytest.raises(ValueError):
        relational.order_limit(df, [F.col("id")], None, "position")
