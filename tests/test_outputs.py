"""Written outputs: run slices stay isolated, reruns replace, text round-trips, exports are ordered."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from demandcast.plans import forecast as forecast_jobs
from demandcast.plans import ingest as ingest_jobs
from demandcast.plans import runs as run_jobs
from demandcast.session import read_table


def test_published_runs_stay_apart_and_reruns_replace(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.stage: r.rows for r in run_jobs.publish_run(spark, sf0001, run_ts=1458000000, out_dir=out).collect()}
    run_jobs.publish_run(spark, sf0001, run_ts=1455494400, save_stages=False, out_dir=out).collect()
    again = {r.stage: r.rows for r in run_jobs.publish_run(spark, sf0001, run_ts=1458000000, out_dir=out).collect()}
    assert first == again and len(first) == 13
    final = spark.read.parquet(f"{out}/demand_forecast")
    per_run = {(r.run_date, r.run_ts): r["count"] for r in final.groupBy("run_date", "run_ts").count().collect()}
    assert per_run[(dt.date(2016, 3, 15), 1458000000)] == first["demand_forecast"]
    assert (dt.date(2016, 2, 15), 1455494400) in per_run
    assert sorted(os.listdir(out)) == sorted(first)


def test_nightly_restart_leaves_one_copy(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = run_jobs.nightly_forecast_run(spark, sf0001, out_dir=out).collect()
    second = run_jobs.nightly_forecast_run(spark, sf0001, out_dir=out).collect()
    assert sorted(first) == sorted(second)
    published = spark.read.parquet(f"{out}/published/demand_forecast")
    assert published.count() == len(first)
    assert {r.flag for r in first} == {"actual", "forecast"}


def test_snapshot_rerun_replaces_only_its_date(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest_jobs.jdbc_snapshot(spark, sf0001, snapshot_date=dt.date(2016, 3, 14), out_dir=out).collect()
    rows = ingest_jobs.jdbc_snapshot(spark, sf0001, out_dir=out).count()
    again = ingest_jobs.jdbc_snapshot(spark, sf0001, out_dir=out).count()
    old = spark.read.parquet(f"{out}/volume_feed_old")
    assert rows == again == old.where(F.col("snapshot_date") == "2016-03-15").count()
    assert old.where(F.col("snapshot_date") == "2016-03-14").count() == rows
    taxonomy = spark.read.parquet(f"{out}/taxonomy").where(F.col("snapshot_date") == "2016-03-15")
    assert taxonomy.drop("snapshot_date").exceptAll(read_table(spark, sf0001, "taxonomy")).count() == 0
    assert taxonomy.count() == read_table(spark, sf0001, "taxonomy").count()


def test_text_sink_round_trips(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ingest_jobs.delimited_sink(spark, sf0001, out_dir=out)
    feed = read_table(spark, sf0001, "volume_feed_new")
    assert lines.count() == feed.count()
    parts = lines.select(F.split("line", "\t", -1).alias("p"))
    assert parts.where(F.size("p") != 7).count() == 0
    again = ingest_jobs.delimited_sink(spark, sf0001, out_dir=out)
    assert again.count() == feed.count()


def test_ordered_export_is_one_file_in_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exported = forecast_jobs.ordered_export(spark, sf0001, out_dir=out)
    files = [f for f in os.listdir(f"{out}/final_forecast") if f.endswith(".parquet")]
    assert len(files) == 1
    rows = exported.collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.segment.encode("utf-8"), r.month) for r in rows]
    assert keys == sorted(keys)


def test_command_line_runs_the_nightly_job(spark, sf0001, capsys):
    from demandcast.__main__ import main

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["nightly", "--source", sf0001, "--out", out])
    assert capsys.readouterr().out.strip().startswith("nightly: ")
    assert spark.read.parquet(f"{out}/published/demand_forecast").count() > 0


def test_tab_separated_round_trip_gives_the_same_forecast(spark, sf001):
    from demandcast.plans.forecast import ForecastStages
    from demandcast.sinks.delimited import write_delimited
    from demandcast.sources.delimited import delimited_scan, read_lines, trim_columns, typed_fields

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["volume_feed_old", "volume_feed_new", "taxonomy", "segment_renames"]
    # Loading delimited text trims every field, so compare with trimmed tables.
    tables = {name: trim_columns(read_table(spark, sf001, name)) for name in names}
    loaded = {}
    for name, table in tables.items():
        write_delimited(table, f"{out}/{name}")
        fields = delimited_scan(read_lines(spark, f"{out}/{name}"), table.columns, keep=())
        loaded[name] = typed_fields(fields, table.schema)
    for name in names:
        assert loaded[name].exceptAll(tables[name]).count() == 0
        assert tables[name].exceptAll(loaded[name]).count() == 0
    from_text = ForecastStages(*[loaded[n] for n in names], work_dir=f"{out}/text").final
    from_parquet = ForecastStages(*[tables[n] for n in names], work_dir=f"{out}/parquet").final
    assert from_text.count() == from_parquet.count() > 0
    assert from_text.exceptAll(from_parquet).count() == 0


def test_nightly_run_fails_loudly_and_publishes_nothing(spark, sf0001):
    import pytest
    from pyspark.errors import AnalysisException

    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["volume_feed_old", "volume_feed_new", "taxonomy"]:
        read_table(spark, sf0001, name).write.parquet(f"{source}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(AnalysisException):
        run_jobs.nightly_forecast_run(spark, source, out_dir=out)
    assert not os.path.exists(f"{out}/published")


def test_forecast_saves_every_stage_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    final = forecast_jobs.demand_forecast(spark, sf0001, save_stages=True, work_dir=out)
    stages = sorted(os.listdir(f"{out}/stages"))
    assert len(stages) == 11 and "trend_timeline" in stages and "exclusive_rows" in stages
    timeline = spark.read.parquet(f"{out}/stages/trend_timeline")
    assert timeline.count() == final.count()


def test_nightly_run_from_text_publishes_the_same_forecast_as_text(spark, sf0001):
    from demandcast.__main__ import main
    from demandcast.sinks.delimited import to_lines, write_delimited
    from demandcast.sources.delimited import trim_columns

    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["volume_feed_old", "volume_feed_new", "taxonomy", "segment_renames"]:
        # Loading text trims every field, so both runs start from trimmed tables.
        table = trim_columns(read_table(spark, sf0001, name))
        table.write.parquet(f"{source}/{name}.parquet")
        write_delimited(table, f"{source}/text/{name}")
    main(["nightly", "--source", f"{source}/text", "--out", f"{source}/a", "--text-source", "--text-output"])
    main(["nightly", "--source", source, "--out", f"{source}/b"])
    run = "demand_forecast/run_date=2016-03-15/run_ts=1458000000"
    expected = to_lines(spark.read.parquet(f"{source}/b/published/{run}")).collect()
    found = spark.read.text(f"{source}/a/published/text/{run}").collect()
    assert sorted(r.value for r in found) == sorted(r.line for r in expected) and expected


def test_good_and_bad_lines_are_stored_apart_and_replaced_together(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good, bad = "1\t2\tcoat\t2015-02-01 00:00:00\t5\tnull\tnull", "1\t2\tcoat"
    lines = spark.createDataFrame([("f", 1, good), ("f", 2, bad)], "file string, line_no long, line string")
    loaded = ingest_jobs.load_feed_lines(lines, out, "first")
    assert [r.keyword for r in loaded["valid"].collect()] == ["coat"]
    assert [(r.line_no, r.reason, r.line) for r in loaded["quarantine"].collect()] == [(2, "field_count", bad)]
    assert sorted(x for x in os.listdir(f"{out}/load=first") if "=" in x) == ["status=quarantine", "status=valid"]
    again = ingest_jobs.load_feed_lines(lines.where("line_no = 0"), out, "first")
    assert again["valid"].count() == again["quarantine"].count() == 0
