"""Run-level jobs: publishing a run's tables, the nightly entry point and run comparison."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, ForecastConfig, utc_date_of
from demandcast.operators import feeds
from demandcast.operators.joins import join_null_safe
from demandcast.plans.forecast import ForecastStages
from demandcast.plans.ingest import import_snapshot
from demandcast.session import checkpointed, job_dir, read_table
from demandcast.sinks.delimited import write_delimited
from demandcast.sinks.tables import partition_path, read_partition, replace_slice, write_partition
from demandcast.sources.delimited import merged_feed_lines, trim_columns, written_rows
from demandcast.sources.text_tables import read_text_table


# Tables written at the same time when a run is published.
PUBLISH_CONCURRENCY = 4


def publish_stages(stages: ForecastStages, root: str, run_ts: int, save_stages: bool, as_text: bool = False) -> DataFrame:
    """Write the trend and final tables (and optionally every stage table) for one run.

    Each table gets the slice ``run_date=<date>/run_ts=<ts>`` of its own
    folder under ``root``; other runs' slices stay untouched and a rerun of
    the same ``run_ts`` replaces only its own.  With ``as_text`` the same
    slices are also written as tab-separated text under ``<root>/text``.  Returns ``(stage, rows)``
    counted on what was written.
    """
    spark = stages.spark
    run_slice = {"run_date": utc_date_of(run_ts), "run_ts": run_ts}
    tables = {"deseasonalize": stages.trend, "demand_forecast": stages.final}
    if save_stages:
        tables.update(stages.stage_tables())

    def publish(name: str) -> DataFrame:
        write_partition(tables[name], f"{root}/{name}", run_slice)
        written = read_partition(spark, f"{root}/{name}", run_slice, tables[name].schema)
        if as_text:
            write_delimited(written, partition_path(f"{root}/text/{name}", run_slice))
        return written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")

    # The tables are independent jobs over checkpointed inputs; submitting a
    # few at once keeps executors busy while each small job starts and commits.
    # Any failed write re-raises here, before anything is returned.
    with ThreadPoolExecutor(max_workers=PUBLISH_CONCURRENCY) as pool:
        counts = list(pool.map(publish, tables))
    return reduce(DataFrame.unionByName, counts)


def publish_run(
    spark: SparkSession,
    source_dir: str,
    run_ts: int = DEFAULT_RUN_TS,
    save_stages: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one run's result tables, and with ``save_stages`` every stage table."""
    stages = ForecastStages.from_tables(spark, source_dir, ForecastConfig(as_of=utc_date_of(run_ts)))
    stages.keep_tagged = save_stages
    return publish_stages(stages, job_dir(spark, "published", out_dir, source_dir), run_ts, save_stages)


def nightly_forecast_run(
    spark: SparkSession,
    source_dir: str,
    run_ts: int = DEFAULT_RUN_TS,
    save_stages: bool = False,
    out_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    text_source: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """The nightly job: import, merge feeds, forecast and publish; return the published forecast.

    Steps run in order and each writes an idempotent slice keyed by the run,
    so an error stops the run with that error, and restarting with the same
    ``run_ts`` redoes the steps and leaves one copy of this run's outputs.
    With ``text_source`` the input tables are folders of tab-separated text;
    with ``as_text`` the results are published in that form too.
    """
    as_of = utc_date_of(run_ts)
    root = job_dir(spark, "nightly", out_dir, source_dir)
    copies = import_snapshot(spark, source_dir, as_of, f"{root}/snapshots", jdbc_url, jdbc_properties, text_source)
    merged = replace_slice(
        feeds.with_observed_month(feeds.merge_feeds(copies["volume_feed_old"], copies["volume_feed_new"])),
        f"{root}/snapshots/merged",
        {"snapshot_date": as_of},
        split_by=feeds.OBSERVED_MONTH,
    )
    stages = ForecastStages(
        copies["volume_feed_old"],
        copies["volume_feed_new"],
        copies["taxonomy"],
        (read_text_table if text_source else read_table)(spark, source_dir, "segment_renames"),
        ForecastConfig(as_of=as_of),
        work_dir=f"{root}/work",
        merged=merged,
    )
    stages.keep_tagged = save_stages
    publish_stages(stages, f"{root}/published", run_ts, save_stages, as_text).collect()
    run_slice = {"run_date": as_of, "run_ts": run_ts}
    final = read_partition(spark, f"{root}/published/demand_forecast", run_slice, stages.final.schema)
    return final.select("*", F.lit(as_of).alias("run_date"), F.lit(run_ts).cast("bigint").alias("run_ts"))


MONTH_TEXT = "yyyy-MM"


def _text_copy(table: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the table as tab-separated text, months as ``yyyy-MM``; the rows as read back."""
    return written_rows(write_delimited(table, path, date_format=MONTH_TEXT), table.schema, MONTH_TEXT)


class TextForecastStages(ForecastStages):
    """Forecast stages that keep the trend table as tab-separated text."""

    @cached_property
    def trend(self) -> DataFrame:
        return checkpointed(_text_copy(self.trend_computed, f"{self.work_dir}/trend"))


def delimited_forecast_run(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    save_stages: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole forecast from exported text to published text; returns the final forecast as read back.

    The export files hold both feeds.  Their good lines make up the merged
    feed, and bad ones are left out.  Under ``out_dir`` the run replaces
    ``merged``, ``trend`` and ``final``, and with ``save_stages`` every stage
    table under ``stages``, also by empty ones.
    """
    root = job_dir(spark, "text_forecast", out_dir, source_dir)
    merged = merged_feed_lines(read_table(spark, source_dir, "feed_dump_lines"))
    merged = written_rows(write_delimited(merged, f"{root}/merged"), merged.schema)
    stages = TextForecastStages(
        merged,
        merged,
        trim_columns(read_table(spark, source_dir, "taxonomy")),
        read_table(spark, source_dir, "segment_renames"),
        ForecastConfig(as_of=as_of),
        work_dir=root,
        merged=merged,
    )
    stages.keep_tagged = save_stages
    final = checkpointed(_text_copy(stages.final, f"{root}/final"))
    if save_stages:
        for name, table in stages.stage_tables().items():
            _text_copy(table, f"{root}/stages/{name}")
    return final


def _months_between(first: dt.date, last: dt.date) -> int:
    return (last.year - first.year) * 12 + last.month - first.month


def forecast_run_compare(
    spark: SparkSession,
    source_dir: str,
    prev_as_of: dt.date = dt.date(2016, 2, 15),
    curr_as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Final forecasts of two runs side by side per (segment, month), with the change.

    Both runs' windows are whole calendar months, so the feeds are merged and
    summed per keyword and month once over the span covering both windows;
    each run then takes its own months from that checkpointed table instead
    of scanning and de-duplicating the raw feeds again.
    """
    first, last = sorted([prev_as_of, curr_as_of])
    span = ForecastConfig(as_of=last, history_months=ForecastConfig().history_months + _months_between(first, last))
    shared = ForecastStages.from_tables(spark, source_dir, span)
    monthly = checkpointed(shared.keyword_monthly)

    def final(as_of: dt.date) -> DataFrame:
        stages = ForecastStages(
            shared.old_feed,
            shared.new_feed,
            shared.taxonomy_rows,
            shared.renames,
            ForecastConfig(as_of=as_of),
            work_dir=job_dir(spark, "forecast", None, source_dir),
            monthly=monthly,
        )
        return checkpointed(replace_slice(stages.final, f"{job_dir(spark, 'forecast', None, source_dir)}/final", {"as_of": as_of}))

    prev = final(prev_as_of).select(
        "segment", "month", F.col("volume").alias("volume_prev"), F.col("flag").alias("flag_prev")
    )
    curr = final(curr_as_of).select(
        "segment", "month", F.col("volume").alias("volume_curr"), F.col("flag").alias("flag_curr")
    )
    joined = join_null_safe(prev, curr, ["segment", "month"], "full_outer")
    return joined.select(
        "segment",
        "month",
        "volume_prev",
        "flag_prev",
        "volume_curr",
        "flag_curr",
        (F.col("volume_curr") - F.col("volume_prev")).alias("change"),
    )
