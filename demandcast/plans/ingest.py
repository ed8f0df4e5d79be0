"""Ingestion jobs: source snapshots, delimited text in and out, views and simple selections.

Each function takes ``(spark, source_dir)`` and returns a DataFrame.  Jobs
that write go under ``out_dir`` or, by default, the job's folder inside the
session's shared checkpoint directory, and return what they wrote as read
back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_AS_OF, ForecastConfig
from demandcast.functions.dates import date_literal
from demandcast.operators import feeds, relational
from demandcast.session import job_dir, read_table
from demandcast.sinks.delimited import write_delimited
from demandcast.sinks.tables import replace_slice
from demandcast.sources import delimited
from demandcast.sources.jdbc import read_jdbc_table
from demandcast.sources.text_tables import read_text_table
from demandcast.sources.views import named_view as register_view

SNAPSHOT_TABLES = ["taxonomy", "volume_feed_old", "volume_feed_new"]

# Column names the source system uses for a volume feed, in file order.
SOURCE_FEED_NAMES = ["id", "type_id", "type_name", "gmt_target", "search_count", "gmt_created", "gmt_modified"]


def _source_tables(spark, source_dir, jdbc_url=None, jdbc_properties=None, text_source=False) -> dict[str, DataFrame]:
    if jdbc_url:
        return {name: read_jdbc_table(spark, jdbc_url, name, properties=jdbc_properties) for name in SNAPSHOT_TABLES}
    read = read_text_table if text_source else read_table
    return {name: read(spark, source_dir, name) for name in SNAPSHOT_TABLES}


def import_snapshot(
    spark: SparkSession,
    source_dir: str,
    snapshot_date: dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    text_source: bool = False,
) -> dict[str, DataFrame]:
    """Copy the taxonomy and both feeds into one dated snapshot; return the copies as read back.

    The legacy feed is cut to captures observed before the import cut; the
    other two tables are copied whole.  With ``jdbc_url`` the tables are
    read from the source database in parallel id ranges, otherwise from
    ``source_dir``, as tab-separated text with ``text_source``.  A rerun for the same date replaces only that snapshot.
    """
    tables = _source_tables(spark, source_dir, jdbc_url, jdbc_properties, text_source)
    tables["volume_feed_old"] = feeds.cut_before(tables["volume_feed_old"], ForecastConfig().import_cut)
    root = job_dir(spark, "snapshots", out_dir, source_dir)

    def copy(name: str) -> DataFrame:
        return replace_slice(tables[name], f"{root}/{name}", {"snapshot_date": snapshot_date})

    # The three copies are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(zip(tables, pool.map(copy, tables)))


def jdbc_snapshot(spark: SparkSession, source_dir: str, snapshot_date: dt.date = DEFAULT_AS_OF, out_dir=None, jdbc_url=None, jdbc_properties=None):
    """Import the source tables into a dated snapshot; return the cut legacy-feed copy."""
    copies = import_snapshot(spark, source_dir, snapshot_date, out_dir, jdbc_url, jdbc_properties)
    return copies["volume_feed_old"].withColumn("snapshot_date", date_literal(snapshot_date))


def delimited_scan(spark: SparkSession, source_dir: str):
    """Raw feed lines parsed into seven trimmed text fields; malformed lines dropped."""
    return delimited.delimited_scan(read_table(spark, source_dir, "feed_dump_lines"))


def field_count_profile(spark: SparkSession, source_dir: str):
    """Raw feed lines counted by number of fields."""
    return delimited.field_count_profile(read_table(spark, source_dir, "feed_dump_lines"))


def trim_columns(spark: SparkSession, source_dir: str):
    """The taxonomy with every text field trimmed as the delimited loader trims."""
    return delimited.trim_columns(read_table(spark, source_dir, "taxonomy"))


def named_view(spark: SparkSession, source_dir: str, view_name: str = "feed_new_view"):
    """The new feed under the source's column names, registered as a view."""
    return register_view(read_table(spark, source_dir, "volume_feed_new"), view_name, SOURCE_FEED_NAMES)


def delimited_sink(spark: SparkSession, source_dir: str, out_dir=None):
    """The new feed written as headerless tab-separated text; the lines as read back."""
    return write_delimited(read_table(spark, source_dir, "volume_feed_new"), f"{job_dir(spark, 'text_export', out_dir, source_dir)}/volume_feed_new")


def load_feed_lines(lines: DataFrame, path: str, load: str) -> dict[str, DataFrame]:
    """Classify raw lines once; write good ones as typed rows and bad ones with a reason and their text.

    Both are parts of the ``load`` slice, split by ``status``, so a single
    pass over the lines writes them and a rerun of the same load replaces
    both at once.  Good rows do not keep their raw text.
    """
    bad = F.col("reason").isNotNull()
    classified = delimited.classify_feed_lines(lines).select(
        "*", F.when(bad, "quarantine").otherwise("valid").alias("status")
    )
    classified = classified.withColumn("line", F.when(bad, F.col("line")))
    loaded = replace_slice(classified, path, {"load": load}, split_by="status")
    return {
        "valid": loaded.where("status = 'valid'").select(*delimited.FEED_FIELDS),
        "quarantine": delimited.quarantined_lines(loaded.where("status = 'quarantine'")),
    }


def feed_lines_quarantine(spark: SparkSession, source_dir: str, load: str = "feed_dump_lines", out_dir=None):
    """Load raw feed lines: typed rows written as valid, bad lines returned with a reason."""
    path = f"{job_dir(spark, 'feed_lines', out_dir, source_dir)}/loaded"
    return load_feed_lines(read_table(spark, source_dir, "feed_dump_lines"), path, load)["quarantine"]


def text_feed_keyword_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Keyword volume per month computed straight from raw feed text lines."""
    classified = delimited.classify_feed_lines(read_table(spark, source_dir, "feed_dump_lines"))
    rows = delimited.valid_feed_rows(classified)
    return feeds.keyword_monthly(feeds.trailing_months(rows, ForecastConfig(as_of=as_of)))


def select_where(spark: SparkSession, source_dir: str, min_volume: int = 1_000_000):
    """New-feed captures with volume above a threshold, four columns projected."""
    return relational.select_where(
        read_table(spark, source_dir, "volume_feed_new"),
        ["keyword_id", "keyword", "observed_at", "volume"],
        F.col("volume") > min_volume,
    )


def order_limit(spark: SparkSession, source_dir: str, k: int = 100):
    """The k new-feed captures with the largest volume, numbered in order."""
    order = [F.col("volume").desc(), F.col("id").asc(), F.col("modified_at").asc_nulls_first()]
    return relational.order_limit(read_table(spark, source_dir, "volume_feed_new"), order, k, "position")
