"""The seasonal demand forecast, stage by stage, and the job that runs it end to end.

``ForecastStages`` lays the operators out as one lazy DataFrame plan::

    feeds    -> import cut -> merge -> trailing window -> keyword monthly --+
    taxonomy -> reporting names -> flattened paths ------------------------+
        -> tag -> per-segment max -> multiplicity -> shared / exclusive
        -> weights -> allocation -> recombined -> segment series
        -> seasonal index -> trend (written, read back) -> recursive forecast
        -> timeline -> seasonal index applied again -> final forecast

The keyword multiplicity stage feeds several branches, so it is checkpointed
to the shared checkpoint folder once, and so is the small segment series
that the seasonal index, the trend and the final join all read; the trend
table is written and read back before forecasting.  Each cut ends the
lineage, so the raw feeds are scanned once per run and a lost executor
costs a re-read, not a recomputation from the raw feeds.

Each public function below taking ``(spark, source_dir)`` reads the input
tables from ``source_dir`` and returns one stage as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_AS_OF, ForecastConfig
from demandcast.operators import allocation, feeds, forecast, seasonality, taxonomy
from demandcast.session import checkpointed, job_dir, read_table
from demandcast.sinks.export import ordered_single_file
from demandcast.sinks.tables import replace_slice, write_partition


class ForecastStages:
    """Every intermediate table of one forecast run, built lazily from the inputs.

    ``monthly`` gives the monthly keyword sums instead of the feeds.

    ``counted`` gives the keyword multiplicity of several runs, ``runs`` at
    most, named in its column ``run``.  They go through every later stage side
    by side: segments and keywords then are structs of the run and the name,
    so no stage mixes two runs.  :func:`by_run` takes such names apart.
    """

    def __init__(
        self,
        old_feed: DataFrame,
        new_feed: DataFrame,
        taxonomy_rows: DataFrame,
        renames: DataFrame,
        config: ForecastConfig = ForecastConfig(),
        work_dir: str | None = None,
        merged: DataFrame | None = None,
        monthly: DataFrame | None = None,
        counted: DataFrame | None = None,
        runs: int = 1,
    ):
        self.old_feed = old_feed
        self.merged_input = merged
        self.monthly_input = monthly
        self.counted_input = counted
        self.runs = runs
        self.new_feed = new_feed
        self.taxonomy_rows = taxonomy_rows
        self.renames = renames
        self.config = config
        self.work_dir = work_dir
        self.spark = old_feed.sparkSession
        # Set when the tables before the multiplicity stage are saved too, so
        # that they come from one saved table and not from the raw feeds again.
        self.keep_tagged = False

    @classmethod
    def from_tables(
        cls, spark: SparkSession, source_dir: str, config: ForecastConfig = ForecastConfig(), work_dir=None
    ) -> "ForecastStages":
        """Stages over the tables in ``source_dir``; written tables default to a folder for that input."""
        return cls(
            read_table(spark, source_dir, "volume_feed_old"),
            read_table(spark, source_dir, "volume_feed_new"),
            read_table(spark, source_dir, "taxonomy"),
            read_table(spark, source_dir, "segment_renames"),
            config,
            job_dir(spark, "forecast", work_dir, source_dir),
        )

    # feeds -------------------------------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        if self.merged_input is not None:
            return self.merged_input
        return feeds.merge_feeds(feeds.cut_before(self.old_feed, self.config.import_cut), self.new_feed)

    @cached_property
    def window_rows(self) -> DataFrame:
        return feeds.trailing_months(self.merged, self.config)

    @cached_property
    def keyword_monthly(self) -> DataFrame:
        """Monthly keyword sums of the window; from ``monthly`` when given (sums over any
        wider span of whole months, cut here to this run's months)."""
        if self.monthly_input is not None:
            month = F.col("month")
            start, end = self.config.window_start, self.config.window_end
            return self.monthly_input.where((month >= F.lit(start)) & (month < F.lit(end)))
        return feeds.keyword_monthly(self.window_rows)

    # taxonomy ----------------------------------------------------------
    @cached_property
    def paths(self) -> DataFrame:
        return taxonomy.flatten_taxonomy(self.taxonomy_rows, self.renames, self.config)

    @cached_property
    def segment_bound(self) -> int:
        """Upper bound on distinct segments: the number of segment-level taxonomy rows.

        Weights and the seasonal index have one row, respectively at most
        twelve, per segment, so this one cheap count proves their size.
        """
        level = F.col("level") == self.config.segment_level
        return self.taxonomy_rows.where(level).count() * self.runs

    # allocation --------------------------------------------------------
    @cached_property
    def tagged(self) -> DataFrame:
        tagged = allocation.tag_volumes(self.keyword_monthly, self.paths)
        return checkpointed(tagged) if self.keep_tagged else tagged

    @cached_property
    def collapsed(self) -> DataFrame:
        return allocation.segment_keyword_max(self.tagged)

    @cached_property
    def counted(self) -> DataFrame:
        """Keyword multiplicity, checkpointed: every later stage branches from it."""
        if self.counted_input is not None:
            of_run = {name: F.struct("run", F.col(name).alias("name")) for name in ("segment", "keyword")}
            return self.counted_input.withColumns(of_run).drop("run")
        return checkpointed(allocation.keyword_multiplicity(self.collapsed))

    @cached_property
    def flagged(self) -> DataFrame:
        return allocation.split_shared_exclusive(self.counted)

    @cached_property
    def exclusive(self) -> DataFrame:
        return allocation.exclusive_rows(self.flagged)

    @cached_property
    def shared(self) -> DataFrame:
        return allocation.shared_rows(self.flagged)

    @cached_property
    def weights(self) -> DataFrame:
        return allocation.segment_weights(self.exclusive)

    @cached_property
    def weighted(self) -> DataFrame:
        return allocation.attach_weights(self.shared, self.weights, self.segment_bound)

    @cached_property
    def allocated(self) -> DataFrame:
        return allocation.allocate_shared(self.weighted)

    @cached_property
    def recombined(self) -> DataFrame:
        return allocation.recombine_volumes(self.exclusive, self.allocated)

    @cached_property
    def series(self) -> DataFrame:
        """Segment series, checkpointed: tiny, and read by the index, the trend and the final join."""
        return checkpointed(allocation.segment_monthly(self.recombined))

    # seasonality and forecast -----------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        return seasonality.seasonal_index(self.series)

    @cached_property
    def trend_computed(self) -> DataFrame:
        return seasonality.deseasonalize(self.series, self.index, self.segment_bound)

    @cached_property
    def trend(self) -> DataFrame:
        """The trend table as written to and read back from storage."""
        path = f"{job_dir(self.spark, 'forecast', self.work_dir)}/trend"
        return checkpointed(replace_slice(self.trend_computed, path, {"as_of": self.config.as_of}))

    @cached_property
    def forecasts(self) -> DataFrame:
        return forecast.forecast_recursive(self.trend, self.config.window, self.config.horizon)

    @cached_property
    def timeline(self) -> DataFrame:
        return forecast.trend_timeline(self.trend, self.forecasts)

    @cached_property
    def final(self) -> DataFrame:
        return seasonality.reseasonalize(self.timeline, self.index, self.segment_bound)

    def stage_tables(self) -> dict[str, DataFrame]:
        """The intermediate tables a run can publish for inspection, by stage name."""
        return {
            "tag_volumes": self.tagged,
            "segment_keyword_max": self.collapsed,
            "exclusive_rows": self.exclusive,
            "shared_rows": self.shared,
            "segment_weights": self.weights,
            "attach_weights": self.weighted,
            "allocate_shared": self.allocated,
            "recombine_volumes": self.recombined,
            "segment_monthly": self.series,
            "seasonal_index": self.index,
            "trend_timeline": self.timeline,
        }


def by_run(table: DataFrame) -> DataFrame:
    """A table of several runs with the columns ``run`` and ``segment`` in place of their struct."""
    rest = [name for name in table.columns if name != "segment"]
    return table.select("segment.run", F.col("segment.name").alias("segment"), *rest)


def stages_for(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> ForecastStages:
    """The forecast stages over the tables in ``source_dir`` for one as-of date."""
    return ForecastStages.from_tables(spark, source_dir, ForecastConfig(as_of=as_of))


# --- one function per stage: (spark, source_dir) -> DataFrame --------------


def merge_feeds(spark: SparkSession, source_dir: str, snapshot_date: dt.date = DEFAULT_AS_OF, out_dir=None):
    """Merge the imported feeds without exact duplicates; write it as the snapshot's merged table."""
    merged = feeds.with_observed_month(stages_for(spark, source_dir).merged)
    path = f"{job_dir(spark, 'snapshots', out_dir, source_dir)}/merged"
    stored = replace_slice(merged, path, {"snapshot_date": snapshot_date}, split_by=feeds.OBSERVED_MONTH)
    return stored.drop(feeds.OBSERVED_MONTH)


def trailing_months(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Merged-feed rows in the 61 full months before the as-of month."""
    return stages_for(spark, source_dir, as_of).window_rows


def keyword_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Volume per keyword id, spelling and month over the trailing window."""
    return stages_for(spark, source_dir, as_of).keyword_monthly


def taxonomy_levels(spark: SparkSession, source_dir: str):
    """Taxonomy rows of the segment, subsegment and keyword levels."""
    return taxonomy.taxonomy_levels(read_table(spark, source_dir, "taxonomy"))


def rename_segments(spark: SparkSession, source_dir: str):
    """Segments with their reporting names."""
    return taxonomy.rename_segments(
        read_table(spark, source_dir, "taxonomy"), read_table(spark, source_dir, "segment_renames")
    )


def flatten_taxonomy(spark: SparkSession, source_dir: str):
    """Segment -> subsegment -> keyword paths."""
    return stages_for(spark, source_dir).paths


def tag_volumes(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Monthly keyword volumes on their taxonomy paths."""
    return stages_for(spark, source_dir, as_of).tagged


def segment_keyword_max(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """A keyword's largest volume per segment and month."""
    return stages_for(spark, source_dir, as_of).collapsed


def keyword_multiplicity(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Segment-keyword-month rows with the number of segments sharing the keyword."""
    return stages_for(spark, source_dir, as_of).counted


def split_shared_exclusive(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Keyword rows flagged shared or exclusive."""
    return stages_for(spark, source_dir, as_of).flagged


def segment_weights(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Each segment's exclusive volume over the window."""
    return stages_for(spark, source_dir, as_of).weights


def attach_weights(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Shared keyword rows with their segment weight."""
    return stages_for(spark, source_dir, as_of).weighted


def allocate_shared(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Shared keyword volume divided between segments by weight."""
    return stages_for(spark, source_dir, as_of).allocated


def recombine_volumes(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Exclusive and allocated keyword volumes as one table."""
    return stages_for(spark, source_dir, as_of).recombined


def segment_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """One monthly volume series per segment."""
    return stages_for(spark, source_dir, as_of).series


def seasonal_index(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Month-of-year seasonal index per segment."""
    return stages_for(spark, source_dir, as_of).index


def deseasonalize(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, work_dir=None):
    """Trend per segment and month; written as the trend table and returned as read back."""
    return ForecastStages.from_tables(spark, source_dir, ForecastConfig(as_of=as_of), work_dir).trend


def last_n_months(spark: SparkSession, source_dir: str, n: int = 12, as_of: dt.date = DEFAULT_AS_OF):
    """Each segment's latest n trend rows, read from the written trend table."""
    return forecast.last_n_months(stages_for(spark, source_dir, as_of).trend, n)


def forecast_next_month(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """One-month-ahead forecast per segment."""
    stages = stages_for(spark, source_dir, as_of)
    return forecast.forecast_next_month(stages.trend, stages.config.window)


def forecast_recursive(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Six recursive monthly forecasts per segment."""
    return stages_for(spark, source_dir, as_of).forecasts


def trend_timeline(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Actual trend plus forecasts, built from the trend table read back."""
    return stages_for(spark, source_dir, as_of).timeline


def reseasonalize(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Final volumes: the seasonal index applied to actual and forecast trend."""
    return stages_for(spark, source_dir, as_of).final


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    save_stages: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """The whole forecast, from feeds and taxonomy to the final table.

    Writes the trend table (and reads it back to forecast from), the final
    forecast table and, with ``save_stages``, every intermediate table, each
    as the ``as_of`` slice of its own table under the job folder.  Returns
    the final forecast as read back from storage.
    """
    stages = ForecastStages.from_tables(spark, source_dir, ForecastConfig(as_of=as_of), work_dir)
    root = job_dir(spark, "forecast", work_dir, source_dir)
    slice_key = {"as_of": as_of}
    if save_stages:
        tables = stages.stage_tables()
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda name: write_partition(tables[name], f"{root}/stages/{name}", slice_key), tables))
    return checkpointed(replace_slice(stages.final, f"{root}/final", slice_key))


def forecast_backtest(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    """Per-segment error of the forecast rule on each segment's last six observed months."""
    stages = stages_for(spark, source_dir, as_of)
    return forecast.forecast_backtest(stages.trend, stages.config.window, stages.config.horizon)


def ordered_export(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir=None):
    """The final forecast in total (segment, month) order with row numbers, written as one file."""
    final = demand_forecast(spark, source_dir, as_of=as_of)
    return ordered_single_file(final, ["segment", "month"], f"{job_dir(spark, 'export', out_dir, source_dir)}/final_forecast")
