"""Jobs that judge the forecast: its accuracy over time, revised captures, and a learned model.

Each function takes ``(spark, source_dir)`` and returns one table.  Jobs that
need several forecasts compute them side by side in one plan, from one scan of
the feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_AS_OF, ForecastConfig
from demandcast.functions.dates import month_start
from demandcast.operators import allocation, feeds, forecast
from demandcast.operators.demand_model import fit_demand_model
from demandcast.operators.joins import join_null_safe
from demandcast.plans.forecast import ForecastStages, by_run, stages_for
from demandcast.session import checkpointed, job_dir


def _side_by_side(shared: ForecastStages, counted: DataFrame, runs: int, job: str, source_dir: str) -> ForecastStages:
    """Stages of several runs over keyword multiplicities that carry a column ``run``."""
    work_dir = job_dir(shared.spark, job, source_dir=source_dir)
    return ForecastStages(
        shared.old_feed, shared.new_feed, shared.taxonomy_rows, shared.renames, shared.config, work_dir, counted=counted, runs=runs
    )


def segment_forecast_accuracy_trend(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Backtest errors per segment as each of the last ``months`` as-of months would have seen them.

    A keyword's volume in a month, and the segments that share it then, are
    the same in every window that holds the month, so they are computed once,
    over the span of all windows.  From there each row counts for every as-of
    month whose window holds it: weights, shares and all later stages are
    computed for each as-of month on its own.
    """
    base = ForecastConfig(as_of=as_of)
    span = ForecastConfig(as_of=as_of, history_months=base.history_months + months - 1)
    shared = ForecastStages.from_tables(spark, source_dir, span)
    last = F.lit(base.window_end)
    first_run = F.greatest(F.add_months("month", 1), F.add_months(last, 1 - months))
    last_run = F.least(F.add_months("month", base.history_months), last)
    as_of_months = F.when(first_run <= last_run, F.sequence(first_run, last_run, F.expr("INTERVAL 1 MONTH")))
    counted = shared.counted.withColumn("run", F.explode(as_of_months))
    stages = _side_by_side(shared, counted, months, "accuracy_trend", source_dir)
    errors = by_run(forecast.forecast_backtest(stages.trend_computed, base.window, base.horizon))
    return errors.withColumnRenamed("run", "as_of_month")


def forecast_revision_impact(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The final forecast from all versions of captures beside the one from their newest versions only."""
    shared = stages_for(spark, source_dir, as_of)
    flagged = feeds.trailing_months(feeds.flag_superseded(shared.merged), shared.config)
    # Both volumes go side by side through the stages that look at one month alone.  ``current``
    # is false where every row is superseded; the second forecast has no such keyword that month.
    current = ~F.col("superseded")
    sums = flagged.groupBy("keyword_id", "keyword", month_start(F.col("observed_at")).alias("month")).agg(
        F.sum("volume").alias("all"), F.sum(F.when(current, F.col("volume"))).alias("newest"), F.bool_or(current).alias("current")
    )
    columns = ("all", "newest", "current")
    collapsed = allocation.segment_keyword_max(allocation.tag_volumes(sums, shared.paths, columns), columns)
    current_segments = F.count_if("current").over(Window.partitionBy(*allocation.KEYWORD_MONTH))
    both = checkpointed(allocation.keyword_multiplicity(collapsed).withColumn("current_segments", current_segments))

    def counted(rows: DataFrame, run: str, segments: str) -> DataFrame:
        measures = F.col(run).alias("volume"), F.col(segments).alias("segments")
        return rows.select(F.lit(run).alias("run"), "segment", "keyword", "month", *measures)

    runs = counted(both, "all", "segments").unionByName(counted(both.where("current"), "newest", "current_segments"))
    final = checkpointed(by_run(_side_by_side(shared, runs, 2, "revision_impact", source_dir).final))

    def version(run: str) -> DataFrame:
        rows = final.where(F.col("run") == run)
        return rows.select("segment", "month", F.col("volume").alias(f"volume_{run}"), F.col("flag").alias(f"flag_{run}"))

    joined = join_null_safe(version("all"), version("newest"), ["segment", "month"], "full_outer")
    return joined.withColumn("change", F.col("volume_newest") - F.col("volume_all"))


def forecast_model_contest(
    spark: SparkSession,
    source_dir: str,
    cut: dt.date = dt.date(2015, 9, 15),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """What the fixed rule and a learned model forecast at ``cut``, beside the volumes known at ``as_of``.

    The model is fitted to the segments' monthly series as of ``cut``.  Those
    come from captures observed before that month alone, as do the rule's
    forecasts, so nothing later can change either.
    """
    past = ForecastStages.from_tables(
        spark, source_dir, ForecastConfig(as_of=cut), job_dir(spark, "model_contest", source_dir=source_dir)
    )
    horizon = past.config.horizon
    model = fit_demand_model(past.series, horizon)
    rule = past.final.where("flag = 'forecast'").select("segment", "month", F.col("volume").alias("rule_volume"))
    actual = stages_for(spark, source_dir, as_of).series.select("segment", "month", F.col("volume").alias("actual_volume"))
    contest = join_null_safe(rule, model.predict(past.series, horizon), ["segment", "month"], "left")
    contest = join_null_safe(contest, actual, ["segment", "month"], "left")
    return contest.select("segment", "month", "actual_volume", "rule_volume", "model_volume")
