"""Data-quality and analysis reports over the feeds, the taxonomy and the forecast stages.

All of them are aggregations or joins over whole tables; per-group work is
bounded by the calendar (months) or by distinct values, never by raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import ForecastConfig
from demandcast.functions.dates import month_start, parse_datetime_text
from demandcast.functions.numeric import ratio
from demandcast.operators.feeds import FEED_COLUMNS
from demandcast.operators.forecast import forecast_recursive
from demandcast.operators.joins import join_null_safe, join_small


def _sum_or_zero(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))


def late_arrival_report(merged: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per observed month: captures with both times known, how many were recorded late, their volume.

    A capture is late when its creation time is more than ``late_after_days``
    whole days (24-hour periods) after the time it describes.
    """
    created = parse_datetime_text(F.col("created_at"))
    timed = merged.where(F.col("observed_at").isNotNull()).select("observed_at", "volume", created.alias("_created"))
    known = F.col("_created").isNotNull()
    late = known & (F.col("_created") > F.col("observed_at") + F.expr(f"INTERVAL {late_after_days} DAYS"))
    # Conditional counts rather than a filter on the parsed time, which the
    # optimizer would push below the parse and so parse every row twice.
    report = timed.groupBy(month_start(F.col("observed_at")).alias("month")).agg(
        F.count(F.when(known, 1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        _sum_or_zero(F.when(late, F.col("volume"))).alias("late_volume"),
    )
    return report.where(F.col("rows") > 0)


def feed_overlap_reconciliation(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per observed month: rows and volume of the old, new and merged feeds, and tuples in both.

    One grouping by all seven columns counts each tuple's copies per feed; a
    tuple is one row of the merged feed, however many copies it has.
    """
    tagged = old.select(*FEED_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*FEED_COLUMNS, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    tuples = (
        tagged.where(F.col("observed_at").isNotNull())
        .groupBy(*FEED_COLUMNS)
        .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    )
    return tuples.groupBy(month_start(F.col("observed_at")).alias("month")).agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.count(F.lit(1)).alias("merged_rows"),
        F.count(F.when((F.col("_old") > 0) & (F.col("_new") > 0), 1)).alias("both_rows"),
        _sum_or_zero(F.col("volume") * F.col("_old")).alias("old_volume"),
        _sum_or_zero(F.col("volume") * F.col("_new")).alias("new_volume"),
        _sum_or_zero(F.col("volume")).alias("merged_volume"),
    )


def feed_duplicate_audit(feeds_by_name: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct seven-column tuples, distinct ids, ids seen in several tuples.

    An empty feed has a row of zeros.
    """
    labelled = None
    for name, feed in feeds_by_name.items():
        part = feed.select(F.lit(name).alias("feed"), *FEED_COLUMNS)
        labelled = part if labelled is None else labelled.unionByName(part)
    tuples = labelled.groupBy("feed", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = tuples.groupBy("feed", "id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_tuples")
    )
    counts = per_id.groupBy("feed").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_tuples").alias("distinct_rows"),
        F.count("id").alias("ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("_tuples") >= 2), 1)).alias("ids_with_variants"),
    )
    names = labelled.sparkSession.createDataFrame([(name,) for name in feeds_by_name], "feed string")
    return names.join(counts, "feed", "left").fillna(0)


def segment_yoy_growth(series: DataFrame) -> DataFrame:
    """Each segment-month with the volume twelve months earlier and the relative change."""
    previous = series.select(
        "segment", F.add_months("month", 12).alias("month"), F.col("volume").alias("prev_year_volume")
    )
    joined = join_null_safe(series, previous, ["segment", "month"], "left")
    growth = ratio(F.col("volume"), F.col("prev_year_volume")) - 1
    return joined.select("segment", "month", "volume", "prev_year_volume", growth.alias("growth"))


def segment_share_of_search(series: DataFrame) -> DataFrame:
    """Each segment's share of all segments' volume in the month; null when that total is 0."""
    total = F.sum("volume").over(Window.partitionBy("month"))
    return series.select("segment", "month", "volume", ratio(F.col("volume"), total).alias("share"))


def segment_top_keywords(recombined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords with the largest total volume per segment, ranked 1..k."""
    totals = recombined.groupBy("segment", "keyword").agg(F.sum("volume").alias("total_volume"))
    order = Window.partitionBy("segment").orderBy(F.col("total_volume").desc(), F.col("keyword").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "keyword", "total_volume")


def segment_rising_keywords(recombined: DataFrame, window_end: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` keywords per segment that gained most volume in the last twelve months over the twelve before.

    ``window_end`` is the first day after the last month.  Months without a
    row count as 0, and only keywords that gained are ranked.
    """
    months_ago = F.months_between(F.lit(window_end), "month")
    recent = F.coalesce(F.sum(F.when(months_ago <= 12, F.col("volume"))), F.lit(0))
    earlier = F.coalesce(F.sum(F.when(months_ago > 12, F.col("volume"))), F.lit(0))
    totals = (
        recombined.where((months_ago > 0) & (months_ago <= 24))
        .groupBy("segment", "keyword")
        .agg(earlier.alias("earlier_volume"), recent.alias("recent_volume"))
        .withColumn("gain", F.col("recent_volume") - F.col("earlier_volume"))
    )
    order = Window.partitionBy("segment").orderBy(F.col("gain").desc(), F.col("keyword").asc())
    ranked = totals.where(F.col("gain") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "keyword", "earlier_volume", "recent_volume", "gain")


def segment_month_gaps(series: DataFrame) -> DataFrame:
    """Calendar months missing strictly between each segment's first and last month."""
    spans = series.groupBy("segment").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = spans.select(
        "segment", F.explode(F.expr("sequence(_first, _last, INTERVAL 1 MONTH)")).alias("month")
    )
    return join_null_safe(calendar, series.select("segment", "month"), ["segment", "month"], "left_anti")


def orphan_volume_report(monthly: DataFrame, paths: DataFrame) -> DataFrame:
    """Monthly keyword volume whose keyword id has no complete taxonomy path."""
    return monthly.join(paths.select("keyword_id").distinct(), "keyword_id", "left_anti").select(
        "keyword_id", "keyword", "month", "volume"
    )


def taxonomy_integrity_report(taxonomy: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Nodes that break the three-level tree: ``orphan``, ``childless`` and ``cut_off``.

    Orphans point at no node of the level above; childless segments and
    subsegments have no node below; cut-off keywords have parents, none of
    which hangs under a segment.
    """
    level = F.col("level")
    segments = taxonomy.where(level == config.segment_level).select("id", "level", "code", "parent_code")
    subsegments = taxonomy.where(level == config.subsegment_level).select("id", "level", "code", "parent_code")
    keywords = taxonomy.where(level == config.keyword_level).select("id", "level", "code", "parent_code")

    def codes(df: DataFrame) -> DataFrame:
        return df.where(F.col("code").isNotNull()).select(F.col("code").alias("_code")).distinct()

    def parents(df: DataFrame) -> DataFrame:
        return df.where(F.col("parent_code").isNotNull()).select(F.col("parent_code").alias("_code")).distinct()

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.lit(name).alias("issue"), F.col("level").cast("int").alias("level"))

    def anti(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
        return df.join(keys, df[key] == keys["_code"], "left_anti")

    def semi(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
        return df.join(keys, df[key] == keys["_code"], "left_semi")

    reaching_subsegments = semi(subsegments, "parent_code", codes(segments))
    with_parent = semi(keywords, "parent_code", codes(subsegments))
    reaching_keywords = semi(keywords, "parent_code", codes(reaching_subsegments))
    return (
        issue(anti(subsegments, "parent_code", codes(segments)), "orphan")
        .unionByName(issue(anti(keywords, "parent_code", codes(subsegments)), "orphan"))
        .unionByName(issue(anti(segments, "code", parents(subsegments)), "childless"))
        .unionByName(issue(anti(subsegments, "code", parents(keywords)), "childless"))
        .unionByName(issue(with_parent.join(reaching_keywords.select("id"), "id", "left_anti"), "cut_off"))
    )


def allocation_loss_report(shared: DataFrame, weighted: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per month with shared rows: shared volume, volume kept with weights, volume allocated."""
    zero = F.lit(0).cast("bigint")
    parts = (
        shared.select("month", F.lit(1).cast("bigint").alias("_shared"), F.col("volume").alias("_sv"), zero.alias("_kv"), zero.alias("_av"))
        .unionByName(weighted.select("month", zero.alias("_shared"), zero.alias("_sv"), F.col("volume").alias("_kv"), zero.alias("_av")))
        .unionByName(allocated.select("month", zero.alias("_shared"), zero.alias("_sv"), zero.alias("_kv"), F.col("allocated").alias("_av")))
    )
    report = parts.groupBy("month").agg(
        F.sum("_shared").alias("shared_rows"),
        F.sum("_sv").alias("shared_volume"),
        F.sum("_kv").alias("kept_volume"),
        F.sum("_av").alias("allocated_volume"),
    )
    return report.where(F.col("shared_rows") > 0)


def keyword_sharing_history(counted: DataFrame) -> DataFrame:
    """Per keyword name: months shared between segments, months held by one, most segments at once."""
    per_month = counted.groupBy("keyword", "month").agg(F.max("segments").alias("_segments"))
    return per_month.groupBy("keyword").agg(
        F.count(F.when(F.col("_segments") > 1, 1)).alias("months_shared"),
        F.count(F.when(F.col("_segments") == 1, 1)).alias("months_exclusive"),
        F.max("_segments").alias("max_segments"),
    )


def keyword_name_variants(merged: DataFrame) -> DataFrame:
    """Keyword ids spelled more than one way: the sorted spellings and the id's row count.

    Spellings are first counted per (id, spelling) with map-side combining,
    so only distinct spellings are gathered per id.
    """
    spellings = merged.groupBy("keyword_id", "keyword").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = spellings.groupBy("keyword_id").agg(
        F.array_sort(F.collect_list("keyword")).alias("spellings"),
        F.sum("_rows").alias("rows"),
        F.count("keyword").alias("_variants"),
    )
    return per_id.where(F.col("_variants") >= 2).select("keyword_id", "spellings", "rows")


def subsegment_monthly(tagged: DataFrame) -> DataFrame:
    """Keyword volume rolled up to (segment, subsegment, month), before allocation."""
    return tagged.groupBy("segment", "subsegment", "month").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("keywords")
    )


def approx_distinct_keywords(collapsed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct keyword names per segment and month (HyperLogLog sketch of ``2 ** sketch_bits`` slots)."""
    return collapsed.groupBy("segment", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("keyword", sketch_bits)).cast("double").alias("keywords_estimate")
    )


def approx_volume_quantiles(collapsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of keyword monthly volume per segment.

    The percentile sketch merges map-side; its rank error is at most
    ``rows / accuracy``.
    """
    quantiles = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    summary = collapsed.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
    return summary.select("segment", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def segment_seasonality_strength(index: DataFrame) -> DataFrame:
    """How seasonal each segment is: its peak and trough month of year and the ratio spread.

    Peak and trough are the months of year with the largest and smallest
    seasonal ratio (ties go to the earlier month); ``amplitude`` is the
    difference of the two ratios.  Null ratios are ignored.
    """
    known = index.where(F.col("season_ratio").isNotNull())
    peak = F.max_by("month_of_year", F.struct(F.col("season_ratio"), -F.col("month_of_year")))
    trough = F.min_by("month_of_year", F.struct(F.col("season_ratio"), F.col("month_of_year")))
    summary = known.groupBy("segment").agg(
        peak.alias("peak_month"),
        F.max("season_ratio").alias("peak_ratio"),
        trough.alias("trough_month"),
        F.min("season_ratio").alias("trough_ratio"),
    )
    return summary.withColumn("amplitude", F.col("peak_ratio") - F.col("trough_ratio"))


def subsegment_share_of_segment(rollup: DataFrame) -> DataFrame:
    """Each subsegment's share of its segment's tagged volume in the month; null when that total is 0."""
    total = F.sum("volume").over(Window.partitionBy("segment", "month"))
    return rollup.select("segment", "subsegment", "month", "volume", ratio(F.col("volume"), total).alias("share"))


def keyword_capture_gaps(monthly: DataFrame) -> DataFrame:
    """Months without any capture strictly between a keyword spelling's first and last captured month.

    Separates real zero demand from holes in the capture: each (keyword id,
    spelling) is expanded over its own span only, at most one row per
    calendar month of the window.
    """
    key = ["keyword_id", "keyword"]
    spans = monthly.groupBy(*key).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = spans.select(*key, F.explode(F.expr("sequence(_first, _last, INTERVAL 1 MONTH)")).alias("month"))
    return join_null_safe(calendar, monthly.select(*key, "month"), key + ["month"], "left_anti")


def segment_forecast_bands(final: DataFrame, backtest: DataFrame, segment_bound: int | None = None) -> DataFrame:
    """Forecast rows with a band of plus or minus the segment's backtest error, re-seasonalized.

    ``spread = trunc(mean_abs_error * season_ratio)``; ``lower`` is floored at
    0.  Segments without a backtest (too short a history) get null bounds.
    The backtest has one row per segment, so ``segment_bound`` proves its size.
    """
    forecasts = final.where(F.col("flag") == "forecast")
    errors = backtest.select("segment", "mean_abs_error")
    joined = join_small(forecasts, errors, ["segment"], "left", row_bound=segment_bound, null_safe=True)
    spread = (F.col("mean_abs_error") * F.col("season_ratio")).try_cast("bigint")
    return joined.select(
        "segment",
        "month",
        "volume",
        F.when(spread.isNotNull(), F.greatest(F.col("volume") - spread, F.lit(0).cast("bigint"))).alias("lower"),
        (F.col("volume") + spread).alias("upper"),
    )


def keyword_forecast(
    recombined: DataFrame, window: int = 12, horizon: int = 6, min_months: int = 12
) -> DataFrame:
    """Recursive-mean forecast of each segment's keyword volume, for keywords observed in at
    least ``min_months`` months.

    Uses the allocated keyword volumes as they are (no seasonal index at
    keyword level).  Each (segment, keyword) series is cut to its last
    ``window`` months before grouping, so the work per keyword is bounded.
    """
    key = ["segment", "keyword"]
    counted = recombined.withColumn("_months", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    eligible = counted.where(F.col("_months") >= min_months).drop("_months")
    return forecast_recursive(eligible, window, horizon, keys=tuple(key), value="volume")
