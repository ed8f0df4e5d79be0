"""Month-of-year seasonal index: removing it from a series and applying it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import integer_div, ratio, truncate_to_long
from demandcast.operators.joins import join_small


def seasonal_index(series: DataFrame) -> DataFrame:
    """Per segment and month of year: ``month_avg / segment_avg``.

    ``month_avg`` is the truncated mean of the segment's volumes in that
    month of year; ``segment_avg`` the truncated mean of the month averages
    that exist (missing months are not zeros).  The ratio is null when
    ``segment_avg`` is 0.  The input is one row per (segment, month), so the
    per-segment window holds at most twelve rows.
    """
    by_month = (
        series.groupBy("segment", F.month("month").alias("month_of_year"))
        .agg(F.sum("volume").alias("_total"), F.count(F.lit(1)).alias("_count"))
        .withColumn("month_avg", integer_div("_total", "_count"))
    )
    per_segment = Window.partitionBy("segment")
    with_segment = (
        by_month.withColumn("_seg_total", F.sum("month_avg").over(per_segment))
        .withColumn("_seg_count", F.count(F.lit(1)).over(per_segment))
        .withColumn("segment_avg", integer_div("_seg_total", "_seg_count"))
    )
    return with_segment.select(
        "segment",
        F.col("month_of_year").cast("int").alias("month_of_year"),
        "month_avg",
        "segment_avg",
        ratio(F.col("month_avg"), F.col("segment_avg")).alias("season_ratio"),
    )


def _index_lookup(index: DataFrame) -> DataFrame:
    return index.select("segment", "month_of_year", "season_ratio")


def _index_bound(segment_bound: int | None) -> int | None:
    return None if segment_bound is None else 12 * segment_bound


def _with_ratio(keyed: DataFrame, index: DataFrame, segment_bound: int | None) -> DataFrame:
    """Add each row's seasonal ratio; the segment without a name has its own, like any other."""
    key = ["segment", "month_of_year"]
    bound = _index_bound(segment_bound)
    return join_small(keyed, _index_lookup(index), key, "left", row_bound=bound, null_safe=True)


def deseasonalize(series: DataFrame, index: DataFrame, segment_bound: int | None = None) -> DataFrame:
    """``trend = trunc(volume / season_ratio)``, 0 when the ratio is 0 or null.

    The index has at most twelve rows per segment; with the segments counted
    (``segment_bound``) it is broadcast without counting it again.
    """
    keyed = series.withColumn("month_of_year", F.month("month"))
    joined = _with_ratio(keyed, index, segment_bound)
    trend = truncate_to_long(ratio(F.col("volume"), F.col("season_ratio")))
    return joined.select(
        "segment", "month", "volume", "season_ratio", trend.alias("trend"), F.lit("actual").alias("flag")
    )


def reseasonalize(timeline: DataFrame, index: DataFrame, segment_bound: int | None = None) -> DataFrame:
    """``volume = trunc(trend * season_ratio)``; a missing or null ratio counts as 1.0."""
    keyed = timeline.withColumn("month_of_year", F.month("month"))
    joined = _with_ratio(keyed, index, segment_bound)
    season = F.coalesce(F.col("season_ratio"), F.lit(1.0))
    return joined.select(
        "segment",
        "month",
        "trend",
        season.alias("season_ratio"),
        truncate_to_long(F.col("trend").cast("double") * season).alias("volume"),
        "flag",
    )
