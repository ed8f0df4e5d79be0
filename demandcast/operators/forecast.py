"""Trend forecasting by a recursive trailing mean.

Each step appends ``sum(last k values) div k`` to a series, with
``k = min(window, values so far)``; earlier forecasts count as values.
Only the last ``window`` observed points can influence the result, so every
series is cut to at most that many rows before anything is grouped, and
the recurrence runs as one array fold per series.  A series is identified
by ``keys`` (by default the segment) and ordered by ``month``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import integer_div


SEGMENT = ("segment",)


def last_n_months(trend: DataFrame, n: int = 12, keys: tuple[str, ...] = SEGMENT) -> DataFrame:
    """Each series' latest ``n`` observed rows, ties kept (rank, not row number).

    The rank filter lets the optimizer cut every series to ``n`` rows per
    task before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.col("month").desc()))
    return trend.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def forecast_next_month(trend: DataFrame, window: int = 12) -> DataFrame:
    """One row per segment: its latest month plus one, at the truncated mean of its last points."""
    recent = last_n_months(trend, window)
    summary = recent.groupBy("segment").agg(
        F.max("month").alias("_last"), F.sum("trend").alias("_total"), F.count(F.lit(1)).alias("_count")
    )
    return summary.select(
        "segment",
        F.add_months("_last", 1).alias("month"),
        integer_div("_total", "_count").alias("trend"),
        F.lit("forecast").alias("flag"),
    )


def _fold_expression(values: str, window: int, horizon: int) -> str:
    """SQL fold that appends ``horizon`` recursive trailing means to an array."""
    tail = f"slice(acc, greatest(size(acc) - {window} + 1, 1), {window})"
    step = f"aggregate({tail}, CAST(0 AS BIGINT), (s, x) -> s + x) div least(size(acc), {window})"
    return f"aggregate(sequence(1, {horizon}), {values}, (acc, i) -> concat(acc, array({step})))"


def recursive_means(history: str, window: int, horizon: int) -> F.Column:
    """The ``horizon`` values the recurrence appends to the named bigint array column."""
    folded = _fold_expression(f"`{history}`", window, horizon)
    return F.expr(f"slice({folded}, size(`{history}`) + 1, {horizon})")


def _histories(trend: DataFrame, window: int, keys: tuple[str, ...], value: str) -> DataFrame:
    recent = last_n_months(trend, window, keys)
    return recent.groupBy(*keys).agg(
        F.max("month").alias("_last"),
        F.transform(F.array_sort(F.collect_list(F.struct("month", value))), lambda p: p[value]).alias("_history"),
    )


def forecast_recursive(
    trend: DataFrame, window: int = 12, horizon: int = 6, keys: tuple[str, ...] = SEGMENT, value: str = "trend"
) -> DataFrame:
    """``horizon`` forecast rows per series, dated after the series' own last month.

    ``value`` names the bigint column to extend; the output keeps that name.
    """
    histories = _histories(trend, window, keys, value)
    histories = histories.withColumn("_forecasts", recursive_means("_history", window, horizon))
    steps = histories.select(*keys, "_last", F.posexplode("_forecasts").alias("_pos", value))
    return steps.select(
        *keys,
        F.add_months("_last", F.col("_pos") + 1).alias("month"),
        value,
        F.lit("forecast").alias("flag"),
    )


def trend_timeline(trend: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actual trend rows and forecast rows as one timeline."""
    actual = trend.select("segment", "month", "trend", F.lit("actual").alias("flag"))
    return actual.unionByName(forecasts.select("segment", "month", "trend", "flag"))


def forecast_backtest(trend: DataFrame, window: int = 12, holdout: int = 6) -> DataFrame:
    """Forecast error per segment when its last ``holdout`` rows are held out.

    Segments need more than ``holdout`` rows.  The forecast uses the rows
    before the held-out ones, by the same rule as :func:`forecast_recursive`.
    """
    position = F.row_number().over(Window.partitionBy("segment").orderBy(F.col("month").desc()))
    recent = trend.withColumn("_pos", position).where(F.col("_pos") <= window + holdout)
    point = F.struct("month", "trend")
    grouped = recent.groupBy("segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.when(F.col("_pos") <= holdout, point))).alias("_held"),
        F.array_sort(F.collect_list(F.when(F.col("_pos") > holdout, point))).alias("_past"),
    ).where(F.col("_n") > holdout)
    prepared = grouped.select(
        "segment",
        F.transform("_held", lambda p: p["trend"]).alias("_actual"),
        F.transform("_past", lambda p: p["trend"]).alias("_history"),
    ).withColumn("_forecast", recursive_means("_history", window, holdout))
    pairs = F.arrays_zip(F.col("_forecast").alias("f"), F.col("_actual").alias("a"))
    errors = prepared.select("segment", F.explode(pairs).alias("_p")).select(
        "segment",
        F.abs(F.col("_p.f") - F.col("_p.a")).cast("double").alias("_err"),
        F.col("_p.a").alias("_a"),
    )
    return errors.groupBy("segment").agg(
        F.avg("_err").alias("mean_abs_error"),
        F.avg(F.when(F.col("_a") != 0, F.try_divide(F.col("_err"), F.abs(F.col("_a"))))).alias("mean_abs_pct_error"),
    )
