"""Truncation and recurrence arithmetic on recorded sample values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.numeric import ratio, truncate_to_long
from demandcast.operators import allocation, forecast, seasonality


def _scalar(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


@pytest.mark.parametrize(
    "volume,season_ratio,trend",
    [(29675712, 1.158771800384471, 25609625), (46656771, 1.158771800384471, 40263985), (5816756, 0.9595659959115557, 6061861)],
)
def test_deseasonalized_trend_truncates(spark, volume, season_ratio, trend):
    assert _scalar(spark, truncate_to_long(ratio(F.lit(volume), F.lit(season_ratio)))) == trend


def test_reseasonalized_volume_truncates(spark):
    assert _scalar(spark, truncate_to_long(F.lit(40848341).cast("double") * F.lit(0.8284926019252772))) == 33842548


def test_season_ratio_in_double(spark):
    assert _scalar(spark, ratio(F.lit(82821713), F.lit(72444321))) == 1.1432464526791548


def test_zero_denominators_give_zero_or_null(spark):
    assert _scalar(spark, ratio(F.lit(5), F.lit(0))) is None
    assert _scalar(spark, truncate_to_long(ratio(F.lit(5), F.lit(0)))) == 0


def test_allocation_divides_before_multiplying(spark):
    month = dt.date(2015, 5, 1)
    weighted = spark.createDataFrame(
        [
            ("A", "kw", month, 900013, 8565377774),
            ("B", "kw", month, 900013, 3634300188),
            ("C", "small", month, 49, 1),
            ("D", "small", month, 49, 48),
            ("E", "zero", month, 10, 0),
            ("F", "zero", month, 10, 0),
        ],
        "segment string, keyword string, month date, volume bigint, weight bigint",
    )
    rows = {r.segment: (r.total_weight, r.allocated) for r in allocation.allocate_shared(weighted).collect()}
    assert rows["A"] == (12199677962, 631897)
    assert rows["B"] == (12199677962, 268115)
    assert rows["C"] == (49, 0)
    assert rows["D"] == (49, 48)
    assert rows["E"] == (0, 0) and rows["F"] == (0, 0)


def test_month_average_is_truncated_mean(spark):
    volumes = [52917912, 124030548, 85641153, 19586667, 86958726]
    series = spark.createDataFrame(
        [("S", dt.date(2011 + i, 3, 1), v) for i, v in enumerate(volumes)] + [("S", dt.date(2011, 4, 1), 7)],
        "segment string, month date, volume bigint",
    )
    index = {r.month_of_year: r for r in seasonality.seasonal_index(series).collect()}
    assert index[3].month_avg == 73827001
    assert index[3].segment_avg == (73827001 + 7) // 2
    assert index[3].season_ratio == 73827001 / ((73827001 + 7) // 2)


def _python_recurrence(history, window, horizon):
    values = list(history)
    for _ in range(horizon):
        tail = values[-window:]
        values.append(sum(tail) // len(tail))
    return values[len(history):]


@pytest.mark.parametrize(
    "history,expected",
    [
        (list(range(100, 1300, 100)), [650, 695, 737, 773, 804, 829]),
        ([999999] + list(range(100, 1300, 100)), [650, 695, 737, 773, 804, 829]),
        (list(range(100, 1200, 100)), [600, 600, 641, 678, 709, 735]),
        ([10, 20, 31], [20] * 6),
    ],
)
def test_recursive_forecast_vectors(spark, history, expected):
    start = dt.date(2010, 1, 1)
    rows = [("S", dt.date(start.year + (i // 12), i % 12 + 1, 1), value) for i, value in enumerate(history)]
    trend = spark.createDataFrame(rows, "segment string, month date, trend bigint")
    result = forecast.forecast_recursive(trend).orderBy("month").collect()
    assert [r.trend for r in result] == expected == _python_recurrence(history, 12, 6)
    last = rows[-1][1]
    first_forecast = dt.date(last.year + (last.month // 12), last.month % 12 + 1, 1)
    assert result[0].month == first_forecast
    assert all(r.flag == "forecast" for r in result)


def test_horizon_one_equals_next_month_forecast(spark):
    rows = [("S", dt.date(2012, m, 1), m * 37) for m in range(1, 13)] + [("T", dt.date(2013, 5, 1), 5)]
    trend = spark.createDataFrame(rows, "segment string, month date, trend bigint")
    one = {(r.segment, r.month, r.trend) for r in forecast.forecast_recursive(trend, 12, 1).collect()}
    nxt = {(r.segment, r.month, r.trend) for r in forecast.forecast_next_month(trend, 12).collect()}
    assert one == nxt
