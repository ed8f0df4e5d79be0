"""Properties: the recurrence, order and partition independence, idempotent merge, exact splits."""

import datetime as dt
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import FEED_SCHEMA
from demandcast.operators import allocation, feeds, forecast
from demandcast.plans.forecast import ForecastStages

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _month(i: int) -> dt.date:
    return dt.date(2010 + i // 12, i % 12 + 1, 1)


def _python_recurrence(history, window, horizon):
    values = list(history)
    for _ in range(horizon):
        tail = values[-window:]
        values.append(sum(tail) // len(tail))
    return values[len(history):]


@SLOW
@given(st.lists(st.lists(st.integers(0, 10**12), min_size=1, max_size=30), min_size=1, max_size=6))
def test_recurrence_matches_plain_loop(spark, histories):
    rows = [(f"s{n}", _month(i), v) for n, h in enumerate(histories) for i, v in enumerate(h)]
    trend = spark.createDataFrame(rows, "segment string, month date, trend bigint")
    result = {}
    for r in forecast.forecast_recursive(trend).collect():
        result.setdefault(r.segment, []).append((r.month, r.trend))
    for n, history in enumerate(histories):
        got = sorted(result[f"s{n}"])
        assert [m for m, _ in got] == [_month(len(history) + s) for s in range(6)]
        assert [t for _, t in got] == _python_recurrence(history, 12, 6)
        values = list(history)
        for _, value in got:
            window = values[-12:]
            assert min(window) <= value <= max(window)
            values.append(value)


feed_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 3),
        st.sampled_from(["kw", "KW", "kw  x", None]),
        st.one_of(st.none(), st.integers(0, 40).map(lambda d: dt.datetime(2015, 1, 1) + dt.timedelta(days=d * 7))),
        st.integers(0, 5),
        st.sampled_from(["2015-01-01 00:00:00.0", None]),
        st.sampled_from(["a", "b", None]),
    ),
    max_size=25,
)


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


@SLOW
@given(feed_rows, feed_rows, st.integers(1, 5), st.randoms(use_true_random=False))
def test_merge_ignores_order_and_partitioning_and_is_idempotent(spark, old_rows, new_rows, parts, rnd):
    old = spark.createDataFrame(old_rows, FEED_SCHEMA)
    new = spark.createDataFrame(new_rows, FEED_SCHEMA)
    merged = feeds.merge_feeds(old, new)
    shuffled_old = list(old_rows)
    rnd.shuffle(shuffled_old)
    reordered = feeds.merge_feeds(spark.createDataFrame(shuffled_old, FEED_SCHEMA).repartition(parts), new.repartition(parts))
    assert _counter(merged) == _counter(reordered)
    assert set(_counter(merged).values()) <= {1}
    assert _counter(feeds.merge_feeds(merged, old)) == _counter(merged)
    assert _counter(feeds.merge_feeds(merged, new)) == _counter(merged)


def test_split_keeps_every_row_once_and_sharing_is_per_keyword_month(spark, sf001):
    stages = ForecastStages.from_tables(spark, sf001)
    counted = stages.counted
    flagged = stages.flagged
    assert flagged.count() == counted.count()
    assert allocation.exclusive_rows(flagged).count() + allocation.shared_rows(flagged).count() == counted.count()
    mixed = flagged.groupBy("keyword", "month").agg(F.countDistinct("shared").alias("n")).where("n > 1")
    assert mixed.count() == 0


def test_every_segment_gets_six_consecutive_forecasts(spark, sf001):
    final = ForecastStages.from_tables(spark, sf001).final
    per_segment = final.where(F.col("flag") == "forecast").groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    for row in per_segment.collect():
        assert row.n == 6
        assert (row.last.year - row.first.year) * 12 + row.last.month - row.first.month == 5


def test_forecast_ignores_input_order(spark, sf001):
    stages = ForecastStages.from_tables(spark, sf001)
    rows = stages.trend.collect()
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    reordered = spark.createDataFrame(shuffled, stages.trend.schema).repartition(5)
    assert _counter(forecast.forecast_recursive(reordered)) == _counter(stages.forecasts)


def test_backtest_matches_plain_loop(spark, sf001):
    stages = ForecastStages.from_tables(spark, sf001)
    series = {}
    for row in stages.trend.collect():
        series.setdefault(row.segment, []).append((row.month, row.trend))
    expected = {}
    for segment, points in series.items():
        values = [t for _, t in sorted(points)]
        if len(values) < 7:
            continue
        history, actual = values[:-6], values[-6:]
        predicted = _python_recurrence(history, 12, 6)
        errors = [abs(p - a) for p, a in zip(predicted, actual)]
        pct = [abs(p - a) / abs(a) for p, a in zip(predicted, actual) if a != 0]
        expected[segment] = (sum(errors) / 6, sum(pct) / len(pct) if pct else None)
    got = {r.segment: (r.mean_abs_error, r.mean_abs_pct_error) for r in forecast.forecast_backtest(stages.trend).collect()}
    assert got.keys() == expected.keys()
    for segment, (mae, mape) in expected.items():
        assert got[segment][0] == mae
        assert (got[segment][1] is None and mape is None) or abs(got[segment][1] - mape) < 1e-12


def _split_like_loader(line: str) -> list[str]:
    """Split at tabs and drop empty pieces at the end; an empty line is one empty field."""
    if line == "":
        return [""]
    pieces = line.split("\t")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _trim_low(text: str) -> str:
    return text.strip("".join(chr(c) for c in range(0x21)))


line_text = st.text(alphabet=st.sampled_from(["a", "é", "中", " ", "\t", "\x01", " ", "　", "\r"]), max_size=14)


@SLOW
@given(st.lists(line_text, min_size=1, max_size=30))
def test_line_splitting_and_trimming_match_plain_python(spark, texts):
    from builders import lines
    from demandcast.sources import delimited

    df = lines(spark, texts)
    profile = {r.field_count: r.lines for r in delimited.field_count_profile(df).collect()}
    assert profile == dict(Counter(len(_split_like_loader(t)) for t in texts))
    scanned = {r.line_no: (r.x, r.y, r.z) for r in delimited.delimited_scan(df, ["x", "y", "z"]).collect()}
    expected = {
        i + 1: tuple(_trim_low(p) for p in _split_like_loader(t))
        for i, t in enumerate(texts)
        if len(_split_like_loader(t)) == 3
    }
    assert scanned == expected


cell_rows = st.lists(
    st.tuples(
        st.sampled_from(["0001", "0002", "0003"]),
        st.sampled_from(["info", "address"]),
        st.sampled_from(["a", "b"]),
        st.integers(0, 5).map(lambda d: f"2015-01-0{d + 1}"),
        st.integers(1, 40),
    ),
    max_size=20,
)


@SLOW
@given(cell_rows, cell_rows, st.integers(1, 4))
def test_cell_upsert_ignores_batch_split_and_repeats(spark, stored_rows, put_rows, batches):
    from builders import cells
    from demandcast.operators import cells as cell_ops

    # Made-up cells; the value is derived from the sequence number so that equal seq means equal row.
    def table(rows):
        return cells(spark, [(k, f, q, t, s, f"v{s}") for k, f, q, t, s in rows])

    stored, puts = table(stored_rows), table(put_rows)
    at_once = cell_ops.cell_upsert(stored, puts)
    stepwise = stored
    for part in range(batches):
        chunk = table([r for i, r in enumerate(put_rows) if i % batches == part])
        stepwise = cell_ops.cell_upsert(stepwise, chunk)
    assert _counter(stepwise) == _counter(at_once)
    assert _counter(cell_ops.cell_upsert(at_once, puts)) == _counter(at_once)
