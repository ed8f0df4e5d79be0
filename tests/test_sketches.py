"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from demandcast.operators import reports
from demandcast.plans.forecast import ForecastStages


def test_distinct_keyword_estimates_within_five_percent(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        collapsed = ForecastStages.from_tables(spark, source).collapsed
        exact = collapsed.groupBy(F.col("segment").alias("s"), F.col("month").alias("m")).agg(
            F.count(F.lit(1)).alias("exact")
        )
        estimates = reports.approx_distinct_keywords(collapsed)
        key = estimates["segment"].eqNullSafe(exact["s"]) & (estimates["month"] == exact["m"])
        joined = estimates.join(exact, key)
        assert joined.count() == exact.count() > 0
        assert joined.where(F.abs(F.col("keywords_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_volume_quantile_ranks_within_one_percent(spark, sf001):
    collapsed = ForecastStages.from_tables(spark, sf001).collapsed
    result = reports.approx_volume_quantiles(collapsed).collect()
    values = {}
    for row in collapsed.select("segment", "volume").collect():
        values.setdefault(row.segment, []).append(row.volume)
    assert len(result) == len(values)
    for row in result:
        ordered = sorted(values[row.segment])
        n = len(ordered)
        assert row.rows == n
        for estimate, q in ((row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
            assert ranks, "estimate must be an observed value"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
