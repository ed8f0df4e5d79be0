"""A demand model learned from past monthly volumes, to set against the fixed forecast rule.

One linear regression on logarithms serves all series.  It predicts the volume
``h`` months after a month from what was known then: the volume twelve months
before the target, and the mean volume of the target's month of year.  Every
past month with a known target and a known year before is an example, so the
model cannot see anything after the series' end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["year_before", "same_months"]
YEARS_BACK = 5
# Relative to the largest month that the series has had in its last two years.
HIGHEST_RISE = 2.0


def _examples(series: DataFrame, horizon: int, keys: tuple[str, ...]) -> DataFrame:
    """One row per month of each series and step ahead, with features and, where known, the target.

    Where a series lacks the months before, its mean over the last year stands in.

    Windows span calendar months, so gaps in a series stay gaps.  A series has
    one row per month, which bounds each window.
    """
    number = F.year("month") * 12 + F.month("month")
    rows = series.select(*keys, "month", number.alias("_number"), F.col("volume").cast("double").alias("_volume"))
    by_month = Window.partitionBy(*keys).orderBy("_number")

    def volume_at(months: int) -> Column:
        return F.max("_volume").over(by_month.rangeBetween(months, months))

    def step(months: int) -> Column:
        before = [volume_at(months - 12 * years) for years in range(1, YEARS_BACK + 1)]
        known = F.array_compact(F.array(*before))
        mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))
        return F.struct(
            F.lit(months).alias("step"), before[0].alias("before"), mean.alias("same_months"), volume_at(months).alias("target")
        )

    steps = F.array(*[step(months) for months in range(1, horizon + 1)])
    found = rows.select(
        *keys,
        "month",
        (F.col("_number") == F.max("_number").over(Window.partitionBy(*keys))).alias("is_last"),
        F.greatest(F.max("_volume").over(by_month.rangeBetween(-23, 0)), F.lit(0.0)).alias("highest"),
        F.avg("_volume").over(by_month.rangeBetween(-11, 0)).alias("_level"),
        steps.alias("_steps"),
    ).select("*", F.explode("_steps").alias("_step"))

    def log(volume: Column) -> Column:
        return F.log1p(F.greatest(volume, F.lit(0.0)))

    return found.select(
        *keys,
        F.add_months("month", F.col("_step.step")).alias("month"),
        "is_last",
        "highest",
        log(F.coalesce("_step.before", "_level")).alias("year_before"),
        log(F.coalesce("_step.same_months", "_level")).alias("same_months"),
        log(F.col("_step.target")).alias("target"),
        (F.col("_step.target").isNotNull() & F.col("_step.before").isNotNull()).alias("is_known"),
    )


@dataclass(frozen=True)
class DemandModel:
    """Weights of :data:`FEATURES` and the intercept, all on logarithms."""

    weights: tuple[float, ...]
    intercept: float

    def predict(self, series: DataFrame, horizon: int = 6, keys: tuple[str, ...] = ("segment",)) -> DataFrame:
        """``model_volume`` for the ``horizon`` months after each series' last one: finite and not negative."""
        last = _examples(series, horizon, keys).where("is_last")
        estimate = F.lit(self.intercept)
        for name, weight in zip(FEATURES, self.weights):
            estimate = estimate + weight * F.col(name)
        volume = F.least(F.expm1(F.least(estimate, F.lit(100.0))), HIGHEST_RISE * F.col("highest"))
        return last.select(*keys, "month", F.greatest(volume, F.lit(0.0)).alias("model_volume"))


def fit_demand_model(
    series: DataFrame, horizon: int = 6, keys: tuple[str, ...] = ("segment",), ridge: float = 0.01
) -> DemandModel:
    """Fit the model to all series (``keys, month, volume``); only its weights reach the driver.

    Without any example, as with series under a year, the model repeats
    the volume of a year before.
    """
    known = _examples(series, horizon, keys).where("is_known").select(*FEATURES, "target")
    if known.isEmpty():
        return DemandModel((1.0, 0.0), 0.0)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    fitted = LinearRegression(labelCol="target", regParam=ridge, elasticNetParam=0.0).fit(rows)
    return DemandModel(tuple(float(w) for w in fitted.coefficients), float(fitted.intercept))
