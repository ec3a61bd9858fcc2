"""Forecasts of a product's units in the coming week.

Weeks are the seven-day spans that end at a given day, counted backwards. Unlike the daily
series, which has no rows for days without sales, every week counts: one without sales has zero
units. The model works on ``ln(1 + units)``, so that a few very large orders do not decide it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Single weeks before the forecast week that the model sees, and the longer spans it averages.
RECENT_WEEKS = 8
SPANS = [4, 8, 26]
REGULARIZATION = 0.01


def weekly_units(daily: DataFrame, end: date) -> DataFrame:
    """Units per product and ``week``, 0 for the one that ends at ``end``; later days are left out."""
    return (daily.where(F.col("day") <= F.lit(end))
            .groupBy("stock_code", F.floor(F.datediff(F.lit(end), "day") / 7).cast("int").alias("week"))
            .agg(F.sum("quantity").alias("units")))


def _history(before: int | Column) -> list[Column]:
    """Inputs of the week that follows week ``before`` of a product's ``logs``, newest first."""
    def span(n: int) -> Column:
        part = F.slice("logs", before + F.lit(1), F.lit(n))
        return F.aggregate(part, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(part), F.lit(1))

    single = [F.coalesce(F.get("logs", before + F.lit(i)), F.lit(0.0)).alias(f"week_{i}") for i in range(RECENT_WEEKS)]
    return single + [span(n).alias(f"mean_{n}") for n in SPANS]


def forecast_next_week(daily: DataFrame, end: date) -> DataFrame:
    """``stock_code`` and ``forecast``: units in the seven days after ``end``, for every product
    sold until then.

    One linear regression serves all products. It learns from all earlier weeks that have
    ``RECENT_WEEKS`` weeks before them; if there are none, the forecast is the mean of the
    recent weeks' logarithms. Days after ``end`` have no influence.
    """
    weeks = weekly_units(daily, end)
    n_weeks = (weeks.agg(F.max("week")).first()[0] or 0) + 1
    by_week = F.map_from_entries(F.collect_list(F.struct("week", F.log1p(F.col("units").cast("double")))))
    series = weeks.groupBy("stock_code").agg(by_week.alias("sold")).select("stock_code", F.transform(
        F.sequence(F.lit(0), F.lit(n_weeks - 1)), lambda w: F.coalesce(F.col("sold")[w], F.lit(0.0))).alias("logs"))
    inputs = [f"week_{i}" for i in range(RECENT_WEEKS)] + [f"mean_{n}" for n in SPANS]
    now = series.select("stock_code", *_history(F.lit(0)))
    if n_weeks > RECENT_WEEKS:
        past = series.select("logs", F.posexplode("logs").alias("week", "label")).where(
            F.col("week") < n_weeks - RECENT_WEEKS).select("label", *_history(F.col("week") + 1))
        vectors = VectorAssembler(inputCols=inputs, outputCol="features")
        model = LinearRegression(labelCol="label", regParam=REGULARIZATION, solver="normal").fit(vectors.transform(past))
        expected = F.lit(model.intercept)
        for name, weight in zip(inputs, model.coefficients.toArray().tolist()):
            expected = expected + F.lit(weight) * F.col(name)
    else:
        expected = F.col(f"mean_{RECENT_WEEKS}")
    return now.select("stock_code", F.expm1(F.greatest(expected, F.lit(0.0))).alias("forecast"))
