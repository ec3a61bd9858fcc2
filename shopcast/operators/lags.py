"""Which earlier sales day predicts a product's demand best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.stats import chi2_sf_udf
from shopcast.operators.compare import ALPHA, NORMAL_Q, friedman_statistic
from shopcast.operators.features import series_window

MAX_LAG = 30


def lag_errors(daily: DataFrame, lags: int = MAX_LAG) -> DataFrame:
    """Per product: ``n`` rows with ``lags`` earlier ones, and for each lag the sum of squared
    differences between a row's quantity and the one so many rows earlier.

    All lags come from one window, so the rows are sorted once.
    """
    w = series_window()
    earlier = daily.select("stock_code", "quantity", *(
        F.lag("quantity", k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)))
    sums = (F.sum((F.col("quantity") - F.col(f"lag_{k}")) * (F.col("quantity") - F.col(f"lag_{k}")))
            for k in range(1, lags + 1))
    return (earlier.where(F.col(f"lag_{lags}").isNotNull()).groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("errors")))


def rank_lags(errors: DataFrame, lags: int = MAX_LAG) -> DataFrame:
    """Compare the lags over all products with a Friedman test.

    A product ranks its lags inside its array of errors, ties averaged, so its errors never
    meet as rows. One row per lag, also without any product.
    """
    def equal(x: Column) -> Column:
        return F.size(F.filter("errors", lambda e: e == x))

    ranked = errors.select("n", "errors", F.transform("errors", lambda x: F.size(
        F.filter("errors", lambda e: e < x)) + (equal(x) + 1) / 2).alias("ranks"),
        F.aggregate(F.transform("errors", lambda x: equal(x) * equal(x) - 1), F.lit(0), lambda a, b: a + b).alias("ties"))
    total = ranked.agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("ties").alias("ties"),
        F.array(*(F.sum(F.get("ranks", F.lit(i))) for i in range(lags))).alias("ranks"),
        F.array(*(F.avg(F.sqrt(F.get("errors", F.lit(i)) / F.col("n"))) for i in range(lags))).alias("rmse"))
    n, k = F.col("n_products").cast("double"), F.lit(float(lags))
    squares = F.aggregate("ranks", F.lit(0.0), lambda a, r: a + r * r)
    statistic = F.when(n >= 2, friedman_statistic(n, k, squares, F.col("ties")))
    tested = total.withColumn("p_value", F.when(statistic.isNotNull(), chi2_sf_udf(statistic, k - 1)))
    per_lag = tested.select(
        "n_products", "p_value", F.try_divide(F.array_min("ranks"), n).alias("least"),
        (F.lit(NORMAL_Q) * F.sqrt(F.try_divide(k * (k + 1), 6 * n))).alias("critical_difference"),
        F.posexplode(F.arrays_zip("ranks", "rmse")).alias("i", "of"))
    mean_rank = F.try_divide(F.col("of.ranks"), n)
    worse = (F.col("p_value") < ALPHA) & (mean_rank - F.col("least") > F.col("critical_difference"))
    return per_lag.select((F.col("i") + 1).alias("lag"), "n_products", mean_rank.alias("mean_rank"),
                          F.col("of.rmse").alias("mean_rmse"), "p_value", "critical_difference",
                          F.coalesce(worse, F.lit(False)).alias("worse_than_best"))
