"""Product-day demand and its history features.

The product-day table is an aggregation of the clean lines, so a product that holds
a large share of all lines (a hot key) is reduced map-side before the shuffle and
afterwards holds at most one row per calendar day. All history features then share
one window, ``partitionBy(stock_code).orderBy(day)``: one exchange and one sort feed
every lag, rolling frame and the warm-up cut, and a window partition is bounded by
the number of days a product sold on, not by its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import calendar_columns, utc_date
from shopcast.functions.text import mean_price

LAGS = [1, 7, 14, 30]
# (output column, function, frame length in previous rows)
ROLLING = [("rolling_mean_7", "avg", 7), ("rolling_std_7", "stddev_samp", 7),
           ("rolling_mean_30", "avg", 30)]
WARM_UP_ROWS = 30

FEATURE_COLUMNS = ["stock_code", "day", "quantity", "unit_price", "country", "n_lines",
                   "lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7", "rolling_std_7",
                   "rolling_mean_30", "month", "day_of_month", "weekday", "iso_week",
                   "quarter", "is_weekend", "month_name"]


def product_day_demand(clean: DataFrame) -> DataFrame:
    """One row per (stock_code, UTC day): total quantity, unweighted mean line price,
    modal country (ties to the smallest in code-point order) and line count."""
    return (clean
            .groupBy(F.col("StockCode").alias("stock_code"),
                     utc_date("InvoiceDate").alias("day"))
            .agg(F.sum("Quantity").alias("quantity"),
                 mean_price("UnitPrice").alias("unit_price"),
                 F.mode("Country", deterministic=True).alias("country"),
                 F.count(F.lit(1)).alias("n_lines")))


def series_window(key: str = "stock_code", order: str = "day") -> Window:
    return Window.partitionBy(key).orderBy(order)


def with_history(daily: DataFrame, key: str = "stock_code", order: str = "day",
                 value: str = "quantity") -> DataFrame:
    """Add lags counted in rows (not calendar days), full rolling frames of the
    previous rows (the current row excluded; null until the frame is full) and the
    row's 1-based position in its series."""
    w = series_window(key, order)
    out = daily.withColumn("_row", F.row_number().over(w))
    for k in LAGS:
        out = out.withColumn(f"lag_{k}", F.lag(value, k).over(w))
    for name, fn, k in ROLLING:
        frame = w.rowsBetween(-k, -1)
        agg = getattr(F, fn)(value).over(frame)
        out = out.withColumn(name, F.when(F.count(value).over(frame) == k, agg))
    return out


def add_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    cols = calendar_columns(day)
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def daily_features(daily: DataFrame) -> DataFrame:
    """The feature table of product-day rows: those with at least 30 earlier rows in their
    series, their lags, rolling statistics and calendar fields."""
    history = with_history(daily)
    kept = history.filter(F.col("_row") > WARM_UP_ROWS).drop("_row")
    return add_calendar(kept).select(*FEATURE_COLUMNS)


def demand_features(clean: DataFrame) -> DataFrame:
    """The demand feature table of clean invoice lines."""
    return daily_features(product_day_demand(clean))
