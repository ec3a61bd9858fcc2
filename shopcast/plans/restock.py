"""Restocking of the web store from the demand of its products."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.features import product_day_demand
from shopcast.operators.weekly import forecast_next_week, weekly_units
from shopcast.plans.demand import load_clean_lines
from shopcast.sources.sinks import output_path, write_and_reload
from shopcast.sources.tables import read_table


def weekly_restock_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units that every stock code of the store will sell next week, against its stock.

    The same forecast is made for the last week, from earlier lines only, and stands beside what
    was sold, to show how far it can be trusted. Codes that were never sold have a forecast of 0.
    """
    catalog = (read_table(spark, folder, "store_products").where(F.col("stock_code").isNotNull())
               .groupBy("stock_code").agg(F.sum("stock").cast("bigint").alias("stock")))
    demand = product_day_demand(load_clean_lines(spark, folder)).select("stock_code", "day", "quantity")
    daily = write_and_reload(demand, output_path(spark, out, "daily_units"))
    last_day = daily.agg(F.max("day")).first()[0]
    daily = daily.join(catalog.select("stock_code"), "stock_code", "left_semi")
    if last_day is None:
        columns = [F.lit(0).cast("bigint").alias("last_week_units"), F.lit(0.0).alias("last_week_forecast"),
                   F.lit(0.0).alias("next_week_forecast")]
        result = catalog.select("stock_code", "stock", *columns)
    else:
        sold = weekly_units(daily, last_day).where("week = 0").select("stock_code", "units")
        checked = forecast_next_week(daily, last_day - timedelta(days=7)).withColumnRenamed("forecast", "checked")
        result = (catalog.join(sold, "stock_code", "left").join(checked, "stock_code", "left")
                  .join(forecast_next_week(daily, last_day), "stock_code", "left")
                  .select("stock_code", "stock", F.coalesce("units", F.lit(0)).cast("bigint").alias("last_week_units"),
                          F.coalesce("checked", F.lit(0.0)).alias("last_week_forecast"),
                          F.coalesce("forecast", F.lit(0.0)).alias("next_week_forecast")))
    return result.withColumn("shortage", F.greatest(F.lit(0.0), F.col("next_week_forecast") - F.col("stock")))
