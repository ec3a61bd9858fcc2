"""Demand net of returns: which purchases the returned units came from.

A return takes units back from the customer's latest earlier purchases of the product, so the
units of a customer and product form a stack. No stack is replayed. The stack's height after
every event is a running sum with a floor at zero, and a unit is still there at the end if the
height never falls below it again, which the lowest later height tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.calendar import utc_date
from shopcast.operators.cleaning import clean_lines, dedup_lines
from shopcast.operators.scan import lowest_after, running_sum_and_min


def is_return() -> Column:
    """A cancelled line with units to give back, of a known customer and time."""
    return (F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)
            & F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())


def _units(lines: DataFrame) -> DataFrame:
    """Units per customer, product and moment."""
    return lines.groupBy(F.struct("CustomerID", "StockCode").alias("buyer"), F.col("InvoiceDate").alias("ts")).agg(
        F.sum("Quantity").alias("units"))


def taken_back(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Units taken back from each purchase that lost some, as ``buyer``, ``ts``, ``taken``.

    Both inputs have ``buyer``, ``ts`` and ``units`` (negative for returns), one row per buyer and
    moment. At the same moment a return comes first: it cannot reach purchases made then. Units
    that find no earlier purchase are dropped.
    """
    events = purchases.withColumn("bought", F.lit(1)).unionByName(returns.withColumn("bought", F.lit(0)))
    order = ["ts", "bought"]
    summed = running_sum_and_min(events, "buyer", order, "units")
    heights = summed.select("buyer", *order, "units", (
        F.col("running_sum") - F.least(F.lit(0), F.col("running_min"))).alias("height"))
    later = lowest_after(heights, "buyer", order, "height")
    taken = F.least("units", F.col("height") - F.coalesce("lowest", "height"))
    return later.where("bought = 1").select("buyer", "ts", taken.alias("taken")).where("taken > 0")


def net_demand(lines: DataFrame) -> DataFrame:
    """Units bought, returned and kept per product and day of purchase.

    Only purchases of customers who returned that product go through the scan.
    """
    clean = clean_lines(lines)
    bought = clean.groupBy(F.col("StockCode").alias("stock_code"), utc_date("InvoiceDate").alias("day")).agg(
        F.sum("Quantity").alias("quantity"))
    returned_lines = dedup_lines(lines.where(is_return()))
    returners = returned_lines.select("CustomerID", "StockCode").distinct()
    touched = clean_lines(lines.join(returners, ["CustomerID", "StockCode"], "left_semi"))
    returned = taken_back(_units(touched), _units(returned_lines)).groupBy(
        F.col("buyer.StockCode").alias("stock_code"), utc_date("ts").alias("day")).agg(F.sum("taken").alias("taken"))
    back = F.coalesce("taken", F.lit(0))
    return bought.join(returned, ["stock_code", "day"], "left").select(
        "stock_code", "day", "quantity", back.alias("returned_quantity"),
        (F.col("quantity") - back).alias("net_quantity"))
