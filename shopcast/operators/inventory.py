"""Inventory analytics over product lines, products and inventory orders.

Stock, prices and order amounts are exact decimals throughout; lookups of a line by
its id or of a product by its id are left joins, so unmatched children are kept and
Catalyst (with adaptive execution) picks broadcast or sort-merge from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import utc_date, utc_minute_text
from shopcast.operators.sales import ranked_top


def exact_mean(column: str) -> Column:
    """Mean of a decimal column as a double, from its exact sum; null without values."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def products_with_line(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product with the name of its line; null when the line id is null or unknown."""
    named = lines.select(F.col("id").alias("line_id"), F.col("name").alias("line_name"))
    return (products.join(named, on="line_id", how="left")
            .select(F.col("id").alias("product_id"), "name", "sku", "line_id", "line_name",
                    "stock", "price"))


def orders_with_product(orders: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each inventory order with its product's name, SKU and line, time to the minute."""
    prod = products_with_line(products, lines).select(
        F.col("product_id"), F.col("name").alias("product_name"), "sku", "line_name")
    return (orders.join(prod, on="product_id", how="left")
            .select(F.col("id").alias("order_id"),
                    utc_minute_text("created_at").alias("created_minute"),
                    "status", "quantity", "total", "product_name", "sku", "line_name", "note"))


def inventory_kpis(products: DataFrame) -> DataFrame:
    """Product count, total stock, stock value and low-stock count; zeros when empty."""
    return products.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("decimal(22,2)").alias("total_stock"),
        F.coalesce(F.sum(F.col("stock") * F.col("price")), F.lit(0)).cast("decimal(38,4)")
        .alias("stock_value"),
        F.count_if(F.col("stock") < F.col("min_stock")).alias("n_low"))


def stock_by_line(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Total stock and product count per line name, largest first (rank 1)."""
    per_line = (products_with_line(products, lines).filter(F.col("line_name").isNotNull())
                .groupBy("line_name")
                .agg(F.sum("stock").cast("decimal(22,2)").alias("total_stock"),
                     F.count(F.lit(1)).alias("n_products")))
    # One row per product line: the ranking window holds as many rows as there are lines.
    order = Window.orderBy(F.desc("total_stock"), F.asc("line_name"))
    return per_line.withColumn("rank", F.row_number().over(order).cast("int"))


def line_order_summary(orders: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Ordered products, orders, units and order revenue per product line, all statuses.

    Orders are summed per product first, so the join to the catalog holds one row per
    ordered product however many orders it has. Orders of unknown products, and of
    products whose line is missing or unknown, form the row with a null line.
    """
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("quantity").alias("units"),
        F.sum("total").alias("revenue"))
    lined = products_with_line(products, lines).select(
        "product_id", F.when(F.col("line_name").isNotNull(), F.col("line_id")).alias("line_id"),
        "line_name")
    return (per_product.join(lined, "product_id", "left")
            .groupBy("line_id", "line_name")
            .agg(F.count("product_id").alias("n_products"),
                 F.sum("n_orders").alias("n_orders"),
                 F.sum("units").cast("decimal(38,2)").alias("units"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def daily_units_filled(orders: DataFrame) -> DataFrame:
    """Units and order count per UTC day, zero-filled from the first to the last day."""
    daily = (orders.groupBy(utc_date("created_at").alias("date"))
             .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n_orders")))
    days = (daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date")))
    return (days.join(daily, on="date", how="left")
            .select("date",
                    F.coalesce(F.col("units"), F.lit(0)).cast("decimal(22,2)").alias("units"),
                    F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders")))


def order_kpis(orders: DataFrame) -> DataFrame:
    """Order count, revenue, mean value, mean quantity and modal status (ties to the
    smallest status text). Without orders all numbers are 0 and the status is null."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        F.coalesce(exact_mean("total"), F.lit(0.0)).alias("mean_value"),
        F.coalesce(exact_mean("quantity"), F.lit(0.0)).alias("mean_quantity"),
        F.mode("status", deterministic=True).alias("modal_status"))


def low_stock(products: DataFrame) -> DataFrame:
    """Products whose stock is strictly below their minimum, with the shortfall."""
    return (products.filter(F.col("stock") < F.col("min_stock"))
            .select(F.col("id").alias("product_id"), "name", "sku", "stock", "min_stock",
                    (F.col("min_stock") - F.col("stock")).cast("decimal(13,2)").alias("shortfall")))


def top_inventory_value(products: DataFrame, k: int = 10) -> DataFrame:
    valued = products.select(F.col("id").alias("product_id"), "name",
                             (F.col("stock") * F.col("price")).cast("decimal(25,4)").alias("value"))
    return (ranked_top(valued, [F.desc("value"), F.asc("product_id")], k)
            .select("rank", "product_id", "name", "value"))


def record_constraints(products: DataFrame) -> DataFrame:
    """Reasons each product breaks the catalog rules; accepted when there are none.

    SKU sharing is found by counting products per SKU (an aggregation, combined
    map-side) and joining the counts back, not by a window over each SKU.
    """
    shared = (products.filter(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.count(F.lit(1)).alias("_sku_n")).filter(F.col("_sku_n") > 1))
    flagged = products.join(shared, on="sku", how="left")
    reasons = F.array_compact(F.array(
        F.when(F.col("price") < 0, F.lit("negative_price")),
        F.when((F.col("stock") < 0) | (F.col("min_stock") < 0), F.lit("negative_stock")),
        F.when(F.col("sku").isNull(), F.lit("missing_sku")),
        F.when(F.col("_sku_n").isNotNull(), F.lit("duplicate_sku"))))
    return flagged.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def repair_foreign_key(children: DataFrame, fk: str, parents: DataFrame) -> DataFrame:
    """Keep every child; its key survives only when it names an existing parent."""
    ids = parents.select(F.col("id").alias("_parent")).distinct()
    joined = children.join(ids, children[fk] == ids["_parent"], "left")
    return (joined.withColumn("repaired", F.col(fk).isNotNull() & F.col("_parent").isNull())
            .withColumn(fk, F.col("_parent")).drop("_parent"))


def order_intake(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Accept or reject each inventory order and price it at the catalog price."""
    prices = products.select(F.col("id").alias("_pid"), F.col("price").alias("_price"))
    joined = orders.join(prices, orders["product_id"] == prices["_pid"], "left")
    reason = (F.when(F.col("product_id").isNull(), F.lit("missing_product"))
              .when(F.col("_pid").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity")))
    computed = F.round(F.col("quantity") * F.col("_price"), 2).cast("decimal(25,2)")
    return joined.select(
        F.col("id").alias("order_id"), reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), computed).alias("computed_total"),
        F.col("total").alias("recorded_total"),
        F.coalesce(F.when(reason.isNull(), computed) != F.col("total"), F.lit(False))
        .alias("total_differs"),
        "product_id", "quantity", "created_at")


def stock_after_orders(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Final stock of each product after deducting every order of a positive quantity.

    Stock only falls, so once it reaches the floor at zero it stays there: the final
    stock is ``max(0, stock - units)`` when any order applied. Units are summed per
    product before the join to the catalog, which also leaves out unknown products.
    """
    per_product = (orders.filter(F.col("quantity") > 0).groupBy("product_id")
                   .agg(F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("n_orders")))
    joined = products.join(per_product, products["id"] == per_product["product_id"], "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    final = F.when(n == 0, F.col("stock")).otherwise(
        F.greatest(F.lit(0).cast("decimal(12,2)"), F.col("stock") - F.col("_units")))
    return joined.select(F.col("id").alias("product_id"),
                         final.cast("decimal(12,2)").alias("final_stock"),
                         n.alias("n_orders"),
                         (final < F.col("min_stock")).alias("below_minimum"))


def reorder_suggestions(products: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Units to order per product so that stock covers its minimum plus recent orders.

    Recent are the ``days`` UTC dates that end at the newest order, whatever its product.
    Orders of zero or fewer units do not count.
    """
    created = utc_date("created_at")
    newest = orders.agg(F.max(created).alias("_newest"))
    # The newest date is a single row.
    recent = (orders.crossJoin(F.broadcast(newest))
              .filter((created > F.date_sub("_newest", days)) & (F.col("quantity") > 0))
              .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    units = F.coalesce("_units", F.lit(0)).cast("decimal(22,2)")
    short = F.col("min_stock") + units - F.col("stock")
    return (products.withColumnRenamed("id", "product_id").join(recent, "product_id", "left")
            .select("product_id", "name", "sku", "stock", "min_stock", units.alias("recent_units"),
                    F.greatest(short, F.lit(0)).cast("decimal(24,2)").alias("units_to_order")))
