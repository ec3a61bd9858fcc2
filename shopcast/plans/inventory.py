"""Inventory-app jobs over product lines, inventory products and inventory orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import inventory as inv
from shopcast.operators.profile import exact_quantiles, long_values
from shopcast.sources.sinks import output_path, write_and_reload
from shopcast.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def products_with_line(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory products with their product-line name."""
    return inv.products_with_line(_t(spark, folder, "inventory_products"),
                                  _t(spark, folder, "inventory_lines"))


def orders_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory orders with product name, SKU and line, times to the minute."""
    return inv.orders_with_product(_t(spark, folder, "inventory_orders"),
                                   _t(spark, folder, "inventory_products"),
                                   _t(spark, folder, "inventory_lines"))


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory headline numbers."""
    return inv.inventory_kpis(_t(spark, folder, "inventory_products"))


def stock_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Total stock per product line, ranked."""
    return inv.stock_by_line(_t(spark, folder, "inventory_products"),
                             _t(spark, folder, "inventory_lines"))


def line_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue of inventory orders per product line."""
    return inv.line_order_summary(_t(spark, folder, "inventory_orders"),
                                  _t(spark, folder, "inventory_products"),
                                  _t(spark, folder, "inventory_lines"))


def daily_units_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered units per day, zero-filled between the first and last order day."""
    return inv.daily_units_filled(_t(spark, folder, "inventory_orders"))


def order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory order headline numbers."""
    return inv.order_kpis(_t(spark, folder, "inventory_orders"))


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, min and max of price and stock, and the most valuable product."""
    products = _t(spark, folder, "inventory_products")
    med = exact_quantiles(long_values(products, ["price", "stock"]), [0.5], ["column_name"])
    medians = med.groupBy().pivot("column_name", ["price", "stock"]).agg(F.first("q_0"))
    value = (F.col("stock") * F.col("price"))
    stats = products.agg(
        inv.exact_mean("price").alias("price_mean"),
        F.min("price").cast("double").alias("price_min"),
        F.max("price").cast("double").alias("price_max"),
        inv.exact_mean("stock").alias("stock_mean"),
        F.min("stock").cast("double").alias("stock_min"),
        F.max("stock").cast("double").alias("stock_max"),
        F.min(F.struct((-value).alias("neg"), F.col("id"))).alias("top"))
    # Both sides are single rows.
    return stats.crossJoin(medians).select(
        "price_mean", F.col("price").alias("price_median"), "price_min", "price_max",
        "stock_mean", F.col("stock").alias("stock_median"), "stock_min", "stock_max",
        F.col("top.id").alias("top_value_product"),
        (-F.col("top.neg")).cast("double").alias("top_value"))


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Products below their minimum stock."""
    return inv.low_stock(_t(spark, folder, "inventory_products"))


def top_inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 products with the highest stock value."""
    return inv.top_inventory_value(_t(spark, folder, "inventory_products"))


def record_constraints(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted and quarantined inventory products, written apart, with reasons."""
    checked = inv.record_constraints(_t(spark, folder, "inventory_products"))
    written = write_and_reload(
        checked.drop("_sku_n").withColumn(
            "outcome", F.when(F.col("accepted"), "accepted").otherwise("quarantined")),
        output_path(spark, out, "inventory_products_checked"), partition_by=["outcome"])
    return written.select(F.col("id").alias("product_id"), "accepted", "reasons")


def orphan_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clear dangling line and product keys; writes the repaired tables."""
    lines = _t(spark, folder, "inventory_lines")
    products = _t(spark, folder, "inventory_products")
    orders = _t(spark, folder, "inventory_orders")
    fixed_products = write_and_reload(inv.repair_foreign_key(products, "line_id", lines),
                                      output_path(spark, out, "inventory_products_repaired"))
    fixed_orders = write_and_reload(inv.repair_foreign_key(orders, "product_id", fixed_products),
                                    output_path(spark, out, "inventory_orders_repaired"))
    return (fixed_products.select(F.lit("inventory_products").alias("child_table"),
                                  F.col("id").alias("child_id"),
                                  F.col("line_id").alias("parent_id"), "repaired")
            .unionByName(fixed_orders.select(F.lit("inventory_orders").alias("child_table"),
                                             F.col("id").alias("child_id"),
                                             F.col("product_id").alias("parent_id"), "repaired")))


def inventory_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory orders priced at the catalog price, or rejected with a reason."""
    return inv.order_intake(_t(spark, folder, "inventory_orders"),
                            _t(spark, folder, "inventory_products")).select(
        "order_id", "accepted", "reason", "computed_total", "recorded_total", "total_differs")


def inventory_stock_after_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each product after every accepted order is deducted on creation."""
    return inv.stock_after_orders(_t(spark, folder, "inventory_products"),
                                  _t(spark, folder, "inventory_orders"))


def reorder_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing list: units to order per inventory product."""
    return inv.reorder_suggestions(_t(spark, folder, "inventory_products"),
                                   _t(spark, folder, "inventory_orders"))


# DuckDB statements stating what the jobs return.

PRODUCTS_WITH_LINE_SQL = """
SELECT p.id AS product_id, p.name, p.sku, p.line_id, l.name AS line_name, p.stock, p.price
FROM inventory_products p LEFT JOIN inventory_lines l ON l.id = p.line_id"""

ORDERS_WITH_PRODUCT_SQL = """
SELECT o.id AS order_id, strftime(timezone('UTC', o.created_at), '%Y-%m-%d %H:%M') AS created_minute,
  o.status, o.quantity, o.total, p.name AS product_name, p.sku, l.name AS line_name, o.note
FROM inventory_orders o LEFT JOIN inventory_products p ON p.id = o.product_id
LEFT JOIN inventory_lines l ON l.id = p.line_id"""

INVENTORY_KPIS_SQL = """
SELECT count(*) AS n_products, CAST(coalesce(sum(stock), 0) AS DECIMAL(22,2)) AS total_stock,
  CAST(coalesce(sum(stock * price), 0) AS DECIMAL(38,4)) AS stock_value,
  count(*) FILTER (WHERE stock < min_stock) AS n_low
FROM inventory_products"""

STOCK_BY_LINE_SQL = """
WITH s AS (
  SELECT l.name AS line_name, CAST(sum(p.stock) AS DECIMAL(22,2)) AS total_stock, count(*) AS n_products
  FROM inventory_products p JOIN inventory_lines l ON l.id = p.line_id GROUP BY l.name
)
SELECT line_name, total_stock, n_products,
  CAST(row_number() OVER (ORDER BY total_stock DESC, line_name) AS INTEGER) AS rank
FROM s"""

LINE_ORDER_SUMMARY_SQL = """
WITH pl AS (
  SELECT p.id AS product_id, CASE WHEN l.name IS NOT NULL THEN p.line_id END AS line_id,
         l.name AS line_name
  FROM inventory_products p LEFT JOIN inventory_lines l ON l.id = p.line_id
)
SELECT pl.line_id, pl.line_name, count(DISTINCT o.product_id) AS n_products,
  count(*) AS n_orders, CAST(sum(o.quantity) AS DECIMAL(38,2)) AS units,
  CAST(sum(o.total) AS DECIMAL(38,2)) AS revenue
FROM inventory_orders o LEFT JOIN pl ON pl.product_id = o.product_id
GROUP BY pl.line_id, pl.line_name"""

DAILY_UNITS_FILLED_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, sum(quantity) AS units, count(*) AS n
  FROM inventory_orders GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d
)
SELECT days.date, CAST(coalesce(d.units, 0) AS DECIMAL(22,2)) AS units,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_orders
FROM days LEFT JOIN d ON d.date = days.date"""

ORDER_KPIS_SQL = """
WITH m AS (
  SELECT status FROM inventory_orders GROUP BY status ORDER BY count(*) DESC, status LIMIT 1
)
SELECT count(*) AS n_orders, CAST(coalesce(sum(total), 0) AS DECIMAL(24,2)) AS revenue,
  CAST(coalesce(avg(total), 0) AS DOUBLE) AS mean_value,
  CAST(coalesce(avg(quantity), 0) AS DOUBLE) AS mean_quantity,
  (SELECT status FROM m) AS modal_status
FROM inventory_orders"""

CATALOG_PROFILE_SQL = """
SELECT CAST(avg(price) AS DOUBLE) AS price_mean,
  quantile_cont(CAST(price AS DOUBLE), 0.5) AS price_median,
  CAST(min(price) AS DOUBLE) AS price_min, CAST(max(price) AS DOUBLE) AS price_max,
  CAST(avg(stock) AS DOUBLE) AS stock_mean,
  quantile_cont(CAST(stock AS DOUBLE), 0.5) AS stock_median,
  CAST(min(stock) AS DOUBLE) AS stock_min, CAST(max(stock) AS DOUBLE) AS stock_max,
  arg_min(id, (-(stock * price), id)) AS top_value_product,
  CAST(max(stock * price) AS DOUBLE) AS top_value
FROM inventory_products"""

LOW_STOCK_SQL = """
SELECT id AS product_id, name, sku, stock, min_stock,
  CAST(min_stock - stock AS DECIMAL(13,2)) AS shortfall
FROM inventory_products WHERE stock < min_stock"""

TOP_INVENTORY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock * price DESC, id) AS INTEGER) AS rank,
  id AS product_id, name, CAST(stock * price AS DECIMAL(25,4)) AS value
FROM inventory_products ORDER BY stock * price DESC, id LIMIT 10"""

RECORD_CONSTRAINTS_SQL = """
WITH s AS (SELECT sku, count(*) AS n FROM inventory_products WHERE sku IS NOT NULL GROUP BY sku),
r AS (
  SELECT p.id AS product_id, list_filter([
    CASE WHEN p.price < 0 THEN 'negative_price' END,
    CASE WHEN p.stock < 0 OR p.min_stock < 0 THEN 'negative_stock' END,
    CASE WHEN p.sku IS NULL THEN 'missing_sku' END,
    CASE WHEN s.n > 1 THEN 'duplicate_sku' END], lambda x: x IS NOT NULL) AS reasons
  FROM inventory_products p LEFT JOIN s ON s.sku = p.sku
)
SELECT product_id, len(reasons) = 0 AS accepted, reasons FROM r"""

ORPHAN_REPAIR_SQL = """
SELECT 'inventory_products' AS child_table, p.id AS child_id, l.id AS parent_id,
  p.line_id IS NOT NULL AND l.id IS NULL AS repaired
FROM inventory_products p LEFT JOIN inventory_lines l ON l.id = p.line_id
UNION ALL
SELECT 'inventory_orders', o.id, p.id, o.product_id IS NOT NULL AND p.id IS NULL
FROM inventory_orders o LEFT JOIN inventory_products p ON p.id = o.product_id"""

INTAKE_CTE = """
intake AS (
  SELECT o.id AS order_id, o.product_id, o.quantity, o.created_at, o.total AS recorded_total,
    CASE WHEN o.product_id IS NULL THEN 'missing_product' WHEN p.id IS NULL THEN 'unknown_product'
         WHEN o.quantity <= 0 THEN 'bad_quantity' END AS reason,
    p.price
  FROM inventory_orders o LEFT JOIN inventory_products p ON p.id = o.product_id
)"""

INVENTORY_ORDER_INTAKE_SQL = "WITH " + INTAKE_CTE + """
SELECT order_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN CAST(round(quantity * price, 2) AS DECIMAL(25,2)) END AS computed_total,
  recorded_total,
  coalesce(CASE WHEN reason IS NULL THEN CAST(round(quantity * price, 2) AS DECIMAL(25,2)) END
           <> recorded_total, false) AS total_differs
FROM intake"""

INVENTORY_STOCK_AFTER_ORDERS_SQL = "WITH RECURSIVE " + INTAKE_CTE + """,
seq AS (
  SELECT product_id, quantity,
         row_number() OVER (PARTITION BY product_id ORDER BY created_at, order_id) AS k
  FROM intake WHERE reason IS NULL
),
walk(product_id, k, stock) AS (
  SELECT id, 0, CAST(stock AS DECIMAL(18,2)) FROM inventory_products
  UNION ALL
  SELECT w.product_id, w.k + 1, CAST(greatest(0, w.stock - s.quantity) AS DECIMAL(18,2))
  FROM walk w JOIN seq s ON s.product_id = w.product_id AND s.k = w.k + 1
)
SELECT p.id AS product_id, CAST(w.stock AS DECIMAL(12,2)) AS final_stock,
  CAST(w.k AS BIGINT) AS n_orders, w.stock < p.min_stock AS below_minimum
FROM inventory_products p
JOIN (SELECT product_id, arg_max(stock, k) AS stock, max(k) AS k FROM walk GROUP BY product_id) w
  ON w.product_id = p.id"""


REORDER_SUGGESTIONS_SQL = """
WITH d AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day FROM inventory_orders
), r AS (
  SELECT product_id, sum(quantity) AS units FROM d
  WHERE quantity > 0 AND day > (SELECT max(day) FROM d) - 30 GROUP BY product_id
)
SELECT p.id AS product_id, p.name, p.sku, p.stock, p.min_stock,
  CAST(coalesce(r.units, 0) AS DECIMAL(22,2)) AS recent_units,
  CAST(greatest(0, p.min_stock + coalesce(r.units, 0) - p.stock) AS DECIMAL(24,2)) AS units_to_order
FROM inventory_products p LEFT JOIN r ON r.product_id = p.id"""
