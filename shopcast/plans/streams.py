"""Streaming jobs run to completion over a table folder (catch-up runs).

``max_files`` caps the files read per micro-batch; with the same ``out`` folder a
later run continues from the checkpoint and processes only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.plans.demand import CLEAN_LINES_CTE
from shopcast.sources.sinks import output_path
from shopcast.streaming import jobs


def stock_ledger_stream(spark: SparkSession, folder: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Current stock per catalog product from the stream of stock movements."""
    work = output_path(spark, out, "stock_ledger_stream")
    return jobs.stock_ledger_stream(spark, folder, work, max_files)


def status_trend_stream(spark: SparkSession, folder: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Current store-order counts per creation day and status from the order stream."""
    work = output_path(spark, out, "status_trend_stream")
    return jobs.status_trend_stream(spark, folder, work, max_files)


def demand_stream(spark: SparkSession, folder: str, out: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Current daily per-product demand from the stream of invoice lines."""
    work = output_path(spark, out, "demand_stream")
    return jobs.demand_stream(spark, folder, work, max_files)


# DuckDB statements stating what the jobs return.

STOCK_LEDGER_STREAM_SQL = """
WITH RECURSIVE mv AS (
  SELECT DISTINCT ON (movement_id) movement_id, product_id, delta FROM stock_movements
  WHERE product_id IN (SELECT id FROM store_products)
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY movement_id) AS k FROM mv
), walk(product_id, k, stock, last_id) AS (
  SELECT id, 0, CAST(stock AS BIGINT), CAST(NULL AS BIGINT) FROM store_products
  UNION ALL
  SELECT w.product_id, w.k + 1, greatest(0, w.stock + s.delta), s.movement_id
  FROM walk w JOIN seq s ON s.product_id = w.product_id AND s.k = w.k + 1
)
SELECT product_id, arg_max(stock, k) AS final_stock, arg_max(last_id, k) AS last_movement_id
FROM walk GROUP BY product_id"""

DEMAND_STREAM_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT StockCode AS stock_code, CAST(timezone('UTC', InvoiceDate) AS DATE) AS day,
  CAST(sum(Quantity) AS BIGINT) AS quantity, count(*) AS n_lines, avg(UnitPrice) AS unit_price
FROM clean GROUP BY 1, 2"""
