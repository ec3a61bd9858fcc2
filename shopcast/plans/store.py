"""Web-store jobs: order parsing, dashboards, listings, checkout and admission checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import customers, sales
from shopcast.sources.sinks import output_path, write_and_reload
from shopcast.sources.tables import read_table

# Date range of the executive summary and of the order lookup, inclusive.
SUMMARY_START, SUMMARY_END = "2025-11-01", "2025-12-31"


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_orders")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_products")


def lenient_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders with leniently read creation time, total and item count."""
    return sales.lenient_orders(_orders(spark, folder))


def completed_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue and count per UTC creation date."""
    return sales.completed_sales(_orders(spark, folder)).select("date", "revenue", "n_orders")


def completed_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue and count per creation year-month."""
    return sales.completed_sales(_orders(spark, folder), monthly=True)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status: the store's three known statuses, and every inventory status."""
    store = sales.status_counts_fixed(_orders(spark, folder), sales.KNOWN_STATUSES, "store")
    inventory = sales.status_counts_all(read_table(spark, folder, "inventory_orders"), "inventory")
    return store.unionByName(inventory)


def status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders per creation date and known status."""
    return sales.status_trend(_orders(spark, folder)).select("date", "status", "n_orders")


def executive_summary(spark: SparkSession, folder: str, out: str | None = None,
                      start: str = SUMMARY_START, end: str = SUMMARY_END) -> DataFrame:
    """Orders created in [start, end]: writes the per-order sheet, returns the totals."""
    sheet = write_and_reload(sales.executive_sheet(_orders(spark, folder), start, end),
                             output_path(spark, out, "executive_sheet"))
    return sales.executive_summary(sheet)


def store_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Products, orders, pending orders and completed revenue of the store."""
    return sales.store_kpis(_products(spark, folder), _orders(spark, folder))


def top_items_completed(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 item names with the most units in completed orders."""
    return sales.top_items_completed(_orders(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest orders as the store lists them."""
    return sales.recent_orders(_orders(spark, folder))


def table_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog, newest first, numbered."""
    return sales.catalog_listing(_products(spark, folder))


def checkout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout checks of every order's customer fields."""
    return sales.checkout_validation(_orders(spark, folder))


def order_lookup(spark: SparkSession, folder: str, status: str = sales.COMPLETED,
                 start: str = SUMMARY_START, end: str = SUMMARY_END,
                 ids: DataFrame | None = None) -> DataFrame:
    """Orders by status and creation-date range, or by a table of ids."""
    return sales.lookup_orders(_orders(spark, folder), status, start, end, ids)


def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Amount, units and line count of each order from its items."""
    return sales.order_line_totals(_orders(spark, folder))


def order_items_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded items of each order with the state of its items text."""
    return sales.order_items(_orders(spark, folder))


def catalog_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the store catalog."""
    return sales.catalog_labels(_products(spark, folder))


def order_admission(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Admission of every order against the catalog; writes accepted orders as pending
    and rejected ones with their reason (``outcome=accepted|rejected``)."""
    decided = sales.order_admission(_orders(spark, folder), _products(spark, folder))
    written = write_and_reload(
        decided.withColumn("status", F.when(F.col("accepted"), F.lit(sales.PENDING)))
        .withColumn("outcome", F.when(F.col("accepted"), "accepted").otherwise("rejected")),
        output_path(spark, out, "order_admission"), partition_by=["outcome"])
    return written.select("order_id", "accepted", "reason", "failed_item", "total")


def pending_order_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Which pending orders the stock covers, oldest first, and which were oversold."""
    return sales.allocate_stock(read_table(spark, folder, "store_orders"),
                                read_table(spark, folder, "store_products"))


def store_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The customers behind the store's orders; also writes the customer of every order."""
    orders = write_and_reload(customers.orders_by_contact(_orders(spark, folder)),
                              output_path(spark, out, "orders_by_contact"))
    found = write_and_reload(customers.customers_of_orders(orders), output_path(spark, out, "store_customers"))
    write_and_reload(orders.join(found.select("person", "customer_id"), "person").select("order_id", "customer_id"),
                     output_path(spark, out, "order_customers"))
    return found.drop("person")


# DuckDB statements stating what the jobs return.

def _sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


_ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"


def _sql_ts(col: str) -> str:
    s = _sql_strip(col)
    g = [f"regexp_extract({s}, '{_ISO}', {i})" for i in range(1, 9)]
    offset = g[7]
    minutes = (f"(CASE WHEN {offset} IN ('', 'Z') THEN 0 ELSE "
               f"(CASE WHEN left({offset}, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({offset}, 2, 2) AS INTEGER) * 60 + CAST(substr({offset}, 5, 2) AS INTEGER)) END)")
    text = (f"{g[0]} || '-' || {g[1]} || '-' || {g[2]} || ' ' || {g[3]} || ':' || {g[4]} || ':' "
            f"|| {g[5]} || '.' || rpad({g[6]}, 6, '0')")
    return (f"(CASE WHEN regexp_full_match({s}, '{_ISO}') AND CAST({g[5]} AS INTEGER) < 60 "
            f"THEN TRY_CAST({text} AS TIMESTAMP) - to_minutes({minutes}) END)")


def _sql_date(col: str) -> str:
    return f"CAST({_sql_ts(col)} AS DATE)"


_ITEMS_TYPE = """'[{"name":"VARCHAR","quantity":"INTEGER","price":"DOUBLE"}]'"""


def _sql_items_status(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL THEN 'null_text' WHEN {_sql_strip(col)} = '' THEN 'empty_text' "
            f"WHEN NOT json_valid({col}) THEN 'malformed' "
            f"WHEN json_type(CAST({col} AS JSON)) <> 'ARRAY' THEN 'malformed' "
            f"WHEN len(list_filter(CAST(json_extract({col}, '$[*]') AS JSON[]), "
            f"lambda e: json_type(e) <> 'OBJECT')) > 0 THEN 'malformed' ELSE 'ok' END)")


def _sql_items(col: str) -> str:
    return (f"(CASE WHEN {_sql_items_status(col)} = 'ok' THEN from_json({col}, {_ITEMS_TYPE}) "
            f"ELSE CAST([] AS STRUCT(name VARCHAR, quantity INTEGER, price DOUBLE)[]) END)")


LENIENT_CAST_SQL = f"""
SELECT id AS order_id, {_sql_ts('created_at')} AS created_ts,
  CASE WHEN total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) THEN 0.0
       ELSE total_amount END AS total,
  CAST(len({_sql_items('items')}) AS INTEGER) AS n_items
FROM store_orders"""

COMPLETED_SALES_DAILY_SQL = f"""
SELECT d AS date, CAST(sum(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       count(*) AS n_orders
FROM (SELECT {_sql_date('created_at')} AS d, total_amount FROM store_orders
      WHERE status = 'Completado')
WHERE d IS NOT NULL GROUP BY d"""

COMPLETED_SALES_MONTHLY_SQL = f"""
SELECT strftime(d, '%Y-%m') AS year_month,
       CAST(sum(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS revenue, count(*) AS n_orders
FROM (SELECT {_sql_date('created_at')} AS d, total_amount FROM store_orders
      WHERE status = 'Completado')
WHERE d IS NOT NULL GROUP BY 1"""

STATUS_DISTRIBUTION_SQL = """
SELECT 'store' AS source, s.status, count(o.id) AS n_orders
FROM (VALUES ('Pendiente'), ('Completado'), ('Cancelado')) s(status)
LEFT JOIN store_orders o ON o.status = s.status GROUP BY s.status
UNION ALL
SELECT 'inventory', status, count(*) FROM inventory_orders GROUP BY status"""

STATUS_TREND_SQL = f"""
SELECT d AS date, status, count(*) AS n_orders
FROM (SELECT {_sql_date('created_at')} AS d, status FROM store_orders
      WHERE status IN ('Pendiente', 'Completado', 'Cancelado'))
WHERE d IS NOT NULL GROUP BY d, status"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT status, total_amount, len({_sql_items('items')}) AS n_items
  FROM store_orders
  WHERE {_sql_date('created_at')} BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
)
SELECT count(*) AS n_orders, count(*) FILTER (WHERE status = 'Pendiente') AS n_pending,
  count(*) FILTER (WHERE status = 'Completado') AS n_completed,
  count(*) FILTER (WHERE status = 'Cancelado') AS n_cancelled,
  CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20,6))) FILTER (WHERE status = 'Completado'), 0)
       AS DOUBLE) AS completed_revenue,
  CAST(avg(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS mean_ticket,
  CAST(coalesce(sum(n_items), 0) AS BIGINT) AS n_items
FROM r"""

STORE_KPIS_SQL = """
SELECT (SELECT count(*) FROM store_products) AS n_products, count(*) AS n_orders,
  count(*) FILTER (WHERE status = 'Pendiente') AS n_pending,
  CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20,6))) FILTER (WHERE status = 'Completado'), 0)
       AS DOUBLE) AS completed_revenue
FROM store_orders"""

TOP_ITEMS_COMPLETED_SQL = f"""
WITH it AS (
  SELECT unnest({_sql_items('items')}) AS i FROM store_orders WHERE status = 'Completado'
), u AS (
  SELECT coalesce(i.name, 'Desconocido') AS name, CAST(sum(coalesce(i.quantity, 0)) AS BIGINT) AS units
  FROM it GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, name) AS INTEGER) AS rank, name, units
FROM u ORDER BY units DESC, name LIMIT 10"""

RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id AS order_id,
       created_at, status, total_amount
FROM store_orders ORDER BY created_at DESC, id LIMIT 5"""

TABLE_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, id AS product_id, name,
       price, stock, image_data AS image_url
FROM store_products"""

CHECKOUT_VALIDATION_SQL = f"""
WITH v AS (
  SELECT id AS order_id,
    list_filter([
      CASE WHEN length({_sql_strip("coalesce(customer_name, '')")}) < 3 THEN 'name' END,
      CASE WHEN NOT coalesce(regexp_full_match(customer_email,
        '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}$'), false) THEN 'email' END,
      CASE WHEN length(regexp_replace(coalesce(customer_phone, ''), '[^0-9]', '', 'g')) < 9
           THEN 'phone' END,
      CASE WHEN length({_sql_strip("coalesce(shipping_address, '')")}) < 10 THEN 'address' END
    ], lambda x: x IS NOT NULL) AS reasons,
    regexp_replace(coalesce(customer_phone, ''), '[^0-9]', '', 'g') AS phone_digits
  FROM store_orders
)
SELECT order_id, len(reasons) = 0 AS valid, reasons, phone_digits FROM v"""

ORDER_LOOKUP_SQL = f"""
SELECT order_id, status, created_date, total_amount FROM (
  SELECT id AS order_id, status, {_sql_date('created_at')} AS created_date, total_amount
  FROM store_orders WHERE status = 'Completado')
WHERE created_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'"""

ORDER_LINE_TOTALS_SQL = f"""
WITH p AS (SELECT id, total_amount, {_sql_items('items')} AS items FROM store_orders),
s AS (
  SELECT id, total_amount, items,
    (SELECT coalesce(sum(coalesce(CAST(i.price AS DECIMAL(20,6)) * coalesce(i.quantity, 0), 0)), 0)
     FROM (SELECT unnest(items) AS i)) AS amt,
    (SELECT coalesce(sum(coalesce(i.quantity, 0)), 0) FROM (SELECT unnest(items) AS i)) AS units
  FROM p
)
SELECT id AS order_id, CAST(round(amt, 2) AS DOUBLE) AS amount, CAST(units AS BIGINT) AS units,
  CAST(len(items) AS INTEGER) AS n_lines, total_amount AS stored_total,
  coalesce(round(amt, 2) = round(CAST(total_amount AS DECIMAL(20,6)), 2), false) AS total_matches
FROM s"""

ORDER_ITEMS_JSON_SQL = f"""
SELECT id AS order_id, {_sql_items_status('items')} AS items_status, {_sql_items('items')} AS items
FROM store_orders"""

CATALOG_LABELS_SQL = """
SELECT id AS product_id,
  CASE WHEN stock > 10 THEN 'in_stock' WHEN stock >= 1 THEN 'few_left' ELSE 'sold_out' END AS stock_band,
  CASE WHEN stock > 10 THEN '🟢 Stock: ' || CAST(stock AS VARCHAR)
       WHEN stock >= 1 THEN '🟡 Stock: ' || CAST(stock AS VARCHAR) ELSE '🔴 Agotado' END AS stock_badge,
  coalesce(CASE WHEN length(description) <= 40 THEN description
                ELSE substr(description, 1, 40) || '...' END, '') AS short_desc_40,
  coalesce(CASE WHEN length(description) <= 100 THEN description
                ELSE substr(description, 1, 100) || '...' END, 'Sin descripción') AS short_desc_100,
  substr(id, 1, 13) AS short_id
FROM store_products"""

ORDER_ADMISSION_SQL = f"""
WITH prod AS (
  SELECT name, arg_min(id, (created_at, id)) AS product_id, arg_min(stock, (created_at, id)) AS stock
  FROM store_products GROUP BY name
),
items AS (
  SELECT id AS order_id, {_sql_items('items')} AS items FROM store_orders
),
ex AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
         unnest(items) AS it
  FROM items
),
checked AS (
  SELECT ex.order_id, ex.pos, ex.it,
    (it.name IS NULL OR it.quantity IS NULL OR it.quantity < 1 OR it.price IS NULL
     OR it.price < 0) AS invalid,
    CASE WHEN p.product_id IS NULL THEN 'unknown_product'
         WHEN p.stock < it.quantity THEN 'insufficient_stock' END AS why
  FROM ex LEFT JOIN prod p ON p.name = ex.it.name
),
per_order AS (
  SELECT i.order_id,
    min(c.pos) FILTER (WHERE c.invalid) AS first_invalid,
    min(c.pos) FILTER (WHERE c.why IS NOT NULL) AS first_fail,
    arg_min(c.why, c.pos) FILTER (WHERE c.why IS NOT NULL) AS fail_why,
    sum(CAST(c.it.price AS DECIMAL(20,6)) * c.it.quantity) AS amount
  FROM items i LEFT JOIN checked c ON c.order_id = i.order_id
  GROUP BY i.order_id
)
SELECT order_id,
  first_invalid IS NULL AND first_fail IS NULL AS accepted,
  CASE WHEN first_invalid IS NOT NULL THEN 'invalid_item' ELSE fail_why END AS reason,
  CAST(coalesce(first_invalid, first_fail) AS INTEGER) AS failed_item,
  CASE WHEN first_invalid IS NULL AND first_fail IS NULL
       THEN CAST(round(coalesce(amount, 0), 2) AS DOUBLE) END AS total
FROM per_order"""

PENDING_ORDER_ALLOCATION_SQL = f"""
WITH o AS (SELECT id, {_sql_ts('created_at')} AS ts, {_sql_items('items')} AS items FROM store_orders
           WHERE status = 'Pendiente'),
i AS (SELECT id, ts, unnest(items) AS item FROM o),
w AS (SELECT id, ts, item.name AS name, sum(item.quantity) AS units FROM i WHERE item.quantity >= 1 GROUP BY ALL),
p AS (SELECT name, arg_min(greatest(stock, 0), (created_at, id)) AS stock FROM store_products GROUP BY name),
a AS (
  SELECT w.id, greatest(0, least(units, stock - coalesce(sum(units) OVER (
    PARTITION BY w.name ORDER BY ts NULLS LAST, w.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS given
  FROM w JOIN p ON p.name = w.name
),
t AS (
  SELECT o.id AS order_id, CAST(coalesce((SELECT sum(units) FROM w WHERE w.id = o.id), 0) AS BIGINT) AS units,
    CAST(coalesce((SELECT sum(given) FROM a WHERE a.id = o.id), 0) AS BIGINT) AS allocated_units
  FROM o
)
SELECT *, units - allocated_units AS missing_units, units > 0 AND units = allocated_units AS can_ship FROM t"""
