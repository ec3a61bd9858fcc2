"""Demand jobs over raw invoice lines: quarantine, cleaning audit and the feature build.

Each job reads the ``invoice_lines`` table of a folder and returns a DataFrame; jobs
that must keep their result write it (under ``out`` or the shared checkpoint root)
and return the written table, so later jobs start from files, not from lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.calendar import utc_date
from shopcast.operators import baskets, returns
from shopcast.operators.cleaning import clean_lines, is_complete, is_valid_sale, quarantine_lines
from shopcast.operators.features import WARM_UP_ROWS, demand_features, product_day_demand
from shopcast.sources.sinks import output_path, write_and_reload
from shopcast.sources.tables import INVOICE_BUSINESS_COLUMNS, ROW_ID, read_invoice_lines, table_path


def load_lines(spark: SparkSession, folder: str, with_row_id: bool = False) -> DataFrame:
    return read_invoice_lines(spark, table_path(folder, "invoice_lines"), with_row_id=with_row_id)


def load_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(load_lines(spark, folder))


def demand_feature_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily per-product demand features from raw invoice lines.

    Reads the lines with the declared schema (failing on a missing column), cleans
    them, aggregates to product-day, adds row lags, full rolling windows and calendar
    fields, drops each product's first 30 rows, writes the table and returns it.
    """
    features = demand_features(load_clean_lines(spark, folder))
    return write_and_reload(features, output_path(spark, out, "demand_features"))


def product_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product-day rows before the history cut (the input of the profile reports)."""
    return product_day_demand(load_clean_lines(spark, folder))


def invoice_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every raw invoice line, accepted or quarantined with all the rules it breaks.

    Accepted and quarantined lines are written apart (``outcome=accepted`` and
    ``outcome=quarantined``); the accepted ones are exactly the clean lines.
    """
    flagged = quarantine_lines(load_lines(spark, folder, with_row_id=True), ROW_ID)
    result = flagged.select("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                            "UnitPrice", "CustomerID", "Country", "loaded_at", "accepted",
                            "reasons",
                            F.when(F.col("accepted"), "accepted").otherwise("quarantined")
                            .alias("outcome"))
    written = write_and_reload(result, output_path(spark, out, "invoice_line_quarantine"),
                               partition_by=["outcome"])
    return written.select("InvoiceNo", "StockCode", "InvoiceDate", "loaded_at", "accepted",
                          "reasons")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, removed and out at each cleaning step of the demand feature build.

    One scan: lines are counted per distinct line, those per product and day, those per
    product. A product with ``d`` days of clean lines keeps ``d - WARM_UP_ROWS`` of them.
    """
    complete = is_complete()
    lines = load_lines(spark, folder).groupBy(*INVOICE_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    days = lines.groupBy("StockCode", utc_date("InvoiceDate").alias("day")).agg(
        F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("dedup"),
        F.count_if(complete).alias("missing"),
        F.count_if(complete & is_valid_sale()).alias("invalid"))
    counted = ["raw", "dedup", "missing", "invalid"]
    products = days.groupBy("StockCode").agg(
        *[F.sum(c).alias(c) for c in counted], F.count_if(F.col("invalid") > 0).alias("aggregate"))
    kept = F.greatest(F.col("aggregate") - WARM_UP_ROWS, F.lit(0))
    row = products.withColumn("history", kept).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted + ["aggregate", "history"]])
    steps = ["dedup", "missing", "invalid", "aggregate", "history"]
    previous = ["raw"] + steps[:-1]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(step).alias("step"),
                 F.col(prev).alias("rows_in"), F.col(step).alias("rows_out"))
        for i, (step, prev) in enumerate(zip(steps, previous))]))
    return (row.select(stacked)
            .select(F.col("step_order").cast("int"), "step", "rows_in",
                    F.when(F.col("step") != "aggregate", F.col("rows_in") - F.col("rows_out"))
                    .cast("bigint").alias("removed"),
                    "rows_out"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Five companions of each product for recommendations in the store."""
    return baskets.bought_together(load_clean_lines(spark, folder))


def net_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per product, less the units that customers returned."""
    return returns.net_demand(load_lines(spark, folder))


# DuckDB statements over the same tables (registered as views under their names)
# stating what each job returns.

CLEAN_LINES_CTE = """
clean AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country
  FROM invoice_lines
  WHERE Description IS NOT NULL AND CustomerID IS NOT NULL AND UnitPrice IS NOT NULL
    AND InvoiceDate IS NOT NULL AND Quantity IS NOT NULL
    AND Quantity > 0 AND UnitPrice > 0 AND NOT starts_with(InvoiceNo, 'C')
)"""

PRODUCT_DAY_CTE = CLEAN_LINES_CTE + """,
pd_lines AS (
  SELECT StockCode AS stock_code, CAST(timezone('UTC', InvoiceDate) AS DATE) AS day,
         Quantity, UnitPrice, Country
  FROM clean
),
pd_country AS (
  SELECT stock_code, day, Country AS country,
         row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, Country) AS rk
  FROM pd_lines GROUP BY stock_code, day, Country
),
product_day AS (
  SELECT a.stock_code, a.day, a.quantity, a.unit_price, c.country, a.n_lines
  FROM (SELECT stock_code, day, CAST(sum(Quantity) AS BIGINT) AS quantity,
               avg(UnitPrice) AS unit_price, count(*) AS n_lines
        FROM pd_lines GROUP BY stock_code, day) a
  JOIN pd_country c ON c.stock_code = a.stock_code AND c.day = a.day AND c.rk = 1
)"""

CALENDAR_SELECT = """
  CAST(month(day) AS INTEGER) AS month, CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(weekofyear(day) AS INTEGER) AS iso_week,
  CAST(quarter(day) AS INTEGER) AS quarter,
  CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
    'Octubre', 'Noviembre', 'Diciembre'])[month(day)] AS month_name"""

FEATURES_CTE = PRODUCT_DAY_CTE + """,
history AS (
  SELECT *, row_number() OVER w AS rn,
    lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7,
    lag(quantity, 14) OVER w AS lag_14, lag(quantity, 30) OVER w AS lag_30,
    CASE WHEN count(quantity) OVER w7 = 7 THEN avg(quantity) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(quantity) OVER w7 = 7 THEN stddev_samp(quantity) OVER w7 END AS rolling_std_7,
    CASE WHEN count(quantity) OVER w30 = 30 THEN avg(quantity) OVER w30 END AS rolling_mean_30
  FROM product_day
  WINDOW w AS (PARTITION BY stock_code ORDER BY day),
         w7 AS (PARTITION BY stock_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY stock_code ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT stock_code, day, quantity, unit_price, country, n_lines, lag_1, lag_7, lag_14, lag_30,
         rolling_mean_7, rolling_std_7, rolling_mean_30,""" + CALENDAR_SELECT + """
  FROM history WHERE rn > 30
)"""

DEMAND_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

INVOICE_LINE_QUARANTINE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                   CustomerID, Country
      ORDER BY loaded_at) AS copy_no
  FROM invoice_lines
),
flagged AS (
  SELECT InvoiceNo, StockCode, InvoiceDate, loaded_at,
    list_filter([
      CASE WHEN copy_no > 1 THEN 'repeat' END,
      CASE WHEN Description IS NULL THEN 'missing_description' END,
      CASE WHEN CustomerID IS NULL THEN 'missing_customer' END,
      CASE WHEN UnitPrice IS NULL THEN 'missing_price' END,
      CASE WHEN InvoiceDate IS NULL THEN 'missing_date' END,
      CASE WHEN Quantity IS NULL THEN 'missing_quantity' END,
      CASE WHEN Quantity <= 0 THEN 'non_positive_quantity' END,
      CASE WHEN UnitPrice <= 0 THEN 'non_positive_price' END,
      CASE WHEN starts_with(InvoiceNo, 'C') THEN 'cancelled' END], lambda x: x IS NOT NULL) AS reasons
  FROM numbered
)
SELECT InvoiceNo, StockCode, InvoiceDate, loaded_at, len(reasons) = 0 AS accepted, reasons
FROM flagged"""

CLEANING_AUDIT_SQL = """
WITH """ + FEATURES_CTE + """,
c AS (
  SELECT (SELECT count(*) FROM invoice_lines) AS raw,
    (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity,
        InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines)) AS dedup,
    (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity,
        InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines
        WHERE Description IS NOT NULL AND CustomerID IS NOT NULL AND UnitPrice IS NOT NULL
          AND InvoiceDate IS NOT NULL AND Quantity IS NOT NULL)) AS missing,
    (SELECT count(*) FROM clean) AS invalid,
    (SELECT count(*) FROM product_day) AS aggregate,
    (SELECT count(*) FROM features) AS history
)
SELECT 1 AS step_order, 'dedup' AS step, raw AS rows_in, raw - dedup AS removed, dedup AS rows_out FROM c
UNION ALL SELECT 2, 'missing', dedup, dedup - missing, missing FROM c
UNION ALL SELECT 3, 'invalid', missing, missing - invalid, invalid FROM c
UNION ALL SELECT 4, 'aggregate', invalid, NULL, aggregate FROM c
UNION ALL SELECT 5, 'history', aggregate, aggregate - history, history FROM c"""

BOUGHT_TOGETHER_SQL = "WITH " + CLEAN_LINES_CTE + """,
b AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean),
held AS (SELECT StockCode, count(*) AS n FROM b GROUP BY StockCode),
p AS (
  SELECT x.StockCode AS stock_code, y.StockCode AS companion, count(*) AS n_together
  FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY n_together DESC, companion)
                 AS INTEGER) AS rank FROM p
)
SELECT r.stock_code, r.rank, r.companion, r.n_together, h.n AS n_baskets, r.n_together / h.n AS share,
  r.n_together / h.n / (c.n / (SELECT count(DISTINCT InvoiceNo) FROM b)) AS lift
FROM r JOIN held h ON h.StockCode = r.stock_code JOIN held c ON c.StockCode = r.companion
WHERE r.rank <= 5"""

NET_DEMAND_SQL = "WITH " + CLEAN_LINES_CTE + """,
back AS (
  SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines
  WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
),
events AS (
  SELECT CustomerID, StockCode, InvoiceDate AS ts, 1 AS bought, sum(Quantity) AS units FROM clean GROUP BY ALL
  UNION ALL
  SELECT CustomerID, StockCode, InvoiceDate AS ts, 0 AS bought, sum(Quantity) AS units FROM back GROUP BY ALL
),
summed AS (
  SELECT *, sum(units) OVER (PARTITION BY CustomerID, StockCode ORDER BY ts, bought) AS total FROM events
),
heights AS (
  SELECT *, total - least(0, min(total) OVER (PARTITION BY CustomerID, StockCode ORDER BY ts, bought)) AS height
  FROM summed
),
later AS (
  SELECT *, min(height) OVER (PARTITION BY CustomerID, StockCode ORDER BY ts, bought
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS lowest
  FROM heights
),
taken AS (
  SELECT StockCode, CAST(ts AS DATE) AS day, units,
         greatest(0, least(units, height - coalesce(lowest, height))) AS taken
  FROM later WHERE bought = 1
)
SELECT StockCode AS stock_code, day, CAST(sum(units) AS BIGINT) AS quantity,
       CAST(sum(taken) AS BIGINT) AS returned_quantity, CAST(sum(units) - sum(taken) AS BIGINT) AS net_quantity
FROM taken GROUP BY ALL"""
