"""Declared schemas and checked readers of the retail tables.

Every table is read with its declared ``StructType`` (no inference), so a job's
types never depend on the file it happens to read first, and Catalyst can push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.calendar import utc_iso_text
from shopcast.sources.sinks import CSV_OPTIONS

_S, _L, _I, _D, _TS, _B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


# The eight columns of an invoice line as the sales system exports it.
INVOICE_BUSINESS_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity",
                            "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("InvoiceNo", _S), ("StockCode", _S), ("Description", _S), ("Quantity", _L),
        ("InvoiceDate", _TS), ("UnitPrice", _D), ("CustomerID", _L), ("Country", _S),
        ("loaded_at", _TS)),
    "store_products": _schema(
        ("id", _S), ("stock_code", _S), ("name", _S), ("description", _S), ("price", _D),
        ("stock", _I), ("image_data", _S), ("created_at", _S)),
    "store_orders": _schema(
        ("id", _S), ("customer_name", _S), ("customer_email", _S), ("customer_phone", _S),
        ("shipping_address", _S), ("total_amount", _D), ("status", _S), ("items", _S),
        ("created_at", _S)),
    "order_status_log": _schema(
        ("event_id", _L), ("ts", _TS), ("order_id", _S), ("status", _S)),
    "stock_movements": _schema(
        ("movement_id", _L), ("ts", _TS), ("product_id", _S), ("delta", _L), ("reason", _S)),
    "catalog_changes": _schema(
        ("event_id", _L), ("ts", _TS), ("op", _S), ("product_id", _S), ("name", _S),
        ("description", _S), ("price", _D), ("stock", _I), ("image_data", _S),
        ("remove_image", _B)),
    "cart_events": _schema(
        ("event_id", _L), ("ts", _TS), ("cart_id", _S), ("action", _S), ("product_id", _S),
        ("quantity", _I), ("price", _D)),
    "inventory_lines": _schema(
        ("id", _S), ("name", _S), ("description", _S), ("created_at", _TS), ("updated_at", _TS)),
    "inventory_products": _schema(
        ("id", _S), ("line_id", _S), ("name", _S), ("sku", _S), ("stock", _dec(12, 2)),
        ("min_stock", _dec(12, 2)), ("price", _dec(12, 2)), ("created_at", _TS),
        ("updated_at", _TS)),
    "inventory_orders": _schema(
        ("id", _S), ("product_id", _S), ("quantity", _dec(12, 2)), ("total", _dec(14, 2)),
        ("status", _S), ("note", _S), ("created_at", _TS), ("updated_at", _TS)),
    "forecast_requests": _schema(
        ("request_id", _L), ("stock_code", _S), ("target_date", _S), ("requested_at", _TS)),
    "model_scores": _schema(
        ("segment", _S), ("block", _S), ("fold", _I), ("model", _S), ("mae", _D), ("mse", _D),
        ("rmse", _D), ("r2", _D), ("mape", _D), ("loss", _D), ("val_loss", _D),
        ("training_time", _D), ("epochs_run", _I)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one retail table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _header_columns(spark: SparkSession, path: str, fmt: str, options: dict) -> list[str]:
    """Column names as the file itself declares them (footer, header line or a sample)."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "json":
        reader = reader.option("samplingRatio", options.get("samplingRatio", "0.01"))
    return reader.load(path).columns


ROW_ID = ["_row_file", "_row_index"]


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                       with_row_id: bool = False, **options: str) -> DataFrame:
    """Load invoice lines from a Parquet, CSV or JSON folder and check required columns.

    The file's own header is compared with the eight business columns first, and the
    read fails naming every missing one; the data is then read with the declared
    schema, so later steps never see inferred or drifting types. Values are passed
    through untouched so that cleaning predicates reach the Parquet scan.

    ``with_row_id`` adds ``_row_file`` and ``_row_index`` (Parquet only): the file and
    the position of each row in it, a stable identity of a physical row that survives
    task retries.
    """
    if fmt == "csv":
        # Times may come in any layout that Spark reads by itself.
        options = {k: v for k, v in CSV_OPTIONS.items() if k != "timestampFormat"} | options
    header = _header_columns(spark, path, fmt, options)
    present = set(header)
    missing = [c for c in INVOICE_BUSINESS_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"invoice lines at {path} lack required columns: {', '.join(missing)}")
    schema = SCHEMAS["invoice_lines"]
    if "loaded_at" not in present:
        schema = T.StructType([f for f in schema.fields if f.name != "loaded_at"])
    names, read_schema = schema.fieldNames(), schema
    if fmt == "csv":
        # CSV values are assigned by position, so the schema follows the file's header.
        read_schema = T.StructType([schema[c] if c in names else T.StructField(c, _S) for c in header])
    df = spark.read.format(fmt).options(**options).schema(read_schema).load(path).select(*names)
    extra = []
    if with_row_id:
        extra = [F.col("_metadata.file_path").alias(ROW_ID[0]),
                 F.col("_metadata.row_index").alias(ROW_ID[1])]
    return df.select(*names, *extra) if extra else df


CATALOG_SEED_SCHEMA = _schema(
    ("stock_code", _S), ("name", _S), ("description", _S), ("price", _D), ("stock", _I),
    ("total_sold_historico", _L))


def seed_catalog(spark: SparkSession, catalog: DataFrame, seed_path: str,
                 json_array: bool = True) -> DataFrame:
    """Load featured products (a JSON array file, or JSON lines) into an empty catalog.

    Only an empty catalog is seeded (checked with ``isEmpty``, which reads one row);
    a missing price or stock becomes 0 and a missing description the empty text.
    """
    if not catalog.isEmpty():
        return catalog
    seed = (spark.read.schema(CATALOG_SEED_SCHEMA).option("multiLine", str(json_array).lower())
            .json(seed_path)
            .filter(F.col("name").isNotNull()))
    return seed.select(F.sha2(F.concat_ws("|", F.coalesce("stock_code", F.lit("")), "name"), 256)
                       .substr(1, 32).alias("id"),
                       "stock_code", "name",
                       F.coalesce("description", F.lit("")).alias("description"),
                       F.coalesce("price", F.lit(0.0)).alias("price"),
                       F.coalesce("stock", F.lit(0)).alias("stock"),
                       F.lit(None).cast("string").alias("image_data"),
                       utc_iso_text(F.current_timestamp()).alias("created_at"))
