"""Structured Streaming jobs that keep store and demand tables current.

Every job reads new Parquet files of a table as they arrive, keeps its state in the
checkpoint folder, and writes each micro-batch's updated rows to an update log
through ``foreachBatch``, one folder per batch id. A batch replayed after a failure
rewrites its own folder, so a restart never counts a row twice; the current table is
the latest update per key, read from the newest snapshot plus the batches after it.
``run`` processes what is available and stops, so the same job serves scheduled
catch-up runs and tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shopcast.functions.calendar import utc_date
from shopcast.functions.text import lenient_timestamp, mean_price
from shopcast.operators.cleaning import is_complete, is_valid_sale
from shopcast.operators.sales import KNOWN_STATUSES
from shopcast.operators.scan import total_and_lowest
from shopcast.session import reliable_checkpoint
from shopcast.sources.tables import INVOICE_BUSINESS_COLUMNS, SCHEMAS, read_table


def source_glob(folder: str, name: str) -> str:
    """Files of one table in a folder: the table file and any later shards of it."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_glob(folder, name))


def run(stream: DataFrame, updates_path: str, checkpoint: str, mode: str = "update",
        change: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Process all available input, writing each micro-batch's rows to
    ``updates_path/batch=<id>`` (idempotent per batch id), then stop. ``change`` turns a
    micro-batch and its id into the rows to write."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = change(batch, batch_id) if change else batch
        rows.write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")

    query = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# A new snapshot of the current table is written once this many batch folders have
# accumulated after the previous one, so reading the current table stays bounded.
SNAPSHOT_EVERY = 20


def _newest(spark: SparkSession, path: str, column: str) -> int | None:
    """The largest value of a partition column under ``path`` (None if absent)."""
    try:
        return spark.read.parquet(path).agg(F.max(column)).first()[0]
    except AnalysisException:
        return None


def latest(spark: SparkSession, work: str, keys: list[str], order: str,
           before: int | None = None) -> DataFrame:
    """The current table: the newest row per key from the newest snapshot and the
    batch folders written after it, or only those ``before`` a batch."""
    updates = spark.read.parquet(f"{work}/updates")
    if before is not None:
        updates = updates.filter(F.col("batch") < before)
    upto = _newest(spark, f"{work}/snapshots", "upto")
    if upto is not None:
        snapshot = (spark.read.parquet(f"{work}/snapshots").filter(F.col("upto") == upto)
                    .withColumnRenamed("upto", "batch"))
        updates = updates.filter(F.col("batch") > upto).unionByName(snapshot)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"), F.desc(order))
    return updates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def current(spark: SparkSession, work: str, keys: list[str], order: str,
            every: int | None = None) -> DataFrame:
    """:func:`latest`, first writing a new snapshot when ``every`` (by default
    :data:`SNAPSHOT_EVERY`) batches have accumulated since the last one (a new
    folder; older ones are left in place)."""
    every = every or SNAPSHOT_EVERY
    newest_batch = _newest(spark, f"{work}/updates", "batch")
    snapshot_upto = _newest(spark, f"{work}/snapshots", "upto")
    if newest_batch is not None and newest_batch - (snapshot_upto if snapshot_upto is not None
                                                    else -1) >= every:
        rows = latest(spark, work, keys, order).drop("batch")
        rows.write.parquet(f"{work}/snapshots/upto={newest_batch}")
    return latest(spark, work, keys, order)


# ---------------------------------------------------------------- stock ledger

def apply_movements(moves: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock of each product after its new movements, floored at zero at every step.

    ``stock`` has the ``stock`` and ``last_movement_id`` of every product. Movements up to that id
    were applied before and are skipped, as are copies and unknown products. The others count in
    the order of their ids. A product's movements are summed up piece by piece, so only their
    total and lowest running sum meet its stock.
    """
    new = (moves.dropDuplicates(["movement_id"]).join(stock, "product_id")
           .where(F.col("last_movement_id").isNull() | (F.col("movement_id") > F.col("last_movement_id"))))
    new = reliable_checkpoint(new.select("product_id", "movement_id", "delta"))
    last = new.groupBy("product_id").agg(F.max("movement_id").alias("last_movement_id"))
    level = F.col("stock") + F.col("total")
    return (total_and_lowest(new, "product_id", ["movement_id"], "delta")
            .join(last, "product_id").join(stock.drop("last_movement_id"), "product_id")
            .select("product_id", (level - F.least(F.lit(0), F.col("stock") + F.col("lowest"))).alias("final_stock"),
                    "last_movement_id"))


def stock_ledger_stream(spark: SparkSession, folder: str, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep each catalog product's stock current over arriving stock movements.

    Every micro-batch starts from the stock that the batches before it left. Returns every
    catalog product with its stock and the last applied movement (null when none).
    """
    catalog = read_table(spark, folder, "store_products").select(
        F.col("id").alias("product_id"), F.col("stock").cast("long").alias("opening"))

    def with_stock(written: DataFrame) -> DataFrame:
        return catalog.join(written, "product_id", "left").select(
            "product_id", F.coalesce("final_stock", "opening").alias("stock"), "last_movement_id")

    def change(batch: DataFrame, batch_id: int) -> DataFrame:
        nothing = spark.createDataFrame([], "product_id string, final_stock long, last_movement_id long")
        before = latest(spark, work, ["product_id"], "last_movement_id", batch_id) if batch_id else nothing
        return apply_movements(batch, with_stock(before))

    run(stream_table(spark, folder, "stock_movements", max_files), f"{work}/updates", f"{work}/checkpoint",
        change=change)
    return with_stock(current(spark, work, ["product_id"], "last_movement_id")).withColumnRenamed(
        "stock", "final_stock")


# ---------------------------------------------------------------- status trend

STATUS_WATERMARK = "2 days"


def status_trend_stream(spark: SparkSession, folder: str, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep store-order counts per UTC creation day and known status current.

    The watermark trails the latest creation time by two days; later orders for a
    day already closed are dropped, as any windowed stream does.
    """
    orders = (stream_table(spark, folder, "store_orders", max_files)
              .filter(F.col("status").isin(KNOWN_STATUSES))
              .withColumn("created_ts", lenient_timestamp("created_at"))
              .filter(F.col("created_ts").isNotNull())
              .withWatermark("created_ts", STATUS_WATERMARK))
    counts = (orders.groupBy(F.window("created_ts", "1 day"), "status")
              .agg(F.count(F.lit(1)).alias("n_orders"))
              .select(utc_date(F.col("window.start")).alias("date"), "status", "n_orders"))
    run(counts, f"{work}/updates", f"{work}/checkpoint")
    return current(spark, work, ["date", "status"], "n_orders").select(
        "date", "status", "n_orders")


# ---------------------------------------------------------------- demand

# Lines may arrive up to 60 days after their invoice date, and a copy may be
# delivered again a day or two after that; the watermark keeps ten days of margin.
DEMAND_WATERMARK = "70 days"


def demand_stream(spark: SparkSession, folder: str, work: str,
                  max_files: int | None = None) -> DataFrame:
    """Keep daily per-product demand current while invoice lines arrive.

    Clean-line rules are row filters and run first; repeated lines are dropped by a
    streaming deduplication on the eight business columns whose state lives until
    the invoice-date watermark (70 days) passes, so a copy delivered days later is
    still recognised; the daily sums are event-time windows under the same watermark.
    """
    lines = (stream_table(spark, folder, "invoice_lines", max_files)
             .filter(is_complete() & is_valid_sale())
             .withWatermark("InvoiceDate", DEMAND_WATERMARK)
             .dropDuplicates(INVOICE_BUSINESS_COLUMNS))
    daily = (lines.groupBy(F.col("StockCode").alias("stock_code"),
                           F.window("InvoiceDate", "1 day"))
             .agg(F.sum("Quantity").alias("quantity"), F.count(F.lit(1)).alias("n_lines"),
                  mean_price("UnitPrice").alias("unit_price"))
             .select("stock_code", utc_date(F.col("window.start")).alias("day"),
                     "quantity", "n_lines", "unit_price"))
    run(daily, f"{work}/updates", f"{work}/checkpoint")
    return current(spark, work, ["stock_code", "day"], "n_lines").select(
        "stock_code", "day", "quantity", "n_lines", "unit_price")
