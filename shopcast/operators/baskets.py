"""Products that customers buy on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import work_path
from shopcast.sources.sinks import write_and_reload

# Pairs that one task forms and counts at once.
PAIRS_PER_TASK = 2_000_000


def bought_together(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companions that share the most invoices with each product.

    An invoice counts once per pair, whatever its repeated lines and quantities. Pairs are
    formed once per invoice, in one direction, and counted before they are ranked; their
    number follows the products on an invoice. ``share`` is the part of a product's invoices
    that hold the companion, ``lift`` compares it with the companion's part of all invoices.
    Ties go to the smaller code.

    Most pairs of a large catalogue are rare, so a task holds nearly every pair that it forms.
    The invoices are therefore dealt into more parts the more pairs there are.
    """
    baskets = write_and_reload(lines.select("InvoiceNo", "StockCode").distinct(),
                               work_path(lines.sparkSession, "baskets"))
    sizes = baskets.groupBy("InvoiceNo").agg(F.count(F.lit(1)).cast("double").alias("n"))
    n_pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    dealt = baskets.repartition(1 + int(n_pairs // PAIRS_PER_TASK), "InvoiceNo")
    pairs = (dealt.withColumnRenamed("StockCode", "a")
             .join(dealt.withColumnRenamed("StockCode", "b"), "InvoiceNo").filter("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together")))
    directed = pairs.select("n_together", F.inline(F.array(
        F.struct(F.col("a").alias("stock_code"), F.col("b").alias("companion")),
        F.struct(F.col("b").alias("stock_code"), F.col("a").alias("companion")))))
    # Spark limits this window before its shuffle.
    order = Window.partitionBy("stock_code").orderBy(F.desc("n_together"), "companion")
    best = directed.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    held = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n_baskets"))
    all_baskets = baskets.agg(F.count_distinct("InvoiceNo").alias("_all"))
    counted = (best.join(held.withColumnRenamed("StockCode", "stock_code"), "stock_code")
               .join(held.select(F.col("StockCode").alias("companion"),
                                 F.col("n_baskets").alias("_held")), "companion")
               # The count of all invoices is a single row.
               .crossJoin(F.broadcast(all_baskets)))
    together = F.col("n_together").cast("double")
    return counted.select("stock_code", "rank", "companion", "n_together", "n_baskets",
                          (together / F.col("n_baskets")).alias("share"),
                          (together * F.col("_all") / (F.col("n_baskets").cast("double") * F.col("_held")))
                          .alias("lift"))
