"""Upkeep of the demand feature table while invoice lines keep arriving.

The table is kept in generations. A refresh looks up which products the new lines belong to,
computes the features of those products anew and writes them as the next generation. All other
products stay as they are, and no written file is changed. The current rows of a product are
those of the newest generation that has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopcast.operators.cleaning import clean_lines, drop_incomplete, valid_sales
from shopcast.operators.features import FEATURE_COLUMNS, daily_features, demand_features, product_day_demand
from shopcast.plans.demand import DEMAND_FEATURES_SQL, load_lines
from shopcast.sources.sinks import output_path

REFRESH_SINCE = "2026-06-01 00:00:00+00:00"
KEY = ["stock_code", "day"]
# Doubles differ from this relative difference on.
TOLERANCE = 1e-9


def write_generation(features: DataFrame, path: str, generation: int) -> None:
    features.select(*FEATURE_COLUMNS).write.parquet(f"{path}/generation={generation}")


def current_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table as of its newest generation."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy("stock_code").agg(F.max("generation").alias("generation"))
    return rows.join(newest, ["stock_code", "generation"]).select(*FEATURE_COLUMNS)


def touched_features(lines: DataFrame, is_new: Column) -> DataFrame:
    """The features of all products that have new clean lines.

    Lines are summed per day before the products are picked: picking lines would bring all
    lines of a product into one task.
    """
    touched = (valid_sales(drop_incomplete(lines.where(is_new)))
               .select(F.col("StockCode").alias("stock_code")).distinct())
    return daily_features(product_day_demand(clean_lines(lines)).join(touched, "stock_code", "left_semi"))


def refresh(lines: DataFrame, is_new: Column, path: str, generation: int) -> DataFrame:
    """Add a generation for the products of the new lines; return what it changed.

    ``lines`` holds all lines, new and old, and ``generation`` is higher than all before. The
    result has a row per product and day that was added or has another value in any column.
    """
    spark = lines.sparkSession
    before = current_features(spark, path)
    write_generation(touched_features(lines, is_new), path, generation)
    # A product without new lines has no row of this generation to compare with.
    after = spark.read.parquet(path).where(F.col("generation") == generation)
    return changed_rows(before, after.select(*FEATURE_COLUMNS))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has with other values."""
    values = [f for f in after.schema.fields if f.name not in KEY]
    old = before.select(*KEY, F.struct(*(f.name for f in values)).alias("old"))
    new = after.select(*KEY, F.struct(*(f.name for f in values)).alias("new"))

    def differs(name: str, is_double: bool) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if not is_double:
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        return ~F.coalesce(near, a.isNull() & b.isNull())

    changed = F.lit(False)
    for f in values:
        changed = changed | differs(f.name, isinstance(f.dataType, DoubleType))
    change = F.when(F.col("old").isNull(), "added").when(changed, "changed")
    return (new.join(old, KEY, "left").select(*KEY, change.alias("change"), F.col("old.quantity").alias("old_quantity"),
                                              F.col("new.quantity").alias("new_quantity"))
            .where(F.col("change").isNotNull()))


def demand_feature_refresh(spark: SparkSession, folder: str, out: str | None = None,
                           since: str = REFRESH_SINCE) -> DataFrame:
    """Feature rows added or changed by the invoice lines loaded from ``since`` on.

    Builds the table from the lines loaded before, then refreshes it.
    """
    path = output_path(spark, out, "demand_feature_generations")
    lines = load_lines(spark, folder)
    is_new = F.col("loaded_at") >= F.lit(since).cast("timestamp")
    write_generation(demand_features(clean_lines(lines.where(~is_new))), path, 0)
    return refresh(lines, is_new, path, 1)


# DuckDB statement stating what the job returns.
_EARLIER = f"FROM (SELECT * FROM invoice_lines WHERE loaded_at < TIMESTAMPTZ '{REFRESH_SINCE}')"
_OTHERS = [c for c in FEATURE_COLUMNS if c not in KEY]
_DOUBLES = ["unit_price", "rolling_mean_7", "rolling_std_7", "rolling_mean_30"]
DEMAND_FEATURE_REFRESH_SQL = f"""
WITH b AS ({DEMAND_FEATURES_SQL.replace("FROM invoice_lines", _EARLIER)}),
a AS ({DEMAND_FEATURES_SQL})
SELECT a.stock_code, a.day, CASE WHEN b.stock_code IS NULL THEN 'added' ELSE 'changed' END AS change,
  b.quantity AS old_quantity, a.quantity AS new_quantity
FROM a LEFT JOIN b ON a.stock_code = b.stock_code AND a.day = b.day
WHERE b.stock_code IS NULL OR """ + " OR ".join(
    f"abs(a.{c} - b.{c}) > {TOLERANCE} * greatest(abs(a.{c}), abs(b.{c}))" if c in _DOUBLES
    else f"a.{c} IS DISTINCT FROM b.{c}" for c in _OTHERS)
