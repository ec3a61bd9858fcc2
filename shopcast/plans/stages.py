"""The individual stages of the demand preparation as jobs of their own.

Each stage reads the tables of a folder and stops at its own output, so a data team
can inspect, reuse or schedule a stage apart from the full feature or training-set
build (which compose the same operators).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators import cleaning, features, prepare
from shopcast.operators.features import LAGS, ROLLING, add_calendar, with_history
from shopcast.plans.demand import (CALENDAR_SELECT, CLEAN_LINES_CTE, PRODUCT_DAY_CTE, load_lines)
from shopcast.plans.models import publish
from shopcast.plans.training import TRAINING_SET_CTE, build_training_set
from shopcast.sources.sinks import output_path, read_csv, write_csv
from shopcast.sources.tables import INVOICE_BUSINESS_COLUMNS


def ingest_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines read with the declared schema after checking required columns."""
    return load_lines(spark, folder)


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with rows equal in the eight business columns kept once."""
    return cleaning.dedup_lines(load_lines(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines that have every required value."""
    return cleaning.drop_incomplete(cleaning.dedup_lines(load_lines(spark, folder)))


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The clean lines: deduplicated, complete, positive and not cancelled."""
    return cleaning.clean_lines(load_lines(spark, folder))


def strict_cast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean lines exported as UTF-8 CSV text and read back with strict casts: an
    exact round trip of the typed lines, and a failure on any unreadable value."""
    path = output_path(spark, out, "clean_lines_csv")
    write_csv(cleaning.clean_lines(load_lines(spark, folder)), path)
    text = T.StructType([T.StructField(c, T.StringType()) for c in INVOICE_BUSINESS_COLUMNS])
    return cleaning.strict_cast(read_csv(spark, path, text)).select(*INVOICE_BUSINESS_COLUMNS)


def product_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per product: quantity, mean line price, modal country, line count."""
    return product_day_demand_of(load_lines(spark, folder))


def product_day_demand_of(lines: DataFrame) -> DataFrame:
    return features.product_day_demand(cleaning.clean_lines(lines))


def demand_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity 1, 7, 14 and 30 rows earlier in each product's daily series."""
    history = with_history(product_day_demand_of(load_lines(spark, folder)))
    return history.select("stock_code", "day", "quantity", *[f"lag_{k}" for k in LAGS])


def demand_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Means and deviation of the previous 7 and 30 rows, null until the frame is full."""
    history = with_history(product_day_demand_of(load_lines(spark, folder)))
    return history.select("stock_code", "day", "quantity", *[name for name, _, _ in ROLLING])


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of every product-day."""
    days = product_day_demand_of(load_lines(spark, folder)).select("stock_code", "day")
    return add_calendar(days)


def label_encode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Code dictionaries (column, value, code) fitted on the demand features."""
    return build_training_set(spark, folder, out)["dictionaries"]


def standard_scale(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scaler state (column, mean, population deviation; 0 stored as 1)."""
    return build_training_set(spark, folder, out)["scaler"]


def chronological_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Position of each feature row in (day, stock_code) order and its split."""
    rows = build_training_set(spark, folder, out)["rows"]
    return rows.select("stock_code", "day", "position", "split")


def quality_gate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The pre-training checks of the training set and whether each passed."""
    rows = build_training_set(spark, folder, out)["rows"]
    checks = prepare.quality_gate(rows)
    return spark.createDataFrame(checks, "check string, passed boolean")


def feature_label_projection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Model inputs: the 18 features in their fixed order and the quantity label."""
    rows = build_training_set(spark, folder, out)["rows"]
    return rows.select("stock_code", "day", "split", *prepare.FEATURE_ORDER,
                       F.col("quantity").cast("double").alias("label"))


def split_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The three splits written as UTF-8 CSV with a header and read back with their
    declared types; a missing split is an error."""
    built = build_training_set(spark, folder, out)
    rows = built["rows"].select(*prepare.TRAINING_COLUMNS)
    path = f"{built['path']}/splits_csv"
    write_csv(rows, path, partition_by=["split"])
    schema = T.StructType([f for f in rows.schema.fields if f.name != "split"]
                          + [T.StructField("split", T.StringType())])
    back = read_csv(spark, path, schema)
    present = {r["split"] for r in back.select("split").distinct().collect()}
    missing = [s for s in prepare.SPLITS if s not in present]
    if missing:
        raise ValueError(f"split CSV at {path} lacks split(s): {', '.join(missing)}")
    return back.select(*prepare.TRAINING_COLUMNS)


def union_splits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and validation rows appended, repeats kept: the refit input."""
    rows = build_training_set(spark, folder, out)["rows"]
    train, val = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "val")
    return train.unionByName(val).select(*prepare.TRAINING_COLUMNS)


def artifact_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the scoring bundle, reload every artifact and report each one."""
    bundle = publish(spark, folder, out)
    path = bundle["path"]
    tables = ["dictionaries", "scaler", "feature_order", "metrics", "history"]
    rows = [(name, spark.read.parquet(f"{path}/{name}").count()) for name in tables]
    model = PipelineModel.load(bundle["model"])
    rows.append(("model", len(model.stages)))
    return spark.createDataFrame(rows, "artifact string, n_rows bigint")


# DuckDB statements stating what the jobs return.

_COLS = ", ".join(INVOICE_BUSINESS_COLUMNS)

INGEST_CHECKED_SQL = "SELECT * FROM invoice_lines"
DEDUP_LINES_SQL = f"SELECT DISTINCT {_COLS} FROM invoice_lines"
DROP_INCOMPLETE_SQL = f"""SELECT DISTINCT {_COLS} FROM invoice_lines
WHERE Description IS NOT NULL AND CustomerID IS NOT NULL AND UnitPrice IS NOT NULL
  AND InvoiceDate IS NOT NULL AND Quantity IS NOT NULL"""
VALID_SALES_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean"
STRICT_CAST_SQL = VALID_SALES_SQL
PRODUCT_DAY_DEMAND_SQL = "WITH " + PRODUCT_DAY_CTE + "\nSELECT * FROM product_day"

_HISTORY = "WITH " + PRODUCT_DAY_CTE + """,
h AS (
  SELECT stock_code, day, quantity,
    lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7,
    lag(quantity, 14) OVER w AS lag_14, lag(quantity, 30) OVER w AS lag_30,
    CASE WHEN count(quantity) OVER w7 = 7 THEN avg(quantity) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(quantity) OVER w7 = 7 THEN stddev_samp(quantity) OVER w7 END AS rolling_std_7,
    CASE WHEN count(quantity) OVER w30 = 30 THEN avg(quantity) OVER w30 END AS rolling_mean_30
  FROM product_day
  WINDOW w AS (PARTITION BY stock_code ORDER BY day),
         w7 AS (PARTITION BY stock_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY stock_code ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)"""
DEMAND_LAGS_SQL = _HISTORY + "\nSELECT stock_code, day, quantity, lag_1, lag_7, lag_14, lag_30 FROM h"
DEMAND_ROLLING_SQL = _HISTORY + """
SELECT stock_code, day, quantity, rolling_mean_7, rolling_std_7, rolling_mean_30 FROM h"""
CALENDAR_FEATURES_SQL = "WITH " + PRODUCT_DAY_CTE + "\nSELECT stock_code, day," + CALENDAR_SELECT + \
    "\nFROM product_day"
LABEL_ENCODE_SQL = "WITH " + TRAINING_SET_CTE + "\nSELECT col AS \"column\", v AS value, code FROM codes"
STANDARD_SCALE_SQL = "WITH " + TRAINING_SET_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", m_{c} AS mean, s_{c} AS deviation FROM sc" for c in prepare.SCALED)
CHRONOLOGICAL_SPLIT_SQL = "WITH " + TRAINING_SET_CTE + \
    "\nSELECT stock_code, day, position, split FROM training"
FEATURE_LABEL_PROJECTION_SQL = "WITH " + TRAINING_SET_CTE + "\nSELECT stock_code, day, split, " + \
    ", ".join(prepare.FEATURE_ORDER) + ", CAST(quantity AS DOUBLE) AS label FROM training"
SPLIT_ROUNDTRIP_SQL = "WITH " + TRAINING_SET_CTE + "\nSELECT " + \
    ", ".join(prepare.TRAINING_COLUMNS) + " FROM training"
UNION_SPLITS_SQL = "WITH " + TRAINING_SET_CTE + "\nSELECT " + \
    ", ".join(prepare.TRAINING_COLUMNS) + " FROM training WHERE split IN ('train', 'val')"
