"""Training-set jobs: encode, scale, gate and split the demand features; build the
sequence samples, the cross-validation folds and the sampled subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import calendar_columns, utc_date
from shopcast.operators import prepare
from shopcast.operators.drift import MAX_INDEX, population_stability
from shopcast.operators.ordering import positions
from shopcast.plans.demand import FEATURES_CTE, demand_feature_build
from shopcast.sources.sinks import output_path, write_and_reload
from shopcast.sources.tables import read_table

SAMPLE_LIMIT = 1024
SAMPLE_SEEDS = {"train": 42, "val": 43, "test": 44}
FOLD_SEED = 42


def load_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the written splits back; a missing split is an error."""
    rows = spark.read.parquet(path)
    present = {r["split"] for r in rows.select("split").distinct().collect()}
    missing = [s for s in prepare.SPLITS if s not in present]
    if missing:
        raise ValueError(f"training set at {path} lacks split(s): {', '.join(missing)}")
    return rows


def build_training_set(spark: SparkSession, folder: str, out: str | None = None) -> dict:
    """Write the fitted state and the split feature rows; return their locations and
    the reloaded tables (``rows`` keeps ``position`` and the original feature values)."""
    base = output_path(spark, out, "training_set")
    features = demand_feature_build(spark, folder, out=f"{base}/features")
    dictionaries = write_and_reload(prepare.fit_dictionaries(features), f"{base}/dictionaries")
    scaler = write_and_reload(prepare.fit_scaler(features), f"{base}/scaler")
    split = prepare.chronological_split(features)
    encoded = prepare.apply_scaler(prepare.apply_dictionaries(split, dictionaries), scaler)
    others = [c for c in encoded.columns if c not in prepare.FEATURE_ORDER]
    encoded.select(*others, *prepare.FEATURE_ORDER).write.partitionBy("split").parquet(f"{base}/splits")
    rows = load_training_set(spark, f"{base}/splits")
    prepare.require(prepare.quality_gate(rows))
    return {"path": base, "rows": rows, "dictionaries": dictionaries, "scaler": scaler,
            "features": features}


def training_set_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encoded, standardized, gated and chronologically split demand features."""
    return build_training_set(spark, folder, out)["rows"].select(*prepare.TRAINING_COLUMNS)


def sequence_set_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """10-step input windows with next-step labels, per product inside each split."""
    built = build_training_set(spark, folder, out)
    return write_and_reload(prepare.sequences(built["rows"]), f"{built['path']}/sequences")


def expanding_folds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five expanding time-series folds over the training split."""
    train = build_training_set(spark, folder, out)["rows"].filter(F.col("split") == "train")
    return prepare.expanding_folds(train.select("stock_code", "day", "position")).select(
        "fold", "stock_code", "day", "position", "role")


def shuffled_folds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five seeded random folds of the training rows, stable across engines."""
    train = build_training_set(spark, folder, out)["rows"].filter(F.col("split") == "train")
    return prepare.shuffled_folds(train, 5, FOLD_SEED)


def seeded_sample(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """At most 1024 sequence samples of each split, chosen by a seed of its own."""
    samples = sequence_set_build(spark, folder, out)
    keys = samples.select("split", "stock_code", "day")
    return prepare.seeded_sample(keys, SAMPLE_LIMIT, SAMPLE_SEEDS).select(
        "split", "stock_code", "day", "position")


def forecastable_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sorted codes of the products with a published history, with their count."""
    codes = demand_feature_build(spark, folder, out).select("stock_code").distinct()
    numbered = positions(codes, ["stock_code"])
    n = codes.agg(F.count(F.lit(1)).alias("n_products"))
    # n is a single row.
    return numbered.crossJoin(F.broadcast(n)).select(
        "stock_code", F.col("position").cast("int"), "n_products")


def feature_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far each feature of the test rows has moved away from the training rows, to decide
    when to retrain."""
    rows = prepare.chronological_split(demand_feature_build(spark, folder, out))
    return population_stability(rows, prepare.SCALED).select(
        "feature", "n_bins", F.col("old_mean").alias("train_mean"), F.col("new_mean").alias("test_mean"), "psi",
        (F.col("psi") > MAX_INDEX).alias("drifted"))


def parse_request_day(requests: DataFrame) -> DataFrame:
    """``target_day``: the request's date, or the UTC date of ``requested_at`` when it
    is null; ``bad_date`` when the text is not a valid YYYY-MM-DD date."""
    text = F.col("target_date")
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}\z")
    parsed = F.try_make_timestamp(F.substring(text, 1, 4).cast("int"),
                                  F.substring(text, 6, 2).cast("int"),
                                  F.substring(text, 9, 2).cast("int"), F.lit(0), F.lit(0),
                                  F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    day = F.when(text.isNull(), utc_date("requested_at")).when(
        shaped, utc_date(parsed))
    return requests.withColumn("target_day", day).withColumn(
        "_bad_date", text.isNotNull() & day.isNull())


def latest_features(features: DataFrame) -> DataFrame:
    """Each product's feature row of its greatest day (a per-product top-1, applied
    map-side as a window limit)."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    return (features.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r"))


COPIED = ["unit_price", "country", "n_lines", "lag_1", "lag_7", "lag_14", "lag_30",
          "rolling_mean_7", "rolling_std_7", "rolling_mean_30"]


def assemble_inputs(requests: DataFrame, features: DataFrame) -> DataFrame:
    """The scoring input of each request: the product's latest feature row (copied
    unchanged) with the calendar fields of the target day, or an error row."""
    latest = latest_features(features).select(
        F.col("stock_code").alias("_code"), F.col("day").alias("latest_day"), *COPIED)
    dated = parse_request_day(requests)
    joined = dated.join(latest, dated["stock_code"] == latest["_code"], "left")
    reason = (F.when(F.col("_code").isNull(), F.lit("unknown_product"))
              .when(F.col("_bad_date"), F.lit("bad_date")))
    ok = reason.isNull()
    cal = calendar_columns("target_day")
    return joined.select(
        "request_id", dated["stock_code"], F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        reason.alias("reason"), "target_day", F.when(ok, F.col("latest_day")).alias("latest_day"),
        *[F.when(ok, F.col(c)).alias(c) for c in COPIED],
        *[F.when(ok, col).alias(name) for name, col in cal.items()])


def forecast_inputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scoring inputs of every forecast request."""
    features = demand_feature_build(spark, folder, out=out and f"{out}/features")
    return assemble_inputs(read_table(spark, folder, "forecast_requests"), features).drop("stock_code")


# DuckDB statements stating what the jobs return.

TRAINING_SET_CTE = FEATURES_CTE + """,
codes AS (
  SELECT 'stock_code' AS col, v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT stock_code AS v FROM features)
  UNION ALL
  SELECT 'country', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
  FROM (SELECT DISTINCT country AS v FROM features)
  UNION ALL
  SELECT 'month_name', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
  FROM (SELECT DISTINCT month_name AS v FROM features)
),
sc AS (
  SELECT """ + ",\n    ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in prepare.SCALED) + """
  FROM features
),
ordered AS (
  SELECT f.*, row_number() OVER (ORDER BY day, stock_code) - 1 AS position,
         count(*) OVER () AS n_all
  FROM features f
),
training AS (
  SELECT o.stock_code, o.day,
    CASE WHEN position < floor(n_all * 0.7) THEN 'train'
         WHEN position < floor(n_all * 0.85) THEN 'val' ELSE 'test' END AS split,
    o.quantity, c1.code AS stock_code_code, c2.code AS country_code, c3.code AS month_name_code,
    """ + ",\n    ".join(f"(CAST(o.{c} AS DOUBLE) - sc.m_{c}) / sc.s_{c} AS {c}_z"
                          for c in prepare.SCALED) + """,
    o.month, o.day_of_month, o.weekday, o.iso_week, o.quarter, o.is_weekend, o.position
  FROM ordered o, sc
  JOIN codes c1 ON c1.col = 'stock_code' AND c1.v = o.stock_code
  JOIN codes c2 ON c2.col = 'country' AND c2.v = o.country
  JOIN codes c3 ON c3.col = 'month_name' AND c3.v = o.month_name
)"""

TRAINING_SET_BUILD_SQL = "WITH " + TRAINING_SET_CTE + """
SELECT """ + ", ".join(prepare.TRAINING_COLUMNS) + " FROM training"

_X = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in prepare.FEATURE_ORDER) + "]"

SEQUENCE_SET_BUILD_SQL = "WITH " + TRAINING_SET_CTE + """,
w AS (
  SELECT split, stock_code, day, CAST(quantity AS DOUBLE) AS label,
    list(""" + _X + """) OVER (PARTITION BY split, stock_code ORDER BY day
                               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS inputs
  FROM training
)
SELECT split, stock_code, day, inputs, label FROM w WHERE len(inputs) = 10"""

EXPANDING_FOLDS_SQL = "WITH " + TRAINING_SET_CTE + """,
tr AS (SELECT stock_code, day, position, count(*) OVER () AS n FROM training WHERE split = 'train'),
f AS (SELECT CAST(i AS INTEGER) AS fold FROM range(1, 6) r(i))
SELECT f.fold, tr.stock_code, tr.day, tr.position,
  CASE WHEN tr.position >= tr.n - (6 - f.fold) * (tr.n // 6) THEN 'valid' ELSE 'train' END AS role
FROM tr, f
WHERE tr.n // 6 > 0 AND tr.position < tr.n - (5 - f.fold) * (tr.n // 6)"""

SHUFFLED_FOLDS_SQL = "WITH " + TRAINING_SET_CTE + """
SELECT stock_code, day,
  CAST(CAST(('0x' || substr(md5(stock_code || '|' || strftime(day, '%Y-%m-%d') || '|42'), 1, 8))
            AS UBIGINT) % 5 AS INTEGER) AS fold
FROM training WHERE split = 'train'"""

FORECASTABLE_PRODUCTS_SQL = "WITH " + FEATURES_CTE + """
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS position,
  count(*) OVER () AS n_products
FROM (SELECT DISTINCT stock_code FROM features)"""

SEEDED_SAMPLE_SQL = "WITH " + TRAINING_SET_CTE + """,
s AS (
  SELECT split, stock_code, day FROM (
    SELECT split, stock_code, day, count(*) OVER (PARTITION BY split, stock_code ORDER BY day
                                                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS c
    FROM training) WHERE c = 10
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY
      md5(stock_code || '|' || strftime(day, '%Y-%m-%d') || '|' ||
          CASE split WHEN 'train' THEN '42' WHEN 'val' THEN '43' ELSE '44' END), stock_code, day) AS r
  FROM s
),
kept AS (SELECT split, stock_code, day FROM ranked WHERE r <= 1024)
SELECT split, stock_code, day,
  row_number() OVER (PARTITION BY split ORDER BY stock_code, day) - 1 AS position
FROM kept"""

FORECAST_INPUTS_SQL = "WITH " + FEATURES_CTE + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day DESC) AS r
                 FROM features) WHERE r = 1
),
req AS (
  SELECT request_id, stock_code, target_date,
    CASE WHEN target_date IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE)
         WHEN regexp_full_match(target_date, '\\d{4}-\\d{2}-\\d{2}')
         THEN TRY_CAST(target_date AS DATE) END AS target_day
  FROM forecast_requests
),
j AS (
  SELECT r.request_id, r.target_day,
    CASE WHEN l.stock_code IS NULL THEN 'unknown_product'
         WHEN r.target_date IS NOT NULL AND r.target_day IS NULL THEN 'bad_date' END AS reason,
    l.*
  FROM req r LEFT JOIN latest l ON l.stock_code = r.stock_code
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status, reason,
  target_day, CASE WHEN reason IS NULL THEN day END AS latest_day,
  """ + ",\n  ".join(f"CASE WHEN reason IS NULL THEN {c} END AS {c}" for c in COPIED) + """,
  CASE WHEN reason IS NULL THEN CAST(month(target_day) AS INTEGER) END AS month,
  CASE WHEN reason IS NULL THEN CAST(dayofmonth(target_day) AS INTEGER) END AS day_of_month,
  CASE WHEN reason IS NULL THEN CAST(isodow(target_day) - 1 AS INTEGER) END AS weekday,
  CASE WHEN reason IS NULL THEN CAST(weekofyear(target_day) AS INTEGER) END AS iso_week,
  CASE WHEN reason IS NULL THEN CAST(quarter(target_day) AS INTEGER) END AS quarter,
  CASE WHEN reason IS NULL THEN (CASE WHEN isodow(target_day) >= 6 THEN 1 ELSE 0 END) END AS is_weekend,
  CASE WHEN reason IS NULL THEN (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio',
    'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'])[month(target_day)] END AS month_name
FROM j"""

FEATURE_DRIFT_SQL = "WITH " + TRAINING_SET_CTE + """,
v AS (
  UNPIVOT (SELECT CASE WHEN position < floor(n_all * 0.7) THEN 'train' ELSE 'test' END AS split,
    """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in prepare.SCALED) + """
    FROM ordered WHERE position < floor(n_all * 0.7) OR position >= floor(n_all * 0.85))
  ON """ + ", ".join(prepare.SCALED) + """ INTO NAME feature VALUE value
),
q AS (SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs
      FROM v WHERE split = 'train' GROUP BY 1),
cuts AS (SELECT feature, list_distinct(list_transform(qs, lambda x: round(x, 6))) AS cuts FROM q),
b AS (SELECT feature, len(cuts) + 1 AS n_bins, unnest(range(0, len(cuts) + 1)) AS bin FROM cuts),
t AS (SELECT feature, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS z,
        avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'test') AS test_mean
      FROM v GROUP BY 1),
n AS (SELECT feature, len(list_filter(cuts, lambda c: c < round(value, 6))) AS bin,
        count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS z
      FROM v JOIN cuts USING (feature) GROUP BY 1, 2),
s AS (SELECT b.feature, b.n_bins, train_mean, test_mean, (coalesce(n.a, 0) + 0.5) / (t.a + 0.5 * n_bins) AS old,
        (coalesce(n.z, 0) + 0.5) / (t.z + 0.5 * n_bins) AS new
      FROM b JOIN t USING (feature) LEFT JOIN n ON n.feature = b.feature AND n.bin = b.bin WHERE t.a > 0 AND t.z > 0)
SELECT feature, CAST(n_bins AS INTEGER) AS n_bins, train_mean, test_mean, sum((new - old) * ln(new / old)) AS psi,
  sum((new - old) * ln(new / old)) > 0.2 AS drifted
FROM s GROUP BY ALL"""
