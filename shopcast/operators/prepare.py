"""Preparing demand features for the forecasters.

Fitted steps are a ``fit`` that returns a small state table and an ``apply`` that
joins it: code dictionaries ``(column, value, code)`` and the scaler state
``(column, mean, deviation)``. Dictionaries and the chronological split number
rows with :func:`shopcast.operators.ordering.positions`, never with a window over
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.calendar import CALENDAR_COLUMNS
from shopcast.operators.ordering import positions

ENCODED = ["stock_code", "country", "month_name"]
SCALED = ["unit_price", "n_lines", "lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7",
          "rolling_std_7", "rolling_mean_30"]
CALENDAR_NUMERIC = [c for c in CALENDAR_COLUMNS if c != "month_name"]
# The model input, in its fixed order.
FEATURE_ORDER = ["stock_code_code", "unit_price_z", "country_code", "n_lines_z", "lag_1_z",
                 "lag_7_z", "lag_14_z", "lag_30_z", "rolling_mean_7_z", "rolling_std_7_z",
                 "rolling_mean_30_z", "month", "day_of_month", "weekday", "iso_week", "quarter",
                 "is_weekend", "month_name_code"]
# Facts of the day being predicted (its mean line price and line count). Scoring a
# future or other day copies them from the latest row, so the published forecaster
# leaves them out and uses only what is known before the target day.
SAME_DAY_FEATURES = ["unit_price_z", "n_lines_z"]
FORECAST_FEATURES = [f for f in FEATURE_ORDER if f not in SAME_DAY_FEATURES]
TRAINING_COLUMNS = (["stock_code", "day", "split", "quantity", "stock_code_code", "country_code",
                     "month_name_code"] + [f"{c}_z" for c in SCALED] + CALENDAR_NUMERIC)
SPLITS = ["train", "val", "test"]
TRAIN_SHARE, VAL_SHARE = 0.7, 0.85
SEQUENCE_LENGTH = 10


def fit_dictionaries(df: DataFrame, columns: list[str] = ENCODED) -> DataFrame:
    """Codes 0..n-1 per column in code-point order of its distinct non-null values."""
    values = None
    for c in columns:
        part = df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) \
            .filter(F.col("value").isNotNull()).distinct()
        values = part if values is None else values.unionByName(part)
    coded = positions(values, ["value"], out="code", partition_by=["column"], start=0)
    return coded.select("column", "value", F.col("code").cast("int"))


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame,
                       columns: list[str] = ENCODED) -> DataFrame:
    """Add ``<column>_code``; an unseen value gets code 0 (the first class) and
    ``<column>_unseen`` true."""
    out = df
    for c in columns:
        d = dictionaries.filter(F.col("column") == c).select(
            F.col("value").alias(f"_{c}_v"), F.col("code").alias(f"{c}_code"))
        out = (out.join(d, out[c] == d[f"_{c}_v"], "left")
               .withColumn(f"{c}_unseen", F.col(f"{c}_code").isNull())
               .withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(0)))
               .drop(f"_{c}_v"))
    return out


def fit_scaler(df: DataFrame, columns: list[str] = SCALED) -> DataFrame:
    """Mean and population deviation per column; a zero deviation is stored as 1."""
    one = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}")
                   for i, c in enumerate(columns)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("mean"),
                 F.when(F.col(f"s_{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{i}"))
                 .alias("deviation")) for i, c in enumerate(columns)])))


def apply_scaler(df: DataFrame, scaler: DataFrame, columns: list[str] = SCALED) -> DataFrame:
    """Add ``<column>_z = (x - mean) / deviation`` from the scaler state."""
    wide = scaler.groupBy().pivot("column", columns).agg(
        F.first("mean").alias("m"), F.first("deviation").alias("s"))
    # The scaler state holds one row per scaled column: the pivot is a single row.
    joined = df.crossJoin(F.broadcast(wide))
    for c in columns:
        joined = joined.withColumn(f"{c}_z", (F.col(c).cast("double") - F.col(f"{c}_m"))
                                   / F.col(f"{c}_s"))
    return joined.drop(*[f"{c}_m" for c in columns], *[f"{c}_s" for c in columns])


def chronological_split(df: DataFrame, train_share: float = TRAIN_SHARE,
                        val_share: float = VAL_SHARE) -> DataFrame:
    """Add ``position`` (0-based in (day, stock_code) order) and ``split``: train
    below floor(0.7 n), val below floor(0.85 n), test after."""
    numbered = positions(df, ["day", "stock_code"], start=0)
    n = df.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    # n is a single row.
    with_n = numbered.crossJoin(F.broadcast(n))
    split = (F.when(F.col("position") < F.floor(F.col("_n") * train_share), F.lit("train"))
             .when(F.col("position") < F.floor(F.col("_n") * val_share), F.lit("val"))
             .otherwise(F.lit("test")))
    return with_n.withColumn("split", split).drop("_n")


def quality_gate(df: DataFrame, features: list[str] = FEATURE_ORDER) -> list[tuple[str, bool]]:
    """Checks before training: every feature present in the fixed order and numeric;
    none null, NaN, infinite or constant. One aggregation over the table."""
    present = [c for c in df.columns if c in features]
    checks = [("feature order", present == features)]
    numeric = all(isinstance(df.schema[c].dataType, T.NumericType) for c in present)
    checks.append(("numeric features", numeric))
    if not numeric or present != features:
        return checks
    row = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
                              | (F.abs(F.col(c).cast("double")) == float("inf"))).alias(f"b_{i}")
                   for i, c in enumerate(features)],
                 *[(F.min(c) == F.max(c)).alias(f"k_{i}") for i, c in enumerate(features)]).first()
    checks.append(("finite values", all(row[f"b_{i}"] == 0 for i in range(len(features)))))
    checks.append(("no constant feature",
                   not any(bool(row[f"k_{i}"]) for i in range(len(features)))))
    return checks


def _broken(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))


def broken_inputs(inputs: str = "inputs") -> Column:
    """Whether a window of feature rows holds a null, NaN or infinite value."""
    return F.exists(inputs, lambda row: F.exists(row, _broken))


def sequence_gate(samples: DataFrame) -> list[tuple[str, bool]]:
    """Checks of sequence samples before training: there are some, and no input or label
    is null, NaN or infinite."""
    bad = broken_inputs() | _broken(F.col("label"))
    n, n_bad = samples.agg(F.count(F.lit(1)), F.count_if(bad)).first()
    return [("sequences present", n > 0), ("finite sequences", n_bad == 0)]


def require(checks: list[tuple[str, bool]]) -> None:
    failed = [name for name, ok in checks if not ok]
    if failed:
        raise ValueError(f"training set failed its checks: {', '.join(failed)}")


def feature_vector(df: DataFrame, features: list[str] = FEATURE_ORDER, out: str = "x") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))


def sequences(training: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per split and product, every row with ``length`` earlier rows in the same split
    gives a sample: those rows' feature vectors (oldest first) and its own quantity.
    Windows never cross products or splits; a window partition holds one product's
    days in one split."""
    w = (Window.partitionBy("split", "stock_code").orderBy("day")
         .rowsBetween(-length, -1))
    with_x = feature_vector(training)
    return (with_x.withColumn("inputs", F.collect_list("x").over(w))
            .filter(F.size("inputs") == length)
            .select("split", "stock_code", "day", "inputs",
                    F.col("quantity").cast("double").alias("label")))


def expanding_folds(train: DataFrame, n_folds: int = 5) -> DataFrame:
    """Rows of each expanding fold: with ``t = n // (n_folds + 1)``, fold ``i``
    validates on positions ``n - (k + 1 - i) t`` .. ``n - (k - i) t - 1`` and trains
    on every earlier position. ``train`` carries 0-based ``position``."""
    n = train.agg(F.count(F.lit(1)).alias("_n"))
    t = F.floor(F.col("_n") / (n_folds + 1))
    # n is a single row.
    rows = train.crossJoin(F.broadcast(n)).withColumn("_t", t)
    start = F.col("_n") - (n_folds + 1 - F.col("fold")) * F.col("_t")
    end = F.col("_n") - (n_folds - F.col("fold")) * F.col("_t")
    folds = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
    return (folds.filter((F.col("_t") > 0) & (F.col("position") < end))
            .withColumn("role", F.when(F.col("position") >= start, F.lit("valid"))
                        .otherwise(F.lit("train")))
            .select(F.col("fold").cast("int"), *[c for c in train.columns], "role"))


def md5_fold(key: Column, k: int) -> Column:
    """``int(first 8 hex digits of md5(key)) mod k`` - reproducible in any engine."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(k)).cast("int")


def day_key(seed: int) -> Column:
    return F.concat_ws("|", F.col("stock_code"), F.date_format("day", "yyyy-MM-dd"),
                       F.lit(str(seed)))


def shuffled_folds(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    return train.select("stock_code", "day", md5_fold(day_key(seed), k).alias("fold"))


def seeded_sample(samples: DataFrame, limit: int, seeds: dict[str, int]) -> DataFrame:
    """At most ``limit`` samples of each seeded split: those with the smallest MD5 of
    ``stock_code|day|seed``; splits without a seed are kept whole. Positions are
    0-based in (stock_code, day) order within the kept rows of each split.

    Each seeded split is an ordered limit, so every input partition passes on at most
    ``limit`` rows.
    """
    chosen = samples.filter(~F.col("split").isin(list(seeds)))
    for split, seed in seeds.items():
        chosen = chosen.unionByName(
            samples.filter(F.col("split") == split)
            .orderBy(F.md5(day_key(seed)), "stock_code", "day").limit(limit))
    return positions(chosen, ["stock_code", "day"], partition_by=["split"], start=0)


def newest_windows(rows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per product: the feature vectors of its last ``length`` days or fewer, oldest first, as
    ``inputs``, with their number ``n_history`` and the newest day ``last_day``."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    last = feature_vector(rows).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= length)
    return (last.groupBy("stock_code").agg(F.sort_array(F.collect_list(F.struct("day", "x"))).alias("_h"))
            .select("stock_code", F.transform("_h", lambda s: s["x"]).alias("inputs"),
                    F.size("_h").alias("n_history"), F.element_at("_h", -1)["day"].alias("last_day")))


def history_snapshot(rows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per product: its latest day and quantity and its last ``length`` days and
    quantities, oldest first. The per-product top-``length`` is a window limit
    (applied map-side), so a product's whole history never moves."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    last = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= length)
    per = last.groupBy("stock_code").agg(
        F.sort_array(F.collect_list(F.struct("day", F.col("quantity").cast("bigint")
                                             .alias("quantity")))).alias("_h"))
    return per.select("stock_code",
                      F.element_at("_h", -1)["day"].alias("latest_day"),
                      F.element_at("_h", -1)["quantity"].alias("latest_quantity"),
                      F.size("_h").cast("int").alias("n_history"),
                      F.transform("_h", lambda s: s["day"]).alias("last_days"),
                      F.transform("_h", lambda s: s["quantity"]).alias("last_quantities"))
