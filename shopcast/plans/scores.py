"""Model-comparison jobs over saved evaluation scores and over naive demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import compare, lags
from shopcast.operators.features import demand_features
from shopcast.plans.demand import FEATURES_CTE, load_clean_lines, product_day_rows
from shopcast.sources.sinks import output_path, write_and_reload, write_csv, write_json
from shopcast.sources.tables import read_table

# Naive forecasts of daily quantity: each predicts it with one feature column.
NAIVE_FORECASTS = ["lag_1", "lag_7", "rolling_mean_7", "rolling_mean_30"]


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def _rmse(spark: SparkSession, folder: str) -> DataFrame:
    return compare.long_scores(_scores(spark, folder), "rmse")


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population deviation, min and max of each metric per segment and model."""
    return compare.score_summary(_scores(spark, folder))


def score_pivot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """RMSE with blocks as rows and models as columns; duplicate-cell blocks are
    written apart as a report and left out."""
    pivot, duplicates = compare.score_pivot(_scores(spark, folder))
    write_and_reload(duplicates, output_path(spark, out, "score_pivot_duplicates"))
    return pivot


def average_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rank of each model in the complete blocks of its segment."""
    return compare.average_ranks(compare.used_blocks(_rmse(spark, folder)))


def statistical_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Friedman test with Nemenyi critical difference per segment; also writes the
    average ranks, the Nemenyi pairs, the Wilcoxon pairs and the confidence intervals."""
    long = _rmse(spark, folder)
    ranked = write_and_reload(compare.used_blocks(long), output_path(spark, out, "ranked_blocks"))
    tests = write_and_reload(compare.friedman(long, ranked),
                             output_path(spark, out, "friedman"))
    ranks = write_and_reload(compare.average_ranks(ranked), output_path(spark, out, "average_ranks"))
    write_and_reload(compare.nemenyi_pairs(ranks, tests), output_path(spark, out, "nemenyi"))
    write_and_reload(compare.wilcoxon_pairs(long), output_path(spark, out, "wilcoxon"))
    write_and_reload(compare.confidence_intervals(long),
                     output_path(spark, out, "confidence_intervals"))
    return tests


def nemenyi_test(spark: SparkSession, folder: str) -> DataFrame:
    """Model pairs of significant segments beyond the critical difference."""
    long = _rmse(spark, folder)
    ranked = compare.used_blocks(long)
    return compare.nemenyi_pairs(compare.average_ranks(ranked), compare.friedman(long, ranked))


def wilcoxon_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-rank test of RMSE for every model pair per segment."""
    return compare.wilcoxon_pairs(_rmse(spark, folder))


def effect_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's d and Cliff's delta variants for every model pair per segment."""
    return compare.effect_sizes(_rmse(spark, folder))


def confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean RMSE with its Student t interval per segment and model."""
    return compare.confidence_intervals(_rmse(spark, folder))


def mean_score_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked per segment by mean RMSE."""
    return compare.mean_score_ranking(_rmse(spark, folder)).select(
        compare.SEG, compare.MODEL, "mean_rmse", "rank", "is_best")


def significance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Wilcoxon p-values and flags as symmetric matrices per segment."""
    long = _rmse(spark, folder)
    return compare.significance_matrix(long, compare.wilcoxon_pairs(long))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked per segment by RMSE, MAE and R2; the winner per segment."""
    return compare.leaderboard(_scores(spark, folder)).select(
        compare.SEG, compare.MODEL, "n_rows", "mean_rmse", "mean_mae", "mean_r2", "rank",
        "is_winner")


def replace_model_results(old: DataFrame, rerun: DataFrame, rerun_models: list[str],
                          out: str) -> DataFrame:
    """Merge a partial rerun into saved results and write them as CSV and JSON."""
    merged = compare.replace_results(old, rerun, rerun_models)
    write_csv(merged, f"{out}/csv")
    write_json(merged, f"{out}/json")
    return merged


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return demand_features(load_clean_lines(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error metrics of the previous-row and seven-row-mean forecasts of quantity."""
    return compare.regression_metrics(_features(spark, folder), "quantity",
                                      {"lag_1": "lag_1", "rolling_mean_7": "rolling_mean_7"})


def naive_block_scores(features: DataFrame) -> DataFrame:
    """RMSE of each naive forecast per product (block) with the product's modal
    country as its segment."""
    stacked = features.select("stock_code", "country", F.col("quantity").cast("double").alias("y"),
                              F.inline(F.array(*[
                                  F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("p"))
                                  for m in NAIVE_FORECASTS])))
    err = F.col("y") - F.col("p")
    scores = stacked.groupBy("stock_code", "model").agg(F.sqrt(F.avg(err * err)).alias("value"))
    segments = features.groupBy("stock_code").agg(
        F.mode("country", deterministic=True).alias(compare.SEG))
    return scores.join(segments, "stock_code").select(
        compare.SEG, F.col("stock_code").alias(compare.BLOCK), compare.MODEL, compare.VALUE)


def lag_forecast_comparison(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Friedman comparison of four naive forecasts per country over products; the
    per-block scores are written first and the test reads them back."""
    long = write_and_reload(naive_block_scores(_features(spark, folder)),
                            output_path(spark, out, "naive_block_scores"))
    ranked = compare.used_blocks(long)
    tests = compare.friedman(long, ranked)
    ranks = compare.average_ranks(ranked)
    best = ranks.groupBy(compare.SEG).agg(
        F.min(F.struct("mean_rank", compare.MODEL)).alias("_b"))
    return tests.join(best, compare.SEG, "left").select(
        compare.SEG, "n_blocks", "statistic", "p_value", "significant", "critical_difference",
        F.col(f"_b.{compare.MODEL}").alias("best_model"))


def lag_selection(spark: SparkSession, folder: str) -> DataFrame:
    """How well the quantity of each of the last 30 sales days predicts a product's demand, and
    which of them are significantly worse than the best."""
    return lags.rank_lags(lags.lag_errors(product_day_rows(spark, folder)))


# DuckDB statements stating what the jobs return.

SCORE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT segment, model, '{m}' AS metric, count({m}) AS n, avg({m}) AS mean, "
    f"stddev_pop({m}) AS std, min({m}) AS min, max({m}) AS max FROM model_scores GROUP BY 1, 2"
    for m in compare.METRICS)

SCORE_PIVOT_SQL = """
WITH dup AS (
  SELECT DISTINCT segment, block FROM model_scores GROUP BY segment, block, model HAVING count(*) > 1
)
SELECT segment, block,
  max(rmse) FILTER (WHERE model = 'mlp') AS mlp, max(rmse) FILTER (WHERE model = 'lstm') AS lstm,
  max(rmse) FILTER (WHERE model = 'gru') AS gru,
  max(rmse) FILTER (WHERE model = 'cnn_lstm') AS cnn_lstm,
  max(rmse) FILTER (WHERE model = 'cnn_gru') AS cnn_gru, max(rmse) FILTER (WHERE model = 'tft') AS tft
FROM model_scores s WHERE NOT EXISTS (SELECT 1 FROM dup d WHERE d.segment = s.segment AND d.block = s.block)
GROUP BY segment, block"""

_USED_RANKS = """
k AS (SELECT segment, count(DISTINCT model) AS k FROM {t} GROUP BY segment),
b AS (SELECT segment, block, count(*) AS r, count({v}) AS v, count(DISTINCT model) AS m
      FROM {t} GROUP BY segment, block),
u AS (SELECT s.segment, s.block, s.model, s.{v} AS v FROM {t} s JOIN b USING (segment, block)
      JOIN k USING (segment) WHERE b.r = k.k AND b.v = k.k AND b.m = k.k),
ranked AS (SELECT *, rank() OVER (PARTITION BY segment, block ORDER BY v)
             + (count(*) OVER (PARTITION BY segment, block, v) - 1) / 2.0 AS rk FROM u)"""

AVERAGE_RANKS_SQL = "WITH " + _USED_RANKS.format(t="model_scores", v="rmse") + """
SELECT segment, model, count(*) AS n_blocks, avg(rk) AS mean_rank FROM ranked GROUP BY 1, 2"""

_PAIRED = """
cells AS (SELECT segment, block, model, any_value(rmse) AS v FROM model_scores
          GROUP BY 1, 2, 3 HAVING count(*) = 1 AND count(rmse) = 1),
models AS (SELECT DISTINCT segment, model FROM model_scores),
pairs AS (SELECT a.segment, a.model AS model_a, b.model AS model_b FROM models a
          JOIN models b ON a.segment = b.segment AND a.model < b.model),
pd AS (SELECT a.segment, a.model AS model_a, b.model AS model_b, a.block, a.v AS va, b.v AS vb,
              a.v - b.v AS d
       FROM cells a JOIN cells b ON a.segment = b.segment AND a.block = b.block AND a.model < b.model)"""


def _sql_band(x: str, cuts: list[float]) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) < {cuts[0]} THEN 'negligible' "
            f"WHEN abs({x}) < {cuts[1]} THEN 'small' WHEN abs({x}) < {cuts[2]} THEN 'medium' "
            f"ELSE 'large' END")


EFFECT_SIZES_SQL = "WITH " + _PAIRED + """,
basic AS (SELECT segment, model_a, model_b, count(*) AS n, avg(d) AS md, stddev_samp(d) AS sd,
                 count(*) FILTER (WHERE d > 0) AS pos, count(*) FILTER (WHERE d < 0) AS neg
          FROM pd GROUP BY ALL),
cl AS (SELECT x.segment, x.model_a, x.model_b,
              sum(CASE WHEN x.va > y.vb THEN 1 WHEN x.va < y.vb THEN -1 ELSE 0 END) AS s
       FROM pd x JOIN pd y ON x.segment = y.segment AND x.model_a = y.model_a
                          AND x.model_b = y.model_b GROUP BY ALL),
e AS (
  SELECT p.segment, p.model_a, p.model_b, coalesce(n, 0) AS n_pairs,
    CASE WHEN coalesce(n, 0) = 0 THEN NULL WHEN n < 2 OR coalesce(sd, 0) = 0 THEN 0.0
         ELSE md / sd END AS cohens_d,
    CASE WHEN coalesce(n, 0) > 0 THEN (pos - neg) / (n * n) END AS paired_delta,
    CASE WHEN coalesce(n, 0) > 0 THEN s / (n * n) END AS cliffs_delta
  FROM pairs p LEFT JOIN basic USING (segment, model_a, model_b)
  LEFT JOIN cl USING (segment, model_a, model_b)
)
SELECT segment, model_a, model_b, n_pairs, cohens_d, """ + _sql_band("cohens_d", [0.2, 0.5, 0.8]) + """ AS d_band,
  paired_delta, cliffs_delta, """ + _sql_band("cliffs_delta", [0.147, 0.33, 0.474]) + """ AS delta_band
FROM e"""

MEAN_SCORE_RANKING_SQL = """
WITH m AS (SELECT segment, model, avg(rmse) AS mean_rmse FROM model_scores GROUP BY 1, 2)
SELECT segment, model, mean_rmse,
  CAST(row_number() OVER (PARTITION BY segment ORDER BY mean_rmse ASC NULLS LAST, model) AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY segment ORDER BY mean_rmse ASC NULLS LAST, model) = 1 AS is_best
FROM m"""

MODEL_LEADERBOARD_SQL = """
WITH m AS (SELECT segment, model, count(*) AS n_rows, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae,
                  avg(r2) AS mean_r2 FROM model_scores GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY mean_rmse ASC NULLS LAST,
        mean_mae ASC NULLS LAST, mean_r2 DESC NULLS LAST, model) AS INTEGER) AS rank FROM m)
SELECT segment, model, n_rows, mean_rmse, mean_mae, mean_r2, rank, rank = 1 AS is_winner FROM r"""

REGRESSION_METRICS_SQL = "WITH " + FEATURES_CTE + """,
s AS (SELECT 'lag_1' AS model, CAST(quantity AS DOUBLE) AS y, CAST(lag_1 AS DOUBLE) AS p FROM features
      UNION ALL SELECT 'rolling_mean_7', CAST(quantity AS DOUBLE), rolling_mean_7 FROM features)
SELECT model, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
  100 * avg(abs((y - p) / (y + 1e-10))) AS mape
FROM s WHERE p IS NOT NULL GROUP BY model"""
