"""Statistical comparison of forecasters over a long score table.

Input is ``(segment, block, model, value)``: one score (RMSE, say) per model and block
(a series and fold), with one test per segment. Ranks inside a block are windows over
the block's ``k`` rows; ranks across a segment's blocks come from range-partitioned
positions; every sum, count and rank total is a Spark aggregation, and
only the final one-row-per-test statistics go through the distribution helpers of
:mod:`shopcast.functions.stats`. Pairwise tests use rank sums (Mann-Whitney form for
Cliff's delta), never the all-pairs product of a pair's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.stats import chi2_sf_udf, t_quantile_udf, wilcoxon_p_udf
from shopcast.operators.ordering import positions

ALPHA = 0.05
MODELS = ["mlp", "lstm", "gru", "cnn_lstm", "cnn_gru", "tft"]
METRICS = ["mae", "mse", "rmse", "r2", "mape", "training_time"]
# Critical values q_0.05 of the Nemenyi test for k = 2..10 models.
NEMENYI_Q = {2: 1.960, 3: 2.343, 4: 2.569, 5: 2.728, 6: 2.850, 7: 2.949, 8: 3.031, 9: 3.102,
             10: 3.164}
# For more models: the two-sided 5 % quantile of the normal distribution.
NORMAL_Q = 1.959964
SEG, BLOCK, MODEL, VALUE = "segment", "block", "model", "value"


def long_scores(scores: DataFrame, metric: str = "rmse") -> DataFrame:
    return scores.select(SEG, BLOCK, MODEL, F.col(metric).cast("double").alias(VALUE))


def average_rank(value: str, keys: list[str], ascending: bool = True) -> Column:
    """Rank inside ``keys`` groups, 1 for the lowest, ties sharing their mean position.

    Both windows share one partitioning and order, so Spark sorts once."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    peers = w.rangeBetween(Window.currentRow, Window.currentRow)
    return F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2.0


def spread_average_rank(df: DataFrame, value: str, keys: list[str], out: str) -> DataFrame:
    """:func:`average_rank` for groups that can be large (all blocks of a segment):
    positions come from range partitioning, and each tie group's mean position from
    one aggregation joined back, so no group is ranked inside a single task."""
    numbered = positions(df, [value], out="_pos", partition_by=keys)
    ties = numbered.groupBy(*keys, value).agg(
        ((F.min("_pos") + F.max("_pos")) / 2.0).alias(out))
    return numbered.join(ties, [*keys, value]).drop("_pos")


def models_per_segment(long: DataFrame) -> DataFrame:
    return long.groupBy(SEG).agg(F.countDistinct(MODEL).cast("int").alias("k"))


def used_blocks(long: DataFrame) -> DataFrame:
    """Rows of the blocks where each of the segment's k models occurs exactly once
    with a non-null score, ranked inside the block."""
    k = models_per_segment(long)
    shape = (long.groupBy(SEG, BLOCK)
             .agg(F.count(F.lit(1)).alias("_rows"), F.count(VALUE).alias("_vals"),
                  F.countDistinct(MODEL).alias("_models")))
    used = (shape.join(k, SEG)
            .filter((F.col("_rows") == F.col("k")) & (F.col("_vals") == F.col("k"))
                    & (F.col("_models") == F.col("k")))
            .select(SEG, BLOCK, "k"))
    rows = long.join(used, [SEG, BLOCK])
    return rows.withColumn("rank", average_rank(VALUE, [SEG, BLOCK]))


def average_ranks(ranked: DataFrame) -> DataFrame:
    return (ranked.groupBy(SEG, MODEL)
            .agg(F.count(F.lit(1)).alias("n_blocks"), F.avg("rank").alias("mean_rank")))


def nemenyi_q(k: Column) -> Column:
    expr = F.when(k > max(NEMENYI_Q), F.lit(NORMAL_Q))
    for models, q in sorted(NEMENYI_Q.items(), reverse=True):
        expr = F.when(k == models, F.lit(q)).otherwise(expr)
    return expr


def friedman_statistic(n: Column, k: Column, rank_squares: Column, ties: Column) -> Column:
    """Tie-corrected statistic of ``n`` blocks and ``k`` models, from the sum of the squared rank
    sums and the sum of ``t^3 - t`` over groups of ``t`` tied ranks; null if all ranks are tied."""
    raw = 12.0 / (n * k * (k + 1)) * rank_squares - 3.0 * n * (k + 1)
    return F.try_divide(raw, 1.0 - ties / (n * k * (k * k - 1)))


def friedman(long: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Tie-corrected Friedman test and Nemenyi critical difference per segment."""
    ranked = ranked if ranked is not None else used_blocks(long)
    k = models_per_segment(long)
    rank_sums = (ranked.groupBy(SEG, MODEL).agg(F.sum("rank").alias("_r"))
                 .groupBy(SEG).agg(F.sum(F.col("_r") * F.col("_r")).alias("_r2")))
    blocks = ranked.groupBy(SEG).agg(F.countDistinct(BLOCK).alias("_n"))
    ties = (ranked.groupBy(SEG, BLOCK, VALUE).agg(F.count(F.lit(1)).alias("_t"))
            .groupBy(SEG).agg(F.sum(F.pow("_t", 3) - F.col("_t")).alias("_ties")))
    stats = (k.join(blocks, SEG, "left").join(rank_sums, SEG, "left").join(ties, SEG, "left")
             .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0))))
    n, kk = F.col("_n").cast("double"), F.col("k").cast("double")
    ok = (F.col("_n") >= 2) & (F.col("k") >= 2)
    statistic = F.when(ok, friedman_statistic(n, kk, F.col("_r2"), F.col("_ties")))
    out = stats.select(SEG, F.col("_n").cast("bigint").alias("n_blocks"),
                       F.col("k").alias("k_models"), statistic.alias("statistic"),
                       F.when(ok, nemenyi_q(F.col("k")) * F.sqrt(kk * (kk + 1) / (6.0 * n)))
                       .alias("critical_difference"))
    p = F.when(F.col("statistic").isNotNull(),
               chi2_sf_udf(F.col("statistic"), (F.col("k_models") - 1).cast("double")))
    return out.select(SEG, "n_blocks", "k_models", "statistic", p.alias("p_value"),
                      (p < ALPHA).alias("significant"), "critical_difference")


def nemenyi_pairs(avg_ranks: DataFrame, tests: DataFrame) -> DataFrame:
    """Model pairs of significant segments whose mean ranks differ by more than the
    critical difference. Pairs come from a self-join of each segment's k models."""
    sig = tests.filter(F.col("significant")).select(SEG, "critical_difference")
    a = avg_ranks.select(SEG, F.col(MODEL).alias("model_a"), F.col("mean_rank").alias("_ra"))
    b = avg_ranks.select(SEG, F.col(MODEL).alias("model_b"), F.col("mean_rank").alias("_rb"))
    pairs = a.join(b, SEG).filter(F.col("model_a") < F.col("model_b")).join(sig, SEG)
    diff = F.abs(F.col("_ra") - F.col("_rb"))
    return pairs.select(SEG, "model_a", "model_b", diff.alias("rank_diff"), "critical_difference",
                        (diff > F.col("critical_difference")).alias("significant"))


def model_pairs(long: DataFrame) -> DataFrame:
    models = long.select(SEG, MODEL).distinct()
    return (models.withColumnRenamed(MODEL, "model_a")
            .join(models.withColumnRenamed(MODEL, "model_b"), SEG)
            .filter(F.col("model_a") < F.col("model_b")))


def paired_differences(long: DataFrame) -> DataFrame:
    """Blocks where both models of a pair occur once with a non-null score:
    ``(segment, model_a, model_b, block, va, vb, d = va - vb)``."""
    cells = (long.groupBy(SEG, BLOCK, MODEL)
             .agg(F.count(F.lit(1)).alias("_c"), F.first(VALUE, ignorenulls=True).alias("_v"),
                  F.count(VALUE).alias("_nv"))
             .filter((F.col("_c") == 1) & (F.col("_nv") == 1)))
    a = cells.select(SEG, BLOCK, F.col(MODEL).alias("model_a"), F.col("_v").alias("va"))
    b = cells.select(SEG, BLOCK, F.col(MODEL).alias("model_b"), F.col("_v").alias("vb"))
    return (a.join(b, [SEG, BLOCK]).filter(F.col("model_a") < F.col("model_b"))
            .withColumn("d", F.col("va") - F.col("vb")))


PAIR = [SEG, "model_a", "model_b"]


def wilcoxon_pairs(long: DataFrame) -> DataFrame:
    """Two-sided Wilcoxon signed-rank test (Pratt zeros) for every model pair per
    segment, Bonferroni-adjusted over the segment's pairs, naming the better model."""
    paired = paired_differences(long).withColumn("absd", F.abs("d"))
    ranked = spread_average_rank(paired, "absd", PAIR, "r")
    sums = ranked.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("N"), F.count_if(F.col("d") == 0).alias("z0"),
        F.sum(F.when(F.col("d") > 0, F.col("r"))).alias("wp"),
        F.sum(F.when(F.col("d") < 0, F.col("r"))).alias("wn"),
        F.avg("va").alias("mean_a"), F.avg("vb").alias("mean_b"))
    ties = (paired.filter(F.col("absd") != 0).groupBy(*PAIR, "absd")
            .agg(F.count(F.lit(1)).alias("t"))
            .groupBy(*PAIR).agg(F.sum(F.pow("t", 3) - F.col("t")).alias("tie_term"),
                                F.max("t").alias("max_tie")))
    pairs = model_pairs(long)
    n_pairs = pairs.groupBy(SEG).agg(F.count(F.lit(1)).alias("_pairs"))
    stats = (pairs.join(sums, PAIR, "left").join(ties, PAIR, "left").join(n_pairs, SEG)
             .fillna(0, subset=["N", "z0", "tie_term", "max_tie"]))
    n_nonzero = F.col("N") - F.col("z0")
    statistic = F.least(F.coalesce(F.col("wp"), F.lit(0.0)), F.coalesce(F.col("wn"), F.lit(0.0)))
    exact = (n_nonzero <= 50) & (F.col("z0") == 0) & (F.col("max_tie") <= 1)
    with_stat = stats.select(*PAIR, F.col("N").cast("bigint").alias("n_pairs"),
                             statistic.cast("double").alias("statistic"),
                             n_nonzero.alias("_n"), "N", "z0", "tie_term", exact.alias("_exact"),
                             "mean_a", "mean_b", "_pairs")
    p = wilcoxon_p_udf(F.col("statistic"), F.col("_n"), F.col("N"), F.col("z0"),
                       F.col("tie_term").cast("double"), F.col("_exact"))
    better = (F.when(F.col("mean_a") < F.col("mean_b"), F.col("model_a"))
              .when(F.col("mean_a") > F.col("mean_b"), F.col("model_b")))
    tested = with_stat.withColumn("p_value", p)
    adjusted = F.least(F.lit(1.0), F.col("p_value") * F.col("_pairs"))
    return tested.select(*PAIR, "n_pairs", "statistic", "p_value", adjusted.alias("p_adjusted"),
                         (adjusted < ALPHA).alias("significant"), better.alias("better_model"))


def _band(x: Column, cuts: list[float]) -> Column:
    names = ["negligible", "small", "medium"]
    expr = F.lit("large")
    for cut, name in reversed(list(zip(cuts, names))):
        expr = F.when(x < cut, F.lit(name)).otherwise(expr)
    return F.when(x.isNotNull(), expr)


def effect_sizes(long: DataFrame) -> DataFrame:
    """Paired Cohen's d, the paired delta and the all-pairs Cliff's delta (from the
    rank sum of model a's values in the pair's 2n pooled values), with bands."""
    paired = paired_differences(long)
    basic = paired.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"), F.avg("d").alias("_md"), F.stddev_samp("d").alias("_sd"),
        F.count_if(F.col("d") > 0).alias("_pos"), F.count_if(F.col("d") < 0).alias("_neg"))
    pooled = paired.select(*PAIR, F.lit(1).alias("_is_a"), F.col("va").alias("_x")).unionByName(
        paired.select(*PAIR, F.lit(0).alias("_is_a"), F.col("vb").alias("_x")))
    ranks = (spread_average_rank(pooled, "_x", PAIR, "_r")
             .groupBy(*PAIR).agg(F.sum(F.when(F.col("_is_a") == 1, F.col("_r"))).alias("_ra")))
    stats = model_pairs(long).join(basic, PAIR, "left").join(ranks, PAIR, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    cohens = (F.when(n == 0, F.lit(None).cast("double"))
              .when((n < 2) | (F.coalesce(F.col("_sd"), F.lit(0.0)) == 0), F.lit(0.0))
              .otherwise(F.col("_md") / F.col("_sd")))
    paired_delta = F.when(n > 0, (F.col("_pos") - F.col("_neg")) / (n * n))
    u_a = F.col("_ra") - n * (n + 1) / 2.0
    cliffs = F.when(n > 0, (2.0 * u_a - n * n) / (n * n))
    out = stats.select(*PAIR, n.cast("bigint").alias("n_pairs"), cohens.alias("cohens_d"),
                       paired_delta.alias("paired_delta"), cliffs.alias("cliffs_delta"))
    return out.select(*PAIR, "n_pairs", "cohens_d",
                      _band(F.abs("cohens_d"), [0.2, 0.5, 0.8]).alias("d_band"),
                      "paired_delta", "cliffs_delta",
                      _band(F.abs("cliffs_delta"), [0.147, 0.33, 0.474]).alias("delta_band"))


def confidence_intervals(long: DataFrame, level: float = 0.95) -> DataFrame:
    """Mean, sample deviation and Student t interval per segment and model."""
    stats = long.groupBy(SEG, MODEL).agg(F.count(VALUE).alias("n"), F.avg(VALUE).alias("mean"),
                                         F.stddev_samp(VALUE).alias("_sd"))
    ok = F.col("n") >= 2
    t = F.when(ok, t_quantile_udf(F.lit(0.5 + level / 2.0), (F.col("n") - 1).cast("double")))
    half = t * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return stats.select(SEG, MODEL, "n", "mean", F.when(ok, F.col("_sd")).alias("std"),
                        F.when(ok, F.col("mean") - half).alias("lower"),
                        F.when(ok, F.col("mean") + half).alias("upper"))


def mean_score_ranking(long: DataFrame) -> DataFrame:
    """Ordinal rank of models per segment by mean score (missing means last)."""
    means = long.groupBy(SEG, MODEL).agg(F.avg(VALUE).alias("mean_rmse"))
    # A segment has one row per model, so each window holds k rows.
    w = Window.partitionBy(SEG).orderBy(F.col("mean_rmse").asc_nulls_last(), F.col(MODEL))
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


# Ranking orders of the leaderboard: metrics compared in turn, "-" for higher-is-better.
LEADERBOARD_ORDERS = {
    "rmse_mae_r2": ["rmse", "mae", "-r2"],
    "rmse_r2_mae_time": ["rmse", "-r2", "mae", "training_time"],
    "r2_rmse_mae_mape_time": ["-r2", "rmse", "mae", "mape", "training_time"],
}


def leaderboard(scores: DataFrame, order: str = "rmse_mae_r2") -> DataFrame:
    """Rank models per segment by mean metrics compared in turn (by default RMSE,
    then MAE, then R2 descending), then by model name; rank 1 is the winner."""
    metrics = [m.lstrip("-") for m in LEADERBOARD_ORDERS[order]]
    means = scores.groupBy(SEG, MODEL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(m).alias(f"mean_{m}") for m in dict.fromkeys(["rmse", "mae", "r2", *metrics])])
    keys = [F.col(f"mean_{m[1:]}").desc_nulls_last() if m.startswith("-")
            else F.col(f"mean_{m}").asc_nulls_last() for m in LEADERBOARD_ORDERS[order]]
    w = Window.partitionBy(SEG).orderBy(*keys, F.col(MODEL))
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_winner", F.col("rank") == 1)


def score_summary(scores: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    stacked = scores.select(SEG, MODEL, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])))
    return stacked.groupBy(SEG, MODEL, "metric").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def score_pivot(scores: DataFrame, metric: str = "rmse",
                models: list[str] = MODELS) -> tuple[DataFrame, DataFrame]:
    """(pivot, duplicates): blocks as rows and one column per model, and the blocks
    set aside because some model occurs in them more than once."""
    cells = scores.groupBy(SEG, BLOCK, MODEL).agg(F.count(F.lit(1)).alias("_c"))
    dup = (cells.filter(F.col("_c") > 1).groupBy(SEG, BLOCK)
           .agg(F.sort_array(F.collect_set(MODEL)).alias("duplicated_models")))
    clean = scores.join(dup.select(SEG, BLOCK), [SEG, BLOCK], "left_anti")
    pivot = (clean.groupBy(SEG, BLOCK).pivot(MODEL, models)
             .agg(F.first(F.col(metric).cast("double"))))
    return pivot.select(SEG, BLOCK, *models), dup


def significance_matrix(long: DataFrame, pairs: DataFrame) -> DataFrame:
    """Symmetric matrix rows of adjusted p-values and flags, diagonal included."""
    models = long.select(SEG, MODEL).distinct()
    diag = models.select(SEG, F.col(MODEL).alias("row_model"), F.col(MODEL).alias("col_model"),
                         F.lit(1.0).alias("p_adjusted"), F.lit(False).alias("significant"))
    upper = pairs.select(SEG, F.col("model_a").alias("row_model"),
                         F.col("model_b").alias("col_model"), "p_adjusted")
    lower = pairs.select(SEG, F.col("model_b").alias("row_model"),
                         F.col("model_a").alias("col_model"), "p_adjusted")
    off = upper.unionByName(lower).withColumn("significant", F.col("p_adjusted") < ALPHA)
    return diag.unionByName(off)


def replace_results(old: DataFrame, rerun: DataFrame, rerun_models: list[str]) -> DataFrame:
    """Keep old rows of models that were not re-run and append the re-run rows."""
    return old.filter(~F.col(MODEL).isin(rerun_models)).unionByName(rerun)


def regression_metrics(df: DataFrame, actual: str, predictions: dict[str, str]) -> DataFrame:
    """MAE, MSE, RMSE, R2 (1 - MSE / population variance of the actuals) and MAPE per
    named forecast column, in one aggregation over the stacked forecasts."""
    stacked = df.select(F.col(actual).cast("double").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(col).cast("double").alias("p"))
        for name, col in predictions.items()]))).filter(F.col("p").isNotNull())
    err = F.col("y") - F.col("p")
    agg = stacked.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop("y").alias("_var"),
        (100.0 * F.avg(F.abs(err / (F.col("y") + 1e-10)))).alias("mape"))
    return agg.select("model", "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_var") > 0, 1.0 - F.col("mse") / F.col("_var")).alias("r2"),
                      "mape")
