"""How far the values of newer rows have moved away from those of older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.operators.profile import exact_quantiles, long_values

DECILES = [i / 10 for i in range(1, 10)]
DECIMALS = 6
# A bin counts this many rows more than it has, so that an empty one has a share as well.
EXTRA_ROWS = 0.5
MAX_INDEX = 0.2


def population_stability(rows: DataFrame, columns: list[str], old: str = "train", new: str = "test") -> DataFrame:
    """Population stability index of each column between two values of ``split``.

    The deciles of the old rows cut the values into bins; equal deciles count once. The index
    adds up the differences between the bins' shares, times the logarithm of their ratio.
    Returns nothing if either side has no rows.
    """
    values = long_values(rows.where(F.col("split").isin(old, new)), columns, ["split"], "feature")
    deciles = exact_quantiles(values.where(F.col("split") == old), DECILES, ["feature"])
    cuts = deciles.select("feature", F.array_distinct(F.array(*(
        F.round(F.col(f"q_{i}"), DECIMALS) for i in range(len(DECILES))))).alias("cuts"))
    # The cuts are one row per column.
    in_bin = F.size(F.filter("cuts", lambda cut: cut < F.round("value", DECIMALS)))
    is_old, is_new = F.col("split") == old, F.col("split") == new
    counts = (values.join(F.broadcast(cuts), "feature").groupBy("feature", in_bin.alias("bin"))
              .agg(F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new")))
    totals = values.groupBy("feature").agg(
        F.count_if(is_old).alias("all_old"), F.count_if(is_new).alias("all_new"),
        F.avg(F.when(is_old, F.col("value"))).alias("old_mean"), F.avg(F.when(is_new, F.col("value"))).alias("new_mean"))
    bins = cuts.withColumn("n_bins", F.size("cuts") + 1).select(
        "feature", "n_bins", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("bin"))

    def share(side: str):
        return ((F.coalesce(F.col(f"n_{side}"), F.lit(0)) + EXTRA_ROWS)
                / (F.col(f"all_{side}") + EXTRA_ROWS * F.col("n_bins")))

    moved = (share("new") - share("old")) * F.log(share("new") / share("old"))
    return (bins.join(counts, ["feature", "bin"], "left")
            .join(totals.where((F.col("all_old") > 0) & (F.col("all_new") > 0)), "feature")
            .groupBy("feature", "n_bins", "old_mean", "new_mean").agg(F.sum(moved).alias("psi")))
