"""Connected groups: which values belong together through any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import reliable_checkpoint


def _unsettled(links: DataFrame) -> bool:
    """Whether some value hangs on two others, or on one that hangs on a third itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("value").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("smallest").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("e"))
    seen = ends.groupBy("e.node").agg(F.sum("e.below").alias("below"), F.max("e.above").alias("above"))
    return not seen.where("below + above > 1").isEmpty()


def _hang_on_smallest(sides: DataFrame) -> DataFrame:
    """Each value of ``sides`` (``node``, ``value``) with the smallest value around its node."""
    lowest = sides.groupBy("node").agg(F.min("value").alias("smallest")).withColumn(
        "smallest", F.least("node", "smallest"))
    return sides.join(lowest, "node")


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``value`` and the ``smallest`` value of its group, for every value but the smallest.

    Two steps alternate until each group is a star around its smallest value: larger neighbours
    move to the smallest neighbour, then smaller ones do. The number of turns grows with the
    logarithm of the longest chain. A value with very many links is only ever aggregated and
    joined, never gathered in one row. Links with a null end or two equal ends say nothing.
    """
    stars = reliable_checkpoint(links.select(
        F.greatest(left, right).alias("value"), F.least(left, right).alias("smallest"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("value") != F.col("smallest"))).distinct())
    while _unsettled(stars):
        down = stars.select(F.col("value").alias("node"), F.col("smallest").alias("value"))
        both = down.unionByName(stars.select(F.col("smallest").alias("node"), "value"))
        larger = _hang_on_smallest(both).where("value > node").select("value", "smallest").distinct()
        down = larger.select(F.col("value").alias("node"), F.col("smallest").alias("value"))
        smaller = _hang_on_smallest(down)
        stars = reliable_checkpoint(
            smaller.select("value", "smallest").unionByName(smaller.select(F.col("node").alias("value"), "smallest"))
            .where("value != smallest").distinct())
    return stars
