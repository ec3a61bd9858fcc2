"""Numbering rows in a total order without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task. Here
rows are range-partitioned on the sort key (plus a per-row tiebreaker) instead,
numbered inside each partition, and shifted by the row counts of the earlier
partitions (or, per group, of the group's rows in earlier partitions). Rows that
share the full sort key are split across tasks too, so neither a hot group nor a
hot value lands whole in one task. The numbered
partitions are checkpointed first, so a recomputed task after an executor loss
cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import reliable_checkpoint


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(df: DataFrame, order_by: list[Column | str], out: str = "position",
              partition_by: list[str] | None = None, start: int = 1) -> DataFrame:
    """Add ``out``: the row's position in ``order_by`` order, from ``start``, counted
    over the whole frame or within each ``partition_by`` group.

    Equivalent to ``row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))``
    (shifted by ``start - 1``); ties in ``order_by`` are numbered in an arbitrary but
    fixed order, so give a total order when positions must be reproducible.
    """
    groups = list(partition_by or [])
    # A per-row tiebreaker as the last key: range partitioning cannot split equal
    # keys, so without it a value repeated across a third of the rows (or a group of
    # copies) would land in one partition.
    order = [F.col(g) for g in groups] + [_as_col(c) for c in order_by] + [F.col("_tie")]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie"))
    tagged = reliable_checkpoint(ranged
                                 .withColumn("_pid", F.spark_partition_id())
                                 .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    right = offsets.select(F.col("_pid").alias("_rpid"),
                           *[F.col(g).alias(f"_r{i}") for i, g in enumerate(groups)],
                           "_off", "_first")
    if not groups:
        # One row per partition: its size is bounded by the partition count.
        right = F.broadcast(right)
    cond = [F.col("_pid") == F.col("_rpid")] + [
        F.col(g).eqNullSafe(F.col(f"_r{i}")) for i, g in enumerate(groups)]
    numbered = tagged.join(right, on=cond, how="inner").drop(
        "_rpid", *[f"_r{i}" for i in range(len(groups))])
    return (numbered
            .withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(start))
                        .cast("long"))
            .drop("_pid", "_mid", "_off", "_first"))
