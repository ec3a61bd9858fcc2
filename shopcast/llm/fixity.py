"""Fixity audit of archive replicas with Merkle trees.

The records of an archive file are hashed and grouped by ordered ranges of their offsets.
Each range is a leaf of a tree, and every parent hashes its children in order. Replicas
with equal roots are equal. Where roots differ, only the branches that differ are followed
down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.session import work_path

RANGE_BYTES = 1 << 18
FAN_OUT = 64
LEVELS = 2


def record_hashes(records: DataFrame, archive: str = "archive", offset: str = "offset",
                  payload: str = "payload", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``archive``, ``branch`` (number of the offset range), ``offset`` and ``digest``.

    A null payload differs from an empty one.
    """
    digest = F.coalesce(F.sha2(F.col(payload).cast("binary"), 256), F.lit("null"))
    return records.select(F.col(archive).alias("archive"),
                          F.floor(F.col(offset) / range_bytes).alias("branch"),
                          F.col(offset).alias("offset"), digest.alias("digest"))


def _node(place: Column, digest: Column) -> Column:
    """Hash of the digests below a node, in order. Repeated rows count each."""
    return F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(place.alias("p"), digest.alias("d"))))), 256)


def merkle_levels(hashes: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from offset ranges up to the archive's root.

    A node gathers the records of one offset range or ``FAN_OUT`` children, however large
    the archive is; the root gathers what ``LEVELS`` levels leave.
    """
    level = hashes.groupBy("archive", "branch").agg(_node(F.col("offset"), F.col("digest")).alias("digest"))
    levels = [_written(level)]
    for _ in range(LEVELS):
        below = levels[-1]
        levels.append(_written(below.groupBy("archive", F.floor(F.col("branch") / FAN_OUT).alias("branch"))
                               .agg(_node(F.col("branch"), F.col("digest")).alias("digest"))))
    root = levels[-1].groupBy("archive").agg(_node(F.col("branch"), F.col("digest")).alias("digest"))
    return levels + [_written(root.withColumn("branch", F.lit(0).cast("long")))]


def _written(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "merkle-nodes")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    other = b.withColumnRenamed("digest", "other")
    return a.join(other, keys, "full").where(~F.col("digest").eqNullSafe(F.col("other")))


def audit(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records that differ between two replicas of a set of archive files.

    Both have ``archive``, ``offset`` and ``payload``; rows without an archive or offset are
    left out. Returns ``archive``, ``offset``, ``problem`` (``changed``, ``missing`` from the
    replica or ``extra`` there), ``digest`` and ``replica_digest``. Records that share an
    offset are compared as one.
    """
    sides = [record_hashes(x.where("archive is not null and offset is not null"), range_bytes=range_bytes)
             for x in (original, replica)]
    trees = [merkle_levels(side) for side in sides]
    suspects = _differing(trees[0][-1].drop("branch"), trees[1][-1].drop("branch"), ["archive"]).select("archive")
    for depth in reversed(range(LEVELS + 1)):
        if depth == LEVELS:
            below = [tree[depth].join(suspects, "archive", "left_semi") for tree in trees]
        else:
            parents = suspects.withColumnRenamed("branch", "parent")
            below = [tree[depth].withColumn("parent", F.floor(F.col("branch") / FAN_OUT))
                     .join(parents, ["archive", "parent"], "left_semi").drop("parent") for tree in trees]
        suspects = _written(_differing(*below, ["archive", "branch"]).select("archive", "branch"))
    records = [side.join(suspects, ["archive", "branch"], "left_semi").groupBy("archive", "offset")
               .agg(F.concat_ws(",", F.sort_array(F.collect_list("digest"))).alias("digest")) for side in sides]
    return _differing(*records, ["archive", "offset"]).select(
        "archive", "offset",
        F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra")
        .otherwise("changed").alias("problem"), "digest", F.col("other").alias("replica_digest"))
