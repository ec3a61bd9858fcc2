"""Hard negatives for contrastive training: vectors of another label that score close to,
but clearly below, a positive partner.

Vectors are compared by the inner product of their whole-number components. The rows are
dealt out to shards of bounded size, each with a cover tree, and the anchors to blocks. Every
block is searched in every shard, and the best of all shards are merged per anchor. The first
search finds an anchor's positives, the second one its negatives in the score window of each
positive.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.cover_tree import CoverTree
from shopcast.llm.vectors import as_matrix, complete, whole_numbers
from shopcast.session import work_path

POSITIVES = 5
NEGATIVES = 10
# A negative scores from 30 to 90 percent of its positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
SCALE = 256
SHARD_ROWS = 4096
BLOCK_ANCHORS = 4096
MAX_TASKS = 20_000


def mine(rows: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding",
         label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
         low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Components become ``floor(scale * x)``, and a score is the inner product of two such
    vectors. Among all rows of an anchor's label, its positives are the ``positives`` with the
    highest scores. For each of them, the ``negatives`` highest-scoring rows of other labels
    are returned whose score is from ``low_percent`` to ``high_percent`` percent of the
    positive's. Equal scores go to the smaller id. Pairs without any negative give no row.

    Rows take no part without an id, a label or a vector, with null, NaN or infinite components,
    or with another length than the vector of the smallest id. Rows that share the anchor's id
    are not compared with it; other rows that repeat an id count each.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    usable = complete(rows, vector).where(F.col(id).isNotNull() & F.col(label).isNotNull())
    usable = _written(usable.select(F.col(id).alias("id"), F.col(label).alias("label"),
                                    whole_numbers(vector, scale).alias("numbers"), is_anchor.alias("is_anchor")),
                      "labelled-vectors")
    width = F.broadcast(usable.groupBy().agg(
        F.min(F.struct("id", F.size("numbers").alias("width")))["width"].alias("width")))
    usable = usable.join(width, F.size("numbers") == F.col("width")).drop("width")
    anchors = _written(usable.where("is_anchor").drop("is_anchor")
                       .withColumn("anchor", F.monotonically_increasing_id()), "anchors")

    anything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    partners = _search(usable, anchors.withColumn("windows", anything), True, positives)
    partners = _written(partners.withColumn("window", F.col("rank") - 1), "positives")

    def share(percent: int) -> Column:
        return F.col("score") * F.lit(percent) / 100

    windows = partners.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "window", F.ceil(share(low_percent)).cast("double").alias("low"),
        F.floor(share(high_percent)).cast("double").alias("high")))).alias("windows"))
    found = _search(usable, anchors.join(windows, "anchor"), False, negatives)
    return (found.select("anchor", "window", "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(partners.select("anchor", "window", F.col("id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), ["anchor", "window"])
            .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window of each anchor: ``anchor``, ``window``, ``rank``,
    ``id`` and ``score``."""
    kind = rows.schema["id"].dataType.simpleString()
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    tasks = min(shards * blocks, MAX_TASKS)
    dealt = rows.select("id", "label", "numbers", F.pmod(F.hash("id", "numbers"), F.lit(shards)).alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = anchors.select("anchor", "id", "label", "numbers", "windows",
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.pmod(F.hash("anchor"), F.lit(blocks)).alias("block"))
    names = ["anchor", "window", "id", "score"]

    def descend(own: pa.Table, queries: pa.Table) -> pa.Table:
        found = {name: [] for name in names}
        if own.num_rows and queries.num_rows:
            tree = CoverTree(as_matrix(own.column("numbers").combine_chunks()))
            labels = np.unique(own.column("label").to_pylist(), return_inverse=True)
            code = {value: i for i, value in enumerate(labels[0].tolist())}
            place = np.unique(own.column("id").to_numpy(), return_inverse=True)[1]
            numbers = as_matrix(queries.column("numbers").combine_chunks())
            ids = own.column("id").to_pylist()
            for query, row in zip(numbers, queries.drop_columns(["numbers"]).to_pylist()):
                same = labels[1] == code.get(row["label"], -1)
                allowed = (same if same_label else ~same) & (own.column("id").to_numpy() != row["id"])
                low, high = (np.array([w[side] for w in row["windows"]]) for side in ("low", "high"))
                for window, best in enumerate(tree.best(query, allowed, place, low, high, k)):
                    found["anchor"] += [row["anchor"]] * len(best)
                    found["window"] += [window] * len(best)
                    found["id"] += [ids[i] for i in best]
                    found["score"] += (tree.vectors[best] @ query).astype(np.int64).tolist()
        return pa.table({"anchor": pa.array(found["anchor"], pa.int64()),
                         "window": pa.array(found["window"], pa.int32()),
                         "id": pa.array(found["id"], own.schema.field("id").type),
                         "score": pa.array(found["score"], pa.int64())})

    def grouped(df: DataFrame):
        return df.repartition(tasks, "shard", "block").groupBy("shard", "block")

    partial = grouped(dealt).cogroup(grouped(asked)).applyInArrow(
        descend, f"anchor long, window int, id {kind}, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
