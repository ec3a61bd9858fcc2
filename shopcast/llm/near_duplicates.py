"""Similarity join of documents on word shingles, with Bayesian pruning of candidates.

1. Documents with the same set of shingles form one text class, counted by an ordinary
   aggregation, so copies never meet in one task.
2. Each class gets MinHash values. Classes that agree in a whole band of values fall into
   one bucket. A bucket of more than ``BLOCK`` classes is split into blocks, and each pair
   of blocks is a cell of its own.
3. In a cell, pairs are compared a few MinHash values at a time. A pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold is too low. It
   belongs to the first band in which it agrees, so it is judged once.
4. The pairs that are left are verified exactly on their shingles, in the cells that have
   any. Pairs are counted where they are found and never written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.arrow_groups import group_starts, whole_groups
from shopcast.llm.words import hashed_words, mix, ngrams
from shopcast.session import work_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOLERANCE = 1e-4
BANDS, BAND_VALUES = 20, 4
BLOCK = 4096
_VALUES = BANDS * BAND_VALUES
_SEEDS = np.random.default_rng(3).integers(1 << 31, size=(2, _VALUES, 1), dtype=np.uint32)


def join_similar(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``id``, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their sets of lower-case
    five-word shingles is at least ``similarity``. ``n_links`` counts a document's linked
    partners, exact copies included. ``class_id`` is the smallest id among all documents
    that links connect, its own when it has none. A text of one to four words is one
    shingle. Documents without a word have no links. Rows that repeat an id count as copies;
    each gets its row. Ids are not null.
    """
    shingled = _written(_shingle_classes(docs, id, text), "shingle-classes")
    classes = (shingled.groupBy("set_a", "set_b")
               .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies")))
    classes = _written(classes, "text-classes")
    values = (shingled.join(classes, (shingled["set_a"] == classes["set_a"])
                            & (shingled["set_b"] == classes["set_b"]) & (shingled["id"] == classes["class"]))
              .dropDuplicates(["class"]).select("class", "copies", "minhash"))
    cells = _written(_cells(values), "candidate-cells")
    promising = _compare(cells, None, similarity)
    shingles = _shingles_of(docs, id, text, promising)
    links = _written(_compare(cells, shingles, similarity), "verified-links")

    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected(links.select("class", "least"))
    found = (classes.join(counts, "class", "left").join(groups, "class", "left")
             .select("set_a", "set_b", F.coalesce("group", "class").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = shingled.where("set_a is not null").join(found, ["set_a", "set_b"])
    alone = shingled.where("set_a is null").select("id", F.col("id").alias("class_id"),
                                                   F.lit(0).cast("long").alias("n_links"))
    return linked.select("id", "class_id", "n_links").union(alone).withColumnRenamed("id", id)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct shingle hashes of every row."""
    for words in hashed_words(column):
        grams = ngrams(words.hashes, range(SHINGLE_WORDS))
        for i in range(len(words.first) - 1):
            start, stop = words.first[i], words.first[i + 1]
            if stop - start >= SHINGLE_WORDS:
                yield words.row + i, np.unique(grams[start:stop - SHINGLE_WORDS + 1])
            else:
                yield words.row + i, ngrams(words.hashes[start:stop], range(stop - start))[:1] \
                    if stop > start else np.zeros(0, np.uint64)


def _shingle_classes(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Two hashes of each document's shingle set, and its MinHash values."""
    kind = docs.schema[id].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, values = [], [], []
            for _, shingles in _row_shingles(batch.column("text")):
                if not len(shingles):
                    a.append(None), b.append(None), values.append(None)
                    continue
                a.append(int(mix(shingles).sum().view(np.int64)))
                b.append(int(mix(shingles ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)))
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                lowest = np.full(_VALUES, 0xFFFFFFFF, np.uint32)
                for at in range(0, len(short), 1024):
                    mixed = short[at:at + 1024] * (_SEEDS[0] | np.uint32(1)) + _SEEDS[1]
                    mixed ^= mixed >> np.uint32(15)
                    mixed *= np.uint32(0x2C1B3C6D)
                    np.minimum(lowest, mixed.min(axis=1), out=lowest)
                values.append((lowest >> np.uint32(8)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(values, pa.binary())], names=["id", "set_a", "set_b", "minhash"])

    return (docs.select(F.col(id).alias("id"), F.lower(text).alias("text"))
            .mapInArrow(sign, f"id {kind}, set_a long, set_b long, minhash binary"))


def _cells(values: DataFrame) -> DataFrame:
    """Classes by bucket, large buckets dealt out to cells of two blocks each."""
    width = 2 * BAND_VALUES
    bands = values.select("class", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(
            F.substring("minhash", b * width + 1, F.lit(width))).alias("value")))).alias("at"))
    bands = bands.select("class", "at.*")
    shared = (bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members"))
              .where("members > 1"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = (bands.join(shared, ["band", "value"])
               .withColumn("block", F.pmod(F.hash("class"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return (members.join(values, "class")
            .select("band", "value", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right"), "block", "class", "copies", "minhash"))


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For every number of compared values, the matches below which a pair is dropped.

    With a uniform prior the similarity after ``m`` matches in ``n`` values follows
    Beta(m + 1, n - m + 1). Its upper tail at the threshold is the chance of at most ``m``
    successes in ``n + 1`` trials.
    """
    least = np.zeros(_VALUES + 1, np.int64)
    for n in range(1, _VALUES + 1):
        tail = 0.0
        for m in range(n + 1):
            tail += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
            if tail >= tolerance:
                least[n] = m
                break
    return least


def _candidates(i: int, values: np.ndarray, blocks: np.ndarray, same_block: bool, band: int,
                least: np.ndarray) -> np.ndarray:
    """Later members of a cell that may reach the threshold with member ``i``."""
    others = np.arange(i + 1, len(values))
    if not same_block:
        others = others[blocks[i + 1:] != blocks[i]]
    matches = np.zeros(len(others), np.int64)
    for b in range(BANDS):
        equal = values[others, b] == values[i, b]
        matches += equal.sum(axis=1)
        keep = matches >= least[(b + 1) * BAND_VALUES]
        if b < band:
            keep &= ~equal.all(axis=1)
        others, matches = others[keep], matches[keep]
        if not len(others):
            break
    return others


def _compare(cells: DataFrame, shingles: DataFrame | None, similarity: float) -> DataFrame:
    """Compare the members of every cell.

    Without ``shingles``: the members that have a promising partner there. With them: the
    verified links of each member there, counted by copies, and the least class that they
    connect it with.
    """
    kind = cells.schema["class"].dataType.simpleString()
    least = least_matches(similarity)
    keys = ["band", "value", "left", "right"]
    exact = shingles is not None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 4000):
            table = table.combine_chunks()
            key = [table.column(k).to_numpy() for k in keys]
            copies, blocks = table.column("copies").to_numpy(), table.column("block").to_numpy()
            values = np.frombuffer(b"".join(table.column("minhash").to_pylist()), np.uint16)
            values = values.reshape(-1, BANDS, BAND_VALUES)
            members = table.column("shingles").to_pylist() if exact else None
            links = np.zeros(len(copies), np.int64)
            parent = np.arange(len(copies))
            starts = group_starts(*key)
            for low, high in zip(starts[:-1], starts[1:]):
                sets = _Sets(members[low:high]) if exact and high - low > 1 else None
                for i in range(high - low - 1):
                    near = _candidates(i, values[low:high], blocks[low:high],
                                       key[2][low] == key[3][low], key[0][low], least)
                    if exact and len(near):
                        near = near[sets.jaccard(i, near) >= similarity]
                    if len(near):
                        links[low + i] += copies[low + near].sum()
                        links[low + near] += copies[low + i]
                        _unite(parent, low + i, low + near)
            hit = np.flatnonzero(links)
            if not len(hit):
                continue
            roots = np.array([_root(parent, i) for i in hit])
            rows = table.take(pa.array(hit))
            if exact:
                columns = [rows.column("class"), pa.array(links[hit]), table.column("class").take(pa.array(roots))]
                names = ["class", "links", "least"]
            else:
                columns, names = [rows.column(k) for k in keys + ["class"]], keys + ["class"]
            yield from pa.Table.from_arrays(columns, names=names).to_batches()

    if exact:
        cells = cells.join(shingles, keys + ["class"])
        schema = f"class {kind}, links long, least {kind}"
    else:
        schema = f"band int, value long, left int, right int, class {kind}"
    return (cells.repartition(*keys).sortWithinPartitions(*keys, "class").mapInArrow(judge, schema))


class _Sets:
    """Shingle sets of one cell, as numbers in one array."""

    def __init__(self, members: list[bytes]):
        sizes = np.array([len(m) // 8 for m in members])
        self.starts = np.append(0, np.cumsum(sizes))
        distinct, self.codes = np.unique(np.frombuffer(b"".join(members), np.uint64),
                                         return_inverse=True)
        self.seen = np.zeros(len(distinct), np.int32)
        self.sizes = sizes

    def jaccard(self, i: int, others: np.ndarray) -> np.ndarray:
        own = self.codes[self.starts[i]:self.starts[i + 1]]
        self.seen[own] = 1
        sizes = self.sizes[others]
        offsets = np.append(0, np.cumsum(sizes))[:-1]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - offsets, sizes)
        common = np.add.reduceat(self.seen[self.codes[at]], offsets)
        self.seen[own] = 0
        return common / (len(own) + sizes - common)


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _unite(parent: np.ndarray, i: int, others: np.ndarray) -> None:
    """Join members; the first of a cell, which has the least class, becomes the root."""
    roots = {_root(parent, i), *(_root(parent, j) for j in np.unique(parent[others]))}
    least = min(roots)
    for root in roots:
        parent[root] = least


def _shingles_of(docs: DataFrame, id: str, text: str, promising: DataFrame) -> DataFrame:
    """The shingles of each class, for every cell where it has a promising partner."""
    promising = _written(promising, "promising-members")
    kind = docs.schema[id].dataType.simpleString()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, s in _row_shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())],
                                             names=["class", "shingles"])

    wanted = promising.select("class").distinct()
    texts = (docs.select(F.col(id).alias("class"), F.lower(text).alias("text"))
             .join(wanted, "class", "left_semi")
             .mapInArrow(shingle, f"class {kind}, shingles binary"))
    return promising.join(texts.dropDuplicates(["class"]), "class")


def connected(edges: DataFrame) -> DataFrame:
    """``class`` and ``group``, the least class that edges (``class``, ``least``) reach.

    Labels spread along the edges and then along the labels themselves, so the number of
    passes grows with the logarithm of a group's width. Every pass is written to the
    shared folder.
    """
    both = edges.where("class != least")
    both = _written(both.union(both.select(F.col("least"), F.col("class"))).distinct(), "edges")
    labels = _written(both.groupBy("class").agg(
        F.least(F.min("least"), F.col("class")).alias("group")), "labels")
    while True:
        near = (both.join(labels.select(F.col("class").alias("least"), "group"), "least")
                .groupBy("class").agg(F.min("group").alias("near")))
        step = labels.join(near, "class").select("class", F.least("group", "near").alias("next"),
                                                 F.col("group").alias("old"))
        jump = labels.select(F.col("class").alias("next"), F.col("group").alias("far"))
        step = step.join(jump, "next", "left").select(
            "class", F.least("next", "far").alias("group"), "old")
        step = _written(step, "labels")
        labels = step.select("class", "group")
        if step.where("group != old").isEmpty():
            return labels


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
