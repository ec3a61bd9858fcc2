"""Compression of vectors to one byte per part, with learned codebooks.

A vector of whole numbers is cut into equal consecutive parts, and each part is replaced by
the index of the nearest entry in the codebook of its position. Distances are not computed
row by row: in every dimension, the squared differences of each distinct number to all
entries are tabulated once per batch, and a part's distances are the sum of the table rows
that its numbers point to.

Codebooks hold ``ENTRIES`` entries per position whatever the size of the input, so they
travel with the tasks; each round adds up the parts of an entry where they are and gathers
one row per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shopcast.llm.vectors import as_matrix, complete, whole_numbers
from shopcast.session import work_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Rows whose distances are held at once.
SLICE_ROWS = 1024


def compress(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with ``codes`` and ``error`` in place of their vector, and the codebooks.

    Components become ``floor(scale * x)`` first. The codebooks start as the vectors of the
    ``entries`` smallest ids; each round moves every entry to the mean of the parts nearest to
    it, rounded down, and leaves unused entries where they are. Equally near entries go to the
    lower index. ``error`` is the squared distance between a vector and its decoded form.

    Left out are rows with a null or empty vector, with null, NaN or infinite components, and
    with another length than the vector of the smallest id. Rows that repeat an id count and
    are returned each. The codebooks have the shape (parts, entries, numbers in a part); of
    fewer rows than ``entries`` each row gives one, and an empty table gives none.
    """
    spark = rows.sparkSession
    path = work_path(spark, "whole-vectors")
    (complete(rows, vector).withColumn("_numbers", whole_numbers(vector, scale))
     .drop(vector, "codes", "error").write.parquet(path))
    numbers = spark.read.parquet(path)
    first = numbers.orderBy(F.col(id).asc_nulls_last(), "_numbers").select("_numbers").limit(entries).collect()
    width = len(first[0][0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([row[0] for row in first if len(row[0]) == width], np.int64)
    codebooks = start.reshape(-1, parts, width // parts).transpose(1, 0, 2)
    numbers = numbers.where(F.size("_numbers") == width)
    for _ in range(rounds if first else 0):
        codebooks = _moved(numbers, codebooks)
    return _coded(numbers, codebooks), codebooks


def nearest(numbers: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row of ``numbers``, and the squared distance."""
    tables, places = [], []
    for column, entry in zip(numbers.T, codebook.T):
        distinct, place = np.unique(column, return_inverse=True)
        tables.append((distinct[:, None] - entry) ** 2)
        places.append(place)
    index, distance = np.empty(len(numbers), np.int64), np.empty(len(numbers), np.int64)
    for low in range(0, len(numbers), SLICE_ROWS):
        part = slice(low, low + SLICE_ROWS)
        total = tables[0][places[0][part]]
        for table, place in zip(tables[1:], places[1:]):
            total += table[place[part]]
        index[part] = total.argmin(axis=1)
        distance[part] = total.min(axis=1)
    return index, distance


def _moved(numbers: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            cut = as_matrix(batch.column(0)).reshape(-1, parts, width)
            for p in range(parts):
                index, _ = nearest(cut[:, p], codebooks[p])
                order = np.argsort(index, kind="stable")
                used, begin, size = np.unique(index[order], return_index=True, return_counts=True)
                count[p, used] += size
                if len(used):
                    total[p, used] += np.add.reduceat(cut[order, p], begin)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    sums = (numbers.select("_numbers").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(width))).alias("total")))
    moved = codebooks.copy()
    for row in sums.collect():
        moved[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
    return moved


def _coded(numbers: DataFrame, codebooks: np.ndarray) -> DataFrame:
    schema = numbers.drop("_numbers").schema.add("codes", ArrayType(IntegerType())).add("error", "long")
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cut = as_matrix(batch.column("_numbers")).reshape(-1, parts, width)
            found = [nearest(cut[:, p], codebooks[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            rest = batch.drop_columns(["_numbers"])
            yield pa.RecordBatch.from_arrays(
                rest.columns + [pa.array(list(codes), pa.list_(pa.int32())),
                                pa.array(sum(distance for _, distance in found))],
                names=rest.schema.names + ["codes", "error"])

    return numbers.mapInArrow(encode, schema)


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding, the error summed over its label, and a digest
    of the codebooks, by which two runs can be compared."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = compress(rows)
    path = work_path(spark, "vector-codes")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded.select("vec_id", "label", code.alias("code"), "error").write.parquet(path)
    coded = spark.read.parquet(path)
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
