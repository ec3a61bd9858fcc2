"""Packing of documents into sequences whose lengths are powers of two.

A document's tokens are cut into pieces of ``limit`` tokens and then into the binary parts
of what is left, largest first. Each piece is a sequence of its own. So no sequence crosses
documents, none needs padding, and batches are drawn from sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.tokens import Encoder, shared_vocabulary
from shopcast.session import work_path

LIMIT = 1024
END_TOKEN = 0


def binary_pieces(lengths: np.ndarray, limit: int = LIMIT) -> tuple[np.ndarray, np.ndarray]:
    """The document of every piece and its length, for documents of some ``lengths``."""
    full, rest = lengths // limit, lengths % limit
    parts = 1 << np.arange(limit.bit_length() - 1)[::-1]
    sizes = np.concatenate([[limit], parts])
    counts = np.column_stack([full, (rest[:, None] & parts) != 0]).astype(np.int64)
    repeats = counts.ravel()
    docs = np.repeat(np.repeat(np.arange(len(lengths)), len(sizes)), repeats)
    return docs, np.repeat(np.tile(sizes, len(lengths)), repeats)


def pack(docs: DataFrame, id: str = "doc_id", text: str = "text", limit: int = LIMIT,
         tokenizer_dir: str | None = None) -> DataFrame:
    """Cut the documents into sequences of 1, 2, 4 ... ``limit`` tokens.

    Each document gets token ``END_TOKEN`` at its end; a null or empty text is that token
    alone. Returns per piece ``id``, ``start`` (tokens of the document before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (0, as each piece fills its sequence). Repeated rows are
    packed each. ``limit`` is a power of two.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_dir)
    kind = docs.schema[id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for batch in batches:
            for row, lengths, ids in encoder.encode(batch.column("text")):
                ids = np.insert(ids, np.cumsum(lengths), END_TOKEN).astype("<u4")
                lengths = lengths + 1
                doc, length = binary_pieces(lengths, limit)
                offsets = np.append(0, np.cumsum(length))
                start = offsets[:-1] - (np.cumsum(lengths) - lengths)[doc]
                pieces = pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc + row)), pa.array(start), pa.array(length),
                     pieces, pa.array(lengths[doc])],
                    names=["id", "start", "length", "token_ids", "doc_tokens"])

    pieces = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
              .mapInArrow(cut, f"id {kind}, start long, length long, token_ids binary, doc_tokens long"))
    return (pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                                "offset": F.lit(0).cast("long")})
            .withColumnRenamed("id", id))


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write packed pieces to a new folder, one partition per sequence length, and read them.

    Batches of one length come from ``where("length = ...")``, which reads that partition only.
    """
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, its token ids given as a checksum."""
    pieces = write_buckets(pack(spark.read.parquet(f"{folder}/documents.parquet")), work_path(spark, "sequences"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
