"""Exact histogram of encoded document lengths, and what it answers for context limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.tokens import Encoder, shared_vocabulary


def length_histogram(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many documents encode to each length.

    Null and empty texts have length 0. Repeated rows count each. The result has a row per
    distinct length, so it is bounded by the longest text and not by the corpus.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for batch in batches:
            for _, lengths, _ in encoder.encode(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(lengths)], names=["n_tokens"])

    lengths = docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each observed length keeps, from suffix sums.

    Per length ``n_tokens``: ``n_docs``; ``docs_longer`` and ``tokens_longer`` (documents
    over the limit and all their tokens); ``quantile`` (share of documents within the
    limit); ``tokens_kept`` (tokens left when every document is cut to the limit) and
    ``tokens_cut``. Between two observed lengths, ``tokens_kept`` grows by
    ``docs_longer`` per token, so every limit is answered.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        "n_tokens", "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("n_docs").over(everything).alias("docs"), F.sum(tokens).over(everything).alias("tokens"))
    cut = F.col("tokens_longer") - F.col("n_tokens") * F.col("docs_longer")
    return sums.select("n_tokens", "n_docs", "docs_longer", "tokens_longer",
                       (1 - F.col("docs_longer") / F.col("docs")).alias("quantile"),
                       (F.col("tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"))


def corpus_context_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents with its context totals."""
    return context_totals(length_histogram(spark.read.parquet(f"{folder}/documents.parquet")))
