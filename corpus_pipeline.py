"""From raw documents to packed training sequences, in five stages.

Each stage works on what the stage before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.decontamination import drop_contaminated
from shopcast.llm.line_cleaning import clean_lines
from shopcast.llm.near_duplicates import join_similar
from shopcast.llm.packing import pack, write_buckets
from shopcast.llm.repeated_text import remove_repeats
from shopcast.session import work_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rejected documents, and the failing lines of the others.

    Null and empty texts are rejected; equal rows get the same verdict and all stay or go.
    """
    # The number keeps the optimizer from copying the long expression of the verdict into the
    # filter, where it would be computed once more.
    judged = clean_lines(docs).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("kept and _row >= 0").withColumns(
        {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Where ids repeat or are missing, rows are told apart by a number of their own. It is
    written, as it would change if it were computed again.
    """
    rows = docs.withColumn("_row", F.col("doc_id"))
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        path = work_path(spark, "numbered-documents")
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    first = (join_similar(rows, id="_row").join(rows.select("_row", "doc_id"), "_row").groupBy("class_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first")))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once.

    No copy stays: what many different documents repeat word for word is a notice or a quotation
    that says nothing about any of them. Documents that lose all their text stay as empty ones.
    Null and empty texts stay as they are; of repeated rows the stage before keeps one.
    """
    left = remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences, written in one partition per length.

    A null or empty text gives the token that ends a document, and repeated rows give pieces each.
    """
    return write_buckets(pack(docs), work_path(spark, "sequences"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the last one writes its result itself."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *stages, (_, last) = STAGES
    for name, stage in stages:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return last(spark, docs, folder)
