"""Removal of long passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word that lies in a
window whose word sequence also starts anywhere else, in the same document or another,
is removed. An FM-index per shard decides that, by backward search:

1. Every window is marked by its anchor, the short word sequence in it with the lowest
   hash. Equal windows have equal anchors. A passage is a run of neighbouring windows
   with the same anchor, so a document's windows are dealt out to passages, each once.
2. Passages whose anchor occurs once cannot hold a repeated window. The others go to
   the shard of their anchor, each distinct passage once, with its number of copies.
3. A shard indexes its passages and matches each of them against the index.
4. The repeated windows are taken back to all documents that hold the passage.

Words are what lies between ASCII white space, unchanged, and are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.arrow_groups import group_starts, whole_groups
from shopcast.llm.fm_index import FMIndex, repeated_windows
from shopcast.llm.words import hashed_words, mix, ngrams, powers
from shopcast.session import work_path

WINDOW = 35
ANCHOR_WORDS = 8
# Passages that share an index; a shard is larger only if one anchor has more of them.
SHARD_ROWS = 8000
_ROLL = 0xD1342543DE82EF95
_UNROLL = pow(_ROLL, -1, 1 << 64)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Return ``docs`` with ``text`` reduced to the words that no repeated window covers.

    Adds ``n_words`` (words before) and ``n_removed``, in place of columns of these names.
    Kept words are joined by one space; a text that loses nothing stays as it is. A null
    text has no words and stays null. Rows that repeat an id are documents of their own,
    so a repeated row of ``window`` words or more loses them all. ``window`` is at least
    two and at most 64 words.
    """
    if not 2 <= window <= 64:
        raise ValueError("window must be from 2 to 64 words")
    anchor_words = min(ANCHOR_WORDS, window - 1)
    # Rows without an id are told apart by their text alone, so its hash is longer there.
    copy = F.when(F.col(id).isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long"))
    source = docs.select(F.col(id).alias("doc"), copy.alias("copy"), F.col(text).alias("text"))
    found = _shared_passages(source, window, anchor_words)
    once = (found.groupBy("anchor", "passage")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("doc", "copy", "start", "windows")).alias("at")))
    repeated = _search(_passage_texts(source, once, window), window)
    spans = (found.join(repeated, ["anchor", "passage"])
             .groupBy("doc", "copy")
             .agg(F.collect_list(F.struct("start", "repeated")).alias("_spans")))
    spans = spans.withColumnsRenamed({"doc": "_span_doc", "copy": "_span_copy"})
    marked = docs.drop(*{"n_words", "n_removed"} - {text}).withColumn("_copy", copy)
    marked = marked.join(spans, F.col(id).eqNullSafe(F.col("_span_doc")) & (F.col("_copy") == F.col("_span_copy")),
                         "left").drop("_span_doc", "_span_copy", "_copy")
    return _without(marked, text, window)


def _shared_passages(source: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Passages whose anchor occurs more than once, written to the shared folder."""
    kind = source.schema["doc"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                row, start, windows, anchor, passage = _passages(words, window, anchor_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row)), batch.column("copy").take(pa.array(row)),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(passage.view(np.int64))],
                    names=["doc", "copy", "start", "windows", "anchor", "passage"])

    marks = source.mapInArrow(mark, f"doc {kind}, copy long, start int, windows int, anchor long, "
                                    "passage long")
    shared = marks.groupBy("anchor").count().where("count > 1")
    return _written(marks.join(shared, "anchor", "left_semi"), "shared-passages")


def _passages(words, window: int, anchor_words: int):
    """Row, first word, number of windows, anchor and content hash of every passage."""
    first, hashes = words.first, words.hashes
    sizes = np.diff(first)
    rows = np.repeat(np.arange(len(sizes)), np.maximum(sizes - window + 1, 0))
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    begins = np.flatnonzero(np.arange(len(hashes)) + window <= np.repeat(first[1:], sizes))
    grams = ngrams(hashes, range(anchor_words))
    lowest = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width, have = window - anchor_words + 1, 1
    while have < width:
        step = min(have, width - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    anchor_at = (lowest[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    runs = group_starts(rows, anchor_at)
    start, windows = begins[runs[:-1]], np.diff(runs)
    stop = start + windows + window - 1
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_ROLL, len(hashes))[:len(hashes)], out=total[1:])
    passage = mix((total[stop] - total[start]) * powers(_UNROLL, len(hashes))[start])
    row = rows[runs[:-1]]
    return row + words.row, start - first[row], windows, grams[anchor_at[runs[:-1]]], passage


def _passage_texts(source: DataFrame, once: DataFrame, window: int) -> DataFrame:
    """Cut each distinct passage from the first document that holds it."""
    wanted = (once.groupBy("at.doc", "at.copy")
              .agg(F.collect_list(F.struct("at.start", "at.windows", "anchor", "passage", "copies"))
                   .alias("cuts")))
    joined = source.join(wanted, source["doc"].eqNullSafe(wanted["doc"])
                         & (source["copy"] == wanted["copy"])).select("text", "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("cuts")
            for words in hashed_words(batch.column("text")):
                part = cuts.slice(words.row, len(words.first) - 1)
                start, windows, anchor, passage, copies = (
                    x.to_numpy(zero_copy_only=False) for x in part.flatten().flatten())
                counts = part.value_lengths().to_numpy(zero_copy_only=False)
                begin = start + np.repeat(words.first[:-1], counts)
                length = windows + window - 1
                offsets = np.append(0, np.cumsum(length))
                flat = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
                values = pa.py_buffer(words.hashes[flat])
                content = pa.Array.from_buffers(
                    pa.binary(), len(length), [None, pa.py_buffer((offsets * 8).astype(np.int32)), values])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(passage), pa.array(copies), content],
                    names=["anchor", "passage", "copies", "words"])

    # A document read twice (repeated rows) gives its passages twice.
    return joined.mapInArrow(cut, "anchor long, passage long, copies long, words binary")


def _search(passages: DataFrame, window: int) -> DataFrame:
    """Index each shard's passages and report their repeated windows as bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], SHARD_ROWS):
            anchor, passage, copies = (table.column(c).to_numpy()
                                       for c in ("anchor", "passage", "copies"))
            single = group_starts(anchor, passage)[:-1]
            table = table.take(pa.array(single)).combine_chunks()
            hashes = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64)
            length = table.column("words").combine_chunks().cast(pa.large_binary())
            length = np.diff(np.frombuffer(length.buffers()[1], np.int64)[:len(single) + 1]) // 8
            start = np.append(0, np.cumsum(length + 1)[:-1])
            codes = np.zeros(int(length.sum()) + len(length), np.int64)
            inside = np.ones(len(codes), bool)
            inside[start + length] = False
            codes[inside] = np.unique(hashes, return_inverse=True)[1] + 1
            index = FMIndex(codes, depth=2 * window)
            # A passage with copies is repeated wherever it occurs, another must occur twice.
            needed = np.where(copies[single] > 1, 1, 2)
            found = repeated_windows(index, codes, start, length, needed, window)
            hit = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[single][hit]), pa.array(passage[single][hit]),
                 pa.array(found[hit].view(np.int64))], names=["anchor", "passage", "repeated"])

    return (passages.repartition("anchor").sortWithinPartitions("anchor", "passage")
            .mapInArrow(search, "anchor long, passage long, repeated long"))


def _without(marked: DataFrame, text: str, window: int) -> DataFrame:
    """Drop the covered words of each text, given its ``_spans``."""
    schema = marked.drop("_spans").schema.add("n_words", "long").add("n_removed", "long")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts, spans = batch.column(at).cast(pa.binary()), batch.column("_spans")
            kept, n_words, n_removed = [], [], []
            for value, found in zip(texts, spans):
                value = value.as_py()
                words = (value or b"").split()
                n_words.append(len(words))
                if found.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    for start, bits in zip(*(x.to_numpy(zero_copy_only=False)
                                             for x in found.values.flatten())):
                        begins = start + np.flatnonzero(np.unpackbits(
                            np.array([bits], np.int64).view(np.uint8), bitorder="little"))
                        np.add.at(covered, begins, 1)
                        np.add.at(covered, begins + window, -1)
                    keep = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
                    value = b" ".join([words[i] for i in keep])
                    n_removed.append(len(words) - len(keep))
                else:
                    n_removed.append(0)
                kept.append(value)
            rest = batch.drop_columns(["_spans"])
            columns = rest.columns
            columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=rest.schema.names + ["n_words", "n_removed"])

    return marked.mapInArrow(drop, schema)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and the digest of what is left, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return (remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))
