"""Benchmark passages in training documents, found through spaced seeds.

A mask names the word positions of a short span that are hashed; the positions it skips
may differ. Training and benchmark spans whose hashes join are a hit. Around each hit the
two texts are compared word by word, and the longest stretch with few enough substitutions
counts as an overlap if it is long enough.

The benchmark is read in blocks of bounded size. Each block is one pass over the
documents without a shuffle, so a passage that is leaked into many documents costs no
more than any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopcast.llm.arrow_groups import group_starts
from shopcast.llm.words import PUNCTUATION, Words, hashed_words, ngrams

# Positions of a span: 1 is hashed, 0 may differ. Wherever the allowed number of words differs in
# a stretch of ``MIN_WORDS`` or more, one of these masks fits between them.
MASKS = ("1110011", "101111", "11001001001")
MIN_WORDS = 13
MAX_SUBSTITUTED = 0.2
BLOCK_BYTES = 16_000_000
_LOW = 22
# Hits that are looked at together; repetitive texts have one for nearly every pair of words.
HITS = 2_000_000


class SeedIndex:
    """Hashed spans of one block of benchmark items, looked up by training spans."""

    def __init__(self, ids: list, texts: list[str], masks: tuple[str, ...] = MASKS,
                 min_words: int = MIN_WORDS, max_substituted: float = MAX_SUBSTITUTED):
        self.ids, self.min_words = ids, min_words
        self.share = Fraction(str(max_substituted))
        self.places = [[i for i, bit in enumerate(mask) if bit == "1"] for mask in masks]
        parts = list(hashed_words(pa.array(texts, pa.string()), PUNCTUATION))
        self.hashes = np.concatenate([p.hashes for p in parts])
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        self.first = np.append(0, np.cumsum(sizes))
        self.seeds, orders = [], []
        for places in self.places:
            seeds = ngrams(self.hashes, places)
            order = np.argsort(seeds)
            present = np.zeros(1 << _LOW, bool)
            present[seeds & np.uint64((1 << _LOW) - 1)] = True
            self.seeds.append((places, seeds[order], present, sum(map(len, orders))))
            orders.append(order)
        self.order = np.concatenate(orders)

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int, int]]:
        """``(row, item, word in the text, word in the item, words, substituted)``."""
        for words in hashed_words(texts, PUNCTUATION):
            found = []
            for places, seeds, present, before in self.seeds:
                spans = ngrams(words.hashes, places)
                at = np.flatnonzero(present[spans & np.uint64((1 << _LOW) - 1)])
                low = np.searchsorted(seeds, spans[at])
                found.append(np.stack([at, low + before, np.searchsorted(seeds, spans[at], side="right") - low]))
            at, low, count = np.concatenate(found, axis=1)
            order = np.argsort(at, kind="stable")
            order = order[count[order] > 0]
            # What is covered in a text by an item, and the alignments that were tried.
            seen: dict[tuple[int, int], tuple[np.ndarray, set[int]]] = {}
            cuts = np.flatnonzero(np.diff(np.cumsum(count[order]) // HITS)) + 1
            for part in np.split(order, cuts):
                yield from self._settle(words, at[part], low[part], count[part], seen)

    def _settle(self, words: Words, at: np.ndarray, low: np.ndarray, count: np.ndarray,
                seen: dict) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Overlaps around hits. A hit inside an overlap with the same item is part of it."""
        offsets = np.cumsum(count) - count
        hit = self.order[np.arange(count.sum()) + np.repeat(low - offsets, count)]
        at = np.repeat(at, count)
        row = np.searchsorted(words.first, at, side="right") - 1
        item = np.searchsorted(self.first, hit, side="right") - 1
        order = np.lexsort((at, item, row))
        at, shift, row, item = at[order], (at - hit)[order], row[order], item[order]
        starts = group_starts(row, item)
        for a, b in zip(starts[:-1], starts[1:]):
            r, i = int(row[a]), int(item[a])
            begin, end = int(words.first[r]), int(words.first[r + 1])
            covered, tried = seen.setdefault((r, i), (np.zeros(end - begin, bool), set()))
            places, shifts = at[a:b] - begin, shift[a:b]
            while len(places):
                live = ~covered[places]
                places, shifts = places[live], shifts[live]
                if not len(places):
                    break
                s = int(shifts[0])
                if s not in tried:
                    tried.add(s)
                    for start, n, bad in self._stretches(words.hashes, begin, end, i, s):
                        covered[start - begin:start - begin + n] = True
                        yield (words.row + r, i, int(start - begin), int(start - s - self.first[i]), int(n), int(bad))
                others = shifts != s
                places, shifts = places[others], shifts[others]

    def _stretches(self, hashes: np.ndarray, begin: int, end: int, item: int,
                   shift: int) -> Iterator[tuple[int, int, int]]:
        """``(start, words, substituted)`` of an item laid over a text at ``shift``.

        The longest stretch within the limit comes first, then those in what it leaves on
        either side.
        """
        begin = max(begin, self.first[item] + shift)
        end = min(end, self.first[item + 1] + shift)
        if end - begin < self.min_words:
            return
        bad = np.append(0, np.cumsum(hashes[begin:end] != self.hashes[begin - shift:end - shift]))
        # A stretch is within the limit when this balance is no lower at its end than at its start.
        balance = self.share.numerator * np.arange(len(bad)) - self.share.denominator * bad
        left = [(0, len(bad) - 1)]
        while left:
            low, high = left.pop()
            if high - low < self.min_words:
                continue
            part = balance[low:high + 1]
            starts = np.searchsorted(-np.minimum.accumulate(part), -part)
            lengths = np.arange(len(part)) - starts
            longest = np.flatnonzero(lengths == lengths.max())
            stop = low + int(longest[np.argmax((part - part[starts])[longest])])
            start = stop - int(lengths.max())
            if stop - start >= self.min_words:
                yield begin + start, stop - start, int(bad[stop] - bad[start])
                left += [(low, start), (stop, high)]


def benchmark_blocks(benchmark: DataFrame, id: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """Items with their lower-case texts, in blocks of about ``BLOCK_BYTES``."""
    ids, texts, size = [], [], 0
    items = benchmark.where(F.col(text).isNotNull()).select(id, F.lower(text))
    for item, value in items.toLocalIterator():
        ids.append(item), texts.append(value)
        size += len(value)
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every stretch of a document that repeats a benchmark item.

    Returns ``id``, ``item``, ``doc_start`` and ``item_start`` (in words), ``n_words`` and
    ``n_substituted``. Case and punctuation are ignored. A stretch has ``MIN_WORDS`` words or
    more, of which at most a share of ``MAX_SUBSTITUTED`` differs. Where a repetitive text fits an
    item in several ways, each part of it is reported once. Shorter items are too
    short to tell from chance and give none. Null and empty texts give none. Repeated rows
    are reported once each.
    """
    id_kind = docs.schema[id].dataType.simpleString()
    item_kind = benchmark.schema[item].dataType.simpleString()
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    schema = f"id {id_kind}, item {item_kind}, doc_start long, item_start long, n_words long, n_substituted long"
    source = docs.select(F.col(id).alias("id"), F.lower(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in benchmark_blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(*shared.value)
            for batch in batches:
                rows = list(index.overlaps(batch.column("text")))
                if rows:
                    row, hit, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row)),
                         pa.array([index.ids[i] for i in hit], item_type)] + [pa.array(x, pa.int64()) for x in rest],
                        names=["id", "item", "doc_start", "item_start", "n_words", "n_substituted"])

        found = found.union(source.mapInArrow(search, schema))
    return found.withColumnsRenamed({"id": id, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents without any overlap with the benchmark, all their columns unchanged."""
    names = docs.columns
    for ids, texts in benchmark_blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(*shared.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, *_ in index.overlaps(batch.column("_lower")):
                    keep[row] = False
                yield batch.select(names).filter(pa.array(keep))

        docs = docs.withColumn("_lower", F.lower(text)).mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
