"""Removal of byte strings that an earlier document already holds, with suffix arrays.

A window is ``length`` consecutive bytes of one document. Every byte in a window that also
starts in a document with a smaller id is removed. To find them without comparing all text
with all other text:

1. Each window is marked by its anchor, the 16 bytes in it with the lowest hash. Equal windows
   have equal anchors. A passage is a run of neighbouring windows with the same anchor.
2. Passages meet by anchor. Of equal passages only the first is looked at any further; the
   others are repeats. Before the shuffle the same is done within each batch of documents, so
   a passage that very many documents share is sent a few times only.
3. Passages that share their anchor with other passages may still have windows in common. They
   are dealt to shards, and each shard sorts the suffixes of its passages. Neighbours with a
   common prefix of ``length`` bytes are equal windows.
4. An anchor with very many passages is spread over several shards. Their windows are merged
   by binary search in the sorted windows of all of them.

Between the steps, entries travel as packed arrays, one row per batch and bucket, so the work
per entry is array work. Passages are compared by 64-bit hashes in step 2, byte by byte in 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shopcast.llm.arrow_groups import group_starts, whole_groups
from shopcast.llm.suffix_array import common_prefixes, first_bytes, suffix_array
from shopcast.llm.words import byte_slices, mix, powers
from shopcast.session import work_path

LENGTH = 50
ANCHOR_BYTES = 16
# Passages in one suffix array.
SHARD_PASSAGES = 16_000
# The windows of an anchor in several shards are merged in so many groups.
SLOTS = 1024
_BASE = 0xD1342543DE82EF95
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = np.iinfo(np.int64).max
# A place is the start of a run of windows and their number; a text may be told apart by a mark.
_RUN_BITS, _MARK_SHIFT = 6, 38
_MOST_WINDOWS = (1 << _RUN_BITS) - 1


def remove_earlier(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Return the rows with the bytes that stay as ``kept``, in place of their text.

    Adds ``n_bytes`` (bytes before), ``n_removed`` and ``n_spans`` (unbroken stretches removed),
    in place of columns of these names. Texts count as UTF-8 bytes, a null text as empty;
    ``kept`` may begin or end inside a character. Ids are whole numbers. Rows without an id come
    after all others, in the order of a hash of their text. Rows that repeat an id are not
    compared with each other, nor are equal texts without one. ``length`` is 24 bytes or more.
    """
    if length < 24:
        raise ValueError("length must be 24 bytes or more")
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    rows = docs.withColumn("_doc", F.coalesce(F.col(id).cast("long"), unnamed))
    source = rows.select("_doc", F.col(text).alias("_text"))
    marked = not docs.groupBy(id).count().where("count > 1").isEmpty()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    by_document = _written(_by_document(_first_passages(_passages(source, length, buckets, marked), buckets)),
                           "shared-passages")
    shards = _cut(source.join(by_document.where("length(open) > 0").drop("known"), "_doc"), length, marked)
    spans = (_merged(_searched(shards, length)).union(by_document.select("_doc", "known"))
             .groupBy("_doc").agg(F.collect_list("known").alias("_spans")))
    rows = rows.drop(*{"kept", "n_bytes", "n_removed", "n_spans"} - {text})
    return _without(rows.join(spans, "_doc", "left").drop("_doc"), text, length, marked)


def _mark(text: bytes) -> int:
    """25 bits that tell apart the texts of one id."""
    at = np.frombuffer(text, np.uint8)
    return int(mix((_BYTES[at] * powers(_BASE, len(at))[:len(at)]).sum(keepdims=True))[0] >> np.uint64(39))


def _pack(names: list[str], bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that holds its entries of every column as bytes; columns not given are empty."""
    order = np.argsort(bucket, kind="stable")
    starts = group_starts(bucket[order])
    packed = {name: [b""] * (len(starts) - 1) for name in names}
    for name, values in columns.items():
        values = values[order]
        packed[name] = [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][starts[:-1]].astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed.values())],
        names=["bucket", *names])


def _unpack(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def _repeats(passage: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which passages also occur in a smaller document."""
    order = np.argsort(passage)
    starts = group_starts(passage[order])
    if not len(order):
        return np.zeros(0, bool)
    least = np.empty_like(doc)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], starts[:-1]), np.diff(starts))
    return doc > least


def _passages(source: DataFrame, length: int, buckets: int, marked: bool) -> DataFrame:
    """Passages by the bucket of their anchor. Those that repeat one of their batch have no
    anchor; they go straight to the bucket of their document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_doc").to_numpy()
            parts = []
            for row, offsets, data in byte_slices(batch.column("_text")):
                start, windows, anchor, passage = _runs(offsets, data, length)
                of = np.searchsorted(offsets, start, side="right") - 1
                place = (start - offsets[of] << _RUN_BITS) + windows
                if marked:
                    marks = np.array([_mark(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])])
                    place += marks[of] << _MARK_SHIFT
                parts.append((ids[row + of], place, anchor, passage))
            if not parts:
                continue
            doc, place, anchor, passage = (np.concatenate(x) for x in zip(*parts))
            known = _repeats(passage, doc)
            new = ~known
            yield _pack(names, (anchor[new] >> np.uint64(32)).astype(np.int64) % buckets, doc=doc[new],
                        place=place[new], anchor=anchor[new].astype(np.uint32), passage=passage[new])
            yield _pack(names, _bucket(doc[known], buckets), doc=doc[known], place=place[known])

    names = ["doc", "place", "anchor", "passage"]
    return source.mapInArrow(find, "bucket int, doc binary, place binary, anchor binary, passage binary")


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _runs(offsets: np.ndarray, data: np.ndarray, length: int):
    """Start, number of windows, anchor and content hash of every passage."""
    n = len(data) - length + 1
    whole = np.ones(max(n, 0), bool)
    last = (offsets[1:-1, None] - np.arange(1, length)).ravel()
    whole[last[(last >= 0) & (last < n)]] = False
    begins = np.flatnonzero(whole)
    if not len(begins):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    eight = first_bytes(data)
    grams = mix(eight[:-8] * np.uint64(_BASE) + (eight[8:] ^ (eight[8:] >> np.uint64(29))) * np.uint64(_UNBASE))
    lowest = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    width, have = length - ANCHOR_BYTES + 1, 1
    while have < width:
        step = min(have, width - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    anchor = grams[(lowest[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    # Begins less their number are equal within a row.
    runs = group_starts(anchor, begins - np.arange(len(begins)))
    sizes = np.diff(runs)
    if sizes.max() > _MOST_WINDOWS:
        # Repetitive text: one anchor after the other is the same.
        runs = np.concatenate([np.arange(a, b, _MOST_WINDOWS) for a, b in zip(runs[:-1], runs[1:])] + [runs[-1:]])
        sizes = np.diff(runs)
    start = begins[runs[:-1]]
    return start, sizes, mix(anchor[runs[:-1]]), _hashes(data, start, start + sizes + length - 1)


def _hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data))[:len(data)], out=total[1:])
    return mix((total[stop] - total[start]) * powers(_UNBASE, len(data))[start])


def _first_passages(passages: DataFrame, buckets: int) -> DataFrame:
    """Settle equal passages; keep the first of each if its anchor has others as well.

    ``shard`` is the anchor of a passage that is still open, ``part`` its share of the anchor's
    passages from 0 on, or -1 if they fit in one shard. Both are empty for known repeats.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            own = table.filter(pc.greater(pc.binary_length(table.column("anchor")), 0))
            done = table.filter(pc.equal(pc.binary_length(table.column("anchor")), 0))
            doc, place = _unpack(done, doc=np.int64, place=np.int64)
            if len(doc):
                yield _pack(names, _bucket(doc, buckets), doc=doc, place=place)
            doc, place, anchor, passage = _unpack(own, doc=np.int64, place=np.int64, anchor=np.uint32,
                                                  passage=np.uint64)
            if not len(doc):
                continue
            known = _repeats(passage, doc)
            yield _pack(names, _bucket(doc[known], buckets), doc=doc[known], place=place[known])
            doc, place, anchor, passage = (x[~known] for x in (doc, place, anchor, passage))
            order = np.lexsort((passage, anchor))
            doc, place, anchor = doc[order], place[order], anchor[order]
            starts = group_starts(anchor)
            sizes = np.diff(starts)
            several = np.repeat(np.minimum.reduceat(doc, starts[:-1]) < np.maximum.reduceat(doc, starts[:-1]), sizes)
            part = (np.arange(len(doc)) - np.repeat(starts[:-1], sizes)) // SHARD_PASSAGES
            part[np.repeat(sizes <= SHARD_PASSAGES, sizes)] = -1
            shard = (np.int64(table.column("bucket")[0].as_py()) << 32) + anchor.astype(np.int64)
            yield _pack(names, _bucket(doc[several], buckets), doc=doc[several], place=place[several],
                        shard=shard[several], part=part[several].astype(np.int32))

    names = ["doc", "place", "shard", "part"]
    return (passages.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(settle, "bucket int, doc binary, place binary, shard binary, part binary"))


def _by_document(packed: DataFrame) -> DataFrame:
    """Per document: ``known`` repeats, and the places, shards and parts of ``open`` passages."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            is_open = pc.greater(pc.binary_length(table.column("shard")), 0)
            doc, place = _unpack(table.filter(pc.invert(is_open)), doc=np.int64, place=np.int64)
            known = _split(doc, place)
            doc, place, shard, part = _unpack(table.filter(is_open), doc=np.int64, place=np.int64, shard=np.int64,
                                              part=np.int32)
            entries = np.stack([place, shard, part.astype(np.int64)], axis=1) if len(doc) else place.reshape(0, 3)
            entries = _split(doc, entries)
            ids = sorted(known.keys() | entries.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([known.get(i, b"") for i in ids], pa.binary()),
                 pa.array([entries.get(i, b"") for i in ids], pa.binary())], names=["_doc", "known", "open"])

    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, "_doc long, known binary, open binary"))


def _split(doc: np.ndarray, values: np.ndarray) -> dict[int, bytes]:
    """The values of each document as bytes."""
    order = np.argsort(doc, kind="stable")
    starts = group_starts(doc[order])
    values = values[order]
    return {int(doc[order[a]]): values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])}


def _places(places: np.ndarray, text: bytes, marked: bool) -> np.ndarray:
    """Which places belong to this text."""
    return places >> _MARK_SHIFT == _mark(text) if marked else np.ones(len(places), bool)


def _cut(opened: DataFrame, length: int, marked: bool) -> DataFrame:
    """The bytes of every open passage."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, parts, docs, places, content = [], [], [], [], []
            for doc, text, entries in zip(batch.column("_doc").to_pylist(),
                                          batch.column("_text").cast(pa.large_binary()).to_pylist(),
                                          batch.column("open").to_pylist()):
                entries = np.frombuffer(entries, np.int64).reshape(-1, 3)
                entries = entries[_places(entries[:, 0], text or b"", marked)]
                start, windows = _span(entries[:, 0])
                content += [text[a:b] for a, b in zip(start.tolist(), (start + windows + length - 1).tolist())]
                docs += [doc] * len(entries)
                places.append(entries[:, 0]), shards.append(entries[:, 1]), parts.append(entries[:, 2])
            if docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shards)), pa.array(np.concatenate(parts)), pa.array(docs, pa.int64()),
                     pa.array(np.concatenate(places)), pa.array(content, pa.binary())],
                    names=["shard", "part", "doc", "place", "content"])

    return opened.mapInArrow(cut, "shard long, part long, doc long, place long, content binary")


def _span(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of windows."""
    return (places & (1 << _MARK_SHIFT) - 1) >> _RUN_BITS, places & (1 << _RUN_BITS) - 1


def _searched(passages: DataFrame, length: int) -> DataFrame:
    """Windows of each shard that start in a smaller document of the shard, as packed places.

    For an anchor in several shards, the others follow with their hashes in ``window``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard", "part"], SHARD_PASSAGES):
            shard, part, doc, place = (table.column(c).to_numpy() for c in ("shard", "part", "doc", "place"))
            content = table.column("content").to_pylist()
            # A zero byte ends each passage.
            text = np.frombuffer(b"\0".join(content) + b"\0", np.uint8)
            sizes = np.array([len(c) + 1 for c in content])
            starts = np.append(0, np.cumsum(sizes)[:-1])
            _, windows = _span(place)
            owner = np.repeat(np.arange(len(doc)), sizes)
            inside = np.arange(len(text)) - starts[owner]
            of = np.where(inside < windows[owner], doc[owner], _LAST)

            order = suffix_array(text)
            runs = np.flatnonzero(common_prefixes(text, order, starts, length) < length)
            least = np.empty_like(of)
            least[order] = np.repeat(np.minimum.reduceat(of[order], runs), np.diff(np.append(runs, len(order))))
            window = np.flatnonzero(inside < windows[owner])
            later = least[window] < of[window]
            single = (place & ~np.int64((1 << _RUN_BITS) - 1))[owner] + (inside << _RUN_BITS) + 1
            hit = window[later]
            yield _found(shard[owner[hit]], doc[owner[hit]], single[hit])
            left = window[~later & (part[owner[window]] >= 0)]
            if len(left):
                hashes = _hashes(text, left, left + length)
                yield from _sorted_windows(shard[owner[left]], hashes, doc[owner[left]], single[left])

    return (passages.repartition("shard", "part").sortWithinPartitions("shard", "part")
            .mapInArrow(search, "shard long, slot int, window binary, doc binary, place binary"))


def _found(shard: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    rows = int(len(doc) > 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[:rows]), pa.array([0] * rows, pa.int32()), pa.array([b""] * rows, pa.binary()),
         pa.array([doc.tobytes()] * rows, pa.binary()), pa.array([place.tobytes()] * rows, pa.binary())],
        names=["shard", "slot", "window", "doc", "place"])


def _sorted_windows(shard, hashes, doc, place) -> Iterator[pa.RecordBatch]:
    """One row of sorted windows per anchor and slot, which the hash decides."""
    slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
    order = np.lexsort((hashes, slot, shard))
    starts = group_starts(shard[order], slot[order])
    for a, b in zip(starts[:-1], starts[1:]):
        at = order[a:b]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[at[:1]]), pa.array(slot[at[:1]].astype(np.int32)),
             *(pa.array([x[at].tobytes()], pa.binary()) for x in (hashes, doc, place))],
            names=["shard", "slot", "window", "doc", "place"])


def _merged(found: DataFrame) -> DataFrame:
    """Look up the windows of anchors in several shards in those of all; repeats by document."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard", "slot"], 1000):
            docs, places = [], []
            searched = pc.greater(pc.binary_length(table.column("window")), 0)
            doc, place = _unpack(table.filter(pc.invert(searched)), doc=np.int64, place=np.int64)
            docs.append(doc), places.append(place)
            runs = table.filter(searched)
            if runs.num_rows:
                window, doc, place = _unpack(runs, window=np.uint64, doc=np.int64, place=np.int64)
                order = np.lexsort((doc, window))
                # The first place of a window in the sorted list has its smallest document.
                first = np.searchsorted(window[order], window)
                later = doc[order][first] < doc
                docs.append(doc[later]), places.append(place[later])
            of = _split(np.concatenate(docs), np.concatenate(places))
            yield pa.RecordBatch.from_arrays([pa.array(list(of), pa.int64()), pa.array(list(of.values()), pa.binary())],
                                             names=["_doc", "known"])

    return (found.repartition("shard", "slot").sortWithinPartitions("shard", "slot")
            .mapInArrow(merge, "_doc long, known binary"))


def _without(rows: DataFrame, text: str, length: int, marked: bool) -> DataFrame:
    """Drop the bytes that the ``_spans`` of each text cover."""
    schema = (rows.drop("_spans", text).schema.add("kept", BinaryType())
              .add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, spans in zip(batch.column(text).cast(pa.large_binary()).to_pylist(),
                                    batch.column("_spans").to_pylist()):
                value = value or b""
                places = np.frombuffer(b"".join(spans or ()), np.int64)
                places = places[_places(places, value, marked)] if len(places) else places
                if not len(places):
                    kept.append(value), counts.append((len(value), 0, 0))
                    continue
                start, windows = _span(np.sort(places))
                stop = np.maximum.accumulate(start + windows + length - 1)
                first = np.append(0, np.flatnonzero(start[1:] > stop[:-1]) + 1)
                begin, end = start[first], stop[np.append(first[1:], len(stop)) - 1]
                edges = zip([0, *end.tolist()], [*begin.tolist(), len(value)])
                kept.append(b"".join([value[a:b] for a, b in edges]))
                counts.append((len(value), int((end - begin).sum()), len(first)))
            rest = batch.drop_columns(["_spans", text])
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                rest.columns + [pa.array(kept, pa.binary()), *(pa.array(numbers[:, i]) for i in range(3))],
                names=rest.schema.names + ["kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(drop, schema)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def corpus_without_earlier_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and spans, and the digest of what is left, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_earlier(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
