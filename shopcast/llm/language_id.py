"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a binary classifier on byte trigrams tells the
languages with a 1 from those with a 0. The codeword with the least loss over all bits
names the language; a bit weighs more the better it separates the training languages. A
small gap to the second codeword marks an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.words import PUNCTUATION, byte_slices

# Expected number of training texts per language; more do not change the trigram shares.
TRAINING_TEXTS = 5000
FEATURES = 1 << 12
UNKNOWN = "und"
AMBIGUOUS_GAP = 0.2
# Evidence of this many trigrams at most counts in full, so long texts stay comparable.
FULL_EVIDENCE = 50


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray   # languages x bits, of -1 and 1
    slopes: np.ndarray      # features x bits: log odds of a trigram
    weights: np.ndarray     # bits


def trigram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, rows x FEATURES counts)``; digits and punctuation count as one gap."""
    gap = np.frombuffer(PUNCTUATION + b"0123456789", np.uint8)
    folded = np.arange(256, dtype=np.uint32)
    folded[gap] = 32
    for start, offsets, data in byte_slices(column):
        for first in range(0, len(offsets) - 1, 256):
            own = offsets[first:first + 257]
            rows, codes = len(own) - 1, folded[data[own[0]:own[-1]]]
            counts = np.zeros((rows, FEATURES), np.float32)
            if len(codes) > 2:
                grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B)
                         + codes[2:] * np.uint32(0xC2B2AE35))
                grams = (grams ^ (grams >> np.uint32(15))) % np.uint32(FEATURES)
                row = np.repeat(np.arange(rows), np.diff(own))[:-2]
                inside = (np.arange(len(row)) + 2 < (own[1:] - own[0])[row]) & (codes[1:-1] + codes[2:] != 64)
                counts = np.bincount(row[inside] * FEATURES + grams[inside], minlength=rows * FEATURES)
                counts = counts.reshape(rows, FEATURES).astype(np.float32)
            yield start + first, counts


def codebook(languages: int) -> np.ndarray:
    """Codewords of -1 and 1, of the widest least distance among seeded random books.

    Up to five languages get all distinct splits instead.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1)) if languages > 1 else np.array([1])
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1)
    rng, bits = np.random.default_rng(5), int(np.ceil(10 * np.log2(languages)))
    books = rng.choice([-1, 1], size=(50, languages, bits))
    distance = [(bits - book @ book.T + 2 * bits * np.eye(languages)).min() for book in books]
    return books[int(np.argmax(distance))]


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          texts_per_language: int = TRAINING_TEXTS) -> Model:
    """Learn from about ``texts_per_language`` random texts of each language in ``docs``.

    Rows without a language or text are left out. The driver receives one count per language
    and trigram feature.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    shares = {name: min(1.0, texts_per_language / n) for name, n in sizes.items()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.ones(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES))
        for batch in batches:
            label = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for row, counts in trigram_counts(batch.column("text")):
                # Each text weighs the same, whatever its length.
                counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
                total += np.equal.outer(np.arange(len(languages)), label[row:row + len(counts)]) @ counts
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])],
                                         names=["feature", "weight"])

    sample = labelled.sampleBy(lang, shares, seed=7).select(
        F.lower(text).alias("text"), F.col(lang).alias("lang"))
    sums = sample.mapInArrow(count, "feature long, weight double").groupBy("feature").sum("weight")
    share = np.zeros(len(languages) * FEATURES)
    for feature, weight in sums.collect():
        share[feature] = weight
    share = share.reshape(len(languages), FEATURES)
    share = (share + 1e-6) / (share + 1e-6).sum(axis=1, keepdims=True)
    codewords = codebook(len(languages))
    ones, zeros = (codewords.T == 1).astype(float), (codewords.T == -1).astype(float)
    mean = [side @ share / np.maximum(side.sum(axis=1, keepdims=True), 1) for side in (ones, zeros)]
    slopes = np.log((mean[0] + 1e-9) / (mean[1] + 1e-9)).T
    margins = (share @ slopes) * codewords
    weights = np.maximum(margins.min(axis=0), 0.01)
    return Model(languages, codewords, slopes.astype(np.float32), weights / weights.sum())


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``.

    Null texts and texts without a letter get ``und`` with score 0, and so does everything if
    nothing was learned. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            best, score, gap = [], [], []
            for _, counts in trigram_counts(batch.column("_lower")):
                total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
                margins = counts @ model.slopes / total * np.minimum(total, FULL_EVIDENCE)
                loss = np.logaddexp(0, -margins[:, None, :] * model.codewords) @ model.weights
                likely = np.exp(loss.min(axis=1, keepdims=True, initial=np.inf) - loss)
                likely /= likely.sum(axis=1, keepdims=True)
                order = np.sort(likely, axis=1)
                best.append(likely.argmax(axis=1)), score.append(order[:, -1])
                gap.append(order[:, -1] - (order[:, -2] if order.shape[1] > 1 else 0))
            known = batch.column("_letters").to_numpy(zero_copy_only=False)
            found = np.where(known, np.array(model.languages, object)[np.concatenate(best)], UNKNOWN)
            score = np.where(known, np.concatenate(score), 0.0)
            yield pa.RecordBatch.from_arrays(
                batch.select(names).columns + [pa.array(found, pa.string()), pa.array(score),
                                               pa.array(np.concatenate(gap) < AMBIGUOUS_GAP)],
                names=names + ["lang_pred", "score", "ambiguous"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    return (docs.withColumns({"_lower": F.lower(text), "_letters": has_letter(F.col(text))})
            .mapInArrow(decode, schema))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identified_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out))
    # Only the text reaches the classifier.
    found = predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
