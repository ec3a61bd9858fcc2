"""Token ids of whole text columns.

The byte-level vocabulary never joins text across a space that a word follows, so a text's
ids are those of its pieces, cut before each such space, one after another. Pieces repeat,
so each distinct one is encoded once and the ids are gathered by array operations.
The tokens added to the vocabulary, such as an end mark, have ids of their own wherever a
text contains them.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = "byte_bpe_50k.json"
# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 8 << 20


def shared_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The vocabulary file (under 1 MB) and the ids of its added tokens, for all executors;
    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, ADDED_TOKENS), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast((file.read(), added))


class Encoder:
    """Encodes Arrow text columns, with the vocabulary and the ids of its added tokens."""

    def __init__(self, vocabulary: bytes, added: dict[str, int]):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=added)
        self.added = list(added)
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, tokens of each row, ids)`` for slices of rows; a null is empty."""
        column = column.fill_null("")
        ends = pc.binary_length(column).to_numpy(zero_copy_only=False).cumsum()
        row = 0
        while row < len(column):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield row, *self._encode(column.slice(row, end - row))
            row = end

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.split_pattern(texts, " ")
        counts = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        codes, names = coded.indices.to_numpy(), coded.dictionary
        firsts = np.cumsum(counts) - counts

        # A space that white space or the end of the text follows is no boundary: such
        # texts, and those with added tokens, are encoded whole, in place of their first piece.
        loose = pc.or_(pc.equal(pc.binary_length(names), 0),
                       pc.utf8_is_space(pc.utf8_slice_codeunits(names, 0, 1)))
        loose = loose.to_numpy(zero_copy_only=False)
        unsplit = loose[codes]
        unsplit[firsts] = False
        unsplit = np.logical_or.reduceat(unsplit, firsts)
        for token in self.added:
            unsplit |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        sizes, ids = self._encode_pieces(names.filter(pa.array(~loose)))
        opening = [self.encoding.encode(texts[i].as_py(), allowed_special="all") if whole
                   else self.encoding.encode_ordinary(names[int(code)].as_py())
                   for i, (whole, code) in enumerate(zip(unsplit, codes[firsts]))]
        sizes = np.concatenate([sizes, np.fromiter(map(len, opening), np.int64, len(opening))])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(opening), np.uint32)])
        begins = np.cumsum(sizes) - sizes

        numbers = (np.cumsum(~loose) - 1)[codes]
        numbers[firsts] = len(sizes) - len(opening) + np.arange(len(opening))
        taken = sizes[numbers]
        dropped = np.repeat(unsplit, counts)
        dropped[firsts] = False
        taken[dropped] = 0
        offsets = np.cumsum(taken) - taken
        gathered = ids[np.arange(taken.sum()) + np.repeat(begins[numbers] - offsets, taken)]
        return np.add.reduceat(taken, firsts), gathered

    def _encode_pieces(self, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``" " + name`` for every name, in one call; bytes tell whose a token is."""
        if not len(names):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        joined = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(names)], names), " ")[0].as_py()
        ids = self.encoding.encode_to_numpy(joined, allowed_special=set(), disallowed_special=())
        ends = np.cumsum(pc.binary_length(names).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        return np.diff(stops, prepend=0), ids
