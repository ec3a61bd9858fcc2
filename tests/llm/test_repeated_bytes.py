"""Removal of earlier byte strings against a brute-force version, on texts made up for the tests."""

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest

from shopcast.llm import repeated_bytes
from shopcast.llm.repeated_bytes import corpus_without_earlier_text, remove_earlier
from shopcast.llm.suffix_array import common_prefixes, suffix_array


def plain(rows, length):
    """Kept bytes, removed bytes and spans of ``(id, text)`` rows, window by window."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            key = data[k:k + length]
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


@pytest.mark.parametrize("text", [b"banana\0bandana\0", b"a" * 90 + b"\0" + b"a" * 40 + b"\0", bytes(range(50)) + b"\0"])
def test_suffixes_and_their_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    starts = np.array([0] + [i + 1 for i, b in enumerate(text[:-1]) if b == 0])
    shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order[:-1], order[1:])]
    assert common_prefixes(data, order, starts, 30).tolist() == [min(n, 30) for n in shared]


@pytest.mark.parametrize("shard_passages", [3, 16_000])
def test_earlier_text_matches_brute_force(spark, monkeypatch, shard_passages):
    monkeypatch.setattr(repeated_bytes, "SHARD_PASSAGES", shard_passages)
    rng = random.Random(8)
    words = ["ä" * 3, *(f"word{i}" for i in range(60))]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(50)]
    notice = "a notice that stands in many of the documents, always in the same words"
    texts = prose + [p + notice + rng.choice(prose) for p in prose[:20]] + [prose[3], prose[3], prose[4][5:], "z" * 900,
             "z" * 300 + "y", "", None, "short", "\0" * 80, "\0" * 70 + "x", " ".join(rng.choices(words, k=4000))]
    ids = list(range(-3, len(texts) - 3))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "n long, body string, n_bytes int, doc string")
    found = remove_earlier(df.repartition(5), "n", "body")
    assert found.columns == ["n", "doc", "kept", "n_bytes", "n_removed", "n_spans"]
    assert sorted((r.n, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == \
        sorted(plain(rows, 50))


def test_earlier_text_of_repeated_and_missing_ids(spark):
    a, b, c = ("".join(random.Random(i).choices("abcdefgh ", k=120)) for i in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a + c), (None, b), (None, b), (None, c + "!")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.n_bytes, r.n_removed) for r in remove_earlier(df).collect())
    assert found == [(1, 120, 0), (1, 120, 0), (1, 120, 0), (2, 240, 120), (9, 120, 120), (9, 120, 120), (9, 121, 120)]
    assert remove_earlier(df.limit(0)).collect() == []


def test_earlier_text_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in plain(rows, 50)]
    assert sorted(map(tuple, corpus_without_earlier_text(spark, folder).collect())) == sorted(expected)
