"""Vector operators against plain versions, on small vectors made up for the tests."""

import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from shopcast.llm import hard_negatives
from shopcast.llm.vector_codes import coded_embeddings, compress


def plain_codes(rows, entries=256, rounds=4, parts=4, scale=1024):
    """Codes, errors and codebooks by nested loops over ``(id, vector)`` rows."""
    whole = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                   if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(whole[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in whole]
    books = [[list(v[p]) for _, v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in cut:
                members.setdefault(near(v[p], book)[1], []).append(v[p])
            for k, own in members.items():
                book[k] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, [near(v[p], books[p]) for p in range(parts)]) for i, v in cut]
    return [(i, [k for _, k in f], sum(d for d, _ in f)) for i, f in found], books


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with copies, a tie, extreme numbers and rows that are left out."""
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(90)]
    return rows + [(90, rows[3][1]), (91, rows[3][1]), (92, [0.0] * 8), (93, [-700.5] + [0.0] * 7), (94, None),
                   (95, []), (96, [1.0, None] * 4), (97, [float("nan")] * 8), (98, [float("-inf")] * 8)]


def test_vector_codes_match_plain_version(spark, vectors):
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors], "n long, v array<double>, codes string")
    coded, books = compress(rows.repartition(4), "n", "v", entries=16)
    expected, plain = plain_codes(vectors, entries=16)
    assert coded.columns == ["n", "codes", "error"]
    assert sorted((r.n, r.codes, r.error) for r in coded.collect()) == expected
    assert books.tolist() == plain


def test_vector_codes_of_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    three = spark.createDataFrame([(i, [float(i)] * 4) for i in range(3)], schema)
    coded, books = compress(three)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == [(i, [i] * 4, 0) for i in range(3)]
    assert books.shape == (4, 3, 1)
    assert compress(three.limit(0))[0].collect() == []
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [1.0] * 6)], schema))


def test_coded_embeddings_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in table], rounds=4)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    label = {r.vec_id: r.label for r in table}
    total = {}
    for i, _, error in expected:
        total[label[i]] = total.get(label[i], 0) + error
    found = sorted(map(tuple, coded_embeddings(spark, folder).collect()))
    assert found == [(i, "".join(f"{k:02x}" for k in codes), error, total[label[i]], digest)
                     for i, codes, error in expected]


def plain_negatives(rows, is_anchor, scale=256):
    """Hard negatives by comparing every anchor with every row of ``(id, label, vector)``."""
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(-t, k) for t, k, other in scored if other != label and -30 * s <= -100 * t <= -90 * s]
            out += [(i, j, rank, k, -s, t) for rank, (t, k) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [7, 4096])
def test_hard_negatives_match_plain_version(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.3) for _ in range(5)] for _ in range(4)]
    rows = [(i, i % 3, [x + rng.gauss(0, 0.1) for x in centres[i % 4]]) for i in range(120)]
    # Copies, ties, a label of its own, and rows that take no part.
    rows += [(i, i % 3, rows[0][2]) for i in range(120, 150)]
    rows += [(150, 9, rows[1][2]), (151, 0, None), (152, None, rows[2][2]), (153, 1, [float("nan")] * 5),
             (160, 0, [0.0] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows],
                               "vec_id long, label int, embedding array<double>, anchor string")
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []
