"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopcast.llm.decontamination import MASKS, drop_contaminated, find_overlaps
from shopcast.llm.fixity import audit
from shopcast.llm.language_id import predict, train
from shopcast.llm.license_scan import TEXTS, scan, similar_notices
from shopcast.llm.line_cleaning import clean_lines
from shopcast.llm.near_duplicates import join_similar
from shopcast.llm.packing import pack
from shopcast.llm.page_text import Tree, extract_text
from shopcast.llm.repeated_text import remove_repeats
from shopcast.llm.token_lengths import context_totals, length_histogram

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, anchor string, n_words int"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, a shared passage, odd white space and a long text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=45))
    near = prose[0].split() * 2
    near[len(near) // 2] = "other"
    return prose + [prose[0], prose[0], prose[0] + " " + prose[0], " ".join(near), prose[1] + " " + shared,
                    shared + "\n" + prose[2], "same " * 90, "a b \t c\x1cd\n\n e", "", None, " \n",
                    "one <|endoftext|> two", "in  <|endoftext|>\n<|endoftext|>it's <|endoftext", "<|endoftext|>",
                    " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_repeats_match_brute_force(docs, texts):
    window = 12
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    found = {r.doc_id: r for r in remove_repeats(docs, window=window).collect()}
    for i, words in enumerate(split):
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1
                for j in range(k, k + window)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert WORD.findall(found[i].text or "") == [w for j, w in enumerate(words) if j not in gone]


def test_repeats_without_ids_and_with_other_columns(spark):
    alone, twice = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(None, alone, "x", 1), (None, twice, "y", 2), (None, twice + " end", "z", 3), (5, None, "v", 4)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, doc string, copy int"))
    assert found.columns == ["doc_id", "text", "doc", "copy", "n_words", "n_removed"]
    assert {(r["doc"], r["copy"], r.n_removed) for r in found.collect()} == {("x", 1, 0), ("y", 2, 40), ("z", 3, 40),
                                                                            ("v", 4, 0)}


def test_similar_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for row in join_similar(docs).collect():
        own = sets[row.doc_id]
        near = [j for j, s in enumerate(sets) if j != row.doc_id and own and len(own & s) >= 0.8 * len(own | s)]
        assert row.n_links == len(near)
        assert row.class_id == min([row.doc_id, *near])


def test_leaks_tolerate_substitutions(spark, docs):
    item = [f"q{i}" for i in range(30)]
    changed = item[:10] + ["x"] + item[11:20] + ["y"] + item[21:]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id int, text string")
    leaks = spark.createDataFrame([(900, "before, " + ", ".join(changed).upper() + " after", None, 1)], SCHEMA)
    both = docs.union(leaks)
    assert [tuple(r) for r in find_overlaps(both, bench).collect()] == [(900, 1, 1, 0, 30, 2)]
    assert drop_contaminated(both, bench).count() == docs.count()
    assert drop_contaminated(both, bench.limit(0)).count() == both.count()


def test_leaks_with_changes_near_the_ends(spark):
    """Every longest stretch by brute force, for one and for several changed words."""
    rng = random.Random(8)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (13, 15, 28, 60)}
    changes = [(n, {k}) for n in (13, 15) for k in range(n)] + [(28, {12, 13, 14, 15}), (60, set(range(20, 40)))]
    changes += [(28, {k for k in range(28) if rng.random() < 0.12}) for _ in range(20)]
    rows, expected = [], set()
    for i, (n, changed) in enumerate(changes):
        rows.append((i, " ".join("other" if k in changed else w for k, w in enumerate(items[n]))))
        spans = [(0, n)]
        while spans:
            low, high = spans.pop()
            fit = [(b - a, -len(changed & set(range(a, b))), -a) for a in range(low, high) for b in range(a + 13, high + 1)
                   if 5 * len(changed & set(range(a, b))) <= b - a]
            if fit:
                size, bad, start = max(fit)
                expected.add((i, n, -start, -start, size, -bad))
                spans += [(low, -start), (size - start, high)]
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id int, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in find_overlaps(docs, bench).collect()} == expected
    assert drop_contaminated(docs, bench).count() == len(rows) - len({r[0] for r in expected})


@pytest.mark.parametrize("n", range(13, 21))
def test_a_mask_fits_every_allowed_substitution(n):
    places = [{i for i, bit in enumerate(mask) if bit == "1"} for mask in MASKS]
    spans = [{start + i for i in p} for p in places for start in range(n - max(p))]
    for changed in itertools.combinations(range(n), n // 5):
        assert any(span.isdisjoint(changed) for span in spans), changed


def test_leaks_in_repetitive_texts(spark):
    bench = spark.createDataFrame([(1, "same " * 400)], "item_id int, text string")
    docs = spark.createDataFrame([(1, "same " * 100_000), (2, "so " * 50 + "same " * 30)], "doc_id long, text string")
    found = find_overlaps(docs, bench).collect()
    covered = {i: sum(r.n_words for r in found if r.doc_id == i) for i in (1, 2)}
    assert len(found) < 300 and covered[1] == 100_000 and 30 <= covered[2] <= 37


def test_pieces_give_the_tokens_back(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(docs).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [int(x) for r in own for x in np.frombuffer(r.token_ids, "<u4")]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length <= 1024 and r.length & (r.length - 1) == 0 for r in own)
    lengths = [sum(r.length for r in rows if r.doc_id == i) - 1 for i in range(len(texts))]
    for r in context_totals(length_histogram(docs)).collect():
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)


def test_sequences_are_kept_by_length(spark, docs):
    packed = corpus_pipeline.packing(spark, docs, "")
    files = {(r.length, r.file) for r in packed.select("length", F.input_file_name().alias("file")).distinct().collect()}
    assert len({length for length, _ in files}) > 5
    assert all(f"/length={length}/" in file for length, file in files)
    plain = pack(docs)
    assert packed.dtypes == plain.dtypes and packed.exceptAll(plain).union(plain.exceptAll(packed)).count() == 0
    assert corpus_pipeline.packing(spark, docs.limit(0), "").count() == 0


def test_line_rules(spark):
    good = "The first line of this text is a plain sentence. It has enough words.\nSo does the second one, too."
    rows = [(1, good), (2, good + "\nHome | News | About | Contact"), (3, "BUY!! NOW!! HERE!! " * 4), (4, None),
            (5, "one two three four five " * 6), (6, "$$$ ### word %%% " * 5 + "\nA short end.")]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r.kept} == {1, 2}
    assert found[2].clean_text == good
    assert found[5].n_repeat_words == 30 and found[5].base_failed


def test_notice_similarity_matches_plain_cosine(spark):
    notices = (("A", "use it as you like it"), ("B", "all rights reserved"), ("C", "use at your own risk"))
    units = ["use it as you like it", "You may USE it at your own risk.", "rights, all reserved; rights", "no word of it", ""]
    split = [Counter(re.findall(r"\w+", t.lower())) for _, t in notices]
    rare = {w: np.log((1 + len(split)) / sum(w in s for s in split)) for s in split for w in s}

    def vector(words):
        return {w: n * rare.get(w, np.log(1 + len(split))) for w, n in words.items()}

    def cosine(a, b):
        return sum(a[w] * b.get(w, 0) for w in a) / np.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    expected = {}
    for i, unit in enumerate(units):
        own = vector(Counter(re.findall(r"\w+", unit.lower())))
        near = [(-round(cosine(vector(s), own), 9), name) for (name, _), s in zip(notices, split) if own.keys() & s.keys()]
        if near:
            expected[i] = (min(near)[1], pytest.approx(-min(near)[0], abs=1e-8))
    df = spark.createDataFrame(list(enumerate(units)), "i int, t string")
    found = {r.i: (r.license, r.similarity) for r in similar_notices(df, ["i"], "t", notices).collect()}
    assert found == expected


def test_languages(spark):
    rng = random.Random(1)
    stems = {"aa": ["lor", "mip", "sut"], "bb": ["kra", "ghu", "zov"], "cc": ["eei", "oua", "iue"]}
    rows = [(i, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(sorted(stems) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None)], docs.schema)
    for r in predict(docs.where("doc_id >= 60").union(odd), model).collect():
        assert r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1


def test_page_text(spark):
    pages = [(1, "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>pa</b>rt<p>Second</article>"
                 "<div class='comments'><p>I say no.</p></div><script>x='</p>'</script>"), (2, None), (3, "")]
    found = extract_text(spark.createDataFrame(pages, "page_id int, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & B First part Second", 2: "", 3: ""}


def test_page_text_without_head_end(spark):
    """The end tag of a head may be left out, before a body, an element or plain text."""
    text = "This is the text of the page, and it has more than twelve words in one paragraph."
    head = "<html><head><meta charset='utf-8'><title>Name <b>of</b> it</title>\n<style>p {}</style>"
    pages = [f"{head}<body><article><p>{text}</article></body></html>", f"{head}<article><p>{text}</article>",
             f"{head}</head><body><article><p>{text}</article></body></html>"]
    found = extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).collect()
    assert [r.text for r in found] == [text] * 3
    shown = Tree(f"{head}{text}")
    assert "".join(part for _, parts in shown.blocks for part in parts).strip() == text


def test_licences(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "plain text"), ("y.py", None),
             ("a/b/z.py", "code\n# Licensed under the Apache License, Version 2.0.")]
    found = {r.path: (r.license, r.found_in) for r in scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "file"), "a/b/c/x.py": ("MIT", "inherited"), "y.py": (None, None),
                     "a/b/z.py": ("Apache-2.0", "header")}


def test_full_licences_and_comment_headers(spark):
    """Names and years in these files are made up for the test."""
    gpl = ("/*\n * Draws maps.\n * Copyright (C) 2011 Ann Example\n *\n * This program is free software; you can redistribute "
           "it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software "
           "Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint x;")
    headers = {"# SPDX-License-Identifier: Apache-2.0\nx = 1": "Apache-2.0", "// SPDX-License-Identifier: MIT\n": "MIT",
               gpl: "GPL-2.0-or-later", gpl.replace("version 2", "version 3"): "GPL-3.0-or-later",
               "# licensed under the GNU General Public License, version 2\nx": "GPL-2.0-only",
               "# licensed under the GNU Affero General Public License, version 3\nx": "AGPL-3.0-only",
               "// Copyright 2020 The Example Authors. All rights reserved.\n// Use of this source code is governed by a "
               "BSD-style license that can be\n// found in the LICENSE file.\nint y;": "BSD-3-Clause",
               "#!/usr/bin/python\n" + gpl.replace("/*", '"""').replace("*/", '"""'): "GPL-2.0-or-later",
               "# Copyright 2020 Example. All rights reserved.\nx": "LicenseRef-Proprietary"}
    rows = [(f"h{i}.c", text) for i, text in enumerate(headers)]
    rows += [(f"{name}/LICENSE", f"Copyright (c) 2017 Ann Example\n\n{text}") for name, text in TEXTS]
    rows += [(f"{name}/src/x.py", "x = 1") for name, _ in TEXTS]
    found = {r.path: r.license for r in scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[f"h{i}.c"] for i in range(len(headers))] == list(headers.values())
    assert {p: n for p, n in found.items() if "/" in p} == {f"{n}/{f}": n for n, _ in TEXTS for f in ("LICENSE", "src/x.py")}


def test_audit_finds_damage(spark):
    records = [("w", i * 90_000, f"record {i}") for i in range(40)]
    damaged = [r for r in records if r[1] != 270_000] + [("w", 5, "new")]
    damaged[8] = (*damaged[8][:2], None)
    frames = [spark.createDataFrame(x, "archive string, offset long, payload string") for x in (records, damaged)]
    found = sorted((r.offset, r.problem) for r in audit(*frames).collect())
    assert found == [(5, "extra"), (270_000, "missing"), (damaged[8][1], "changed")]
    assert audit(frames[0], frames[0]).count() == 0


def test_stages_keep_one_of_repeated_rows(spark, scratch):
    """Repeated rows leave one copy with its whole text; rows without an id stay."""
    rng = random.Random(6)
    words = "the of and to that with have be river stone garden letter window morning paper street".split()

    def prose(n):
        lines = [" ".join(rng.choices(words, k=12)).capitalize() + f" near {rng.randrange(10**6)}." for _ in range(n)]
        return "\n".join(lines)

    a, b, c, d = (prose(12) for _ in range(4))
    rows = [(5, a), (5, a), (5, a), (None, b), (None, c), (None, c), (9, d), (7, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if name != "quality rules":
            left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
            assert left == sorted([(5, a), (None, b), (None, c), (7, d)], key=str), name
    packed = corpus_pipeline.packing(spark, docs, scratch)
    assert packed.where("start = 0").count() == 4


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    for job in (remove_repeats, join_similar, pack, clean_lines):
        assert job(empty).count() == 0
