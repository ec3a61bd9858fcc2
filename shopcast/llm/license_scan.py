"""Licences of files, from their headers and from licence files above them.

A header is an SPDX tag, the comment that a file begins with, or a line that speaks of
licensing. Comments, their paragraphs and lines are compared with short licence notices by the
cosine of their TF-IDF vectors; licence files and whole comments also with full licence texts.
A file without a header of its own takes the licence of the nearest directory above it that has
a licence file. All of it runs as DataFrame operations; only texts that speak of licensing are
taken apart.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import work_path

MIN_SIMILARITY = 0.5
SPEAKS_OF_LICENSING = r"(?i)licen[sc]e|copyright|\(c\)|©|rights reserved|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)[^/]*$"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
# Comments in marks at the start of a text, and the first line that is neither blank nor a comment.
MARKED_COMMENTS = (r"^(?:(?:#!|<\?)[^\n]*\n)?(?:\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"
                   r"\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}))+")
FIRST_CODE = r"(?m)^(?![ \t]*(?:#|//|--|;|%|$))."
# A line that names the owner and a year, as each project has its own.
OWNER_LINE = r"(?im)^[^\n]*(?:copyright|\(c\)|©)[^\n]*\b(?:19|20)\d\d\b[^\n]*(?:\n|\z)"
PROPRIETARY = "LicenseRef-Proprietary"
# Short notices as projects write them, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT). Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license. Redistribution and use in source "
                     "and binary forms are permitted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    (PROPRIETARY, "Copyright. All rights reserved."),
    (PROPRIETARY, "All rights reserved."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
)
_FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
         "as published by the Free Software Foundation, {}.")
_GNU = (("GPL", "General Public License", ("1", "2", "3")), ("AGPL", "Affero General Public License", ("3",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3")), ("LGPL", "Library General Public License", ("2",)))
NOTICES += tuple(
    (f"{short}-{version if '.' in version else version + '.0'}-{kind}", text)
    for short, name, versions in _GNU for version in versions for kind, text in (
        ("only", f"This work is licensed under the GNU {name}, version {version}."),
        ("only", _FREE.format(name, f"version {version} of the License")),
        ("or-later", f"This work is licensed under the GNU {name}, version {version} or later."),
        ("or-later", _FREE.format(name, f"either version {version} of the License, or (at your option) any later "
                                        "version"))))
# Full texts, by SPDX identifier.
TEXTS = tuple((path.stem, path.read_text(encoding="utf-8"))
              for path in sorted((Path(__file__).parent / "licences").glob("*.txt")))
# The Affero licence has the wording of the general one under its own name.
TEXTS += tuple(("AGPL-3.0-only", re.sub(r"(?i)GNU General Public", "GNU Affero General Public", text))
               for name, text in TEXTS if name == "GPL-3.0-only")


def terms(text: Column) -> Column:
    """Lower-case words and numbers; a hyphen or point inside keeps them together."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def similar_notices(units: DataFrame, keys: list[str], text: str,
                    notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The best notice of each unit: ``keys``, ``license`` and ``similarity``.

    Equal similarities go to the first licence by name. Words that no notice has count fully
    in a unit's length, so prose that only mentions a licence stays far from every notice.
    """
    given = units.sparkSession.createDataFrame(
        [(i, name, notice) for i, (name, notice) in enumerate(notices)], "notice int, license string, body string")
    counts = (given.select("notice", "license", F.explode(terms(F.col("body"))).alias("term"))
              .groupBy("notice", "license", "term").agg(F.count(F.lit(1)).alias("tf")))
    rarity = counts.groupBy("term").agg(F.log(F.lit(1.0 + len(notices)) / F.count(F.lit(1))).alias("idf"))
    weights = counts.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("notice")))
    weights = weights.withColumn("weight", F.col("weight") / length).select("notice", "license", "term", "weight")

    own = (units.select(*keys, F.explode(terms(F.col(text))).alias("term"))
           .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")).join(rarity, "term", "left")
           .withColumn("own", F.col("tf") * F.coalesce("idf", F.log(F.lit(1.0 + len(notices))))))
    lengths = own.groupBy(*keys).agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"))
    cosine = (own.join(weights, "term").groupBy(*keys, "notice", "license")
              .agg(F.sum(F.col("own") * F.col("weight")).alias("common"))
              .join(lengths, keys).withColumn("similarity", F.round(F.col("common") / F.col("length"), 9)))
    best = cosine.groupBy(*keys).agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
    return best.select(*keys, "best.license", (-F.col("best.s")).alias("similarity"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` from the shared folder, so that what reads it twice does not compute it twice."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def speaking(parts: Column) -> Column:
    """The texts of an array that speak of licensing."""
    return F.filter(parts, lambda part: part.rlike(SPEAKS_OF_LICENSING))


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``found_in`` and ``similarity``.

    ``found_in`` is ``header``, ``file`` for a licence file, ``inherited``, or null with a null
    licence where nothing is found. Of several headers an SPDX tag counts first, then the most
    similar comment, then the most similar line; reserved rights count only without a licence. Null and
    empty texts can only inherit. Files that share a path are one file. Rows without a path
    are left out.
    """
    files = files.where(F.col(path).isNotNull()).select(F.col(path).alias("path"), F.col(text).alias("text"))
    is_licence = F.col("path").rlike(LICENCE_FILE)
    headers = files.where(F.col("text").rlike(SPEAKS_OF_LICENSING)).select(
        "path", "text", F.when(is_licence, "file").otherwise("header").alias("found_in"))
    marked, code = F.regexp_extract("text", MARKED_COMMENTS, 0), F.regexp_instr("text", F.lit(FIRST_CODE))
    comment = (F.when(marked != "", marked).when(code > 0, F.substring("text", F.lit(1), code - 1))
               .otherwise(F.col("text")))
    nothing = F.array().cast("array<string>")
    whole = F.array(F.when(is_licence, F.col("text")).otherwise(comment))
    parts = F.when(is_licence, nothing).otherwise(
        speaking(F.split(comment, r"\n[^\p{L}\p{N}\n]*(?=\n)")))
    lines = F.when(is_licence, nothing).otherwise(speaking(F.split("text", "\n")))
    # Whole comments and their paragraphs count before single lines, which may break a notice.
    units = headers.select("path", "found_in", F.posexplode(F.concat(
        F.transform(F.concat(whole, parts), lambda unit: F.struct(F.lit(1).alias("rank"), unit.alias("unit"))),
        F.transform(lines, lambda unit: F.struct(F.lit(2).alias("rank"), unit.alias("unit"))))).alias("line", "at"))
    tag = F.regexp_extract("text", SPDX_TAG, 1)
    tags = headers.where(~is_licence & (tag != "")).select("path", "found_in", F.lit(0), F.lit(0), tag)
    units = units.select("path", "found_in", "line", "at.*")
    # Each text is compared once, however many files have it under whatever owner.
    unowned = F.trim(F.regexp_replace("unit", OWNER_LINE, ""))
    units = units.withColumn("unit", F.when(unowned == "", F.col("unit")).otherwise(unowned))
    units = written(units.where("unit != ''").union(tags).withColumn("of", F.sha2("unit", 256)), "licence-units")
    texts = written(units.where("rank > 0").groupBy("of").agg(
        F.first("unit").alias("unit"), F.max(F.col("line") == 0).alias("whole")), "licence-texts")
    similar = (similar_notices(texts, ["of"], "unit")
               .union(similar_notices(texts.where("whole"), ["of"], "unit", TEXTS))
               .where(F.col("similarity") >= MIN_SIMILARITY))
    columns = ["path", "found_in", "rank", "license", "similarity"]
    found = (units.where("rank > 0").join(similar, "of").select(columns)
             .union(units.where("rank = 0").withColumns({"license": F.col("unit"), "similarity": F.lit(1.0)})
                    .select(columns)))
    rank = F.when(F.col("license") == PROPRIETARY, 3).otherwise(F.col("rank"))
    found = found.groupBy("path", "found_in").agg(
        F.min(F.struct(rank.alias("rank"), (-F.col("similarity")).alias("s"), "license")).alias("best"))
    found = written(found.select("path", "found_in", "best.license", (-F.col("best.s")).alias("similarity")),
                    "found-licences")

    # One licence per directory; files look it up for each directory above them.
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licences = (found.where("found_in = 'file'").groupBy(folder.alias("folder"))
                .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
                .select("folder", F.col("best.license").alias("above"), (-F.col("best.s")).alias("closeness")))
    folders = files.select("path").distinct().select("path", folder.alias("own"))
    above = folders.select("own").distinct().select("own", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(F.split("own", "/"))),
        lambda n: F.array_join(F.slice(F.split("own", "/"), 1, n), "/"))).alias("folder"))
    nearest = (above.join(licences, "folder").groupBy("own")
               .agg(F.max(F.struct(F.length("folder").alias("depth"), "above", "closeness")).alias("near"))
               .select("own", "near.above", "near.closeness"))
    return (folders.join(found, "path", "left").join(nearest, "own", "left").select(
        "path", F.coalesce("license", "above").alias("license"),
        F.coalesce("found_in", F.when(F.col("above").isNotNull(), "inherited")).alias("found_in"),
        F.coalesce("similarity", "closeness").alias("similarity")))
