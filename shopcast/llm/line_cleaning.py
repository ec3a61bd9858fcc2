"""Quality rules that clean a text line by line before they judge the document.

A line fails if much of it is symbols, if it is a navigation bar, if it shouts, if it is a
fragment without closing punctuation, or if it is boilerplate. A document is rejected when
the failing lines hold too much of its text, or when the text as a whole is too short or
too repetitive. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[ \t-\r]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
# Each match takes one word and captures the span that starts there.
SPAN = r"(?=((?:[^ ]++ ){%d}[^ ]++))[^ ]++ ?" % (REPEAT_WORDS - 1)
# A line fails from these shares and counts on.
SYMBOL_SHARE = 0.1
SEPARATORS = 3
SHOUTS = 3
FRAGMENT_WORDS = 3
# Longer lines are prose, whatever phrases they contain.
NOTICE_CHARS = 120
# A document fails when its failing lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5
# Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept all cookies", "we use cookies", "privacy policy",
    "terms of service", "terms of use", "enable javascript", "click here", "read more",
    "sign up for our newsletter", "share on facebook", "skip to content", "back to top",
)


def base_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words are what lies between ASCII white space; a null text has none. ``n_symbols`` counts
    the characters ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in five-word spans found twice or more.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    spans = F.regexp_extract_all("_joined", F.lit(SPAN), F.lit(1))
    placed = F.sort_array(F.transform(spans, lambda span, i: F.struct(F.xxhash64(span).alias("h"), i.alias("i"))))
    repeated = F.filter("_placed", lambda x, i: F.get("_placed", i - 1)["h"].eqNullSafe(x["h"])
                        | F.get("_placed", i + 1)["h"].eqNullSafe(x["h"]))
    covered = F.transform("_repeated", lambda at, i: F.least(
        F.lit(REPEAT_WORDS), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(REPEAT_WORDS))))
    solid = F.replace("_joined", F.lit(" "), F.lit(""))
    return (docs
            .withColumns({
                "_joined": F.array_join(F.array_remove(F.split(value, WORD_GAP), ""), " "),
                "n_symbols": F.length(F.regexp_replace(value, NOT_SYMBOLS, "")).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")})
            .withColumns({
                "word_chars": F.length(solid).cast("long"),
                "n_words": F.when(F.col("_joined") == "", 0).otherwise(
                    F.length("_joined") - F.length(solid) + 1).cast("long"),
                "_distinct": F.size(F.array_distinct(spans))})
            # Most texts repeat no span; only the others are searched for the places.
            .withColumn("_placed", F.when(
                F.col("_distinct") < F.col("n_words") - REPEAT_WORDS + 1, placed))
            .drop("_joined", "_distinct")
            .withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["i"])))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .drop("_placed", "_repeated"))


def line_fails(line: Column) -> Column:
    """Whether a line is symbols, navigation, shouting, a fragment or boilerplate."""
    symbols = F.length(F.regexp_replace(line, NOT_SYMBOLS, ""))
    closed = line.rlike(r"[.!?:;,\"')\]»”…][ \t-\r]*$")
    enough_words = line.rlike(r"([^ \t-\r]+[ \t-\r]+){%d}[^ \t-\r]" % (FRAGMENT_WORDS - 1))
    notice = F.lower(line).rlike("|".join(BOILERPLATE))
    return ((symbols >= SYMBOL_SHARE * F.length(line))
            | (F.regexp_count(line, F.lit(r"[|»›]")) >= SEPARATORS)
            | (line.contains("!!") & (F.regexp_count(line, F.lit("!!")) >= SHOUTS))
            | ((F.length(line) <= NOTICE_CHARS) & ((~closed & ~enough_words) | notice)))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document and clean its text.

    Adds the base measures, ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated spans), ``clean_text`` (the lines that
    pass), ``lost_chars`` (characters of the lines that fail) and ``kept``; columns of these names are
    replaced. Empty lines neither fail nor count as lost. A null text is empty and fails.
    Equal rows get equal results.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    blank = r"^[ \t-\r]*$"
    judged = base_measures(docs, text).withColumn("clean_text", F.array_join(F.filter(
        F.split(value, "\n"), lambda line: ~line_fails(line) | line.rlike(blank)), "\n"))
    return (judged
            .withColumn("lost_chars", (F.length(value) - F.length("clean_text")).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("lost_chars") <= MAX_LOST_SHARE * F.length(value))))


def judged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return (clean_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "lost_chars"))
