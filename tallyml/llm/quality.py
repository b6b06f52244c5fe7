"""Quality rules as a short-circuit cascade.

A document is kept when it breaks no rule.  The verdict does not depend on the order in which
the rules are tried, but the work does: a rule is evaluated only for documents that every
earlier rule let pass.  The cascade therefore times each rule and counts its rejections on a
bounded sample, and tries the rules in order of rejections per second.  Everything is built
from Spark's own functions and runs in the scan of the documents, without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import ASCII_SPACE, WORD, column, text_of

SAMPLE_ROWS = 2000
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A named test; ``rejects`` is true for documents that break the rule."""

    name: str
    rejects: Column


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def word_chars(word_list: Column) -> Column:
    """Code points in all words together."""
    return F.length(F.array_join(word_list, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    return (F.size(filled) - F.size(F.array_distinct(filled))).cast("long")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(word_list: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more, each word once.

    A window becomes one number: its hash, and in the lowest bits its position.  Sorting puts
    equal windows side by side, so those next to an equal neighbour are the repeated ones.
    """
    def shift(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def counted(numbers: Column, bits: Column) -> Column:
        def equal(x: Column, at: Column) -> Column:
            return shift("shiftrightunsigned", x.bitwiseXOR(F.get(numbers, at)), bits) == 0

        found = F.filter(numbers, lambda x, i: equal(x, i - 1) | equal(x, i + 1))
        place = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
        covered = F.transform(found, lambda x: F.array(
            *[x.bitwiseAND(place) + k for k in range(width)]))
        return F.size(F.array_distinct(F.flatten(covered))).cast("long")

    def of(listed: Column, bits: Column) -> Column:
        starts = F.slice(listed, 1, F.greatest(F.size(listed) - (width - 1), F.lit(0)))
        numbers = F.transform(starts, lambda w, i: shift("shiftleft", F.xxhash64(
            w, *[F.get(listed, i + k) for k in range(1, width)]), bits).bitwiseOR(i.cast("long")))
        return _bind(F.sort_array(numbers), lambda ns: counted(ns, bits))

    return _bind(word_list, lambda listed: _bind(
        F.length(F.bin(F.size(listed))), lambda bits: of(listed, bits)))


def measure(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the columns ``MEASURES`` (null text: 0), which replace any that have their names."""
    text = text_of(text_col)
    return docs.withColumn("__words", words(text)).select(
        *[column(c) for c in docs.columns if c.lower() not in MEASURES], F.size("__words").cast("long").alias("n_words"),
        word_chars(F.col("__words")).alias("word_chars"), symbol_count(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("__words")).alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, best first, measured on at most ``sample_rows`` rows.

    What a job costs without any rule is timed too and taken off.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        sample.count()
        began = time.perf_counter()
        sample.count()
        idle = time.perf_counter() - began
        scored = []
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.where(rule.rejects).count()
            scored.append((-rejected / max(time.perf_counter() - began - idle, 1e-3), rule.name, rule))
    finally:
        sample.unpersist()
    return [rule for _, _, rule in sorted(scored, key=lambda s: s[:2])]


def passes(rules: Sequence[Rule]) -> Column:
    """True when no rule rejects; each rule is evaluated only where all before it let pass."""
    verdict = None
    for rule in rules:
        broken = F.coalesce(rule.rejects, F.lit(False))
        verdict = F.when(broken, False) if verdict is None else verdict.when(broken, False)
    return verdict.otherwise(True) if verdict is not None else F.lit(True)


def base_failed() -> Column:
    """Whether a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rules(n_words: Column, chars: Column, symbols: Column, repeated: Column) -> list[Rule]:
    # symbols make up less than a tenth of clean texts' words
    return [
        Rule("too few words", n_words < 50),
        Rule("many symbols", 10 * symbols > n_words),
        Rule("odd word length", ~chars.between(2 * n_words, 20 * n_words)),
        Rule("repeats itself", 100 * repeated > 50 * n_words),
    ]


def measured_rules() -> list[Rule]:
    """The rules on the columns that ``measure`` adds."""
    return _rules(F.col("n_words"), F.col("word_chars"), F.col("n_symbols"), F.col("n_repeat_words"))


def text_rules(text_col: str) -> list[Rule]:
    """The same rules on a text column: each computes only what it needs itself."""
    text = text_of(text_col)
    count = F.regexp_count(text, F.lit(WORD))
    letters = F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))
    return _rules(count, letters, symbol_count(text), repeated_words(words(text)))


def character_rules(text_col: str) -> list[Rule]:
    """Rules on what a text's characters are, for texts that already have words of usual length."""
    text = text_of(text_col)
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return [
        Rule("mostly no letters", 2 * letters < F.length(text)),
        Rule("damaged characters", 100 * F.regexp_count(text, F.lit(r"[\x{FFFD}\x00-\x08\x0E-\x1F]")) > F.length(text)),
        Rule("shouting", 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > letters),
    ]
