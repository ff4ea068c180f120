"""Quality rules for documents, applied as a short-circuit cascade.

Each rule is a condition over the text that rejects a document.  A sample tells
what a rule costs and how much it rejects; the rules are then ordered by
rejection per cost, and a document that one rule rejects never reaches the
next.  The order changes the work, never the verdict.  Everything is a Spark SQL
expression."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rows that costs and selectivity are estimated on.
SAMPLE_ROWS = 1_000


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _count_of(text: Column, letters: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, letters, ""))).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), SPACE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that belong to markup and tables rather than prose."""
    return _count_of(text, SYMBOLS)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return _with(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        key = lambda i: F.get(ordered, i)["key"]
        twice = F.filter(ordered, lambda w, i: F.coalesce(key(i - 1) == w["key"], F.lit(False)) | F.coalesce(key(i + 1) == w["key"], F.lit(False)))
        return F.array_sort(F.transform(twice, lambda w: w["at"]))

    def count(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
            _with(ordered, lambda own: _with(places(own), covered))
        )

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return _with(F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW)))), count)


class QualityRule(NamedTuple):
    """``rejects`` is true for documents that fail the rule; it reads ``text``, ``words`` and the ``measures`` named."""

    name: str
    rejects: Column
    measures: tuple[str, ...] = ("n_words",)


def base_rules() -> list[QualityRule]:
    """Too short, or mostly repeated passages."""
    return [
        QualityRule("short", F.col("n_words") < 20),
        QualityRule("repeated_passages", 100 * F.col("n_repeat_words") > 30 * F.col("n_words"), ("n_words", "n_repeat_words")),
    ]


def prose_rules() -> list[QualityRule]:
    """What running prose doesn't look like, whatever its language."""
    text, n_words = F.coalesce("text", F.lit("")), F.col("n_words")
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    return [
        QualityRule("symbols", 10 * F.col("n_symbols") > n_words, ("n_words", "n_symbols")),
        QualityRule("repeated_lines", (F.col("n_dup_lines") >= 3) & (100 * F.col("n_dup_lines") > 30 * lines), ("n_dup_lines",)),
        QualityRule("word_length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 20 * n_words), ("n_words", "word_chars")),
        QualityRule("capitals", 2 * capitals > letters, ()),
        QualityRule("few_letters", 10 * letters < 6 * F.col("word_chars"), ("word_chars",)),
        QualityRule("words_in_a_row", 100 * F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))) > 30 * n_words),
    ]


MEASURES = {
    "n_words": lambda: F.size("words").cast("long"),
    "word_chars": lambda: word_chars(F.col("text")),
    "n_symbols": lambda: symbol_count(F.col("text")),
    "n_dup_lines": lambda: duplicate_lines(F.col("text")),
    "n_repeat_words": lambda: repeated_words(F.col("words")),
}


def measured(docs: DataFrame, *names: str) -> DataFrame:
    """``doc_id, text, words`` and the measures named for each row of ``docs``."""
    words = docs.select("doc_id", "text", F.inline(F.array(F.struct(words_of(F.col("text")).alias("words")))))
    counts = [F.inline(F.array(F.struct(*(MEASURES[name]().alias(name) for name in names))))] if names else []
    return words.select("doc_id", "text", "words", *counts)


def order_rules(docs: DataFrame, rules: list[QualityRule]) -> list[QualityRule]:
    """``rules`` by rejected share per second on the first ``SAMPLE_ROWS`` of ``docs`` (``doc_id, text``).

    Each rule runs on the texts themselves, with all measures that it reads, and
    only its verdicts come back.  It runs twice, as the first run compiles it.  What
    reading the texts takes is left out."""

    def judged(rejects: Column, measures: tuple[str, ...]) -> tuple[float, float]:
        verdicts = measured(docs, *measures).select(F.coalesce(rejects, F.lit(False)))
        verdicts.take(SAMPLE_ROWS)
        began = time.perf_counter()
        rows = verdicts.take(SAMPLE_ROWS)
        return sum(row[0] for row in rows) / max(len(rows), 1), time.perf_counter() - began

    _, reading = judged(F.octet_length("text") < 0, ())
    worth = {}
    for rule in rules:
        rejected, seconds = judged(rule.rejects, rule.measures)
        worth[rule.name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def keeps(rules: list[QualityRule]) -> Column:
    """False at the first of ``rules`` that rejects; later ones aren't evaluated."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for each row of ``docs`` (``doc_id, text``).

    A null or empty text has no words and fails.  Repeated rows are judged each."""
    rows = measured(docs, *MEASURES)
    base = F.lit(False)
    for rule in base_rules():
        base = base | rule.rejects
    cascade = order_rules(docs, base_rules() + prose_rules())
    return rows.select("doc_id", *MEASURES, base.alias("base_failed"), keeps(cascade).alias("kept"))
