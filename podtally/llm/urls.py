"""Judge page addresses by host and path rules and by the words they contain.

Words come from a weighted vocabulary matched by one Aho-Corasick automaton.
A strict term rejects an address alone; soft terms do so once enough different
ones occur.  A term counts only between boundaries (anything but a letter or
digit), so that a place name that contains one is left alone."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_WEIGHT = 2
TERMS_FILE = Path(__file__).with_name("url_terms.txt")


@lru_cache(maxsize=4)
def _read_terms(path: Path) -> tuple[tuple[str, int], ...]:
    lines = [line.split() for line in path.read_text(encoding="utf-8").splitlines() if line.strip() and not line.startswith("#")]
    weights = {"soft": 1, "strict": REJECT_WEIGHT}
    return tuple((term, weights[kind]) for kind, *terms in lines for term in terms)


def read_terms(path: Path = TERMS_FILE) -> dict[str, int]:
    """The weight of each term in a text file.

    A line begins with ``strict`` (one such term rejects an address) or ``soft``
    and goes on with terms in lower case; lines that begin with ``#`` are notes."""
    return dict(_read_terms(path))


class UrlRule(NamedTuple):
    """A verdict for addresses on ``host`` or below it whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@lru_cache(maxsize=8)
def _matcher(vocabulary: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in vocabulary:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def term_weight(text: str, vocabulary: dict[str, int]) -> int:
    """The weights of the distinct terms of ``vocabulary`` between boundaries in ``text``."""
    hits = {}
    for last, (term, weight) in _matcher(tuple(vocabulary.items())).iter(text) if vocabulary else ():
        first = last - len(term) + 1
        if not text[max(0, first - 1) : first].isalnum() and not text[last + 1 : last + 2].isalnum():
            hits[term] = weight
    return sum(hits.values())


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A to Z in lower case; null or no ``://``: empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; null or no ``://``: empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], vocabulary: dict[str, int] | None = None) -> DataFrame:
    """``page_id, host, path, rule, term_weight, verdict`` for each row of ``pages`` (``page_id, url``).

    Of the rules that fit, the longest decides (``rule`` names it).  Without
    one, terms anywhere in the address decide: ``block`` from a total weight of
    ``REJECT_WEIGHT`` on.  ``vocabulary`` is by default that of ``TERMS_FILE``, in
    English, French, German and Spanish.  A null or empty address has no terms and
    is allowed."""
    vocabulary = read_terms() if vocabulary is None else vocabulary

    @F.pandas_udf("int")
    def weight(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: term_weight(url.lower(), vocabulary))

    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("term_weight") >= REJECT_WEIGHT, "block").otherwise("allow")
    for r in reversed(longest_first):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    parts = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        weight(F.coalesce("url", F.lit(""))).alias("term_weight"),
    )
    return parts.select("page_id", "host", "path", rule.alias("rule"), "term_weight", verdict.alias("verdict"))
